"""Quality classifier on learned subword embeddings.

A document is the mean of the vectors of its words, of the character n-grams of
these words and of its word pairs, all hashed into one table; a softmax layer
reads the label from the mean. Vectors and layer are trained together by
stochastic gradient descent. Word pairs are hashed by the shapes of their words
(letters, capitals, digits, signs) and by whether a word repeats the one before
it, which is what tells prose from lists, noise and loops in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.labelled import labelled_sample
from churnwise.llm.points import flatten, gram_hashes, in_bounds, lower_case, mix, run_hashes, runs, word_points

GRAMS = 1 << 17  # buckets of words and character n-grams
SHAPES = 256  # buckets of word shapes; pairs of shapes have their own buckets
REPEAT = GRAMS + SHAPES * SHAPES  # bucket of a word that repeats the one before
END = REPEAT + 1  # stands once in every text, also in an empty one
SIZE = 16


@dataclass
class EmbeddingModel:
    vectors: np.ndarray
    layer: np.ndarray  # (2, size)

    def pull(self) -> np.ndarray:
        """What each bucket adds to the difference of the two outputs; the mean of these is the document's."""
        return self.vectors @ (self.layer[1] - self.layer[0])


def buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all grams of all texts, and the text of each gram."""
    points, bounds = flatten(texts)
    blank = (points == 32) | ((points >= 9) & (points <= 13))
    points = np.where(blank, np.uint32(32), points)
    starts, lengths = runs(~blank)
    upto = run_hashes(points, starts, lengths)
    words = upto[starts + lengths] - upto[starts]
    found, at = [np.full(len(texts), END), mix(words) % GRAMS], [bounds[:-1], starts]
    for n in (2, 3, 4):  # n-grams of a word may begin or end with the blank beside it
        grams = gram_hashes(points, n)
        within = ~blank[1 : 1 + len(grams)] if n > 2 else ~(blank[:-1] & blank[1:])
        for i in range(2, n - 1):
            within = within & ~blank[i : i + len(grams)]
        at.append(np.flatnonzero(within))
        found.append(grams[within] % GRAMS)
    # the shape of a word: its runs of capitals, digits, letters and of each sign
    letters = word_points(points)
    kind = np.where(letters, np.uint32(3), points + np.uint32(4))
    kind[letters & (lower_case(points) != points)] = 1
    kind[(points >= 48) & (points <= 57)] = 2
    turn = np.concatenate([[True], kind[1:] != kind[:-1]]) & ~blank
    turn[starts] = True
    shapes = np.add.reduceat(np.where(turn, mix(kind, 3), 0), starts, dtype=np.uint32) if len(starts) else words
    owner = np.searchsorted(bounds, starts, "right") - 1
    follows = owner[1:] == owner[:-1]
    shapes = (mix(shapes) % SHAPES).astype(np.int64)
    pairs = np.where(words[1:] == words[:-1], REPEAT, GRAMS + shapes[:-1] * SHAPES + shapes[1:])
    found.append(pairs[follows])
    at.append(starts[1:][follows])
    where = np.concatenate(at)
    return np.concatenate(found).astype(np.int64), np.searchsorted(bounds, where, "right") - 1


def fit_embeddings(texts: list[str], labels: np.ndarray, rounds: int = 6, rate: float = 0.5, seed: int = 7) -> EmbeddingModel:
    """Train on labelled texts; without texts every score is one half."""
    draw = np.random.default_rng(seed)
    model = EmbeddingModel(draw.uniform(-1 / SIZE, 1 / SIZE, (END + 1, SIZE)), np.zeros((2, SIZE)))
    bags = []
    for text in texts:
        used, times = np.unique(buckets([text])[0], return_counts=True)
        bags.append((used.astype(np.int32), (times / times.sum()).astype(np.float32)))
    total = max(1, rounds * len(texts))
    for done, i in enumerate(i for _ in range(rounds) for i in draw.permutation(len(texts))):
        used, share = bags[i]
        mean = share @ model.vectors[used]
        out = np.exp(model.layer @ mean - (model.layer @ mean).max())
        error = out / out.sum() - np.eye(2)[int(labels[i])]
        step = rate * (1 - done / total)
        change = error @ model.layer
        model.layer -= step * np.outer(error, mean)
        model.vectors[used] -= step * len(used) ** 0.5 * np.outer(share, change)
    return model


def score_texts(texts: list[str], pull: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text."""
    found, owner = buckets(texts)
    mean = np.bincount(owner, pull[found], len(texts)) / np.maximum(1, np.bincount(owner, minlength=len(texts)))
    return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = 2000) -> EmbeddingModel:
    """Model trained on at most ``limit`` labelled documents."""
    sample = labelled_sample(docs, labels, label, limit)
    return fit_embeddings(sample["text"].tolist(), sample["label"].to_numpy(int))


def quality(model: EmbeddingModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text has label 1; NULL counts as empty."""
    pull = model.pull()

    @F.pandas_udf("double")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [score_texts(some, pull) for some in in_bounds(batch.tolist())]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return read(F.coalesce(text, F.lit("")))
