"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Labels mark whole documents, so tokens are labelled first: words and word stems
that are significantly frequent in toxic documents mark a token there as toxic;
words seen in clean documents are clean; the rest stays open, and the chain is
trained with the open labels summed out. A token's weight comes from its word,
its first and last letters, so inflected and unseen forms of a stem are known.

A document is read by the forward-backward recursion over all of its tokens.
The expected number of toxic tokens and the surest token give its score by a
logistic curve fitted to the document labels; tokens more likely toxic than not
are the offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.labelled import labelled_sample
from churnwise.llm.points import flatten, gram_hashes, in_bounds, lower_case, mix, run_hashes, runs, word_points

TOKEN = re.compile(r"\w+")
BUCKETS = 1 << 18
WINDOW = 11
SPANS = "struct<score: double, spans: array<struct<start: int, end: int>>>"


@dataclass
class CrfModel:
    weights: np.ndarray  # by feature bucket: log-odds that a token is toxic
    moves: np.ndarray  # log-potentials from clean or toxic (rows) to clean or toxic (columns)
    start: np.ndarray  # log-potentials of the first token
    curve: np.ndarray  # intercept and slopes of the document score


def _stems(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) > n)]


def _features(points: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Feature buckets (words, 7) of words in lower case: the whole, the first 3 to 6 letters, the last 3 and 4."""
    upto = run_hashes(points, starts, lengths)
    names = [upto[starts + lengths] - upto[starts]]
    names += [np.where(lengths > n, upto[starts + np.minimum(n, lengths)] - upto[starts], 0) for n in (3, 4, 5, 6)]
    for n in (3, 4):
        grams = gram_hashes(np.concatenate([points, np.zeros(n, np.uint32)]), n)
        names.append(np.where(lengths > n, grams[np.maximum(starts + lengths - n, 0)], 0))
    return np.stack([mix(x, i) % BUCKETS for i, x in enumerate(names)], -1).astype(np.int32)


def _word_features(words: list[str]) -> np.ndarray:
    points, starts = flatten(words)
    return _features(points, starts[:-1], np.diff(starts) - 1)


def _cues(texts: list[set[str]], toxic: np.ndarray) -> tuple[set[str], set[str]]:
    """Words and stems that mark toxic documents, and all words of clean documents."""
    seen = [Counter(), Counter()]
    clean_words: set[str] = set()
    for words, label in zip(texts, toxic):
        seen[label].update({s for w in words for s in _stems(w)})
        if not label:
            clean_words |= words
    bad, good = max(1, int(toxic.sum())), max(1, int((~toxic.astype(bool)).sum()))
    share = bad / (bad + good)
    # the evidence of a cue must exceed what the best of so many would show by chance
    least = 2 * log(max(2, len(seen[1])))
    cues = set()
    for cue, a in seen[1].items():
        b = seen[0][cue]
        p = a / (a + b)
        gain = 2 * (a * log(p / share) + (b * log((1 - p) / (1 - share)) if b else 0)) if p > share else 0
        if gain > least and a / bad > 20 * b / good:
            cues.add(cue)
    return cues, clean_words


def _chain(gain: np.ndarray, model: CrfModel, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of windows of equal length: toxic tokens (n, length), moves summed over all (2, 2)."""
    node = np.stack([np.zeros_like(gain), gain], -1)
    if allowed is not None:
        node = np.where(allowed, node, -1e9)
    node, move = np.exp(np.clip(node, -30, 30)) * (node > -1e8), np.exp(model.moves)
    length = gain.shape[1]
    ahead, back = np.empty_like(node), np.ones_like(node)
    ahead[:, 0] = np.exp(model.start) * node[:, 0]
    for t in range(1, length):
        step = (ahead[:, t - 1] @ move) * node[:, t]
        ahead[:, t] = step / step.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = (back[:, t + 1] * node[:, t + 1]) @ move.T
        back[:, t] = step / step.sum(1, keepdims=True)
    both = ahead * back
    pair = ahead[:, :-1, :, None] * move * (back * node)[:, 1:, None, :]
    pair /= pair.sum((2, 3), keepdims=True)
    return (both / both.sum(2, keepdims=True))[:, :, 1], pair.sum((0, 1))


def fit_crf(texts: list[str], labels: np.ndarray, rounds: int = 12, seed: int = 7) -> CrfModel:
    """Train on labelled texts. Without toxic or without clean texts every score is low or high alike."""
    toxic = np.asarray(labels, int)
    tokens = [[w.lower() for w in TOKEN.findall(t)] for t in texts]
    cues, clean_words = _cues([set(t) for t in tokens], toxic)
    draw = np.random.default_rng(seed)
    known: dict[str, int] = {}
    windows, allowed, lengths = [], [], []
    for words, label in zip(tokens, toxic):
        marks = [bool(label) and any(s in cues for s in _stems(w)) for w in words]
        hits = np.flatnonzero(marks)
        middles = draw.choice(hits, min(len(hits), 8), replace=False) if len(hits) else draw.integers(0, max(1, len(words)), 8)
        for middle in middles if words else []:
            at = min(max(0, middle - draw.integers(0, WINDOW)), max(0, len(words) - WINDOW))
            some = words[at : at + WINDOW]
            rest = WINDOW - len(some)  # filled up, and cut off again in training
            windows.append([known.setdefault(w, len(known)) for w in some] + [0] * rest)
            allowed.append([(not m, m or (bool(label) and w not in clean_words)) for w, m in zip(some, marks[at:])] + [(True, True)] * rest)
            lengths.append(len(some))
    model = CrfModel(np.zeros(BUCKETS), np.array([[0.0, -1.0], [0.0, -1.0]]), np.array([0.0, -1.0]), np.zeros(3))
    if windows:
        _train(model, np.array(windows), np.array(allowed), np.array(lengths), _word_features(list(known)), rounds, draw)
    seen = [np.zeros((0, 2))]
    for some in in_bounds(texts):
        gain, _, _, upto = _gains(some, model)
        seen.append(_summaries(read_chain(gain, upto, model), upto))
    model.curve = _fit_curve(np.concatenate(seen), toxic)
    return model


def _train(model: CrfModel, windows, allowed, lengths, features, rounds, draw) -> None:
    """Adagrad on the likelihood of the allowed labels; windows of short texts are read at their own length."""
    size, moved = np.full(BUCKETS, 1e-3), np.full((2, 2), 1e-3)
    for _ in range(rounds):
        for part in np.array_split(draw.permutation(len(windows)), ceil(len(windows) / 512)):
            grad, turn = np.zeros(BUCKETS), np.zeros((2, 2))
            for length in np.unique(lengths[part]):
                some = part[lengths[part] == length]
                used = features[windows[some, :length]]
                gain = model.weights[used].sum(2)
                free, free_moves = _chain(gain, model)
                held, held_moves = _chain(gain, model, allowed[some, :length])
                grad += np.bincount(used.ravel(), np.repeat((free - held).ravel(), used.shape[2]), BUCKETS)
                turn += free_moves - held_moves
            grad = grad / len(part) + 1e-5 * model.weights
            size += grad**2
            model.weights -= 0.3 * grad / np.sqrt(size)
            turn /= len(part)
            moved += turn**2
            model.moves -= 0.1 * turn / np.sqrt(moved)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    x, curve = np.column_stack([np.ones(len(x)), x]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * curve
        curve -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return curve


def _gains(texts: list[str], model: CrfModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds, start and length of every token, and the number of tokens up to each text's end."""
    points, bounds = flatten(texts)
    starts, lengths = runs(word_points(points))
    gain = np.zeros(len(starts))
    for column in _features(lower_case(points), starts, lengths).T:
        gain += model.weights[column]
    upto = np.searchsorted(starts, bounds)
    return gain, starts - np.repeat(bounds[:-1], np.diff(upto)), lengths, upto


def read_chain(gain: np.ndarray, upto: np.ndarray, model: CrfModel) -> np.ndarray:
    """Probability of being toxic for each token, by forward-backward.

    All texts form one sequence; the step into a text's first token forgets what
    came before. Only ratios of toxic to clean are passed on. The sequence is cut
    into rows of equal length: the products of a row's step matrices carry the
    ratio from its start to its end, and then all rows are filled in at once.
    """
    total = len(gain)
    if not total:
        return gain
    width = ceil(sqrt(total))
    rows = ceil(total / width)
    odds, first = np.ones(rows * width), np.ones(rows * width, bool)
    odds[:total] = np.exp(np.clip(gain, -30, 30))
    first[:total] = False
    first[upto[:-1][np.diff(upto) > 0]] = True
    # moves between clean (0) and toxic (1), one column for each place in the rows
    begin, move = np.exp(model.start), np.exp(model.moves)
    m = [[np.where(first, begin[j], move[i, j]).reshape(rows, width).T.copy() for j in (0, 1)] for i in (0, 1)]
    odds = odds.reshape(rows, width).T.copy()
    whole = [np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)]
    for t in range(width):
        a, b, c, d = whole
        toxic, other = (m[0][1][t], m[1][1][t]), (m[0][0][t], m[1][0][t])
        whole = [a * other[0] + b * other[1], (a * toxic[0] + b * toxic[1]) * odds[t],
                 c * other[0] + d * other[1], (c * toxic[0] + d * toxic[1]) * odds[t]]
        scale = 1 / np.maximum(np.maximum(whole[0], whole[1]), np.maximum(whole[2], whole[3]))
        whole = [x * scale for x in whole]
    ahead, back = np.ones(rows), np.ones(rows)
    table = np.stack(whole, -1).tolist()
    for r in range(1, rows):
        a, b, c, d = table[r - 1]
        ahead[r] = (b + d * ahead[r - 1]) / max(a + c * ahead[r - 1], 1e-300)
    for r in range(rows - 2, -1, -1):
        a, b, c, d = table[r + 1]
        back[r] = (c + d * back[r + 1]) / max(a + b * back[r + 1], 1e-300)
    ratio = np.empty((width, rows))
    for t in range(width):
        ahead = ratio[t] = odds[t] * (m[0][1][t] + m[1][1][t] * ahead) / (m[0][0][t] + m[1][0][t] * ahead)
    for t in range(width - 1, -1, -1):
        ratio[t] *= back
        later = odds[t] * back
        back = (m[1][0][t] + m[1][1][t] * later) / (m[0][0][t] + m[0][1][t] * later)
    ratio = ratio.T.ravel()[:total]
    return ratio / (1 + ratio)


def _summaries(toxic: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """What a text's score sees: how many toxic tokens are expected, and how sure the surest is."""
    clear = np.concatenate([[0], np.cumsum(np.where(toxic > 0.05, toxic, 0))])[upto]
    surest = np.maximum.reduceat(np.append(toxic, 0), upto[:-1]) if len(upto) > 1 else np.zeros(0)
    return np.stack([np.log1p(np.diff(clear)), np.where(np.diff(upto) > 0, surest, 0)], -1)


def score_texts(texts: list[str], model: CrfModel) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Score of each text and its offending spans in code points."""
    gain, starts, lengths, upto = _gains(texts, model)
    toxic = read_chain(gain, upto, model)
    x = np.column_stack([np.ones(len(texts)), _summaries(toxic, upto)])
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    hits = np.flatnonzero(toxic >= 0.5)
    for i, text in zip(hits.tolist(), (np.searchsorted(upto, hits, "right") - 1).tolist()):
        spans[text].append((int(starts[i]), int(starts[i] + lengths[i])))
    return 1 / (1 + np.exp(-np.clip(x @ model.curve, -30, 30))), spans


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = 3000) -> CrfModel:
    """Model trained on at most ``limit`` labelled documents."""
    sample = labelled_sample(docs, labels, label, limit)
    return fit_crf(sample["text"].tolist(), sample["label"].to_numpy(int))


def toxicity(model: CrfModel, text: Column) -> Column:
    """``score`` from 0 to 1 and offending ``spans`` (start, end in code points) of a text; NULL counts as empty."""

    @F.pandas_udf(SPANS)
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, spans = [], []
            for texts in in_bounds(batch.tolist()):
                some, found = score_texts(texts, model)
                scores.append(some)
                spans += [[{"start": a, "end": b} for a, b in s] for s in found]
            yield pd.DataFrame({"score": np.concatenate(scores) if scores else [], "spans": spans})

    return read(F.coalesce(text, F.lit("")))
