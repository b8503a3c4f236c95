"""Attribute the tokens of a document to its sections.

A document is encoded once as a whole, so tokens are those that a model would
see. Their lengths in bytes give the span of each token; the spans are joined
with the spans of the sections by position, and a token that crosses a boundary
goes to one section by an explicit rule.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

RULES = ("first", "last", "largest")
# A run of white space that would take the split pattern too long.
LONG_BLANK = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


def load_encoding(rank_file: str, pattern: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of the whole text, also if it has very long runs of white space.

    The pattern takes such a run as one piece, but for a last character before a
    word, so the run is encoded as a piece without asking the pattern.
    """
    ids, at = [], 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() if blank.end() == len(text) else blank.end() - 1
        ids += encoder.encode_ordinary(text[at : blank.start()]) + encoder._encode_single_piece(text[blank.start() : end])
        at = end
    return ids + encoder.encode_ordinary(text[at:])


def attribute(ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens in each section.

    ``ends``: end of each token; ``sections``: start of each section, the first
    being 0. ``first`` gives a crossing token to the section of its first
    position, ``last`` to that of its last, ``largest`` to the one that holds
    most of it (the earlier one, if equal).
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    owner = np.searchsorted(sections, starts, "right") - 1
    last = np.searchsorted(sections, ends - 1, "right") - 1
    if rule == "last":
        owner = last
    elif rule == "largest":
        for i in np.flatnonzero(owner != last):
            cuts = np.clip(np.append(sections[owner[i] : last[i] + 1], ends[i]), starts[i], ends[i])
            owner[i] += np.argmax(np.diff(cuts))
    return np.bincount(owner, minlength=len(sections))


def section_tokens(
    docs: DataFrame, rank_file: str, pattern: str, rule: str = "first", doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each line of each document: id, ``section``, ``start``, ``length``, ``n_tokens``.

    Sections are the lines of a text, each with its line break; ``start`` and
    ``length`` are in code points. The counts of a document add up to those of
    its whole text. An empty or NULL text is one empty section without tokens;
    repeated rows are counted each for itself, and an empty table gives no rows.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    encoding = load_encoding(rank_file, pattern)
    ranks = docs.sparkSession.sparkContext.broadcast(encoding._mergeable_ranks)
    rows = docs.select(F.col(doc_id), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = StructType([
        rows.schema[doc_id], StructField("section", IntegerType()), StructField("start", LongType()),
        StructField("length", LongType()), StructField("n_tokens", LongType()),
    ])
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={})
        lengths = np.zeros(max(ranks.value.values(), default=0) + 1, np.int64)
        for token, rank in ranks.value.items():
            lengths[rank] = len(token)
        for batch in batches:
            owner, columns = [], [[], [], [], []]
            for i, value in enumerate(batch.column(1)):
                body = value.as_py()
                raw = np.frombuffer(body.encode(), np.uint8)
                starts = np.concatenate([[0], np.flatnonzero(raw[:-1] == 10) + 1]).astype(np.int64)
                ends = np.cumsum(lengths[np.asarray(token_ids(encoder, body), np.int64)])
                points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                at = points[starts]
                owner.append(np.full(len(starts), i))
                columns[0].append(np.arange(len(starts)))
                columns[1].append(at)
                columns[2].append(np.diff(np.append(at, points[-1])))
                columns[3].append(attribute(ends, starts, rule) if len(ends) else np.zeros(len(starts), np.int64))
            if owner:
                out = [batch.column(0).take(pa.array(np.concatenate(owner)))]
                out += [pa.array(np.concatenate(c).astype(np.int64)).cast(t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(out, schema.names)

    return rows.mapInArrow(count, schema)
