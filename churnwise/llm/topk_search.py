"""Exact top-k search by inner product, one term at a time.

Queries and candidates are cut into blocks of bounded size, and every block of
queries meets every block of candidates in a task of its own. There the
candidates stand as postings, one dense column for each term; each non-zero
weight of a query scatters its weighted column into the query's dense score
array. Each pair of blocks hands on the best ``k`` of a query, and a keyed
top-``k`` merges them.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 2048
SCORES_AT_ONCE = 1 << 21


def whole_weights(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 256) -> DataFrame:
    """``id, weights``: components times ``scale``, rounded down. Vectors that are NULL or hold a NULL or non-finite component are left out."""
    x = F.col(embedding)
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(x.isNotNull() & ~broken).select(
        F.col(vec_id).alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("weights")
    )


def _matrix(weights: pd.Series, terms: int) -> np.ndarray:
    out = np.zeros((len(weights), terms), np.int64)
    for row, w in zip(out, weights):
        row[: len(w)] = w
    return out


def _best(scores: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` best scores of each row; of equal scores those further left."""
    lowest = np.iinfo(np.int64).min
    scores[own] = lowest
    k = min(k, scores.shape[1])
    bar = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
    above, level = scores > bar, scores == bar
    room = k - above.sum(1, keepdims=True)
    return np.nonzero((above | (level & (np.cumsum(level, axis=1) <= room))) & ~own)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best candidates of each query, all if there are fewer.

    Both tables are ``id, weights`` with whole-number weights. The score is the
    inner product (a missing term counts 0), ties go to the smaller id, and a
    query never finds its own id. Of rows with one id, the one with the smallest
    weights counts, on either side. An empty side gives no rows.
    """
    queries, candidates = (rows.groupBy("id").agg(F.min("weights").alias("weights")) for rows in (queries, candidates))
    query_blocks = max(1, ceil(queries.count() / block))
    candidate_blocks = max(1, ceil(candidates.count() / block))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        return rows.select("id", "weights", mine.alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def search(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("id")
        ids, wanted = known["id"].to_numpy(), asked["id"].to_numpy()
        found = []
        if len(ids) and len(wanted):
            terms = max(max(map(len, asked["weights"])), max(map(len, known["weights"])))
            postings = np.ascontiguousarray(_matrix(known["weights"], terms).T)
            step = max(1, SCORES_AT_ONCE // len(ids))
            for at in range(0, len(wanted), step):
                some = _matrix(asked["weights"][at : at + step], terms)
                scores = np.zeros((len(some), len(ids)), np.int64)
                for term, posting in enumerate(postings):
                    rows = np.flatnonzero(some[:, term])
                    scores[rows] += some[rows, term, None] * posting
                row, column = _best(scores, wanted[at : at + step, None] == ids, k)
                found.append(pd.DataFrame({"query_id": wanted[at + row], "vec_id": ids[column], "score": scores[row, column]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    left = dealt(queries, "qb", query_blocks, "cb", candidate_blocks)
    right = dealt(candidates, "cb", candidate_blocks, "qb", query_blocks)
    best = left.groupBy("qb", "cb").cogroup(right.groupBy("qb", "cb")).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
