"""Connected components of a graph given as an edge table.

Each round every node picks the neighbour (or itself) that comes first in a
pseudo-random order, and the edges are rewritten between the picked nodes. A
constant share of the nodes drops out of every round whatever the graph looks
like, so the number of rounds grows with the logarithm of the component size,
long paths and large stars included, and the edge table shrinks all the way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.session import written


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of ``edges``; ``component`` is its smallest reachable node.

    Edges are undirected; repeated edges and self-loops are allowed, edges with
    a NULL end are ignored. An empty edge table gives an empty result. Each round
    is written to the shared folder, so a lost executor costs one round at most.
    """
    links = written(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna(), "components-edges")
    picks: list[DataFrame] = []
    while not picks or not links.isEmpty():
        # the order is kept for two rounds: a star whose centre moved to its first leaf then closes
        salt = len(picks) // 2
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(_ranked("b", salt)).alias("best"))
        pick = best.select(F.col("a").alias("node"), F.least("best", _ranked("a", salt))["id"].alias("pick"))
        pick = written(pick, "components-picks")
        picks.append(pick)
        left = pick.select(F.col("node").alias("a"), F.col("pick").alias("pa"))
        right = pick.select(F.col("node").alias("b"), F.col("pick").alias("pb"))
        moved = links.join(left, "a").join(right, "b").where(F.col("pa") != F.col("pb"))
        moved = moved.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct()
        links = written(moved, "components-edges")
    roots = reduce(_follow, reversed(picks[:-1]), picks[-1])
    smallest = roots.groupBy("pick").agg(F.min("node").alias("component"))
    return roots.join(smallest, "pick").select("node", "component")


def _ranked(node: str, salt: int) -> Column:
    return F.struct(F.xxhash64(F.col(node), F.lit(salt)).alias("rank"), F.col(node).alias("id"))


def _follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Roots of the earlier round's nodes, given the roots of the nodes that it left."""
    onward = later.select(F.col("node").alias("pick"), F.col("pick").alias("root"))
    return earlier.join(onward, "pick", "left").select("node", F.coalesce("root", "pick").alias("pick"))
