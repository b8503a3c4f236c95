"""A hash tree over a dataset, with a proof for every row.

Whoever knows the root alone can check one row against it with the row's proof.
Each group of rows has a tree of its own, and the roots of the groups are the
leaves of the tree on top.

Leaves are numbered in order and cut into aligned blocks. A block keeps each of
its levels as one string of hex digests of equal width: parents are hashed from
substrings of it, and what flanks a node in its run are the node's siblings. The
roots of the blocks are the leaves of the next, much smaller round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import written

HEX = 64  # width of a digest in hex
BLOCK = 128  # a block has at most so many leaves
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes and its text, or ``-`` if it is NULL."""
    parts = [F.when(f.isNull(), "-").otherwise(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f)) for f in (f.cast("string") for f in fields)]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds ``at``, a leaf's place in its group by id, and ``total``, the size of the group."""
    order = ["group", "id", "leaf", "copy"]
    single = written(leaves.withColumn("copy", F.monotonically_increasing_id()), "manifest-leaves")
    ordered = single.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("n", F.monotonically_increasing_id())
    # the upper bits of the number are the range's, the lower 33 count its rows
    ordered = written(ordered.drop("copy"), "manifest-order").withColumn("range", F.shiftright("n", 33))
    ranges = ordered.groupBy("group", "range").agg(F.min("n").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("group")
    earlier = F.sum("rows").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumn("earlier", F.coalesce(earlier, F.lit(0))).withColumn("total", F.sum("rows").over(group))
    same = F.col("o.group").eqNullSafe(F.col("r.group")) & (F.col("o.range") == F.col("r.range"))
    place = F.col("earlier") + F.col("n") - F.col("first")
    return ordered.alias("o").join(ranges.alias("r"), same).select("o.*", place.alias("at"), "total").drop("n", "range")


def _levels(total: Column, powers: list[int], fan_out: int) -> Column:
    """All levels of a block, from its leaves up to its root."""

    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (HEX * fan_out)).cast("int") - 1)
        return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * HEX * fan_out + 1, F.lit(HEX * fan_out)), 256)), "")

    leaves = F.array(F.array_join(F.col("rows.leaf"), ""))
    steps = F.filter(F.array(*[F.lit(p).cast("long") for p in powers]), lambda nodes: nodes < total)
    return F.aggregate(steps, leaves, lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def _flanks(levels: Column, at: Column, powers: list[int], fan_out: int) -> Column:
    """What stands before and after a leaf's ancestor in its run, level by level."""

    def run(level: Column, k: Column) -> Column:
        node = F.floor(at % BLOCK / F.get(F.array(*map(F.lit, powers)), k)).cast("int")
        first = node - node % fan_out
        return F.struct(
            F.substring(level, first * HEX + 1, (node - first) * HEX).alias("before"),
            F.substring(level, (node + 1) * HEX + 1, (first + fan_out - 1 - node) * HEX).alias("after"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), run)


def _blocks(numbered: DataFrame, fan_out: int) -> DataFrame:
    """``group, block, rows, levels, upper, top``: blocks with the proof of their own root and the root of the group."""
    powers = [fan_out**k for k in range(BLOCK) if fan_out**k < BLOCK]
    width = powers[-1] * fan_out
    if width != BLOCK:
        raise ValueError(f"{BLOCK} is no power of {fan_out}")
    rows = F.struct("at", "leaf", *[c for c in numbered.columns if c not in ("at", "leaf", "group", "total")])
    grouped = numbered.groupBy("group", F.floor(F.col("at") / BLOCK).alias("block"))
    grouped = grouped.agg(F.sort_array(F.collect_list(rows)).alias("rows"), F.max("total").alias("total"))
    blocks = written(grouped.withColumn("levels", _levels(F.col("total"), powers, fan_out)), "manifest-blocks")
    top = F.element_at("levels", -1)
    if (blocks.agg(F.max("total")).first()[0] or 0) <= BLOCK:
        return blocks.select("group", "block", "rows", "levels", F.array().cast(PROOF).alias("upper"), top.alias("top"))
    nodes = blocks.select("group", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"), top.alias("leaf"))
    above = _proofs(_blocks(nodes, fan_out), fan_out).alias("a")
    same = F.col("b.group").eqNullSafe(F.col("a.group")) & (F.col("b.block") == F.col("a.row.at"))
    return blocks.alias("b").join(above, same).select("b.group", "b.block", "b.rows", "b.levels", F.col("a.proof").alias("upper"), "a.top")


def _proofs(blocks: DataFrame, fan_out: int) -> DataFrame:
    """``group, top, row, proof`` for every row of the blocks."""
    powers = [fan_out**k for k in range(BLOCK) if fan_out**k < BLOCK]
    entry = F.transform("rows", lambda r: F.struct(r.alias("row"), _flanks(F.col("levels"), r["at"], powers, fan_out).alias("own")))
    found = blocks.select("group", "top", "upper", F.explode(entry).alias("e"))
    return found.select("group", "top", F.col("e.row").alias("row"), F.concat("e.own", "upper").alias("proof"))


def manifest(leaves: DataFrame, fan_out: int = 2) -> DataFrame:
    """The input's columns with ``subroot``, ``root`` and ``proof`` for every row.

    ``leaves`` has ``id``, ``group`` and ``leaf``, a digest in hex; other columns
    are passed on, but those called ``subroot``, ``root`` or ``proof`` give way to
    the new ones. In each group the leaves ascend by id and
    runs of ``fan_out`` are hashed together, the last of them perhaps shorter,
    until one node is left, the ``subroot``. A lone leaf is its own subroot. The
    subroots in the order of their groups give the ``root`` in the same way.
    ``proof`` has the siblings before and after each ancestor, from the leaf up.

    NULL comes first, as an id and as a group. Rows of one id are ordered by
    their leaves; equal rows have places, and so proofs, of their own. No rows
    give no rows. ``fan_out`` is 2 or 128.
    """
    others = [c for c in leaves.columns if c not in ("id", "group", "leaf", "subroot", "root", "proof")]
    rest = [F.struct(*others).alias("rest")] if others else []
    blocks = _blocks(_numbered(leaves.select("id", "group", "leaf", *rest)), fan_out)
    subroots = blocks.where("block = 0").select(F.col("group").alias("id"), F.lit(0).alias("group"), F.col("top").alias("leaf"))
    tops = written(_proofs(_blocks(_numbered(subroots), fan_out), fan_out).select("row.id", F.col("top").alias("root"), "proof"), "manifest-groups")
    upper = F.concat("b.upper", "t.proof").alias("upper")
    joined = blocks.alias("b").join(tops.alias("t"), F.col("b.group").eqNullSafe(F.col("t.id")))
    found = _proofs(joined.select("b.group", F.struct("b.top", "t.root").alias("top"), "rows", "levels", upper), fan_out)
    return found.select("row.id", "group", "row.leaf", *[f"row.rest.{c}" for c in others], F.col("top.top").alias("subroot"), "top.root", "proof")
