"""Mix documents of several sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, up to ``max_repeats``
times over. A copy's virtual finish time is the number of words that its source
has served by then, divided by the source's weight; serving all queues in the
order of finish time gives every source its share. The order is global, and the
copies up to the total budget are taken. A source that runs out leaves its share
to the others by weight, which is also how the targets are defined.

Running sums never put a source, or the whole corpus, into one task: rows are
dealt to about as many ordered ranges as a range has rows, the ranges are summed,
and only the inside of a range is sorted. Of the global order only the range
that holds the end of the budget needs sorting at all.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import written

WORD = r"[^\x20\x09-\x0D]+"
SEED = 20


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Adds ``weight`` and ``target`` to ``source, source_size``.

    Sources take the weights in turn, ordered by code point with NULL last, and
    share the sum of all sizes by weight. No target exceeds ``max_repeats``
    times its source; what exceeds it is shared again among the rest. The table
    has one row for each source and is ordered in one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    capped = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    capped = capped.withColumn("cap", max_repeats * F.col("source_size")).withColumn("full_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("full_at", "weight", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    active = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    # served for each unit of weight when the budget is spent: the largest value that a set of full sources gives
    level = F.max((F.sum("source_size").over(everything) - F.col("before")) / F.col("active")).over(everything)
    return (
        capped.withColumn("before", before).withColumn("active", active).withColumn("level", level)
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")))
        .select("source", "source_size", "weight", "target")
    )


def _running(rows: DataFrame, by: list[str], part: str, order: list[str], amount: str) -> DataFrame:
    """Adds ``upto``: the sum of ``amount`` up to this row, for each ``by``; ``part`` numbers the ordered ranges."""
    parts = rows.groupBy(*by, part).agg(F.sum(amount).alias("in_part"))
    earlier = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*by, part, F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("earlier"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in [*by, part]]
    joined = rows.alias("r").join(parts.alias("p"), same).select("r.*", "p.earlier")
    inside = Window.partitionBy(*by, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("upto", F.col("earlier") + F.sum(amount).over(inside)).drop("earlier")


def mix(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
    doc_id: str = "doc_id", text: str = "text", source: str = "source", drawn_by: str | None = None,
) -> DataFrame:
    """One row for each row of ``docs``: id, ``size``, ``source_size``, ``target``, ``taken``.

    ``size`` counts words (NULL and empty texts: 0), ``target`` is the source's
    share, ``taken`` the words that the mix takes from this document, whole
    copies counted, so ``taken / size`` is the number of copies. A copy at the
    end of the budget is taken if more than half of it fits. Documents without
    words are never taken and never missed. The shuffle is seeded by id, or by the
    column ``drawn_by``, so reruns agree; rows of equal id and size in a source keep their table order
    out of it and are treated alike. An empty table gives no rows.
    """
    sized = docs.select(
        F.col(doc_id).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(drawn_by or doc_id, F.lit(SEED)), 11).alias("draw"),
    )
    sized = written(sized, "mix-sizes")
    ranges = max(1, ceil(sqrt(sized.count())))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    queued = sized.withColumn("part", F.floor(F.col("draw") * (ranges / 2.0**53)))
    queued = _running(queued, ["source"], "part", ["draw", "id", "size"], "size")
    same = F.col("q.source").eqNullSafe(F.col("t.source"))
    queued = queued.alias("q").join(targets.alias("t"), same)
    queued = written(queued.select("q.id", "q.source", "size", "upto", "source_size", "weight", "target"), "mix-queues")
    end = _last_finish(queued, ranges, max_repeats)
    copies = sum((F.when(_finish(F.lit(k)) <= F.lit(end), 1).otherwise(0) for k in range(max_repeats)), F.lit(0))
    return queued.select(
        F.col("id").alias(doc_id), "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken")
    )


def _finish(turn: Column) -> Column:
    """Virtual finish time of a document's copy in the given turn, rounded to the nearer end of the document."""
    return (turn * F.col("source_size") + F.col("upto") - F.col("size") / 2) / F.col("weight")


def _last_finish(queued: DataFrame, ranges: int, max_repeats: int) -> float:
    """Finish time of the last copy within the total budget."""
    budget, level = queued.agg(F.sum("size"), F.max(F.col("target") / F.col("weight"))).first()
    if not budget:
        return -1.0
    copies = queued.where("size > 0").select(
        "id", "source", "size", "upto", "source_size", "weight", F.explode(F.array(*map(F.lit, range(max_repeats)))).alias("turn")
    ).select("id", "source", "size", "turn", _finish(F.col("turn")).alias("finish"))
    # ranges are even up to the expected end and widen after it
    copies = copies.withColumn("part", F.floor(2 * ranges * F.col("finish") / (F.col("finish") + level)))
    sums = copies.groupBy("part").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    held = sums.withColumn("upto", upto).where(F.col("upto") >= budget).orderBy("part").first()
    inside = Window.orderBy("finish", F.col("source").asc_nulls_last(), "id", "turn").rowsBetween(Window.unboundedPreceding, 0)
    served = F.lit(held["upto"] - held["words"]) + F.sum("size").over(inside)
    last = copies.where(F.col("part") == held["part"]).withColumn("served", served)
    end = last.where(F.col("served") - F.col("size") / 2 <= budget).agg(F.max("finish")).first()[0]
    return end if end is not None else copies.where(F.col("part") < held["part"]).agg(F.max("finish")).first()[0] or -1.0
