"""A join to counted keys that deals frequent keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000  # a key is frequent if it has more than one in so many matches
SLOTS = 64


def join_counted(rows: DataFrame, lookup: DataFrame, key: str, matches: str) -> DataFrame:
    """``rows`` with the columns of ``lookup`` of the same ``key``; rows without one are left out.

    ``lookup`` has each key once, and ``matches`` says how many rows have it. Fewer
    than ``SHARE`` keys can be frequent, so these few are known to every task, and
    each has its rows spread over ``SLOTS`` copies of its entry.
    """
    total = lookup.agg(F.sum(matches)).first()[0] or 0
    frequent = F.col(matches) * SHARE > total
    known = F.broadcast(lookup.where(frequent).select(key, F.lit(SLOTS).alias("_slots")))
    place = F.pmod(F.xxhash64(*rows.columns) + F.spark_partition_id(), F.coalesce("_slots", F.lit(1)))
    dealt = rows.join(known, key, "left").withColumn("_slot", place.cast("int")).drop("_slots")
    copies = F.when(frequent, F.sequence(F.lit(0), F.lit(SLOTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(lookup.withColumn("_slot", F.explode(copies)), [key, "_slot"]).drop("_slot")
