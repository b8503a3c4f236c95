"""The past states of rows that an upsert overwrites."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.ingest import BRONZE_VERSION
from churnwise.sources.feeds import FeedSpec


def row_versions(bronze: DataFrame, updates: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every state of every row: key, ``version`` from 1, ``from_file``, ``to_file`` and the columns as they stood.

    ``bronze`` has the rows before the updates, which are lines of accepted files
    with flags for the columns that their file has. A file that changes none of a
    row's columns starts no version. ``from_file`` is NULL for the state before all
    files and ``to_file`` for the current one. Rows that no file names pass through
    without a sort; the others have one line for each file at most.
    """
    key, columns = spec.key, [c for c in spec.columns if c != spec.key]
    keys = updates.select(key).distinct()
    stored = bronze.join(keys, key, "left_semi").select(key, *columns, F.lit(BRONZE_VERSION).alias("_ver"), *[F.lit(True).alias(f"_has_{c}") for c in columns])
    lines = stored.unionByName(updates.select(*stored.columns))

    in_order = Window.partitionBy(key).orderBy("_ver")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # the last file that has a column tells its value, also if that is NULL
    value = {c: F.last(F.when(F.col(f"_has_{c}"), F.struct(F.col(c).alias("v"))), ignorenulls=True).over(so_far) for c in columns}
    states = lines.select(key, "_ver", *[value[c]["v"].alias(c) for c in columns])
    news = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in columns])
    first = F.row_number().over(in_order) == 1
    changed = states.withColumn("_news", first | news).where("_news")
    versions = changed.select(
        key, F.row_number().over(in_order).cast("int").alias("version"), F.nullif(F.col("_ver"), F.lit(BRONZE_VERSION)).alias("from_file"),
        F.lead("_ver").over(in_order).alias("to_file"), *columns,
    )
    untouched = bronze.join(keys, key, "left_anti").select(
        key, F.lit(1).alias("version"), F.lit(None).cast("string").alias("from_file"), F.lit(None).cast("string").alias("to_file"), *columns
    )
    return untouched.unionByName(versions)
