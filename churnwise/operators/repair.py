"""Faults of single feed lines, so that one bad line does not cost its whole file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ingest import conform, with_parent_check
from churnwise.sources.feeds import FeedSpec


def bad_lines(feed: DataFrame, spec: FeedSpec, parent: DataFrame | None) -> DataFrame:
    """``feed, file_name, line_no, row_key, reason`` for each line that would have its file rejected.

    ``reason`` is the first of these that holds: ``missing_key``; ``duplicate_key``,
    an earlier line of the file has the key; ``missing_required``, ``overflow``,
    ``bad_time``; ``orphan_account``, the account is not in ``parent``. Without the
    bad lines every file passes all checks of the ingest.
    """
    lines = with_parent_check(conform(feed, spec), spec, parent)
    # joined by line number too, so that a key on very many lines is no hot key
    place = ["file_name", spec.key, "line_no"]
    firsts = lines.where(F.col(spec.key).isNotNull()).groupBy("file_name", spec.key).agg(F.min("line_no").alias("line_no"))
    marked = lines.join(firsts.withColumn("_first", F.lit(True)), place, "left")
    reason = (
        F.when(F.col(spec.key).isNull(), "missing_key")
        .when(F.col("_first").isNull(), "duplicate_key")
        .when(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.required]), "missing_required")
        .when(F.col("overflow"), "overflow")
        .when(F.col("bad_time") if "bad_time" in lines.columns else F.lit(False), "bad_time")
        .when(F.col("orphan"), "orphan_account")
    )
    found = marked.select(F.lit(spec.table).alias("feed"), "file_name", "line_no", F.col(spec.key).alias("row_key"), reason.alias("reason"))
    return found.where("reason IS NOT NULL")
