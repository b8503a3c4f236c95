"""Continuous feed ingest: whole feed files land in a folder and are validated
and merged into bronze as they arrive.

Landing layout: one sub-folder per feed file, ``<landing>/file_name=<name>/``,
holding that file's lines as Parquet (``line_no`` plus the CSV columns, all
text). A producer publishes a file by moving its finished folder into place,
so a micro-batch always sees whole files. Each micro-batch is applied with
the same validation and keyed merge as the batch ingest; the cumulative list of
applied files, committed with the bronze table, makes a replayed batch a no-op.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnwise.plans.ingest_run import ingest_to_warehouse
from churnwise.plans.warehouse import Warehouse
from churnwise.sources.feeds import FeedSpec


def landing_schema(spec: FeedSpec) -> T.StructType:
    return T.StructType(
        [T.StructField("line_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in spec.columns]
        + [T.StructField("file_name", T.StringType())]
    )


def read_landing_stream(spark: SparkSession, landing: str, spec: FeedSpec) -> DataFrame:
    return spark.readStream.schema(landing_schema(spec)).option("basePath", landing).parquet(landing)


def start_feed_ingest(
    spark: SparkSession,
    wh: Warehouse,
    spec: FeedSpec,
    landing: str,
    checkpoint: str,
    loaded_at: dt.datetime | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landed
    files are processed (restart it later to pick up new files)."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        feeds = {spec.feed: batch.select("file_name", "line_no", *spec.columns)}
        ingest_to_warehouse(spark, wh, feeds, f"stream:{spec.feed}", loaded_at, only=(spec,), keep_going=False)

    writer = read_landing_stream(spark, landing, spec).writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
