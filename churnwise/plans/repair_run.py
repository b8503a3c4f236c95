"""Loading feeds around their bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators.repair import bad_lines
from churnwise.plans.ingest_run import ingest_to_warehouse
from churnwise.plans.warehouse import Warehouse
from churnwise.session import written
from churnwise.sources.feeds import ACCOUNT_FEED, FEEDS


def repair_feeds(spark: SparkSession, wh: Warehouse, feeds: dict, run_key: str, loaded_at=None) -> DataFrame:
    """Load every file without its bad lines; returns these, also kept as the table ``quarantine.feed_lines``.

    Files keep their names and so their order: what a repaired file says is
    overwritten by a later file, as always. Contracts are looked at after all
    account files are loaded, so an account on a rescued line is known to them.
    """
    parts = []
    for spec in FEEDS:
        if spec.feed in feeds:
            parent = wh.read("bronze", ACCOUNT_FEED.table) if spec.parent else None
            bad = written(bad_lines(feeds[spec.feed], spec, parent), "bad-feed-lines")
            good = feeds[spec.feed].join(bad, ["file_name", "line_no"], "left_anti")
            ingest_to_warehouse(spark, wh, {spec.feed: good}, run_key, loaded_at, only=(spec,), keep_going=False)
            parts.append(bad)
    quarantine = parts[0]
    for part in parts[1:]:
        quarantine = quarantine.unionByName(part)
    return wh.write(quarantine, "quarantine", "feed_lines", run_key)
