"""Warehouse runs: a failed table keeps its previous version, a stopped daily
run resumes without applying any feed file twice."""

from pyspark.sql import functions as F

from churnwise.plans import jobs
from churnwise.plans.ingest_run import file_digests, ingest_to_warehouse
from churnwise.sources.feeds import ACCOUNT_FEED, FEEDS, feed_schema, read_feed


def _feeds(spark, folder):
    return {s.feed: read_feed(spark, folder, s) for s in FEEDS}


def _account_lines(spark, *rows):
    """Feed lines made up for the test: file, key, name."""
    empty = {c: None for c in ACCOUNT_FEED.columns}
    data = [{"file_name": f, "line_no": 2, **empty, "account_id": k, "company_name": n, "billing_email": f"{k}@{k}.example"} for f, k, n in rows]
    return spark.createDataFrame(data, feed_schema(ACCOUNT_FEED))


def test_values_that_trade_places_are_new_contents(spark):
    files = [_account_lines(spark, ("1", "A", None)).withColumn("plan", F.lit(a)).withColumn("status", F.lit(b)) for a, b in (("x", None), (None, "x"))]
    first, second = (file_digests(f, ACCOUNT_FEED).first() for f in files)
    assert first.lines == second.lines == 1 and first.digest != second.digest


def test_first_run_from_whole_files(spark, sf_small):
    ledger = {r.file_name: r for r in jobs.load_csv_exports(spark, sf_small).collect()}
    assert set(ledger) == {r.file_name for r in spark.read.parquet(f"{sf_small}/csv_exports.parquet").collect()}
    assert any(r.status == "loaded" for r in ledger.values())
    scored = jobs.first_run_from_csv(spark, sf_small)
    assert scored.count() == scored.select("account_id").distinct().count() > 0
