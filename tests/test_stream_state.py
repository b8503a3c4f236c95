"""What streams keep between micro-batches (rows made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.streaming import activity
from churnwise.streaming.versioned import VersionedResult


def test_new_rows_are_computed_once(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        calls.add(1)
        return n

    result = VersionedResult(spark, str(tmp_path), ["k"], T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())]))
    keys = spark.range(10).select(F.col("id").alias("k"))
    result.publish(rows=keys.withColumn("v", F.lit(0).cast("long")), scope=keys, batch_id=0)
    result.publish(rows=keys.where("k < 5 AND k <> 3").withColumn("v", counted("k")), scope=keys.where("k < 6"), batch_id=1)
    assert sorted(map(tuple, result.current().collect())) == [(0, 0), (1, 1), (2, 2), (4, 4), (6, 0), (7, 0), (8, 0), (9, 0)]
    assert calls.value == 4


def test_an_account_alerts_once_at_its_third_ticket(spark):
    def at(*hours):
        return [dt.datetime(2025, 6, 1, h) for h in hours]

    def count(before, *tickets):
        rows = activity.count_critical(spark.createDataFrame(list(tickets), "account_id string, ingested_at timestamp"), before)
        return rows, {r.account_id: (r.alert_at, r.open_critical_tickets, r.earliest, r.newly_alerted) for r in rows.collect()}

    none = spark.createDataFrame([], activity.ALERT_SCHEMA)
    state, got = count(none, *[("A", t) for t in at(5, 3)], *[("B", t) for t in at(4, 1, 3, 2)])
    assert got == {"A": (None, 2, at(3, 5), False), "B": (at(3)[0], 4, at(1, 2, 3), True)}
    _, got = count(state.drop("newly_alerted"), ("A", at(4)[0]), ("B", at(9)[0]))
    assert got == {"A": (at(5)[0], 3, at(3, 4, 5), True), "B": (at(3)[0], 5, at(1, 2, 3), False)}
