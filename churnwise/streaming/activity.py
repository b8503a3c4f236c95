"""Streams over the event and ticket tables.

``daily_engagement`` and ``sessions`` keep an append-only store of the events
seen so far, tied to their accounts, and, for every micro-batch,
recompute only what the new rows can change: the days they fall on, or the
users they belong to. Late rows and retries therefore update earlier results
and nothing is dropped for lateness. ``critical_ticket_alerts`` keeps a small
state for each account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnwise.functions.text import null_if_junk, title_case, trim_spaces
from churnwise.operators.signals import is_open_critical
from churnwise.operators.silver import identifiable_tickets, matched_events, resolve_identity, single_events
from churnwise.sources.tables import EVENTS
from churnwise.streaming.versioned import VersionedResult

LINKED_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    *[EVENTS[c] for c in ("org_id", "user_id", "event_type", "event_date", "event_time", "event_id", "ingested_at")],
])
DAILY_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("events", T.LongType()), T.StructField("active_users", T.LongType()),
])
SESSION_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("session_start", T.TimestampType()), T.StructField("session_end", T.TimestampType()),
    T.StructField("events", T.LongType()),
])


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


class _EventStore:
    """Events seen so far that belong to an account, with what tells retries apart; one folder per batch."""

    def __init__(self, spark: SparkSession, root: str, accounts_silver: DataFrame, as_of, part_col: str | None = None):
        self.spark, self.root, self.part_col = spark, root.rstrip("/"), part_col
        self.accounts, self.as_of = accounts_silver, as_of

    def add(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Keep a batch of bronze events; returns what was kept of it."""
        rows = matched_events(events, self.accounts, self.as_of).select(*LINKED_SCHEMA.names)
        if self.part_col:
            rows = rows.hint("rebalance", self.part_col)
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(self.part_col) if self.part_col else writer).parquet(f"{self.root}/_batch={batch_id}")
        return self.rows(batch_id).where(F.col("_batch") == batch_id)

    def rows(self, upto_batch: int) -> DataFrame:
        full = T.StructType(LINKED_SCHEMA.fields + [T.StructField("_batch", T.LongType())])
        return self.spark.read.schema(full).option("basePath", self.root).parquet(self.root).where(F.col("_batch") <= upto_batch)


def _without_retries(linked: DataFrame) -> DataFrame:
    return single_events(linked).withColumn("user_id", trim_spaces("user_id"))


def daily_counts(events_silver: DataFrame) -> DataFrame:
    return events_silver.groupBy("account_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("active_users")
    )


def _split_by_gap(df: DataFrame, keys: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """Number the runs of rows (ordered by ``start``) whose gap to the previous
    row's ``end`` is at most ``gap_seconds``; returns the rows with ``_sid``."""
    w = Window.partitionBy(*keys).orderBy(start, end)
    gap = F.unix_micros(start) - F.unix_micros(F.lag(end).over(w))
    marked = df.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    return marked.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def sessionize(events_silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per (account, user): a new one starts after more than ``gap`` of silence.

    Two phases keep a very active user from landing in one task: sessions are
    first cut per (account, user, day), in parallel over days, and the much
    smaller set of partial sessions is then merged per user where one ends
    within ``gap`` of the next one's start (only across midnight).
    """
    gap = gap_minutes * 60
    ev = events_silver.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    # the moment is the event date at the event time in UTC, whatever the session time zone
    moment = F.concat(F.date_format("event_date", "yyyy-MM-dd"), F.lit("T"), F.col("event_time"), F.lit("Z")).try_cast("timestamp")
    ev = ev.select("account_id", "user_id", "event_date", moment.alias("moment")).filter(F.col("moment").isNotNull())
    daily = _split_by_gap(ev, ["account_id", "user_id", "event_date"], "moment", "moment", gap)
    partial = daily.groupBy("account_id", "user_id", "event_date", "_sid").agg(
        F.min("moment").alias("session_start"), F.max("moment").alias("session_end"), F.count(F.lit(1)).alias("events")
    ).drop("event_date", "_sid")
    merged = _split_by_gap(partial, ["account_id", "user_id"], "session_start", "session_end", gap)
    return merged.groupBy("account_id", "user_id", "_sid").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    ).drop("_sid")


def start_daily_engagement(
    spark: SparkSession, events: DataFrame, accounts_silver: DataFrame, root: str, checkpoint: str, as_of, available_now: bool = True
) -> StreamingQuery:
    """Keep daily events and active users per account up to date as rows arrive.

    ``events`` is a streaming frame of bronze event rows.
    """
    store = _EventStore(spark, root + "/rows", accounts_silver, as_of, "event_date")
    result = VersionedResult(spark, root + "/daily", ["account_id", "event_date"], DAILY_SCHEMA)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        days = store.add(batch, batch_id).select("event_date").distinct().persist()
        # named one by one, so that only their folders are read
        affected = store.rows(batch_id).where(F.col("event_date").isin([r.event_date for r in days.collect()]))
        result.publish(daily_counts(_without_retries(affected)), batch_id, days)
        days.unpersist()

    w = events.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def daily_engagement_result(spark: SparkSession, root: str) -> DataFrame:
    return VersionedResult(spark, root + "/daily", ["account_id", "event_date"], DAILY_SCHEMA).current()


def start_sessionize(
    spark: SparkSession, events: DataFrame, accounts_silver: DataFrame, root: str, checkpoint: str, as_of,
    gap_minutes: int = 30, available_now: bool = True,
) -> StreamingQuery:
    """Keep each user's sessions up to date; a batch recomputes its users' sessions."""
    store = _EventStore(spark, root + "/rows", accounts_silver, as_of)
    result = VersionedResult(spark, root + "/sessions", ["account_id", "user_id"], SESSION_SCHEMA)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        users = store.add(batch, batch_id).select(trim_spaces("user_id").alias("user_id")).where("user_id IS NOT NULL").distinct().persist()
        affected = store.rows(batch_id).withColumn("_user", trim_spaces("user_id")).join(users.withColumnRenamed("user_id", "_user"), "_user", "left_semi")
        result.publish(sessionize(_without_retries(affected), gap_minutes), batch_id, users)
        users.unpersist()

    w = events.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def sessions_result(spark: SparkSession, root: str) -> DataFrame:
    return VersionedResult(spark, root + "/sessions", ["account_id", "user_id"], SESSION_SCHEMA).current()


ALERT_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("alert_at", T.TimestampType()),
    T.StructField("open_critical_tickets", T.LongType()), T.StructField("earliest", T.ArrayType(T.TimestampType())),
])


def critical_tickets(tickets: DataFrame, accounts_silver: DataFrame) -> DataFrame:
    """``account_id, ingested_at`` of critical open tickets; rows without ``ingested_at`` are ignored."""
    t = resolve_identity(identifiable_tickets(tickets), "requester_email", accounts_silver)
    return t.select(
        "account_id", "ingested_at",
        null_if_junk(title_case("priority")).alias("priority"), null_if_junk(title_case("status")).alias("status"),
    ).filter(F.col("ingested_at").isNotNull() & is_open_critical()).select("account_id", "ingested_at")


def count_critical(tickets: DataFrame, before: DataFrame) -> DataFrame:
    """The state of every account with new critical tickets, and whether these are what alerts.

    An account's state is the number of its tickets and the times of the first
    three, so it stays small however many tickets there are.
    """
    nth = F.row_number().over(Window.partitionBy("account_id").orderBy("ingested_at"))
    first = tickets.withColumn("_nth", nth).where("_nth <= 3").groupBy("account_id").agg(F.collect_list("ingested_at").alias("_first"))
    new = tickets.groupBy("account_id").agg(F.count("*").alias("_new")).join(first, "account_id")
    known = before.withColumnRenamed("alert_at", "_alerted")
    times = F.slice(F.sort_array(F.concat(F.coalesce("earliest", F.array().cast("array<timestamp>")), "_first")), 1, 3)
    counted = new.join(known, "account_id", "left").select(
        "account_id", times.alias("earliest"), (F.coalesce("open_critical_tickets", F.lit(0)) + F.col("_new")).alias("open_critical_tickets"), "_alerted"
    ).withColumn("alert_at", F.get("earliest", F.lit(2)))
    return counted.withColumn("newly_alerted", F.expr("alert_at IS NOT NULL AND _alerted IS NULL")).drop("_alerted")


def _alert_counts(spark: SparkSession, root: str) -> VersionedResult:
    return VersionedResult(spark, root + "/counts", ["account_id"], ALERT_SCHEMA)


def start_critical_ticket_alerts(
    spark: SparkSession, tickets: DataFrame, accounts_silver: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain per-account counts and append each alert exactly once to ``<root>/alerts``.

    ``tickets`` is a streaming frame of bronze tickets.
    """
    counts = _alert_counts(spark, root)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        critical = critical_tickets(batch, accounts_silver).persist()
        state = count_critical(critical, counts.current(batch_id)).persist()
        state.filter("newly_alerted").select("account_id", "alert_at").write.mode("overwrite").parquet(f"{root}/alerts/_batch={batch_id}")
        counts.publish(state, batch_id)
        state.unpersist()
        critical.unpersist()

    w = tickets.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def critical_alerts_result(spark: SparkSession, root: str) -> DataFrame:
    return _alert_counts(spark, root).current().drop("earliest").filter(F.col("alert_at").isNotNull())


def emitted_alerts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("account_id string, alert_at timestamp, _batch long").parquet(root + "/alerts")
