"""What engagement says about renewals: a test on past contracts and a forecast for the coming ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_SCORE, ScoreConfig
from churnwise.functions.numeric import exact_percent
from churnwise.operators.signals import engagement_points

WARNING_DAYS = 30  # how long before a contract's end its warning is read


def engagement_at(rows: DataFrame, events_silver: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Adds ``events_last_30d``, ``events_prev_30d`` and ``sinal_engajamento`` of the row's ``account_id`` on its own ``as_of``.

    Each equals the account's engagement computed at that date alone, and rows of
    accounts without events get 0 events. Events are counted by account and day
    first. Then the rows stand between these days and look back over them, so any
    number of dates takes one pass.
    """
    day = F.unix_date("event_date")
    days = events_silver.groupBy("account_id", day.alias("_day")).agg(F.count("*").alias("_events"))
    asked = rows.select("account_id", F.unix_date("as_of").alias("_day"), F.lit(0).cast("long").alias("_events"), F.struct(*rows.columns).alias("_row"))
    back = Window.partitionBy("account_id").orderBy("_day")
    last = F.sum("_events").over(back.rangeBetween(-cfg.recent_days, 0))
    prev = F.coalesce(F.sum("_events").over(back.rangeBetween(-cfg.previous_days, -cfg.recent_days - 1)), F.lit(0))
    seen = asked.unionByName(days, allowMissingColumns=True).select("_row", last.alias("events_last_30d"), prev.alias("events_prev_30d")).where("_row IS NOT NULL")
    points = engagement_points(F.col("events_last_30d"), F.col("events_prev_30d"), cfg).cast("int")
    return seen.select("_row.*", "events_last_30d", "events_prev_30d", points.alias("sinal_engajamento"))


def renewal_backtest(contracts: DataFrame, accounts: DataFrame, events_silver: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Per engagement points a month before the end: contracts that ended from ``from_date`` to ``to_date``, and the lost ones."""
    ended = contracts.where(F.col("end_date").between(from_date, to_date) & F.col("renewal_status").isin("Renewed", "Not Renewed"))
    ended = ended.join(accounts.select("account_id"), "account_id", "left_semi")
    warned = engagement_at(ended.select("account_id", "arr", "renewal_status", F.date_sub("end_date", WARNING_DAYS).alias("as_of")), events_silver)
    lost = F.col("renewal_status") == "Not Renewed"
    counts = warned.groupBy("sinal_engajamento").agg(
        F.count("*").alias("contracts"), F.count_if(lost).alias("not_renewed"), F.sum(F.when(lost, F.col("arr"))).cast("decimal(20,2)").alias("lost_arr")
    )
    return counts.select("sinal_engajamento", "contracts", "not_renewed", exact_percent("not_renewed", "contracts").alias("not_renewed_pct"), "lost_arr")


def renewal_loss_forecast(contracts: DataFrame, accounts: DataFrame, engagement: DataFrame, backtest: DataFrame, as_of: dt.date) -> DataFrame:
    """Per month of the coming year: contracts that end, their value, what is lost already and what is expected to be.

    An open contract is expected to be lost as often as past ones whose account had
    the same engagement points, or as all past ones if none had. ``backtest`` has
    these counts, ``engagement`` the accounts' points today. Without past contracts
    nothing can be expected, which gives NULL.
    """
    coming = contracts.where((F.col("end_date") > F.lit(as_of)) & (F.datediff("end_date", F.lit(as_of)) <= 365))
    coming = coming.join(accounts.select("account_id"), "account_id", "left_semi").join(engagement.select("account_id", "sinal_engajamento"), "account_id", "left")
    status, arr = F.col("renewal_status"), F.coalesce("arr", F.lit(0)).cast("decimal(10,2)")
    points = F.coalesce("sinal_engajamento", F.lit(DEFAULT_SCORE.no_activity_points)).alias("sinal_engajamento")
    is_open = F.coalesce(~status.isin("Renewed", "Not Renewed"), F.lit(True))
    by_points = coming.groupBy(F.trunc("end_date", "month").alias("month"), points).agg(
        F.count("*").alias("contracts"), F.sum(arr).alias("arr"), F.sum(F.when(status == "Not Renewed", arr).otherwise(0)).alias("lost"), F.sum(F.when(is_open, arr).otherwise(0)).alias("open")
    )
    # at most one row for each value that the points can take
    rates = backtest.select("sinal_engajamento", (F.col("not_renewed") / F.col("contracts")).alias("rate"))
    overall = backtest.agg(F.sum("not_renewed") / F.sum("contracts")).scalar()
    rated = by_points.join(F.broadcast(rates), "sinal_engajamento", "left").withColumn("rate", F.coalesce("rate", overall))
    months = rated.groupBy("month").agg(
        F.sum("contracts").alias("contracts"), F.sum("arr").cast("decimal(20,2)").alias("arr_total"), F.sum("lost").cast("decimal(20,2)").alias("arr_lost"),
        F.sum(F.col("open").cast("double") * F.col("rate")).alias("_expected"),
    )
    return months.select("month", "contracts", "arr_total", "arr_lost", (F.col("arr_lost").cast("double") + F.col("_expected")).alias("expected_loss"))
