"""Scores at many dates: backfilled history, level transitions, owner trends.

Silver events depend on the scoring date only through ``event_date <= as_of``:
every copy of an event shares its date, so deduplication picks the same rows
whatever the date. The silver tables are therefore built once, at the latest
date. Each fact row is then repeated only for the scoring dates whose windows
it falls in (a generator over the small, fixed list of dates, never a join),
so all dates are scored with one aggregation per source.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_SCORE, LEVEL_HIGH, LEVEL_LOW, LEVEL_MEDIUM, ScoreConfig
from churnwise.operators.score import GOLD_COLUMNS, risk_rank, score_signals
from churnwise.functions.numeric import exact_ratio
from churnwise.operators.signals import (
    contract_points,
    crm_points,
    engagement_change,
    engagement_points,
    is_open_critical,
    scorable,
    support_points,
)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return out
        if end >= first:
            out.append(end)
        y, m = nxt.year, nxt.month


def weekly(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=7 * i) for i in range((last - first).days // 7 + 1)]


DEFAULT_BACKFILL_DATES = tuple(month_ends(dt.date(2025, 1, 31), dt.date(2025, 6, 30)))
DEFAULT_TREND_DATES = tuple(weekly(dt.date(2025, 4, 6), dt.date(2025, 6, 29)))


def _dates_array(dates) -> "F.Column":
    return F.array(*[F.lit(d) for d in sorted(set(dates))])


def _explode_dates(dates, keep) -> "F.Column":
    """One output row per scoring date for which ``keep(date)`` holds."""
    return F.explode(F.filter(_dates_array(dates), keep))


def engagement_at(events, dates, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Engagement signals per (account, as_of) in one pass over the events.

    Each event is repeated only for the dates whose 60-day look-back contains
    it (a bounded generator, at most the number of dates in any 60 days). An
    account is present at a date once it has any event on or before it.
    """
    ev = events.select(
        "account_id", "user_id", "event_date",
        _explode_dates(dates, lambda d: (d >= F.col("event_date")) & (F.date_sub(d, cfg.previous_days) <= F.col("event_date"))).alias("as_of"),
    )
    recent = F.col("event_date") >= F.date_sub(F.col("as_of"), cfg.recent_days)
    counts = ev.groupBy("account_id", "as_of").agg(
        F.count_if(recent).alias("events_last_30d"),
        F.count_if(~recent).alias("events_prev_30d"),
        F.count_distinct(F.when(recent, F.col("user_id"))).alias("active_users_30d"),
    )
    first = events.groupBy("account_id").agg(F.min("event_date").alias("_first"))
    present = first.select("account_id", _explode_dates(dates, lambda d: d >= F.col("_first")).alias("as_of"))
    j = present.join(counts, ["account_id", "as_of"], "left")
    zero = F.lit(0).cast("long")
    last, prev = F.coalesce("events_last_30d", zero), F.coalesce("events_prev_30d", zero)
    return j.select(
        "account_id", "as_of", last.alias("events_last_30d"), prev.alias("events_prev_30d"),
        F.coalesce("active_users_30d", zero).alias("active_users_30d"),
        engagement_change(last, prev).alias("engagement_change_pct"),
        engagement_points(last, prev, cfg).cast("int").alias("sinal_engajamento"),
    )


def support_at(tickets, dates, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Support signals per (account, as_of); open critical tickets do not depend on the date."""
    accounts = tickets.groupBy("account_id").agg(F.count_if(is_open_critical(cfg)).alias("open_critical_tickets"))
    per_date = accounts.select("account_id", "open_critical_tickets", _explode_dates(dates, lambda d: F.lit(True)).alias("as_of"))
    t = tickets.filter(F.col("created_date").isNotNull()).select(
        "account_id", "created_date", "reopened", "satisfaction",
        _explode_dates(dates, lambda d: F.col("created_date") >= F.date_sub(d, cfg.csat_days)).alias("as_of"),
    )
    windows = t.groupBy("account_id", "as_of").agg(
        F.count_if((F.col("reopened") == F.lit(True)) & (F.col("created_date") >= F.date_sub(F.col("as_of"), cfg.recent_days))).alias("reopened_tickets_30d"),
        F.sum("satisfaction").alias("_csat_sum"),
        F.count("satisfaction").alias("_csat_n"),
    )
    j = per_date.join(windows, ["account_id", "as_of"], "left")
    reopened = F.coalesce("reopened_tickets_30d", F.lit(0).cast("long"))
    return j.select(
        "account_id", "as_of", "open_critical_tickets", reopened.alias("reopened_tickets_30d"),
        exact_ratio("_csat_sum", "_csat_n").alias("avg_csat_90d"),
        support_points(F.col("open_critical_tickets"), reopened, cfg).cast("int").alias("sinal_suporte"),
    )


def contract_flags_at(contracts, dates, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Contract flags per (account, as_of); only the expiry window moves with the date."""
    c = contracts.select(
        "account_id", "payment_status", "renewal_status", "end_date", _explode_dates(dates, lambda d: F.lit(True)).alias("as_of")
    ).withColumn("days_until_expiry", F.datediff("end_date", "as_of"))
    per = c.groupBy("account_id", "as_of").agg(
        F.bool_or(F.col("payment_status") == "Overdue").alias("has_overdue"),
        F.bool_or(F.col("days_until_expiry").between(0, cfg.expiring_days) & (F.col("renewal_status") != "Renewed")).alias("contract_expiring_soon"),
        F.bool_or(F.col("renewal_status") == "Not Renewed").alias("has_not_renewed"),
    )
    return per.select(
        "*",
        contract_points(F.col("has_overdue"), F.col("contract_expiring_soon"), F.col("has_not_renewed"), cfg).cast("int").alias("sinal_contrato"),
    )


def scores_at(silver_latest, dates, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Gold rows (without ``scored_at``) for every date, with ``as_of`` added and
    ranks computed per date. ``silver_latest`` must be built at a date on or
    after the latest of ``dates``.

    Every source is read once: rows are repeated only for the dates they can
    affect, aggregated per (account, date), and joined on that pair.
    """
    dates = sorted(set(dates))
    events = silver_latest.events.filter(F.col("event_date") <= F.lit(max(dates)))
    active = scorable(silver_latest.accounts).select(
        "account_id", "company_name", "segment", "plan", "mrr", F.col("status").alias("crm_status"), "cs_owner",
        "health_score", "nps_score", crm_points(F.col("health_score"), F.col("nps_score"), cfg).cast("int").alias("sinal_crm"),
        _explode_dates(dates, lambda d: F.lit(True)).alias("as_of"),
    )
    keys = ["account_id", "as_of"]
    e = engagement_at(events, dates, cfg).select(*keys, "events_last_30d", "engagement_change_pct", "active_users_30d", "sinal_engajamento")
    s = support_at(silver_latest.tickets, dates, cfg).select(*keys, "open_critical_tickets", "avg_csat_90d", "sinal_suporte")
    c = contract_flags_at(silver_latest.contracts, dates, cfg).select(*keys, "has_overdue", "contract_expiring_soon", "sinal_contrato")
    j = active.join(e, keys, "left").join(s, keys, "left").join(c, keys, "left")
    zero = F.lit(0)
    signals = j.select(
        "as_of", "account_id", "company_name", "segment", "plan", "mrr", "crm_status", "cs_owner",
        F.coalesce("sinal_engajamento", F.lit(cfg.no_activity_points)).cast("int").alias("sinal_engajamento"),
        F.coalesce("sinal_suporte", zero).cast("int").alias("sinal_suporte"),
        F.coalesce("sinal_contrato", zero).cast("int").alias("sinal_contrato"),
        "sinal_crm",
        F.coalesce("events_last_30d", zero.cast("long")).alias("events_last_30d"),
        "engagement_change_pct",
        F.coalesce("active_users_30d", zero.cast("long")).alias("active_users_30d"),
        F.coalesce("open_critical_tickets", zero.cast("long")).alias("open_critical_tickets"),
        "avg_csat_90d",
        F.coalesce("has_overdue", F.lit(False)).alias("has_overdue"),
        F.coalesce("contract_expiring_soon", F.lit(False)).alias("contract_expiring_soon"),
        "health_score", "nps_score",
    )
    ranked = risk_rank(score_signals(signals, cfg), by=["as_of"])
    return ranked.select("as_of", *[c for c in GOLD_COLUMNS if c != "scored_at"])


def risk_level_transitions(scores_from: DataFrame, scores_to: DataFrame) -> DataFrame:
    """Accounts whose level differs between two dates (absent counts as NULL)."""
    a = scores_from.select("account_id", F.col("risk_level").alias("level_from"), F.col("churn_score").alias("score_from"), F.col("risk_rank").alias("rank_from"))
    b = scores_to.select("account_id", F.col("risk_level").alias("level_to"), F.col("churn_score").alias("score_to"), F.col("risk_rank").alias("rank_to"))
    j = a.join(b, "account_id", "full_outer")
    return j.filter(~F.col("level_from").eqNullSafe(F.col("level_to"))).select(
        "account_id", "level_from", "level_to", "score_from", "score_to", "rank_from", "rank_to"
    )


def owner_risk_trend(history: DataFrame) -> DataFrame:
    lvl = F.col("risk_level")
    return history.groupBy("as_of", "cs_owner").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(lvl == LEVEL_HIGH).alias("n_alto"),
        F.count_if(lvl == LEVEL_MEDIUM).alias("n_medio"),
        F.count_if(lvl == LEVEL_LOW).alias("n_baixo"),
        F.coalesce(F.sum(F.when(lvl == LEVEL_HIGH, F.col("mrr"))), F.lit(0)).cast("decimal(20,2)").alias("mrr_alto"),
    )
