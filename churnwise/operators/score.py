"""Gold layer: the composite churn score, risk level and global risk rank."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_AS_OF, DEFAULT_SCORE, LEVEL_HIGH, LEVEL_LOW, LEVEL_MEDIUM, ScoreConfig
from churnwise.operators.signals import (
    account_contract_flags,
    account_engagement,
    account_support_metrics,
    crm_points,
    scorable,
)
from churnwise.operators.silver import Silver

GOLD_COLUMNS = (
    "risk_rank", "account_id", "company_name", "segment", "plan", "mrr", "crm_status", "cs_owner",
    "risk_level", "churn_score", "sinal_engajamento", "sinal_suporte", "sinal_contrato", "sinal_crm",
    "events_last_30d", "engagement_change_pct", "active_users_30d", "open_critical_tickets",
    "avg_csat_90d", "has_overdue", "contract_expiring_soon", "health_score", "nps_score", "scored_at",
)


def risk_level(score: Column, cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    return (
        F.when(score >= cfg.high_cut, F.lit(LEVEL_HIGH))
        .when(score >= cfg.medium_cut, F.lit(LEVEL_MEDIUM))
        .otherwise(F.lit(LEVEL_LOW))
    )


def priority_order(df: DataFrame, score: str = "churn_score") -> DataFrame:
    """Score, then MRR, both descending with NULL MRR first; account_id last."""
    return df.orderBy(F.col(score).desc(), F.col("mrr").desc_nulls_first(), F.col("account_id").asc())


def risk_rank(df: DataFrame, score: str = "churn_score", rank_col: str = "risk_rank", by=()) -> DataFrame:
    """Global descending rank of ``score`` with shared ranks and gaps.

    A window over all rows would pull every row into one task. Scores are
    integers capped at the configured maximum, so the histogram of scores has
    a fixed, small number of rows: rank = 1 + rows with a higher score, taken
    from that histogram and broadcast back. ``by`` ranks within groups (e.g.
    per scoring date); the histogram then grows only with the group count.
    """
    by = list(by)
    hist = df.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(*by, score, (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("long").alias(rank_col))
    if not by:
        ranks = F.broadcast(ranks)
    return df.join(ranks, [*by, score])


def assemble_signals(
    accounts_silver: DataFrame,
    engagement: DataFrame,
    support: DataFrame,
    contracts: DataFrame,
    cfg: ScoreConfig = DEFAULT_SCORE,
) -> DataFrame:
    """Scorable accounts with their signals; absent signals take their defaults."""
    active = scorable(accounts_silver).select(
        "account_id", "company_name", "segment", "plan", "mrr", F.col("status").alias("crm_status"),
        "cs_owner", "health_score", "nps_score",
        crm_points(F.col("health_score"), F.col("nps_score"), cfg).cast("int").alias("sinal_crm"),
    )
    e = engagement.select("account_id", "events_last_30d", "engagement_change_pct", "active_users_30d", "sinal_engajamento")
    s = support.select("account_id", "open_critical_tickets", "avg_csat_90d", "sinal_suporte")
    c = contracts.select("account_id", "has_overdue", "contract_expiring_soon", "sinal_contrato")
    j = active.join(e, "account_id", "left").join(s, "account_id", "left").join(c, "account_id", "left")
    zero = F.lit(0)
    return j.select(
        "account_id", "company_name", "segment", "plan", "mrr", "crm_status", "cs_owner",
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
        "health_score",
        "nps_score",
    )


def default_scored_at(as_of) -> dt.datetime:
    """Scores are stamped at midnight UTC of their date unless told otherwise."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return dt.datetime.combine(as_of, dt.time(0, 0), tzinfo=dt.timezone.utc)


def score_signals(signals: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    total = F.col("sinal_engajamento") + F.col("sinal_suporte") + F.col("sinal_contrato") + F.col("sinal_crm")
    scored = signals.withColumn("churn_score", F.least(total, F.lit(cfg.cap)).cast("int"))
    return scored.withColumn("risk_level", risk_level(F.col("churn_score"), cfg))


def churn_score_from_silver(silver, as_of=None, scored_at=None, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Score every active account of a :class:`Silver` bundle (unordered)."""
    as_of = as_of if as_of is not None else silver.as_of
    signals = assemble_signals(
        silver.accounts,
        account_engagement(silver.events, as_of, cfg),
        account_support_metrics(silver.tickets, as_of, cfg),
        account_contract_flags(silver.contracts, cfg),
        cfg,
    )
    ranked = risk_rank(score_signals(signals, cfg))
    stamp = scored_at if scored_at is not None else default_scored_at(as_of if as_of is not None else DEFAULT_AS_OF)
    return ranked.withColumn("scored_at", F.lit(stamp).cast("timestamp")).select(*GOLD_COLUMNS)


def churn_score(accounts, contracts, events, tickets, as_of=None, scored_at=None, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Gold table from the four bronze tables, in priority order."""
    silver = Silver(accounts, contracts, events, tickets, as_of)
    return priority_order(churn_score_from_silver(silver, as_of, scored_at, cfg))
