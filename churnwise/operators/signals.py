"""Per-account churn signals. Each is one hash aggregation keyed by account_id,
with every measure computed in the same pass (partial aggregation map-side)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_SCORE, SCORABLE_STATUSES, ScoreConfig
from churnwise.functions.numeric import exact_percent, exact_ratio
from churnwise.operators.silver import as_date


def engagement_change(last: Column, prev: Column) -> Column:
    """Percent change of recent over previous activity, exact to one decimal."""
    return (
        F.when((last == 0) & (prev == 0), F.lit(-100).cast("decimal(10,1)"))
        .when(prev == 0, F.lit(0).cast("decimal(10,1)"))
        .otherwise(exact_percent(last - prev, prev))
    )


def engagement_points(last: Column, prev: Column, cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    return (
        F.when(last == 0, F.lit(cfg.no_activity_points))
        .when((prev > 0) & (last * 2 < prev), F.lit(cfg.steep_drop_points))
        .when((prev > 0) & (last * 4 < prev * 3), F.lit(cfg.drop_points))
        .otherwise(F.lit(0))
    )


def account_engagement(events_silver: DataFrame, as_of=None, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Recent vs previous activity windows per account, with change and points.

    Older events fall in neither window but still make the account present.
    """
    d = as_date(as_of)
    recent = F.col("event_date") >= F.date_sub(d, cfg.recent_days)
    previous = (F.col("event_date") >= F.date_sub(d, cfg.previous_days)) & ~recent
    agg = events_silver.groupBy("account_id").agg(
        F.count_if(recent).alias("events_last_30d"),
        F.count_if(previous).alias("events_prev_30d"),
        F.count_distinct(F.when(recent, F.col("user_id"))).alias("active_users_30d"),
    )
    last, prev = F.col("events_last_30d"), F.col("events_prev_30d")
    return agg.select(
        "account_id",
        "events_last_30d",
        "events_prev_30d",
        "active_users_30d",
        engagement_change(last, prev).alias("engagement_change_pct"),
        engagement_points(last, prev, cfg).cast("int").alias("sinal_engajamento"),
    )


def support_points(open_critical: Column, reopened: Column, cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    critical = (
        F.when(open_critical >= cfg.many_critical, cfg.many_critical_points)
        .when(open_critical >= 1, cfg.some_critical_points)
        .otherwise(0)
    )
    reopen = (
        F.when(reopened >= cfg.many_reopened, cfg.many_reopened_points)
        .when(reopened >= 1, cfg.some_reopened_points)
        .otherwise(0)
    )
    return critical + reopen


def is_open_critical(cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    return F.col("priority").isin(*cfg.critical_priorities) & F.col("status").isin(*cfg.open_statuses)


def account_support_metrics(tickets_silver: DataFrame, as_of=None, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Open critical tickets, recent reopens and 90-day satisfaction per account."""
    d = as_date(as_of)
    csat_window = F.col("created_date") >= F.date_sub(d, cfg.csat_days)
    agg = tickets_silver.groupBy("account_id").agg(
        F.count_if(is_open_critical(cfg)).alias("open_critical_tickets"),
        F.count_if((F.col("reopened") == F.lit(True)) & (F.col("created_date") >= F.date_sub(d, cfg.recent_days))).alias(
            "reopened_tickets_30d"
        ),
        F.sum(F.when(csat_window, F.col("satisfaction"))).alias("_csat_sum"),
        F.count(F.when(csat_window, F.col("satisfaction"))).alias("_csat_n"),
    )
    return agg.select(
        "account_id",
        "open_critical_tickets",
        "reopened_tickets_30d",
        exact_ratio("_csat_sum", "_csat_n").alias("avg_csat_90d"),
        support_points(F.col("open_critical_tickets"), F.col("reopened_tickets_30d"), cfg).cast("int").alias("sinal_suporte"),
    )


def contract_points(overdue: Column, expiring: Column, not_renewed: Column, cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    def pts(flag, n):
        return F.when(F.coalesce(flag, F.lit(False)), F.lit(n)).otherwise(F.lit(0))

    return pts(overdue, cfg.overdue_points) + pts(expiring, cfg.expiring_points) + pts(not_renewed, cfg.not_renewed_points)


def account_contract_flags(contracts_silver: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Overdue, expiring-soon and not-renewed flags over all of an account's contracts.

    Flags follow SQL three-valued logic: true if any contract is true, NULL if
    every contract is unknown, else false.
    """
    days = F.col("days_until_expiry")
    agg = contracts_silver.groupBy("account_id").agg(
        F.bool_or(F.col("payment_status") == "Overdue").alias("has_overdue"),
        F.bool_or(days.between(0, cfg.expiring_days) & (F.col("renewal_status") != "Renewed")).alias(
            "contract_expiring_soon"
        ),
        F.bool_or(F.col("renewal_status") == "Not Renewed").alias("has_not_renewed"),
    )
    return agg.select(
        "*",
        contract_points(F.col("has_overdue"), F.col("contract_expiring_soon"), F.col("has_not_renewed"), cfg)
        .cast("int")
        .alias("sinal_contrato"),
    )


def crm_points(health: Column, nps: Column, cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    h = None
    for bound, pts in cfg.health_ladder:
        h = F.when(health < bound, pts) if h is None else h.when(health < bound, pts)
    h = h.otherwise(0)
    n = F.when(nps.isNull(), cfg.nps_missing_points)
    for bound, pts in cfg.nps_ladder:
        n = n.when(nps <= bound, pts)
    n = n.otherwise(0)
    return h + n


def scorable(accounts_silver: DataFrame) -> DataFrame:
    return accounts_silver.filter(F.col("status").isin(*SCORABLE_STATUSES))


def crm_signal(accounts_silver: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """CRM risk points from health score and NPS for every scorable account."""
    return scorable(accounts_silver).select(
        "account_id",
        "health_score",
        "nps_score",
        crm_points(F.col("health_score"), F.col("nps_score"), cfg).cast("int").alias("sinal_crm"),
    )
