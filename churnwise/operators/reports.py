"""Reports over the gold score: high-risk list, revenue at risk, owner ranking,
segment/plan mix, signal contribution, the alert feed and suggested actions.

Each report is a single aggregation over gold (one row per account), so it
costs one shuffle of per-account rows at most; shares of a grand total are
taken over the handful of aggregated rows, never over account rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import (
    ACTION_ENGAGEMENT,
    ACTION_FINANCE,
    ACTION_MONITOR,
    ACTION_RENEWAL,
    ACTION_SUPPORT,
    ACTION_SURVEY,
    DEFAULT_SCORE,
    LEVEL_HIGH,
    LEVEL_LOW,
    LEVEL_MEDIUM,
    ScoreConfig,
)
from churnwise.functions.numeric import exact_percent, exact_ratio

SIGNALS = ("sinal_engajamento", "sinal_suporte", "sinal_contrato", "sinal_crm")
SCORE_FEED_COLUMNS = (
    "risk_rank", "account_id", "company_name", "plan", "mrr", "crm_status", "cs_owner", "risk_level",
    "churn_score", *SIGNALS, "has_overdue", "contract_expiring_soon", "health_score", "nps_score",
)


def level_counts() -> list[Column]:
    lvl = F.col("risk_level")
    return [
        F.count_if(lvl == LEVEL_HIGH).alias("_n_alto"),
        F.count_if(lvl == LEVEL_MEDIUM).alias("_n_medio"),
        F.count_if(lvl == LEVEL_LOW).alias("_n_baixo"),
    ]


def high_risk_accounts(gold: DataFrame) -> DataFrame:
    """High-risk accounts in rank order with their four signal points."""
    return (
        gold.filter(F.col("risk_level") == LEVEL_HIGH)
        .orderBy("risk_rank", F.col("mrr").desc_nulls_first(), "account_id")
        .select("risk_rank", "company_name", "cs_owner", "plan", "mrr", "risk_level", "churn_score", *SIGNALS)
    )


def share_of_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Each (already aggregated) row's percentage of the grand total of ``value``.

    Meant for a few aggregated rows: the un-partitioned window runs in one task.
    """
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(out, F.when(total != 0, exact_percent(F.col(value), total)))


def revenue_at_risk(gold: DataFrame) -> DataFrame:
    """MRR and account count per risk level with each level's share of all MRR."""
    per_level = gold.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("total_contas"), F.sum("mrr").cast("decimal(20,2)").alias("mrr_total")
    )
    return share_of_total(per_level, "mrr_total", "pct_mrr").orderBy(F.col("mrr_total").desc_nulls_first(), "risk_level")


def owner_ranking(gold: DataFrame) -> DataFrame:
    """Owners by MRR of their high-risk accounts (NULL first), with level counts."""
    agg = gold.groupBy("cs_owner").agg(
        F.count(F.lit(1)).alias("total_carteira"),
        *level_counts(),
        F.sum(F.when(F.col("risk_level") == LEVEL_HIGH, F.col("mrr"))).cast("decimal(20,2)").alias("mrr_em_risco"),
    )
    return agg.select(
        "cs_owner",
        "total_carteira",
        F.col("_n_alto").alias("contas_alto"),
        F.col("_n_medio").alias("contas_medio"),
        F.col("_n_baixo").alias("contas_baixo"),
        "mrr_em_risco",
        exact_percent("_n_alto", "total_carteira").alias("pct_carteira_em_risco"),
    ).orderBy(F.col("mrr_em_risco").desc_nulls_first(), F.col("cs_owner").asc_nulls_last())


def segment_plan_risk(gold: DataFrame) -> DataFrame:
    """Level counts and high-risk share per (segment, plan)."""
    agg = gold.groupBy("segment", "plan").agg(F.count(F.lit(1)).alias("total_contas"), *level_counts())
    return agg.select(
        "segment",
        "plan",
        "total_contas",
        F.col("_n_alto").alias("alto"),
        F.col("_n_medio").alias("medio"),
        F.col("_n_baixo").alias("baixo"),
        exact_percent("_n_alto", "total_contas").alias("pct_alto"),
    ).orderBy(F.col("segment").asc_nulls_last(), F.col("pct_alto").desc(), F.col("plan").asc_nulls_last())


def signal_contribution(gold: DataFrame) -> DataFrame:
    """Mean signals and score per level, and each signal's share of the mean score."""
    short = {"sinal_engajamento": "engajamento", "sinal_suporte": "suporte", "sinal_contrato": "contrato", "sinal_crm": "crm"}
    agg = gold.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("total_contas"),
        *[F.sum(s).alias(f"_sum_{s}") for s in SIGNALS],
        F.sum("churn_score").alias("_sum_score"),
    )
    n, total = F.col("total_contas"), F.col("_sum_score")
    return agg.select(
        "risk_level",
        "total_contas",
        *[exact_ratio(f"_sum_{s}", n).alias(f"avg_{s}") for s in SIGNALS],
        exact_ratio(total, n).alias("avg_churn_score"),
        *[F.when(total != 0, exact_percent(f"_sum_{s}", total)).alias(f"pct_{short[s]}") for s in SIGNALS],
    ).orderBy(F.col("avg_churn_score").desc_nulls_first(), "risk_level")


def score_feed(gold: DataFrame) -> DataFrame:
    """The gold columns that alerts and exports consume, in rank order."""
    return gold.select(*SCORE_FEED_COLUMNS).orderBy("risk_rank", "account_id")


def suggested_actions_col(cfg: ScoreConfig = DEFAULT_SCORE) -> Column:
    """Newline-joined actions whose rule fires, in fixed order; else 'Monitorar'."""
    rules = F.array(
        F.when(F.col("sinal_engajamento") >= cfg.action_engagement_min, F.lit(ACTION_ENGAGEMENT)),
        F.when(F.col("sinal_suporte") >= cfg.action_support_min, F.lit(ACTION_SUPPORT)),
        F.when(F.col("has_overdue"), F.lit(ACTION_FINANCE)),
        F.when(F.col("contract_expiring_soon"), F.lit(ACTION_RENEWAL)),
        F.when(F.col("sinal_crm") >= cfg.action_crm_min, F.lit(ACTION_SURVEY)),
    )
    fired = F.array_compact(rules)
    return F.when(F.size(fired) > 0, F.array_join(fired, "\n")).otherwise(F.lit(ACTION_MONITOR))


def suggested_actions(gold: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    return gold.select("account_id", suggested_actions_col(cfg).alias("suggested_actions"))


def owner_action_load(gold: DataFrame, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Per owner (NULL its own group) and suggested action: how many scored
    accounts call for it, and their MRR, to plan customer-success workload."""
    actions = F.explode(F.split(suggested_actions_col(cfg), "\n"))
    rows = gold.select("cs_owner", "mrr", actions.alias("action"))
    return rows.groupBy("cs_owner", "action").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("mrr").cast("decimal(20,2)").alias("mrr")
    ).orderBy(F.col("cs_owner").asc_nulls_last(), F.col("accounts").desc(), "action")
