"""Layer refresh and the daily run.

``refresh_layers`` rebuilds silver accounts, contracts, events, tickets and
gold churn_score in that order, each from the tables committed before it. A
table whose rebuild fails keeps its previous version and the others still
run. ``daily_churn_run`` chains ingest, refresh, the alert outbox and the
portfolio exports; every step is committed, so a stopped run can be resumed
with the same parameters. A step is repeated only if something it reads was
committed after it.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import alerts
from churnwise.operators.score import churn_score_from_silver, default_scored_at, priority_order
from churnwise.operators.silver import are_few, silver_accounts, silver_contracts, silver_events, silver_tickets
from churnwise.plans.context import to_date
from churnwise.plans.ingest_run import DEFAULT_LOADED_AT, STORED_SCHEMA, ingest_to_warehouse
from churnwise.plans.warehouse import Warehouse
from churnwise.sources.feeds import FEEDS
from churnwise.sources.tables import BRONZE_ORDER, table_path

log = logging.getLogger(__name__)

REFRESH_ORDER = (
    ("silver", "crm_accounts"),
    ("silver", "crm_contracts"),
    ("silver", "user_activity_events"),
    ("silver", "support_tickets"),
    ("gold", "churn_score"),
)
REFRESH_SCHEMA = "table_name string, rows bigint, status string"


REFRESH_STEPS = tuple(f"refresh.{layer}.{name}" for layer, name in REFRESH_ORDER)
INGEST_STEPS = tuple(f"ingest.{spec.feed}" for spec in FEEDS)


class _SilverView:
    def __init__(self, wh: Warehouse, run_key: str, as_of):
        self.as_of = as_of
        self.accounts = wh.read_for(run_key, "silver", "crm_accounts")
        self.contracts = wh.read_for(run_key, "silver", "crm_contracts")
        self.events = wh.read_for(run_key, "silver", "user_activity_events")
        self.tickets = wh.read_for(run_key, "silver", "support_tickets")


def _build(wh: Warehouse, run_key: str, layer: str, name: str, as_of, scored_at) -> DataFrame:
    def b(t):
        return wh.read_for(run_key, "bronze", t)

    def s(t):
        return wh.read_for(run_key, "silver", t)

    if (layer, name) == ("silver", "crm_accounts"):
        return silver_accounts(b("crm_accounts"))
    if (layer, name) == ("silver", "crm_contracts"):
        return silver_contracts(b("crm_contracts"), as_of)
    if (layer, name) == ("silver", "user_activity_events"):
        return silver_events(b("user_activity_events"), s("crm_accounts"), as_of, are_few(s("crm_accounts")))
    if (layer, name) == ("silver", "support_tickets"):
        return silver_tickets(b("support_tickets"), s("crm_accounts"), are_few(s("crm_accounts")))
    return churn_score_from_silver(_SilverView(wh, run_key, as_of), as_of, scored_at)


def refresh_layers(spark: SparkSession, wh: Warehouse, as_of=None, scored_at=None, run_key: str | None = None) -> DataFrame:
    """Rebuild silver and gold in order; one ledger row per table.

    Every call without ``run_key`` rebuilds all tables. With the key of a stopped
    run it resumes: a table is built again if it is missing or if one before it,
    or an ingest of the same run, was committed later.
    """
    run_key = run_key or f"refresh:{uuid.uuid4().hex}"
    d = to_date(as_of)
    stamp = scored_at or default_scored_at(d)
    rows = []
    for i, (layer, name) in enumerate(REFRESH_ORDER):
        step = REFRESH_STEPS[i]
        status = "refreshed"
        if not wh.step_done(run_key, step, after=INGEST_STEPS + REFRESH_STEPS[:i]):
            try:
                wh.write(_build(wh, run_key, layer, name, d, stamp), layer, name, run_key, step)
            except Exception as exc:  # a failed table keeps its previous version
                log.warning("refresh of %s.%s failed: %s", layer, name, exc)
                status = "failed"
        current = wh.read_for(run_key, layer, name)
        n = current.count() if current is not None else 0
        rows.append((f"{layer}.{name}", n, status))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def seed_bronze(wh: Warehouse, data_dir: str) -> None:
    """Point the warehouse's bronze tables at a data folder's tables (no copy)."""
    missing = [t for t in BRONZE_ORDER if wh.current_path("bronze", t) is None]
    if missing:
        wh.commit_many([("seed", f"register.bronze.{t}", "bronze", t, table_path(data_dir, t)) for t in missing])


def run_key_for(as_of, loaded_at, scored_at, manager_email=None) -> str:
    return f"daily:{to_date(as_of).isoformat()}:{loaded_at.isoformat()}:{scored_at.isoformat()}:{manager_email or ''}"


DAILY_STEPS = ("ingest", "refresh", "outbox", "exports")


def daily_churn_run(
    spark: SparkSession,
    wh: Warehouse,
    feeds: dict,
    routes: DataFrame,
    as_of=None,
    loaded_at: dt.datetime | None = None,
    scored_at: dt.datetime | None = None,
    manager_email: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Ingest, refresh, outbox, exports; returns the new gold rows in priority order.

    ``stop_after`` ends the run after the named step (one of ``DAILY_STEPS``),
    which is how an interrupted run is rehearsed; rerunning with the same
    parameters resumes after the last committed step.
    """
    d = to_date(as_of)
    loaded_at = loaded_at or DEFAULT_LOADED_AT
    scored_at = scored_at or default_scored_at(d)
    key = run_key_for(d, loaded_at, scored_at, manager_email)
    built = INGEST_STEPS + REFRESH_STEPS
    for step in DAILY_STEPS:
        if step == "ingest":
            ingest_to_warehouse(spark, wh, feeds, key, loaded_at)
        elif step == "refresh":
            refresh_layers(spark, wh, d, scored_at, key)
        elif step == "outbox" and not wh.step_done(key, "alerts.outbox", after=built):
            gold = wh.read_for(key, "gold", "churn_score")
            wh.write(alerts.alert_outbox(gold, routes, d, manager_email), "alerts", "outbox", key, "alerts.outbox")
        elif step == "exports" and not wh.step_done(key, "exports.portfolios", after=built):
            gold = wh.read_for(key, "gold", "churn_score")
            target = wh.new_path("exports", "portfolios")
            alerts.write_portfolios(alerts.portfolio_rows(gold), target)
            wh.commit(key, "exports.portfolios", "exports", "portfolios", target)
        if stop_after == step:
            break
    gold = wh.read_for(key, "gold", "churn_score")
    return priority_order(gold) if gold is not None else None


def applied_files(wh: Warehouse) -> DataFrame:
    """Every feed file that runs decided on, with how many steps did so."""
    spark = wh.spark
    ledgers = [path for t in BRONZE_ORDER for path in wh.last_of_each_run("ledger", t)]
    told = spark.read.schema(STORED_SCHEMA).parquet(*ledgers) if ledgers else spark.createDataFrame([], STORED_SCHEMA)
    return told.where("file_name IS NOT NULL").groupBy("feed", "file_name").agg(
        F.first("status").alias("status"), F.sum("steps").alias("applications")
    ).orderBy("feed", "file_name")
