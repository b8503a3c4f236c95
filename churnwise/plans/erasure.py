"""Erase customers who have left from every layer of the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.text import email_domain, is_identifiable_email
from churnwise.operators.silver import domain_owners, silver_accounts
from churnwise.plans.refresh import REFRESH_ORDER, refresh_layers
from churnwise.plans.warehouse import Warehouse
from churnwise.sources.tables import BRONZE_ORDER

log = logging.getLogger(__name__)

CUSTOMER_LAYERS = ("bronze", "silver", "silver_parts", "gold", "alerts", "exports", "quarantine")  # the ledgers name files only


def rows_to_keep(bronze: dict[str, DataFrame], account_ids: DataFrame | None = None) -> dict[str, DataFrame]:
    """The bronze tables without the given accounts, their contracts, events and tickets.

    Without ``account_ids`` all churned accounts go. Events and tickets follow the
    account that their address leads to while all accounts are still there, so
    the activity of a shared domain goes only with the account that receives it.
    """
    known = silver_accounts(bronze["crm_accounts"])
    leaving = known.where("status = 'Churned'") if account_ids is None else account_ids
    leaving = leaving.select("account_id").distinct()
    domains = domain_owners(known).join(leaving, "account_id", "left_semi").select("_domain")

    def of_others(table: str, email: str) -> DataFrame:
        rows = bronze[table].withColumn("_domain", F.when(is_identifiable_email(email), email_domain(email)))
        return rows.join(domains, "_domain", "left_anti").select(bronze[table].columns)

    return {
        "crm_accounts": bronze["crm_accounts"].join(leaving, "account_id", "left_anti"),
        "crm_contracts": bronze["crm_contracts"].join(leaving, "account_id", "left_anti"),
        "user_activity_events": of_others("user_activity_events", "admin_email"),
        "support_tickets": of_others("support_tickets", "requester_email"),
    }


def erase_accounts(spark: SparkSession, wh: Warehouse, account_ids: DataFrame | None = None, as_of=None, scored_at=None) -> DataFrame:
    """Delete accounts and all that belongs to them; ``table_name, deleted, kept`` of each bronze table.

    The four bronze tables change in one commit, so a run that stops half-way can
    be repeated with the same ids. Silver and gold are then rebuilt. Older versions,
    alerts, exports and quarantined lines are dropped, and their files deleted if
    ``wh`` wrote them itself. Files that earlier processes left are only logged:
    deleting these is up to whoever runs the storage.
    """
    bronze = {table: wh.read("bronze", table) for table in BRONZE_ORDER}
    kept = wh.write_together(rows_to_keep(bronze, account_ids), "bronze", "erase")
    counts = [(table, bronze[table].count(), kept[table].count()) for table in BRONZE_ORDER]
    failed = refresh_layers(spark, wh, as_of, scored_at).where("status = 'failed'").collect()
    if failed:
        raise RuntimeError(f"erased rows are still in {', '.join(r.table_name for r in failed)}: run the erasure again")
    left = wh.forget(CUSTOMER_LAYERS, keep=[*(("bronze", table) for table in BRONZE_ORDER), *REFRESH_ORDER])
    if left:
        log.warning("files from outside this run may hold erased rows: %s", ", ".join(left))
    return spark.createDataFrame([(t, before - after, after) for t, before, after in counts], "table_name string, deleted bigint, kept bigint")
