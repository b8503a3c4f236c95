"""Events and tickets whose address matches no account, given back by their tenant.

A user who signs in with a private or mistyped address still works in the
customer's tenant. If one account holds more than half of a tenant's linked rows,
the tenant's lost rows are taken to be that account's as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.text import email_domain, is_identifiable_email, normalize_text
from churnwise.operators.score import assemble_signals, score_signals
from churnwise.operators.signals import account_contract_flags, account_engagement, account_support_metrics
from churnwise.operators.silver import (
    EVENT_DEDUP_KEY,
    TICKET_DEDUP_KEY,
    clean_events,
    clean_tickets,
    dated_events,
    domain_owners,
    keep_latest,
    single_events,
)


def lost_rows(rows: DataFrame, email: str, accounts_silver: DataFrame) -> DataFrame:
    """Rows whose address leads to no account: an unknown domain, a placeholder, no '@' or no address."""
    domain = F.when(is_identifiable_email(email), email_domain(email))
    return rows.withColumn("_domain", domain).join(domain_owners(accounts_silver), "_domain", "left_anti").drop("_domain")


def tenant_accounts(linked: DataFrame, tenant: Column) -> DataFrame:
    """``_tenant, account_id`` of the tenants of which one account holds more than half of the linked rows."""
    counts = linked.groupBy(tenant.alias("_tenant"), "account_id").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.groupBy("_tenant").agg(F.max_by("account_id", "n").alias("account_id"), F.max("n").alias("most"), F.sum("n").alias("all"))
    return shares.where("2 * most > all").select("_tenant", "account_id")


def without_known(rows: DataFrame, known: DataFrame, keys) -> DataFrame:
    """``rows`` whose keys, NULL parts included, are not in ``known``."""
    seen = known.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return rows.join(seen, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_anti")


def recovered_events(events: DataFrame, linked: DataFrame, accounts_silver: DataFrame, as_of=None) -> DataFrame:
    """Lost events in the columns of silver; ``linked`` has the account and the bronze key of each silver event."""
    tenant = normalize_text("org_id", lower=True)
    lost = lost_rows(dated_events(events, as_of), "admin_email", accounts_silver)
    given = lost.withColumn("_tenant", tenant).join(tenant_accounts(linked, tenant), "_tenant")
    return clean_events(without_known(single_events(given), linked, EVENT_DEDUP_KEY))


def recovered_tickets(tickets: DataFrame, linked: DataFrame, accounts_silver: DataFrame) -> DataFrame:
    """Lost tickets in the columns of silver; ``linked`` are the silver tickets."""
    known = linked.withColumnRenamed("source_org_id", "org_id")
    lost = lost_rows(tickets.where("ticket_id IS NOT NULL"), "requester_email", accounts_silver)
    given = lost.join(tenant_accounts(known, F.col("org_id")), F.col("org_id") == F.col("_tenant"))
    return clean_tickets(without_known(keep_latest(given, TICKET_DEDUP_KEY), known, TICKET_DEDUP_KEY))


def score_corrections(accounts: DataFrame, contracts: DataFrame, events: DataFrame, tickets: DataFrame,
                      more_events: DataFrame, more_tickets: DataFrame, as_of=None) -> DataFrame:
    """Accounts that gain rows, with the rows gained and the score without and with them (NULL if not scored).

    All tables have the columns of silver that the signals read. Only the accounts
    that gain something are scored.
    """
    gained = more_events.select("account_id", F.lit(1).alias("e"), F.lit(0).alias("t")).unionAll(
        more_tickets.select("account_id", F.lit(0).alias("e"), F.lit(1).alias("t"))
    ).groupBy("account_id").agg(F.sum("e").alias("events_added"), F.sum("t").alias("tickets_added"))

    def of_gainers(rows: DataFrame) -> DataFrame:
        return rows.join(gained.select("account_id"), "account_id", "left_semi")

    def scores(events: DataFrame, tickets: DataFrame, name: str) -> DataFrame:
        signals = assemble_signals(
            of_gainers(accounts), account_engagement(events, as_of), account_support_metrics(tickets, as_of), account_contract_flags(of_gainers(contracts))
        )
        return score_signals(signals).select("account_id", F.col("churn_score").alias(name))

    events, tickets = of_gainers(events), of_gainers(tickets)
    before = scores(events, tickets, "score_before")
    after = scores(
        events.unionByName(more_events.select(events.columns)), tickets.unionByName(more_tickets.select(tickets.columns)), "score_after"
    )
    return gained.join(before, "account_id", "left").join(after, "account_id", "left")
