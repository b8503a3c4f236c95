"""Silver layer: cleaned bronze tables, with events and tickets tied to accounts.

All four builds are narrow projections and filters; events and tickets add one
join to a one-row-per-domain account lookup and a keep-latest deduplication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_AS_OF
from churnwise.functions.numeric import clamp, null_outside
from churnwise.functions.text import (
    email_domain,
    is_identifiable_email,
    normalize_text,
    null_if_junk,
    title_case,
    trim_spaces,
)

EVENT_DEDUP_KEY = ("org_id", "user_id", "event_type", "event_date", "event_time")
TICKET_DEDUP_KEY = ("ticket_id", "org_id")
FEW_ACCOUNTS = 3_000_000  # their domains take up to about 400 MB in each executor


def as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of or DEFAULT_AS_OF)


def _title_cased(df: DataFrame, *columns: str) -> DataFrame:
    """Columns in title case. A step of its own, so that a check for placeholders does not case the text once more."""
    return df.withColumns({c: title_case(c) for c in columns})


def silver_accounts(accounts: DataFrame) -> DataFrame:
    """Identifiable accounts with trimmed, title-cased and de-junked text."""
    named = ("segment", "industry", "country", "plan", "status")
    a = _title_cased(accounts.filter(F.col("account_id").isNotNull() & F.col("billing_email").contains("@")), *named)
    return a.select(
        "account_id",
        null_if_junk(trim_spaces("company_name")).alias("company_name"),
        null_if_junk(normalize_text("billing_email", lower=True)).alias("billing_email"),
        null_if_junk(email_domain("billing_email")).alias("email_domain"),
        *[null_if_junk(c).alias(c) for c in named],
        "employee_count",
        "mrr",
        null_if_junk(trim_spaces("cs_owner")).alias("cs_owner"),
        "created_date",
        "last_qbr_date",
        "ingested_at",
        clamp("health_score", 0, 100).cast("int").alias("health_score"),
        null_outside("nps_score", 0, 10).alias("nps_score"),
    )


def silver_contracts(contracts: DataFrame, as_of=None) -> DataFrame:
    """Contracts with a valid period, normalised status text and days until expiry."""
    c = contracts.filter(
        F.col("contract_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("end_date") > F.col("start_date"))
    )
    return c.select(
        "contract_id",
        "account_id",
        null_if_junk(title_case("plan")).alias("plan"),
        "start_date",
        "end_date",
        "arr",
        null_if_junk(title_case("renewal_status")).alias("renewal_status"),
        null_if_junk(title_case("payment_status")).alias("payment_status"),
        "auto_renew",
        null_if_junk(trim_spaces("contract_owner")).alias("contract_owner"),
        F.datediff("end_date", as_date(as_of)).cast("int").alias("days_until_expiry"),
        "ingested_at",
    )


def domain_owners(accounts_silver: DataFrame) -> DataFrame:
    """One row per known e-mail domain with the smallest account_id holding it.

    Reducing accounts to one row per domain first means a domain shared by many
    accounts can never multiply the event or ticket rows joined to it.

    The rows are rebalanced: Spark splits a hot key of a join only if both sides
    come straight from a shuffle, not from an aggregation on that key.
    """
    return (
        accounts_silver.filter(F.col("email_domain").isNotNull())
        .groupBy(F.col("email_domain").alias("_domain"))
        .agg(F.min("account_id").alias("account_id"))
        .hint("rebalance")
    )


def are_few(accounts_silver: DataFrame) -> bool:
    """Whether the domains of stored accounts fit into every executor."""
    return accounts_silver.count() <= FEW_ACCOUNTS


def resolve_identity(df: DataFrame, email_col: str, accounts_silver: DataFrame, few_accounts: bool = False) -> DataFrame:
    """Attach account_id by the address's domain; rows with no match are dropped.

    The join is an equi-join on the domain. With ``few_accounts`` the lookup is
    sent to the tasks that read ``df``, which then is not shuffled for it. Else
    Spark's adaptive execution broadcasts the lookup when its measured size is
    under the broadcast threshold and otherwise sort-merges, splitting a hot
    domain's partition.
    """
    owners = domain_owners(accounts_silver)
    return df.withColumn("_domain", email_domain(email_col)).join(F.broadcast(owners) if few_accounts else owners, "_domain")


def keep_latest(df: DataFrame, keys, tie_breakers=()) -> DataFrame:
    """One row per key: the latest ``ingested_at`` (NULL counts as latest), then
    the smallest ``tie_breakers``. NULL key parts group together.

    Spark plans the ``row_number() == 1`` filter as a window group limit on both
    sides of the shuffle, so a key with many copies is cut down to one row per
    map task before it is shuffled.
    """
    order = [F.col("ingested_at").desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_breakers]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dated_events(events: DataFrame, as_of=None) -> DataFrame:
    """Bronze events up to ``as_of`` with an id and a tenant, whatever their address."""
    return events.filter(
        F.col("event_id").isNotNull()
        & F.col("org_id").isNotNull()
        & F.col("event_date").isNotNull()
        & (F.col("event_date") <= as_date(as_of))
    )


def identifiable_events(events: DataFrame, as_of=None) -> DataFrame:
    """Bronze events that pass the silver filters before identity resolution."""
    return dated_events(events, as_of).filter(is_identifiable_email("admin_email"))


def matched_events(events: DataFrame, accounts_silver: DataFrame, as_of=None, few_accounts: bool = False) -> DataFrame:
    """Filtered bronze events tied to an account, before deduplication."""
    return resolve_identity(identifiable_events(events, as_of), "admin_email", accounts_silver, few_accounts)


def silver_events(events: DataFrame, accounts_silver: DataFrame, as_of=None, few_accounts: bool = False) -> DataFrame:
    """Events dated up to ``as_of``, tied to an account, with SDK retries removed."""
    return clean_events(single_events(matched_events(events, accounts_silver, as_of, few_accounts)))


def single_events(linked: DataFrame) -> DataFrame:
    """One of each event and its SDK retries.

    Users come first in the sort order, as they settle most comparisons; tenants
    have many events each, and their long ids begin alike.
    """
    return keep_latest(linked, sorted(EVENT_DEDUP_KEY, key=lambda c: c != "user_id"), ("event_id",))


def clean_events(linked: DataFrame) -> DataFrame:
    """Silver columns of bronze events that have an ``account_id``."""
    return _title_cased(linked, "feature_module").select(
        "event_id",
        "account_id",
        F.col("org_id").alias("source_org_id"),
        normalize_text("admin_email", lower=True).alias("admin_email"),
        trim_spaces("user_id").alias("user_id"),
        normalize_text("event_type", lower=True).alias("event_type"),
        "event_date",
        "event_time",
        "session_id",
        normalize_text("platform", lower=True).alias("platform"),
        null_if_junk("feature_module").alias("feature_module"),
        null_outside("duration_sec", lo=0).alias("duration_sec"),
        "ingested_at",
    )


def identifiable_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.filter(F.col("ticket_id").isNotNull() & is_identifiable_email("requester_email"))


def silver_tickets(tickets: DataFrame, accounts_silver: DataFrame, few_accounts: bool = False) -> DataFrame:
    """Tickets tied to an account, normalised and range-checked; no date filter."""
    matched = resolve_identity(identifiable_tickets(tickets), "requester_email", accounts_silver, few_accounts)
    return clean_tickets(keep_latest(matched, TICKET_DEDUP_KEY))


def clean_tickets(linked: DataFrame) -> DataFrame:
    """Silver columns of bronze tickets that have an ``account_id``."""
    named = ("category", "priority", "status")
    return _title_cased(linked, *named).select(
        "ticket_id",
        "account_id",
        F.col("org_id").alias("source_org_id"),
        normalize_text("requester_email", lower=True).alias("requester_email"),
        null_if_junk(trim_spaces("subject")).alias("subject"),
        *[null_if_junk(c).alias(c) for c in named],
        "created_date",
        "resolved_date",
        null_outside("resolution_days", lo=0).alias("resolution_days"),
        null_outside("satisfaction", 1, 5).alias("satisfaction"),
        null_if_junk(trim_spaces("assigned_agent")).alias("assigned_agent"),
        "reopened",
        "ingested_at",
    )


class Silver:
    """The four silver tables derived from one set of bronze tables at one date."""

    def __init__(self, accounts: DataFrame, contracts: DataFrame, events: DataFrame, tickets: DataFrame, as_of=None):
        self.as_of = as_of
        self.accounts = silver_accounts(accounts)
        self.contracts = silver_contracts(contracts, as_of)
        self.events = silver_events(events, self.accounts, as_of)
        self.tickets = silver_tickets(tickets, self.accounts)

    @classmethod
    def from_bronze(cls, bronze, as_of=None) -> "Silver":
        return cls(bronze.accounts, bronze.contracts, bronze.events, bronze.tickets, as_of)
