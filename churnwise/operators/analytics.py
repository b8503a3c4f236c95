"""Account, contract, activity and support analytics over the silver tables.

Each report is a filter plus one keyed aggregation; per-account measures are
aggregated before any join so joins only ever see one row per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_SCORE
from churnwise.functions.numeric import exact_percent, exact_ratio
from churnwise.operators.signals import scorable
from churnwise.operators.silver import as_date

OPEN_STATUSES = ("Open", "In Progress")
BACKLOG_STATUSES = ("Open", "In Progress", "Pending Customer")


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast equi-join
    on a constant key, so no row pairs are formed)."""
    key = "_one"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)


def _current(d):
    return (F.col("start_date") <= d) & (F.col("end_date") >= d)


def account_360(accounts: DataFrame, contracts: DataFrame, events: DataFrame, tickets: DataFrame, as_of=None) -> DataFrame:
    """One wide row per account with contract, activity and support totals."""
    d = as_date(as_of)
    recent = F.col("event_date") >= F.date_sub(d, DEFAULT_SCORE.recent_days)
    c = contracts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(_current(d)).alias("current_contracts"),
        F.sum(F.when(_current(d), F.col("arr"))).cast("decimal(20,2)").alias("current_arr"),
    )
    e = events.groupBy("account_id").agg(
        F.count_if(recent).alias("events_last_30d"),
        F.count_distinct(F.when(recent, F.col("user_id"))).alias("active_users_30d"),
        F.max("event_date").alias("last_event_date"),
    )
    t = tickets.groupBy("account_id").agg(
        F.count_if(F.col("status").isin(*OPEN_STATUSES)).alias("open_tickets"),
        F.max("created_date").alias("last_ticket_date"),
    )
    j = accounts.select("account_id", "status", "cs_owner", "mrr").join(c, "account_id", "left").join(e, "account_id", "left").join(
        t, "account_id", "left"
    )
    zero = F.lit(0).cast("long")
    return j.select(
        "account_id", "status", "cs_owner", "mrr",
        F.coalesce("contracts", zero).alias("contracts"),
        F.coalesce("current_contracts", zero).alias("current_contracts"),
        "current_arr",
        F.coalesce("events_last_30d", zero).alias("events_last_30d"),
        F.coalesce("active_users_30d", zero).alias("active_users_30d"),
        "last_event_date",
        F.coalesce("open_tickets", zero).alias("open_tickets"),
        "last_ticket_date",
    )


def dormant_accounts(accounts: DataFrame, events: DataFrame, as_of=None, days: int = 60) -> DataFrame:
    """Active or at-risk accounts with no activity in the last ``days`` days."""
    d = as_date(as_of)
    last = events.groupBy("account_id").agg(F.max("event_date").alias("last_event_date"))
    j = scorable(accounts).select("account_id", "company_name", "cs_owner", "mrr").join(last, "account_id", "left")
    active = F.col("last_event_date") >= F.date_sub(d, days)
    return j.filter(~F.coalesce(active, F.lit(False)))


def contract_owner_mismatch(contracts: DataFrame, accounts: DataFrame) -> DataFrame:
    a = accounts.select("account_id", "cs_owner")
    j = contracts.select("contract_id", "account_id", "contract_owner").join(a, "account_id")
    return j.filter(
        F.col("contract_owner").isNotNull() & F.col("cs_owner").isNotNull() & (F.col("contract_owner") != F.col("cs_owner"))
    ).select("contract_id", "account_id", "contract_owner", "cs_owner")


def expiring_contracts(contracts: DataFrame, accounts: DataFrame, days: int = 30) -> DataFrame:
    """Contracts ending within ``days`` days that are not yet renewed."""
    due = contracts.filter(
        F.col("days_until_expiry").between(0, days) & F.col("renewal_status").isNotNull() & (F.col("renewal_status") != "Renewed")
    )
    a = accounts.select("account_id", "company_name", "cs_owner", F.col("status").alias("account_status"))
    return due.join(a, "account_id", "left").select(
        "contract_id", "account_id", "company_name", "cs_owner", "account_status", "end_date", "days_until_expiry",
        "renewal_status", "arr",
    ).orderBy("end_date", "contract_id")


def overdue_arr_by_owner(contracts: DataFrame, accounts: DataFrame) -> DataFrame:
    overdue = contracts.filter(F.col("payment_status") == "Overdue").join(accounts.select("account_id", "cs_owner"), "account_id")
    return overdue.groupBy("cs_owner").agg(
        F.count(F.lit(1)).alias("overdue_contracts"),
        F.count_distinct("account_id").alias("accounts_with_overdue"),
        F.sum("arr").cast("decimal(20,2)").alias("overdue_arr"),
    )


def mrr_arr_gap(accounts: DataFrame, contracts: DataFrame, as_of=None) -> DataFrame:
    """CRM MRR against the monthly value (ARR / 12) of current contracts."""
    d = as_date(as_of)
    cur = contracts.filter(_current(d)).groupBy("account_id").agg(F.sum("arr").alias("_arr"))
    j = scorable(accounts).select("account_id", "mrr").join(cur, "account_id", "left")
    contract_mrr = exact_ratio(F.col("_arr"), F.lit(12), scale=2, precision=20)
    return j.select(
        "account_id", "mrr", contract_mrr.alias("contract_mrr"),
        (F.col("mrr") - contract_mrr).cast("decimal(20,2)").alias("gap"),
    )


def renewal_calendar(contracts: DataFrame, as_of=None, horizon_days: int = 365) -> DataFrame:
    d = as_date(as_of)
    due = contracts.filter((F.col("end_date") >= d) & (F.col("end_date") <= F.date_add(d, horizon_days)))
    return due.groupBy(F.trunc("end_date", "month").alias("month"), "renewal_status").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("arr").cast("decimal(20,2)").alias("arr_total"),
    )


def week_start(c="event_date"):
    """The Monday on or before the date."""
    return F.trunc(F.col(c), "week")


def engagement_weekly(events: DataFrame) -> DataFrame:
    return events.groupBy("account_id", week_start().alias("week_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("session_id").alias("sessions"),
    )


def platform_usage(events: DataFrame) -> DataFrame:
    return events.groupBy(week_start().alias("week_start"), "platform").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("account_id").alias("accounts"),
    )


def feature_adoption(events: DataFrame, as_of=None) -> DataFrame:
    """Users and events per account and module in the last 30 days, with the
    share of the account's active users the module reached."""
    d = as_date(as_of)
    recent = events.filter(F.col("event_date") >= F.date_sub(d, DEFAULT_SCORE.recent_days))
    per_module = recent.filter(F.col("feature_module").isNotNull()).groupBy("account_id", "feature_module").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    active = recent.groupBy("account_id").agg(F.count_distinct("user_id").alias("_active"))
    j = per_module.join(active, "account_id", "left")
    return j.select(
        "account_id", "feature_module", "events", "users",
        F.when(F.col("_active") > 0, exact_percent("users", "_active")).alias("adoption_pct"),
    )


def top_orgs_by_activity(events: DataFrame, as_of=None, k: int = 20) -> DataFrame:
    """The k most active tenants of the last 30 days; ties at the cut are kept.

    The k-th largest count comes from a distributed top-k (``limit`` after a
    sort keeps k rows per task); orgs at or above it are kept and ranked from
    the histogram of their counts, which has at most k distinct values.
    """
    d = as_date(as_of)
    per_org = (
        events.filter(F.col("event_date") >= F.date_sub(d, DEFAULT_SCORE.recent_days))
        .groupBy("source_org_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    cut = per_org.orderBy(F.col("events").desc()).limit(k).agg(F.min("events").alias("_cut"))
    kept = with_scalar(per_org, cut).filter(F.col("events") >= F.col("_cut")).drop("_cut")
    hist = kept.groupBy("events").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("events").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("events", (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("long").alias("rank"))
    return kept.join(F.broadcast(ranks), "events").select("source_org_id", "events", "rank").orderBy("rank", "source_org_id")


def user_retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the users first seen in a month, how many are active in each later month."""
    ev = events.filter(F.col("user_id").isNotNull()).select("account_id", "user_id", F.trunc("event_date", "month").alias("month"))
    active = ev.distinct()
    cohort = active.groupBy("account_id", "user_id").agg(F.min("month").alias("cohort_month"))
    j = active.join(cohort, ["account_id", "user_id"])
    offset = F.months_between("month", "cohort_month").cast("int")
    return j.groupBy("account_id", "cohort_month", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("users"))


def event_retry_duplicates(matched: DataFrame, kept: DataFrame) -> DataFrame:
    m = matched.groupBy("account_id").agg(F.count(F.lit(1)).alias("matched_events"))
    k = kept.groupBy("account_id").agg(F.count(F.lit(1)).alias("kept_events"))
    j = m.join(k, "account_id", "left")
    kept_n = F.coalesce("kept_events", F.lit(0).cast("long"))
    return j.select("account_id", "matched_events", kept_n.alias("kept_events"), (F.col("matched_events") - kept_n).alias("removed"))


# --- support ---------------------------------------------------------------------


def ticket_backlog_aging(tickets: DataFrame, as_of=None) -> DataFrame:
    d = as_date(as_of)
    age = F.datediff(d, F.col("created_date"))
    bucket = (
        F.when(F.col("created_date").isNull(), "unknown")
        .when(age < 0, "future")
        .when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise("91+")
    )
    return tickets.filter(F.col("status").isin(*BACKLOG_STATUSES)).groupBy("account_id", "priority", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("tickets")
    )


def agent_csat(tickets: DataFrame) -> DataFrame:
    agg = tickets.groupBy("assigned_agent").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("status").isin("Resolved", "Closed")).alias("resolved"),
        F.count("satisfaction").alias("rated"),
        F.sum("satisfaction").alias("_sum"),
        F.count_if(F.col("satisfaction") <= 2).alias("low_ratings"),
    )
    return agg.select("assigned_agent", "tickets", "resolved", "rated", exact_ratio("_sum", "rated").alias("avg_satisfaction"), "low_ratings")


def category_resolution_times(tickets: DataFrame) -> DataFrame:
    """Count, mean, median, 90th percentile and maximum resolution days per category.

    ``percentile`` is exact with linear interpolation and keeps one counter per
    distinct value, so its memory is bounded by the range of days, not rows.
    """
    t = tickets.filter(F.col("resolution_days").isNotNull())
    agg = t.groupBy("category").agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        F.sum("resolution_days").alias("_sum"),
        F.percentile("resolution_days", 0.5).alias("p50_resolution_days"),
        F.percentile("resolution_days", 0.9).alias("p90_resolution_days"),
        F.max("resolution_days").alias("max_resolution_days"),
    )
    return agg.select(
        "category", "resolved_tickets", exact_ratio("_sum", "resolved_tickets").alias("avg_resolution_days"),
        F.col("p50_resolution_days").cast("double"), F.col("p90_resolution_days").cast("double"), "max_resolution_days",
    )


def reopen_rate_by_category(tickets: DataFrame) -> DataFrame:
    agg = tickets.groupBy("category").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("reopened") == F.lit(True)).alias("reopened")
    )
    return agg.select("category", "tickets", "reopened", exact_percent("reopened", "tickets").alias("reopen_pct"))


# --- estimates -----------------------------------------------------------------


def approx_active_users(events: DataFrame, as_of=None) -> DataFrame:
    """Distinct recent users per account of the engagement table (accounts with
    any event up to ``as_of``).

    The count is exact: a sketch that is one user off is already outside a
    relative bound of 5% for the many accounts with few users. Users are reduced
    to one row per account before the shuffle's second step, so a tenant with
    very many users is counted by all tasks.
    """
    d = as_date(as_of)
    recent = F.col("event_date") >= F.date_sub(d, DEFAULT_SCORE.recent_days)
    return events.groupBy("account_id").agg(
        F.count_distinct(F.when(recent, F.col("user_id"))).cast("double").alias("active_users_est")
    )


def duration_quantiles(events: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of time spent per module.

    Uses the exact interpolated ``percentile``: its state is one counter per
    distinct duration, which stays small however many events there are.
    """
    t = events.filter(F.col("feature_module").isNotNull() & F.col("duration_sec").isNotNull())
    return t.groupBy("feature_module").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("duration_sec", 0.5).cast("double").alias("p50"),
        F.percentile("duration_sec", 0.9).cast("double").alias("p90"),
        F.percentile("duration_sec", 0.99).cast("double").alias("p99"),
    )


def heavy_hitter_orgs(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tenants holding at least ``min_share`` of all rows.

    Counts are exact: one hash aggregation with map-side partial counts, whose
    state per task is one counter per tenant seen by that task.
    """
    per_org = events.groupBy("source_org_id").agg(F.count(F.lit(1)).alias("_n"))
    total = events.agg(F.count(F.lit(1)).alias("_total"))
    j = with_scalar(per_org, total)
    return j.filter(F.col("_n") >= F.col("_total") * F.lit(min_share)).select(
        "source_org_id", F.col("_n").cast("double").alias("events_est"), (F.col("_n") / F.col("_total")).alias("share_est")
    )
