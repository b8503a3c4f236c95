"""Jobs over a data folder of bronze tables, one per published dataset.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
documented defaults (``as_of`` 2025-06-30) and returns a DataFrame. Jobs whose
purpose is a stored table write it under the warehouse root and return the
table as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import active_users, alerts, corrections, lost_activity, renewals, reports
from churnwise.operators import analytics as an
from churnwise.operators import families as fam
from churnwise.operators import history as hist
from churnwise.operators import models as ml
from churnwise.operators import quality as qa
from churnwise.operators import ingest as ing
from churnwise.operators import signals as sig
from churnwise.plans.context import gold, ordered_gold, run_path, silver, to_date, write_and_read
from churnwise.plans import ingest_run, refresh
from churnwise.plans.erasure import erase_accounts as erase_from_warehouse
from churnwise.plans.partial_refresh import PartedSilver, loaded_keys, score_changes
from churnwise.plans.repair_run import repair_feeds
from churnwise.plans.warehouse import Warehouse
from churnwise.operators.silver import EVENT_DEDUP_KEY, matched_events, single_events
from churnwise.operators.score import priority_order
from churnwise.operators.versions import row_versions
from churnwise.session import new_run_dir, written
from churnwise.sources.csv_files import bind_headers
from churnwise.sources.feeds import ACCOUNT_FEED, CONTRACT_FEED, EVENT_FEED, FEEDS, TICKET_FEED, read_feed
from churnwise.sources.tables import Bronze, read_bronze, read_routes, read_table

# --- silver -----------------------------------------------------------------


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze accounts and write silver crm_accounts."""
    return write_and_read(spark, silver(spark, data_dir).accounts, run_path(spark, "silver", "crm_accounts"))


def silver_contracts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Clean bronze contracts and write silver crm_contracts."""
    return write_and_read(spark, silver(spark, data_dir, as_of).contracts, run_path(spark, "silver", "crm_contracts"))


def silver_events(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Clean, link and deduplicate events and write silver user_activity_events."""
    return write_and_read(spark, silver(spark, data_dir, as_of).events, run_path(spark, "silver", "user_activity_events"))


def silver_tickets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Clean and link tickets and write silver support_tickets."""
    return write_and_read(spark, silver(spark, data_dir, as_of).tickets, run_path(spark, "silver", "support_tickets"))


# --- signals ----------------------------------------------------------------


def account_engagement(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    d = to_date(as_of)
    return sig.account_engagement(silver(spark, data_dir, d).events, d)


def account_support_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    d = to_date(as_of)
    return sig.account_support_metrics(silver(spark, data_dir, d).tickets, d)


def account_contract_flags(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return sig.account_contract_flags(silver(spark, data_dir, as_of).contracts)


def crm_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.crm_signal(silver(spark, data_dir).accounts)


# --- gold and reports ---------------------------------------------------------


def churn_score(spark: SparkSession, data_dir: str, as_of=None, scored_at=None) -> DataFrame:
    """Score every active account and write gold churn_score (priority order)."""
    written = write_and_read(spark, gold(spark, data_dir, as_of, scored_at), run_path(spark, "gold", "churn_score"))
    return ordered_gold(written)


def high_risk_accounts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.high_risk_accounts(gold(spark, data_dir, as_of))


def revenue_at_risk(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.revenue_at_risk(gold(spark, data_dir, as_of))


def owner_ranking(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.owner_ranking(gold(spark, data_dir, as_of))


def segment_plan_risk(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.segment_plan_risk(gold(spark, data_dir, as_of))


def signal_contribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.signal_contribution(gold(spark, data_dir, as_of))


def score_feed(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.score_feed(gold(spark, data_dir, as_of))


def suggested_actions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return reports.suggested_actions(gold(spark, data_dir, as_of))


def owner_action_load(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Accounts and MRR per owner and suggested action, for workload planning."""
    return reports.owner_action_load(gold(spark, data_dir, as_of))


# --- alerts -------------------------------------------------------------------


def route_recipients(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return alerts.route_recipients(gold(spark, data_dir, as_of), read_routes(spark, data_dir))


def level_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return alerts.level_summary(gold(spark, data_dir, as_of))


def portfolio_headline(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return alerts.portfolio_headline(gold(spark, data_dir, as_of))


def portfolio_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return alerts.portfolio_rows(gold(spark, data_dir, as_of))


def report_labels(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    d = to_date(as_of)
    return alerts.report_labels(alerts.portfolio_headline(gold(spark, data_dir, d)), d)


def alert_outbox(spark: SparkSession, data_dir: str, as_of=None, manager_email: str | None = None) -> DataFrame:
    """Build the alert outbox and write it as a table."""
    d = to_date(as_of)
    scored = written(gold(spark, data_dir, d), "scored-accounts")
    out = alerts.alert_outbox(scored, read_routes(spark, data_dir), d, manager_email)
    return write_and_read(spark, out, run_path(spark, "alerts", "outbox"))


def export_portfolios(spark: SparkSession, data_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Write one portfolio dataset per report and return them read back."""
    target = out_dir or run_path(spark, "exports", "portfolios")
    return alerts.export_portfolios(spark, gold(spark, data_dir, as_of), target)


# --- feeds and ingest -------------------------------------------------------------


def _feeds(spark: SparkSession, data_dir: str) -> dict:
    return {spec.feed: read_feed(spark, data_dir, spec) for spec in FEEDS}


def _stored_feeds(spark: SparkSession, data_dir: str) -> dict:
    """The feeds for jobs that read them several times: repeated copies of a line are removed once."""
    return {feed: written(lines, feed) for feed, lines in _feeds(spark, data_dir).items()}


def _bronze_tables(spark: SparkSession, data_dir: str) -> dict:
    return {spec.table: read_bronze(spark, data_dir, spec.table) for spec in FEEDS}


def _conform(spark, data_dir, spec):
    return ing.conform(read_feed(spark, data_dir, spec), spec)


def conform_account_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(spark, data_dir, ACCOUNT_FEED)


def conform_contract_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(spark, data_dir, CONTRACT_FEED)


def conform_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(spark, data_dir, EVENT_FEED)


def conform_ticket_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(spark, data_dir, TICKET_FEED)


def _union_all(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def feed_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union_all([ing.key_violations(read_feed(spark, data_dir, s), s) for s in FEEDS])


def feed_required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union_all([ing.required_nulls(read_feed(spark, data_dir, s), s) for s in FEEDS])


def feed_type_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union_all([ing.type_failures(read_feed(spark, data_dir, s), s) for s in FEEDS])


def _ingested_accounts(spark, data_dir, loaded_at=None):
    load = ingest_run.load_feed(
        read_feed(spark, data_dir, ACCOUNT_FEED), ACCOUNT_FEED, read_bronze(spark, data_dir, "crm_accounts"), None, loaded_at
    )
    return load.result()


def orphan_contracts(spark: SparkSession, data_dir: str, loaded_at=None) -> DataFrame:
    """Contract feed lines naming an account unknown after the account feed."""
    conformed = _conform(spark, data_dir, CONTRACT_FEED)
    return ing.orphans(conformed, CONTRACT_FEED, _ingested_accounts(spark, data_dir, loaded_at)).select(
        "file_name", "line_no", "contract_id", "account_id"
    )


def _write_table(spark, df, job, name):
    return write_and_read(spark, df, run_path(spark, job, name))


def ingest_account_feed(spark: SparkSession, data_dir: str, loaded_at=None) -> DataFrame:
    """Validate and upsert the account feed; write and return bronze crm_accounts."""
    return _write_table(spark, _ingested_accounts(spark, data_dir, loaded_at), "bronze", "crm_accounts")


def _ingest_one(spark, data_dir, spec, loaded_at=None):
    accounts = written(_ingested_accounts(spark, data_dir, loaded_at), "accounts-after-feed") if spec.parent else None
    load = ingest_run.load_feed(read_feed(spark, data_dir, spec), spec, read_bronze(spark, data_dir, spec.table), accounts, loaded_at)
    lines = load.conformed.persist()  # read by the checks and by the merge
    try:
        return _write_table(spark, load.result(), "bronze", spec.table)
    finally:
        lines.unpersist()


def ingest_contract_feed(spark: SparkSession, data_dir: str, loaded_at=None) -> DataFrame:
    """Validate (foreign key included) and upsert the contract feed; write bronze crm_contracts."""
    return _ingest_one(spark, data_dir, CONTRACT_FEED, loaded_at)


def ingest_event_feed(spark: SparkSession, data_dir: str, loaded_at=None) -> DataFrame:
    """Validate and upsert the event feed; write bronze user_activity_events."""
    return _ingest_one(spark, data_dir, EVENT_FEED, loaded_at)


def ingest_ticket_feed(spark: SparkSession, data_dir: str, loaded_at=None) -> DataFrame:
    """Validate and upsert the ticket feed; write bronze support_tickets."""
    return _ingest_one(spark, data_dir, TICKET_FEED, loaded_at)


def _seeded_warehouse(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    wh = Warehouse(spark, new_run_dir(spark, job))
    refresh.seed_bronze(wh, data_dir)
    return wh


def ingest_feeds(spark: SparkSession, data_dir: str, loaded_at=None) -> DataFrame:
    """Load all four feeds into a warehouse's bronze layer; return the per-file ledger."""
    wh = _seeded_warehouse(spark, data_dir, "ingest")
    return ingest_run.ingest_to_warehouse(spark, wh, _feeds(spark, data_dir), "ingest", loaded_at)


def _load_exports(spark: SparkSession, data_dir: str, wh: Warehouse, loaded_at=None) -> DataFrame:
    """Fill bronze from whole CSV files; each file's name begins with its table's."""
    files = read_table(spark, data_dir, "csv_exports")
    lines, notes = {}, {}
    for spec in FEEDS:
        parsed = written(bind_headers(files.where(F.col("file_name").startswith(spec.table)), spec), f"csv-{spec.table}")
        lines[spec.feed] = parsed.where("line_no IS NOT NULL").drop("records", "fault")
        notes[spec.feed] = parsed.where("line_no IS NULL").select("file_name", "records", "fault")
    return ingest_run.ingest_to_warehouse(spark, wh, lines, "first-load", loaded_at, notes=notes)


def load_csv_exports(spark: SparkSession, data_dir: str, loaded_at=None) -> DataFrame:
    """Load whole CSV files, each bound by its own header, into an empty warehouse; return the per-file ledger."""
    return _load_exports(spark, data_dir, Warehouse(spark, new_run_dir(spark, "first-load")), loaded_at)


def first_run_from_csv(spark: SparkSession, data_dir: str, as_of=None, loaded_at=None, scored_at=None) -> DataFrame:
    """Fill an empty warehouse from whole CSV files, build silver and gold, and return the scored accounts."""
    wh = Warehouse(spark, new_run_dir(spark, "first-run"))
    _load_exports(spark, data_dir, wh, loaded_at)
    refresh.refresh_layers(spark, wh, as_of, scored_at)
    return priority_order(wh.read("gold", "churn_score"))


def repair_rejected_files(spark: SparkSession, data_dir: str, loaded_at=None) -> DataFrame:
    """Load every feed file without the lines that break it; return these lines with their faults."""
    wh = _seeded_warehouse(spark, data_dir, "repair")
    return repair_feeds(spark, wh, _feeds(spark, data_dir), "repair", loaded_at)


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past and present state of every account over the accepted feed files; written as a table."""
    bronze = read_bronze(spark, data_dir, "crm_accounts")
    load = ingest_run.load_feed(read_feed(spark, data_dir, ACCOUNT_FEED), ACCOUNT_FEED, bronze, None)
    return _write_table(spark, row_versions(bronze, load.updates, ACCOUNT_FEED), "history", "crm_accounts")


def feed_change_summary(spark: SparkSession, data_dir: str, loaded_at=None) -> DataFrame:
    """Keys inserted, changed and unchanged by each accepted feed file."""
    parts = []
    accounts_after = None
    for spec in FEEDS:
        parent = accounts_after if spec.parent else None
        load = ingest_run.load_feed(read_feed(spark, data_dir, spec), spec, read_bronze(spark, data_dir, spec.table), parent, loaded_at)
        if spec is ACCOUNT_FEED:
            accounts_after = written(load.result(), "accounts-after-feed")
        parts.append(load.changes())
    return _union_all(parts)


def refresh_layers(spark: SparkSession, data_dir: str, as_of=None, scored_at=None) -> DataFrame:
    """Rebuild and write the four silver tables and gold; one row per table."""
    wh = _seeded_warehouse(spark, data_dir, "refresh")
    return refresh.refresh_layers(spark, wh, as_of, scored_at)


def refresh_after_load(spark: SparkSession, data_dir: str, as_of=None, loaded_at=None, scored_at=None) -> DataFrame:
    """Load the feeds, build the affected parts of silver again, and return the accounts whose score or signals moved."""
    wh = _seeded_warehouse(spark, data_dir, "partial-refresh")
    layers = PartedSilver(spark, wh, to_date(as_of), scored_at)
    first = layers.build("before")
    bronze, feeds = {spec.table: wh.read("bronze", spec.table) for spec in FEEDS}, _stored_feeds(spark, data_dir)
    ledger = ingest_run.ingest_to_warehouse(spark, wh, feeds, "load", loaded_at)
    return score_changes(first, layers.update("after", bronze, loaded_keys(feeds, ledger)))


def erase_accounts(spark: SparkSession, data_dir: str, as_of=None, scored_at=None, account_ids=None) -> DataFrame:
    """Erase accounts (default: all churned ones) with their contracts, activity and tickets from every layer."""
    ids = None if account_ids is None else spark.createDataFrame([(i,) for i in account_ids], "account_id string")
    return erase_from_warehouse(spark, _seeded_warehouse(spark, data_dir, "erase"), ids, as_of, scored_at)


def daily_churn_run(spark: SparkSession, data_dir: str, as_of=None, loaded_at=None, scored_at=None, manager_email=None) -> DataFrame:
    """Ingest feeds, refresh silver and gold, write outbox and exports; return gold."""
    wh = _seeded_warehouse(spark, data_dir, "daily")
    return refresh.daily_churn_run(spark, wh, _feeds(spark, data_dir), read_routes(spark, data_dir), as_of, loaded_at, scored_at, manager_email)


def resume_after_stop(spark: SparkSession, data_dir: str, as_of=None, loaded_at=None, scored_at=None) -> DataFrame:
    """Stop a daily run after ingest, resume it, and report how often each file was applied."""
    wh = _seeded_warehouse(spark, data_dir, "resume")
    feeds, routes = _stored_feeds(spark, data_dir), read_routes(spark, data_dir)
    refresh.daily_churn_run(spark, wh, feeds, routes, as_of, loaded_at, scored_at, stop_after="ingest")
    refresh.daily_churn_run(spark, wh, feeds, routes, as_of, loaded_at, scored_at)
    return refresh.applied_files(wh)


# --- analytics -------------------------------------------------------------------


def account_360(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    s = silver(spark, data_dir, as_of)
    return an.account_360(s.accounts, s.contracts, s.events, s.tickets, to_date(as_of))


def dormant_accounts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    s = silver(spark, data_dir, as_of)
    return an.dormant_accounts(s.accounts, s.events, to_date(as_of))


def contract_owner_mismatch(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    s = silver(spark, data_dir, as_of)
    return an.contract_owner_mismatch(s.contracts, s.accounts)


def expiring_contracts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    s = silver(spark, data_dir, as_of)
    return an.expiring_contracts(s.contracts, s.accounts)


def overdue_arr_by_owner(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    s = silver(spark, data_dir, as_of)
    return an.overdue_arr_by_owner(s.contracts, s.accounts)


def mrr_arr_gap(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    s = silver(spark, data_dir, as_of)
    return an.mrr_arr_gap(s.accounts, s.contracts, to_date(as_of))


def renewal_calendar(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return an.renewal_calendar(silver(spark, data_dir, as_of).contracts, to_date(as_of))


def engagement_weekly(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return an.engagement_weekly(silver(spark, data_dir, as_of).events)


def platform_usage(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return an.platform_usage(silver(spark, data_dir, as_of).events)


def feature_adoption(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return an.feature_adoption(silver(spark, data_dir, as_of).events, to_date(as_of))


def top_orgs_by_activity(spark: SparkSession, data_dir: str, as_of=None, k: int = 20) -> DataFrame:
    return an.top_orgs_by_activity(silver(spark, data_dir, as_of).events, to_date(as_of), k)


def user_retention_cohorts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return an.user_retention_cohorts(silver(spark, data_dir, as_of).events)


def event_retry_duplicates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    d = to_date(as_of)
    b = Bronze(spark, data_dir)
    s = silver(spark, data_dir, d)
    return an.event_retry_duplicates(matched_events(b.events, s.accounts, d), s.events)


def ticket_backlog_aging(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return an.ticket_backlog_aging(silver(spark, data_dir, as_of).tickets, to_date(as_of))


def agent_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.agent_csat(silver(spark, data_dir).tickets)


def category_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.category_resolution_times(silver(spark, data_dir).tickets)


def reopen_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.reopen_rate_by_category(silver(spark, data_dir).tickets)


def approx_active_users(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return an.approx_active_users(silver(spark, data_dir, as_of).events, to_date(as_of))


def approx_duration_quantiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return an.duration_quantiles(silver(spark, data_dir, as_of).events)


def approx_top_orgs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return an.heavy_hitter_orgs(silver(spark, data_dir, as_of).events)


# --- data quality ------------------------------------------------------------------


def junk_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bronze(spark, data_dir)
    return qa.junk_value_profile(
        {"crm_accounts": b.accounts, "crm_contracts": b.contracts, "user_activity_events": b.events, "support_tickets": b.tickets}
    )


def silver_rejects(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Quarantine list of bronze rows dropped by silver; written as a table."""
    d = to_date(as_of)
    b = Bronze(spark, data_dir)
    tables = {"crm_accounts": b.accounts, "crm_contracts": b.contracts, "user_activity_events": b.events, "support_tickets": b.tickets}
    return write_and_read(spark, qa.silver_rejects(tables, silver(spark, data_dir, d), d), run_path(spark, "quarantine", "silver_rejects"))


def unresolved_activity_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    b = Bronze(spark, data_dir)
    return qa.unresolved_activity_domains(b.events, b.tickets, silver(spark, data_dir).accounts)


def shared_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.shared_domains(silver(spark, data_dir).accounts)


def layer_row_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return qa.layer_row_counts(silver(spark, data_dir, as_of))


def account_family_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return fam.account_family_components(silver(spark, data_dir).accounts, Bronze(spark, data_dir).events)


# --- history -------------------------------------------------------------------


def score_backfill(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Scores at each date (default: month ends of 2025-01 to 2025-06); writes the history by as_of."""
    dates = [to_date(d) for d in (dates or hist.DEFAULT_BACKFILL_DATES)]
    out = hist.scores_at(silver(spark, data_dir, max(dates)), dates)
    path = run_path(spark, "history", "churn_score")
    out.write.partitionBy("as_of").parquet(path)
    back = spark.read.parquet(path)
    return back.select("as_of", *[c for c in out.columns if c != "as_of"])


def risk_level_transitions(spark: SparkSession, data_dir: str, from_date="2025-05-31", to_date_="2025-06-30") -> DataFrame:
    a, b = to_date(from_date), to_date(to_date_)
    scores = hist.scores_at(silver(spark, data_dir, max(a, b)), [a, b])
    return hist.risk_level_transitions(scores.filter(scores.as_of == a), scores.filter(scores.as_of == b))


def owner_risk_trend(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    dates = [to_date(d) for d in (dates or hist.DEFAULT_TREND_DATES)]
    return hist.owner_risk_trend(hist.scores_at(silver(spark, data_dir, max(dates)), dates))


def late_data_corrections(spark: SparkSession, data_dir: str, as_of="2025-05-31", known_at=None) -> DataFrame:
    """Accounts whose engagement at ``as_of`` looked different from what was loaded by ``known_at`` (default: noon UTC of the next day)."""
    d = to_date(as_of)
    noon = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(12), dt.timezone.utc)
    b = Bronze(spark, data_dir)
    return corrections.late_data_corrections(b.events, silver(spark, data_dir).accounts, d, known_at or noon)


def recover_lost_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Give rows whose address matches no account to their tenant's account; writes them and returns the scores that change."""
    d, b = to_date(as_of), Bronze(spark, data_dir)
    s = silver(spark, data_dir, d)
    events = written(single_events(matched_events(b.events, s.accounts, d)).select("account_id", *EVENT_DEDUP_KEY), "linked-events")
    tickets = written(s.tickets, "linked-tickets")
    more_events = _write_table(spark, lost_activity.recovered_events(b.events, events, s.accounts, d), "recovered", "user_activity_events")
    more_tickets = _write_table(spark, lost_activity.recovered_tickets(b.tickets, tickets, s.accounts), "recovered", "support_tickets")
    users = events.select("account_id", "event_date", F.trim("user_id").alias("user_id"))
    return lost_activity.score_corrections(s.accounts, s.contracts, users, tickets, more_events, more_tickets, d)


def active_user_trend(spark: SparkSession, data_dir: str, from_date="2025-06-01", to_date_="2025-06-30") -> DataFrame:
    """Users of every account active in the last 7, 30 and 90 days, day by day; writes the daily summaries."""
    first, last = to_date(from_date), to_date(to_date_)
    events = silver(spark, data_dir, last).events
    gaps = _write_table(spark, active_users.daily_gaps(events), "summaries", "daily_active_users")
    return active_users.active_user_trend(events.select("account_id").distinct(), gaps, first, last)


# --- renewals --------------------------------------------------------------------


def renewal_backtest(spark: SparkSession, data_dir: str, from_date="2025-04-01", to_date_="2025-06-30") -> DataFrame:
    """Whether engagement points a month before contracts ended told lost renewals from kept ones."""
    first, last = to_date(from_date), to_date(to_date_)
    s = silver(spark, data_dir, last)
    return renewals.renewal_backtest(s.contracts, s.accounts, s.events, first, last)


def renewal_loss_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recurring revenue that the coming year's renewals are expected to lose, by month."""
    d = to_date(as_of)
    s = silver(spark, data_dir, d)
    past = written(renewals.renewal_backtest(s.contracts, s.accounts, s.events, d - dt.timedelta(days=90), d), "renewal-backtest")
    return renewals.renewal_loss_forecast(s.contracts, s.accounts, sig.account_engagement(s.events, d), past, d)


# --- learned models ---------------------------------------------------------------


def churn_propensity_model(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Train the churn-propensity model, write it and the scores; return the scores."""
    d = to_date(as_of)
    features = ml.account_features(silver(spark, data_dir, d), d).cache()
    model = ml.train_propensity(features)
    base = run_path(spark, "models", "churn_propensity")
    model.write().overwrite().save(base + "/model")
    scores = write_and_read(spark, ml.score_propensity(model, features), base + "/scores")
    features.unpersist()
    return scores


def signal_weight_fit(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Fitted weights of the four rule signals, to recalibrate the score."""
    d = to_date(as_of)
    return ml.fit_signal_weights(ml.account_features(silver(spark, data_dir, d), d))


def usage_segments(spark: SparkSession, data_dir: str, as_of=None, k: int = 4) -> DataFrame:
    """Usage segments of accounts (k-means over activity, support and contract features)."""
    d = to_date(as_of)
    return ml.usage_segments(ml.account_features(silver(spark, data_dir, d), d), k)
