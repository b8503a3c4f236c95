"""Silver, gold and report jobs against their DuckDB restatements on the same tables."""

import os

import pytest

from churnwise.operators import analytics_sql, reports_sql, score_sql, silver_sql
from churnwise.plans import jobs
from tests.helpers import assert_same_rows

CASES = [
    (jobs.silver_accounts, silver_sql.SILVER_ACCOUNTS_SQL),
    (jobs.silver_contracts, silver_sql.SILVER_CONTRACTS_SQL),
    (jobs.silver_events, silver_sql.SILVER_EVENTS_SQL),
    (jobs.silver_tickets, silver_sql.SILVER_TICKETS_SQL),
    (jobs.account_engagement, score_sql.ACCOUNT_ENGAGEMENT_SQL),
    (jobs.account_support_metrics, score_sql.ACCOUNT_SUPPORT_METRICS_SQL),
    (jobs.account_contract_flags, score_sql.ACCOUNT_CONTRACT_FLAGS_SQL),
    (jobs.crm_signal, score_sql.CRM_SIGNAL_SQL),
    (jobs.churn_score, score_sql.CHURN_SCORE_SQL),
    (jobs.revenue_at_risk, reports_sql.REVENUE_AT_RISK_SQL),
    (jobs.owner_ranking, reports_sql.OWNER_RANKING_SQL),
    (jobs.segment_plan_risk, reports_sql.SEGMENT_PLAN_RISK_SQL),
    (jobs.signal_contribution, reports_sql.SIGNAL_CONTRIBUTION_SQL),
    (jobs.suggested_actions, reports_sql.SUGGESTED_ACTIONS_SQL),
    (jobs.owner_action_load, reports_sql.OWNER_ACTION_LOAD_SQL),
    (jobs.route_recipients, reports_sql.ROUTE_RECIPIENTS_SQL),
    (jobs.level_summary, reports_sql.LEVEL_SUMMARY_SQL),
    (jobs.portfolio_rows, reports_sql.PORTFOLIO_ROWS_SQL),
    (jobs.report_labels, reports_sql.REPORT_LABELS_SQL),
    (jobs.account_360, analytics_sql.ACCOUNT_360_SQL),
    (jobs.dormant_accounts, analytics_sql.DORMANT_ACCOUNTS_SQL),
    (jobs.contract_owner_mismatch, analytics_sql.CONTRACT_OWNER_MISMATCH_SQL),
    (jobs.expiring_contracts, analytics_sql.EXPIRING_CONTRACTS_SQL),
    (jobs.overdue_arr_by_owner, analytics_sql.OVERDUE_ARR_BY_OWNER_SQL),
    (jobs.mrr_arr_gap, analytics_sql.MRR_ARR_GAP_SQL),
    (jobs.renewal_calendar, analytics_sql.RENEWAL_CALENDAR_SQL),
    (jobs.engagement_weekly, analytics_sql.ENGAGEMENT_WEEKLY_SQL),
    (jobs.platform_usage, analytics_sql.PLATFORM_USAGE_SQL),
    (jobs.feature_adoption, analytics_sql.FEATURE_ADOPTION_SQL),
    (jobs.top_orgs_by_activity, analytics_sql.TOP_ORGS_BY_ACTIVITY_SQL),
    (jobs.user_retention_cohorts, analytics_sql.USER_RETENTION_COHORTS_SQL),
    (jobs.ticket_backlog_aging, analytics_sql.TICKET_BACKLOG_AGING_SQL),
    (jobs.agent_csat, analytics_sql.AGENT_CSAT_SQL),
    (jobs.category_resolution_times, analytics_sql.CATEGORY_RESOLUTION_TIMES_SQL),
    (jobs.reopen_rate_by_category, analytics_sql.REOPEN_RATE_BY_CATEGORY_SQL),
    (jobs.approx_duration_quantiles, analytics_sql.APPROX_DURATION_QUANTILES_SQL),
    (jobs.approx_top_orgs, analytics_sql.APPROX_TOP_ORGS_SQL),
    (jobs.event_retry_duplicates, analytics_sql.EVENT_RETRY_DUPLICATES_SQL),
    (jobs.unresolved_activity_domains, analytics_sql.UNRESOLVED_ACTIVITY_DOMAINS_SQL),
    (jobs.shared_domains, analytics_sql.SHARED_DOMAINS_SQL),
    (jobs.layer_row_counts, analytics_sql.LAYER_ROW_COUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, silver_sql.with_as_of(sql))


def test_gold_order(spark, sf_small):
    rows = jobs.churn_score(spark, sf_small).collect()
    keys = [(-r.churn_score, r.mrr is not None, -(r.mrr or 0), r.account_id) for r in rows]
    assert keys == sorted(keys)
    ranks = [r.risk_rank for r in rows]
    assert ranks == sorted(ranks)


def test_export_round_trip(spark, sf_small, scratch):
    out = jobs.export_portfolios(spark, sf_small, out_dir=scratch + "/exports")
    assert_same_rows(out, sf_small, silver_sql.with_as_of(reports_sql.PORTFOLIO_ROWS_SQL))
