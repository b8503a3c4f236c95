"""Data-quality views and alerts on hand-worked rows (all made up for the tests)."""

import datetime as dt
from decimal import Decimal

from churnwise.operators import alerts, history, ingest, quality
from churnwise.operators.silver import Silver
from churnwise.sources.feeds import ACCOUNT_FEED, CONTRACT_FEED
from tests import builders as b
from tests.test_ingest import acc_line, feed


def test_rejected_rows_name_the_first_rule_that_drops_them(spark):
    acc = b.accounts(spark, [{"account_id": "A1", "billing_email": "ops@one.example"}, {"account_id": "A2", "billing_email": "no-at-sign"}])
    con = b.contracts(spark, [
        {"contract_id": "C1", "account_id": "A1", "end_date": b.AS_OF},
        {"contract_id": "C2", "account_id": "A1", "end_date": None},
        {"contract_id": "C3", "account_id": "A1", "end_date": dt.date(2024, 1, 1)},
    ])
    seen = {"admin_email": "u@one.example", "user_id": "u", "event_date": b.days_ago(1)}
    ev = b.events(spark, [
        {**seen, "event_id": "kept", "ingested_at": b.T0 + dt.timedelta(days=1)},
        {**seen, "event_id": "retry"},
        {**seen, "event_id": "no-org", "org_id": None, "admin_email": "nobody"},
        {**seen, "event_id": "tomorrow", "event_date": b.AS_OF + dt.timedelta(days=1), "admin_email": "nobody"},
        {**seen, "event_id": "no-address", "admin_email": "nobody"},
        {**seen, "event_id": "stranger", "admin_email": "u@else.example"},
    ])
    tk = b.tickets(spark, [
        {"ticket_id": "T1", "requester_email": "u@one.example"}, {"ticket_id": "T2", "requester_email": None},
        {"ticket_id": "T3", "requester_email": "u@else.example"},
    ])
    bronze = {"crm_accounts": acc, "crm_contracts": con, "user_activity_events": ev, "support_tickets": tk}
    got = {r.row_key: r.reason for r in quality.silver_rejects(bronze, Silver(acc, con, ev, tk, b.AS_OF), b.AS_OF).collect()}
    assert got == {
        "A2": "bad_email", "C2": "missing_dates", "C3": "bad_period", "retry": "duplicate", "no-org": "missing_field",
        "tomorrow": "future_date", "no-address": "bad_email", "stranger": "unmatched_domain", "T2": "bad_email", "T3": "unmatched_domain",
    }


def test_junk_profile_counts_placeholders_and_padding(spark):
    table = spark.createDataFrame([(None, 1), (" N/A ", 2), ("\tx", 3), (" ok", 4)], "note string, n int")
    assert [tuple(r) for r in quality.junk_value_profile({"t": table}).collect()] == [("t", "note", 4, 1, 1, 2)]


def test_outbox_reaches_the_manager_and_routed_owners_only(spark):
    gold = spark.createDataFrame(
        [("Ana <Lima>", "Alto", Decimal("1234.99")), ("Ana <Lima>", "Medio", Decimal("1000.00")), ("Rui", "Baixo", Decimal("5.00")),
         ("Eva", "Alto", Decimal("1.00")), (None, "Alto", Decimal("10.00"))],
        "cs_owner string, risk_level string, mrr decimal(10,2)",
    )
    routes = spark.createDataFrame([(1, "Ana <Lima> = ana@x.example"), (2, "Rui=rui@x.example"), (3, "Eva=")], "line_no long, line string")
    sent = {r.recipient_email: r for r in alerts.alert_outbox(gold, routes, b.AS_OF, "boss@x.example").collect()}
    assert {k: (r.is_overall, r.cs_owner, r.n_alto, r.n_medio, r.mrr_label, r.report_stem) for k, r in sent.items()} == {
        "boss@x.example": (True, None, 3, 1, "R$ 2.245", "churn_resumo_geral_20250630"),
        "ana@x.example": (False, "Ana <Lima>", 1, 1, "R$ 2.234", "churn_ana_<lima>_20250630"),
        "rui@x.example": (False, "Rui", 0, 0, "R$ 0", "churn_rui_20250630"),
    }
    assert sent["boss@x.example"].subject == "🚨 Alerta de risco — Resumo Geral 30/06/2025"
    assert sent["ana@x.example"].subject == "🚨 Alerta de risco — Sua Carteira 30/06/2025 (1 em risco alto)"
    assert "Olá, Ana &lt;Lima&gt;!" in sent["ana@x.example"].html_body
    assert alerts.alert_outbox(gold, routes, b.AS_OF).count() == 2


def test_contract_lines_without_a_known_account(spark):
    lines = feed(spark, CONTRACT_FEED, [
        {"file_name": "c.csv", "line_no": n, "contract_id": f"C{n}", "account_id": a} for n, a in enumerate(["A1", "a1", "", "A9"], 2)
    ])
    known = b.accounts(spark, [{"account_id": "A1", "billing_email": "a@x"}])
    got = ingest.orphans(ingest.conform(lines, CONTRACT_FEED), CONTRACT_FEED, known)
    assert sorted((r.line_no, r.account_id) for r in got.collect()) == [(3, "a1"), (5, "A9")]


def test_text_that_fails_to_convert_and_missing_required_text(spark):
    lines = feed(spark, ACCOUNT_FEED, [
        # a null marker is no failure, and too large a number is counted elsewhere
        acc_line("f.csv", 2, "A1", nps_score="abc", created_date="2024-02-30", health_score="N/A", mrr="100000000"),
        acc_line("f.csv", 3, "A2", nps_score="7", company_name="N/A"),
    ])
    failed = {r.column_name: r.failed for r in ingest.type_failures(lines, ACCOUNT_FEED).collect()}
    assert failed == {"employee_count": 0, "mrr": 0, "health_score": 0, "nps_score": 1, "created_date": 1, "last_qbr_date": 0}
    missing = {r.column_name: r.nulls for r in ingest.required_nulls(lines, ACCOUNT_FEED).collect()}
    assert missing == {"company_name": 1, "billing_email": 0}


def test_owner_trend_groups_accounts_without_an_owner(spark):
    scores = spark.createDataFrame(
        [(b.AS_OF, "Ana", "Alto", Decimal("3.00")), (b.AS_OF, "Ana", "Alto", None), (b.AS_OF, None, "Medio", Decimal("9.00")),
         (b.days_ago(7), "Ana", "Baixo", Decimal("3.00"))],
        "as_of date, cs_owner string, risk_level string, mrr decimal(10,2)",
    )
    assert {tuple(r) for r in history.owner_risk_trend(scores).collect()} == {
        (b.AS_OF, "Ana", 2, 2, 0, 0, Decimal("3.00")), (b.AS_OF, None, 1, 0, 1, 0, Decimal("0.00")),
        (b.days_ago(7), "Ana", 1, 0, 0, 1, Decimal("0.00")),
    }
