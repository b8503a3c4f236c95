"""Reports over five scored accounts, with every figure worked out by hand (all values made up)."""

from decimal import Decimal as D

import pytest

from churnwise.operators import alerts, quality, reports
from churnwise.operators.silver import Silver
from tests import builders as b

GOLD = (
    "risk_rank long, account_id string, company_name string, cs_owner string, segment string, plan string, mrr decimal(10,2), crm_status string, risk_level string, "
    "churn_score int, sinal_engajamento int, sinal_suporte int, sinal_contrato int, sinal_crm int, has_overdue boolean, contract_expiring_soon boolean, "
    "health_score int, nps_score int, events_last_30d long"
)
ROWS = [
    (5, "A5", "Echo", "Rui", "SMB", "Pro", None, "Active", "Baixo", 0, 0, 0, 0, 0, False, False, 90, 9, 5),
    (3, "A4", "Delta", "Rui", "SMB", "Basic", D("0.00"), "Active", "Medio", 35, 0, 20, 10, 5, False, False, None, 9, 5),
    (3, "A3", "Cargo", "Ana", "SMB", "Pro", D("50.05"), "At Risk", "Medio", 35, 30, 0, 0, 5, False, False, 60, 9, 0),
    (2, "A2", "Bravo", None, None, "Pro", None, "Active", "Alto", 61, 25, 15, 15, 6, True, False, 60, None, 1),
    (1, "A1", "Alpha", "Ana", "SMB", "Pro", D("100.00"), "Active", "Alto", 100, 30, 30, 35, 25, True, True, 10, 0, 0),
]


@pytest.fixture(scope="module")
def gold(spark):
    return spark.createDataFrame(ROWS, GOLD).repartition(3).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_high_risk_accounts_and_score_feed(gold):
    assert rows(reports.high_risk_accounts(gold)) == [
        (1, "Alpha", "Ana", "Pro", D("100.00"), "Alto", 100, 30, 30, 35, 25), (2, "Bravo", None, "Pro", None, "Alto", 61, 25, 15, 15, 6)
    ]
    feed = rows(reports.score_feed(gold))
    assert [r[:2] for r in feed] == [(1, "A1"), (2, "A2"), (3, "A3"), (3, "A4"), (5, "A5")]
    assert feed[2] == (3, "A3", "Cargo", "Pro", D("50.05"), "At Risk", "Ana", "Medio", 35, 30, 0, 0, 5, False, False, 60, 9)


def test_revenue_at_risk_and_shares_of_the_total(spark, gold):
    # of 150.05 in all; a level without any known revenue comes first and has no share
    assert rows(reports.revenue_at_risk(gold)) == [("Baixo", 1, None, None), ("Alto", 2, D("100.00"), D("66.6")), ("Medio", 2, D("50.05"), D("33.4"))]
    parts = spark.createDataFrame([("a", D("1.00")), ("b", D("-1.00"))], "k string, v decimal(20,2)")
    assert rows(reports.share_of_total(parts, "v", "share").orderBy("k")) == [("a", D("1.00"), None), ("b", D("-1.00"), None)]
    eighths = spark.createDataFrame([("a", D("1.00")), ("b", D("799.00"))], "k string, v decimal(20,2)")
    assert rows(reports.share_of_total(eighths, "v", "share").orderBy("k").select("share")) == [(D("0.1"),), (D("99.9"),)]  # 0.125 and 99.875


def test_segment_and_plan_mix(gold):
    assert rows(reports.segment_plan_risk(gold)) == [
        ("SMB", "Pro", 3, 1, 1, 1, D("33.3")), ("SMB", "Basic", 1, 0, 1, 0, D("0.0")), (None, "Pro", 1, 1, 0, 0, D("100.0"))
    ]


def test_signal_contribution(gold):
    def tenths(*values):
        return tuple(v if v is None else D(v) for v in values)

    assert rows(reports.signal_contribution(gold)) == [
        ("Alto", 2, *tenths("27.5", "22.5", "25.0", "15.5", "80.5", "34.2", "28.0", "31.1", "19.3")),
        ("Medio", 2, *tenths("15.0", "10.0", "5.0", "5.0", "35.0", "42.9", "28.6", "14.3", "14.3")),
        ("Baixo", 1, *tenths("0.0", "0.0", "0.0", "0.0", "0.0", None, None, None, None)),
    ]


def test_level_summary(gold):
    assert {r[1]: (r[0], *r[2:]) for r in rows(alerts.level_summary(gold))} == {
        None: (True, 2, 2, 1, D("100.00"), D("50.05"), D("0.00")), "Ana": (False, 1, 1, 0, D("100.00"), D("50.05"), D("0.00")), "Rui": (False, 0, 1, 1, D("0.00"), D("0.00"), D("0.00"))
    }
    assert rows(alerts.level_summary(gold.where("false"))) == [(True, None, 0, 0, 0, D("0.00"), D("0.00"), D("0.00"))]


def test_portfolio_rows(gold):
    found = alerts.portfolio_rows(gold).collect()
    assert [(r.is_overall, r.report_owner, r.risk_rank, r.account_id, r.cs_owner) for r in found] == [
        (True, None, 1, "A1", "Ana"), (True, None, 2, "A2", None), (True, None, 3, "A3", "Ana"), (True, None, 3, "A4", "Rui"), (True, None, 5, "A5", "Rui"),
        (False, "Ana", 1, "A1", None), (False, "Ana", 3, "A3", None), (False, "Rui", 3, "A4", None), (False, "Rui", 5, "A5", None),
    ]
    assert [r.suggested_actions for r in found] == [None] * 5 + [
        "Agendar check-in de engajamento\nEscalar tickets criticos\nContatar financeiro (overdue)\nIniciar renovacao contratual\nPesquisa de satisfacao (NPS/Health)",
        "Agendar check-in de engajamento", "Escalar tickets criticos", "Monitorar",
    ]
    assert (found[7].company_name, found[7].plan, found[7].mrr, found[7].churn_score, found[7].risk_level, found[7].sinal_suporte) == ("Delta", "Basic", D("0.00"), 35, "Medio", 20)


def test_layer_row_counts(spark):
    accounts = b.accounts(spark, [{"account_id": "A1", "billing_email": "a@one.example"}, {"account_id": "A2", "billing_email": "none"}])
    contracts = b.contracts(spark, [{"contract_id": str(i), "account_id": "A1", "end_date": b.AS_OF} for i in range(3)])
    events = b.events(spark, [{"event_id": str(i), "admin_email": e, "user_id": "u", "event_date": b.AS_OF} for i, e in enumerate(["x@one.example"] * 3 + ["x@two.example"])])
    tickets = b.tickets(spark, [{"ticket_id": str(i), "requester_email": "x@one.example"} for i in range(2)])
    counts = quality.layer_row_counts(Silver(accounts, contracts, events, tickets, b.AS_OF))
    assert rows(counts) == [("crm_accounts", 1), ("crm_contracts", 3), ("user_activity_events", 1), ("support_tickets", 2)]
