"""Signals, score, level, rank and actions on hand-built accounts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnwise.operators import reports, signals
from churnwise.operators.score import churn_score, risk_level, risk_rank
from churnwise.operators.silver import resolve_identity, silver_accounts, silver_contracts, silver_events, silver_tickets
from tests import builders as b


def engagement_for(spark, last, prev):
    rows = [{"event_id": f"e{i}", "admin_email": "x@a.example", "user_id": f"u{i}", "event_date": b.days_ago(1)} for i in range(last)]
    rows += [{"event_id": f"p{i}", "admin_email": "x@a.example", "user_id": f"u{i}", "event_date": b.days_ago(45)} for i in range(prev)]
    rows.append({"event_id": "old", "admin_email": "x@a.example", "user_id": "old", "event_date": b.days_ago(200)})
    acc = silver_accounts(b.accounts(spark, [{"account_id": "A1", "billing_email": "x@a.example"}]))
    ev = silver_events(b.events(spark, rows), acc, b.AS_OF)
    return signals.account_engagement(ev, b.AS_OF).first()


@pytest.mark.parametrize(
    "last,prev,change,points",
    [(0, 0, Decimal("-100.0"), 30), (5, 0, Decimal("0.0"), 0), (0, 4, Decimal("-100.0"), 30), (1, 4, Decimal("-75.0"), 25),
     (2, 4, Decimal("-50.0"), 15), (3, 4, Decimal("-25.0"), 0)],
)
def test_engagement_change_and_points(spark, last, prev, change, points):
    r = engagement_for(spark, last, prev)
    assert (r.events_last_30d, r.events_prev_30d) == (last, prev)
    assert r.engagement_change_pct == change
    assert r.sinal_engajamento == points


def test_engagement_windows_are_uneven(spark):
    acc = silver_accounts(b.accounts(spark, [{"account_id": "A1", "billing_email": "x@a.example"}]))
    rows = [{"event_id": f"e{d}", "admin_email": "x@a.example", "user_id": "u", "event_date": b.days_ago(d), "event_time": f"0{i}:00:00"}
            for i, d in enumerate((30, 31, 60, 61))]
    r = signals.account_engagement(silver_events(b.events(spark, rows), acc, b.AS_OF), b.AS_OF).first()
    assert (r.events_last_30d, r.events_prev_30d) == (1, 2)


def test_exact_change_rounding(spark):
    df = spark.createDataFrame([(103, 80), (57, 80)], "l long, p long")
    got = [r[0] for r in df.select(signals.engagement_change(F.col("l"), F.col("p"))).collect()]
    assert got == [Decimal("28.8"), Decimal("-28.8")]


@pytest.mark.parametrize("crit,reop,points", [(0, 1, 3), (1, 0, 15), (2, 2, 20), (3, 2, 30)])
def test_support_points(spark, crit, reop, points):
    df = spark.createDataFrame([(crit, reop)], "c long, r long")
    assert df.select(signals.support_points(F.col("c"), F.col("r"))).first()[0] == points


def test_contract_flags_three_valued(spark):
    rows = [
        {"contract_id": "C1", "account_id": "A", "end_date": b.AS_OF - dt.timedelta(days=1), "renewal_status": "Pending"},
        {"contract_id": "C2", "account_id": "B", "end_date": b.AS_OF, "renewal_status": "Pending"},
        {"contract_id": "C3", "account_id": "C", "end_date": b.AS_OF + dt.timedelta(days=30), "renewal_status": "Pending"},
        {"contract_id": "C4", "account_id": "D", "end_date": b.AS_OF + dt.timedelta(days=31), "renewal_status": "Pending"},
        {"contract_id": "C5", "account_id": "E", "end_date": b.AS_OF + dt.timedelta(days=10), "renewal_status": None},
        {"contract_id": "C6", "account_id": "F", "end_date": b.AS_OF + dt.timedelta(days=10), "renewal_status": "Not Renewed",
         "payment_status": "Overdue"},
    ]
    flags = signals.account_contract_flags(silver_contracts(b.contracts(spark, rows), b.AS_OF))
    got = {r.account_id: (r.contract_expiring_soon, r.sinal_contrato) for r in flags.collect()}
    assert got == {"A": (False, 0), "B": (True, 10), "C": (True, 10), "D": (False, 0), "E": (None, 0), "F": (True, 35)}


@pytest.mark.parametrize("health,nps,points", [(29, 3, 25), (30, 4, 15), (50, 6, 10), (70, 7, 0), (None, None, 5)])
def test_crm_points(spark, health, nps, points):
    acc = silver_accounts(b.accounts(spark, [{"account_id": "A", "billing_email": "a@x", "health_score": health, "nps_score": nps}]))
    assert signals.crm_signal(acc).first().sinal_crm == points


@pytest.mark.parametrize("score,level", [(34, "Baixo"), (35, "Medio"), (59, "Medio"), (60, "Alto"), (100, "Alto")])
def test_risk_levels(spark, score, level):
    assert spark.createDataFrame([(score,)], "s int").select(risk_level(F.col("s"))).first()[0] == level


def test_histogram_rank_equals_window_rank(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("account_id"), ((F.col("id") * 37) % 101).cast("int").alias("churn_score"))
    ours = {r.account_id: r.risk_rank for r in risk_rank(df).collect()}
    ref = {r.account_id: r.r for r in df.select("account_id", F.rank().over(Window.orderBy(F.desc("churn_score"))).alias("r")).collect()}
    assert ours == ref
    ties = spark.createDataFrame([("a", 80), ("b", 80), ("c", 70)], "account_id string, churn_score int")
    assert sorted((r.account_id, r.risk_rank) for r in risk_rank(ties).collect()) == [("a", 1), ("b", 1), ("c", 3)]


def scenario(spark):
    acc = b.accounts(spark, [
        # high risk: no events, one critical open ticket, overdue not-renewed contract, poor health
        {"account_id": "A1", "billing_email": "ops@one.example", "mrr": Decimal("100.00"), "health_score": 20, "nps_score": 2},
        # no events, tickets or contracts at all
        {"account_id": "A2", "billing_email": "ops@two.example", "mrr": None, "health_score": 90, "nps_score": 9, "cs_owner": None},
        # shares a domain with A4; A3 is the smaller id and receives the activity
        {"account_id": "A3", "billing_email": "x@shared.example", "mrr": Decimal("50.00"), "health_score": 80, "nps_score": 8},
        {"account_id": "A4", "billing_email": "y@Shared.Example", "mrr": Decimal("60.00"), "health_score": 80, "nps_score": 8, "status": "at risk"},
        {"account_id": "A5", "billing_email": "no-at-sign", "mrr": Decimal("1.00")},
        {"account_id": "A6", "billing_email": "z@churned.example", "status": "Churned"},
    ])
    con = b.contracts(spark, [
        {"contract_id": "C1", "account_id": "A1", "end_date": b.AS_OF + dt.timedelta(days=10), "renewal_status": "Not Renewed",
         "payment_status": "Overdue"},
    ])
    ev = b.events(spark, [
        {"event_id": "e1", "admin_email": "u@shared.example", "user_id": "u1", "event_date": b.days_ago(3)},
        {"event_id": "e2", "admin_email": "u@shared.example", "user_id": "u1", "event_date": b.days_ago(3), "event_type": "Login"},
        # an SDK retry: same raw key, later load wins
        {"event_id": "e3", "admin_email": "u@shared.example", "user_id": "u1", "event_date": b.days_ago(3),
         "ingested_at": b.T0 + dt.timedelta(days=1)},
        {"event_id": "e4", "admin_email": "u@sub.shared.example", "user_id": "u9", "event_date": b.days_ago(3)},
        {"event_id": "e5", "admin_email": "u@shared.example", "user_id": "u2", "event_date": b.AS_OF + dt.timedelta(days=1)},
        {"event_id": "e6", "admin_email": "u@shared.example", "user_id": "u2", "event_date": b.days_ago(40)},
    ])
    tk = b.tickets(spark, [
        {"ticket_id": "T1", "requester_email": "ops@one.example", "priority": " critical", "status": "open", "created_date": b.days_ago(100),
         "satisfaction": 9},
        {"ticket_id": "T2", "requester_email": "ops@one.example", "created_date": b.days_ago(10), "satisfaction": 2, "reopened": True},
        {"ticket_id": "T3", "requester_email": "ops@one.example", "created_date": b.days_ago(20), "satisfaction": 3},
    ])
    return acc, con, ev, tk


def test_churn_score_end_to_end(spark):
    acc, con, ev, tk = scenario(spark)
    gold = churn_score(acc, con, ev, tk, b.AS_OF)
    rows = {r.account_id: r for r in gold.collect()}
    assert set(rows) == {"A1", "A2", "A3", "A4"}
    a1 = rows["A1"]
    assert (a1.sinal_engajamento, a1.sinal_suporte, a1.sinal_contrato, a1.sinal_crm) == (30, 18, 35, 25)
    assert (a1.churn_score, a1.risk_level, a1.risk_rank) == (100, "Alto", 1)
    assert a1.avg_csat_90d == Decimal("2.5") and a1.open_critical_tickets == 1
    a2 = rows["A2"]
    assert a2.engagement_change_pct is None and a2.sinal_engajamento == 30 and a2.has_overdue is False
    a3 = rows["A3"]
    assert (a3.events_last_30d, a3.active_users_30d) == (2, 1)
    assert a3.engagement_change_pct == Decimal("100.0") and a3.sinal_engajamento == 0
    assert rows["A4"].crm_status == "At Risk" and rows["A4"].events_last_30d == 0
    order = [r.account_id for r in gold.collect()]
    assert order[0] == "A1"


def test_silver_events_dedup_and_domain_choice(spark):
    acc, con, ev, tk = scenario(spark)
    sa = silver_accounts(acc)
    se = {r.event_id: r.account_id for r in silver_events(ev, sa, b.AS_OF).collect()}
    assert se == {"e2": "A3", "e3": "A3", "e6": "A3"}
    st = silver_tickets(tk, sa)
    assert {r.ticket_id: (r.priority, r.status, r.satisfaction) for r in st.collect()}["T1"] == ("Critical", "Open", None)


def test_suggested_actions_order_and_default(spark):
    df = spark.createDataFrame(
        [("A", 30, 15, True, True, 10), ("B", 0, 0, False, False, 0)],
        "account_id string, sinal_engajamento int, sinal_suporte int, has_overdue boolean, contract_expiring_soon boolean, sinal_crm int",
    )
    got = {r.account_id: r.suggested_actions for r in reports.suggested_actions(df).collect()}
    assert got["A"].split("\n") == [
        "Agendar check-in de engajamento", "Escalar tickets criticos", "Contatar financeiro (overdue)",
        "Iniciar renovacao contratual", "Pesquisa de satisfacao (NPS/Health)",
    ]
    assert got["B"] == "Monitorar"


def test_owner_ranking_puts_owners_without_high_risk_first(spark):
    acc, con, ev, tk = scenario(spark)
    ranking = reports.owner_ranking(churn_score(acc, con, ev, tk, b.AS_OF)).collect()
    assert ranking[0].mrr_em_risco is None
    assert [r.cs_owner for r in ranking] == [None, "Ana Lima"]


def test_a_domain_with_most_events_is_split_over_tasks(spark):
    accounts = spark.createDataFrame([(f"A{i}", f"d{i}.example") for i in range(40)], "account_id string, email_domain string")
    events = spark.range(0, 40_000, 1, 8).selectExpr("id", "concat('x@d', if(id % 4 = 0, id % 40, 1), '.example') AS admin_email")
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        linked = resolve_identity(events, "admin_email", accounts)
        assert len(linked.collect()) == 40_000
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
