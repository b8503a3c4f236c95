"""Feed validation and upsert on hand-built feed lines (all made up for the tests)."""

import datetime as dt
from decimal import Decimal

from churnwise.operators import ingest
from churnwise.plans.ingest_run import ingest_in_memory
from churnwise.sources.feeds import ACCOUNT_FEED, CONTRACT_FEED, feed_schema
from tests import builders as b

LOADED = dt.datetime(2025, 7, 2, 0, 0, 0)


def feed(spark, spec, rows):
    schema = feed_schema(spec)
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def acc_line(f, n, key, **kw):
    base = {"file_name": f, "line_no": n, "account_id": key, "company_name": "Co", "billing_email": "a@x.example"}
    return {**base, **kw}


def test_reader_null_markers_reject_but_junk_loads(spark):
    lines = [acc_line("f1.csv", 2, "A1", company_name="N/A"), acc_line("f2.csv", 2, "A2", company_name="--")]
    load = ingest.FeedLoad(feed(spark, ACCOUNT_FEED, lines), ACCOUNT_FEED, b.accounts(spark, []), None, LOADED)
    status = {r.file_name: r.status for r in load.ledger.collect()}
    assert status == {"f1.csv": "rejected", "f2.csv": "loaded"}
    assert [r.company_name for r in load.result().collect()] == ["--"]


def test_duplicate_keys_reject_the_whole_file(spark):
    lines = [acc_line("f1.csv", i + 2, k) for i, k in enumerate(["a", "a", "a", "b"])]
    v = ingest.key_violations(feed(spark, ACCOUNT_FEED, lines), ACCOUNT_FEED).first()
    assert (v.null_keys, v.duplicate_keys) == (0, 2)
    load = ingest.FeedLoad(feed(spark, ACCOUNT_FEED, lines), ACCOUNT_FEED, b.accounts(spark, []), None, LOADED)
    assert load.ledger.first().status == "rejected"
    assert load.result().count() == 0


def test_overflow_rejects(spark):
    lines = [acc_line("f1.csv", 2, "A1", mrr="100000000")]
    load = ingest.FeedLoad(feed(spark, ACCOUNT_FEED, lines), ACCOUNT_FEED, b.accounts(spark, []), None, LOADED)
    r = load.ledger.first()
    assert r.status == "rejected" and "overflow" in r.reason


def test_upsert_overwrites_present_columns_keeps_the_rest(spark):
    bronze = b.accounts(spark, [{"account_id": "A1", "billing_email": "old@x", "segment": "SMB", "plan": "Growth", "mrr": Decimal("5.00")}])
    lines = [
        # plan is present in the file but empty on this line: the NULL overwrites
        acc_line("f1.csv", 2, "A1", plan="", mrr="7.5"),
        acc_line("f1.csv", 3, "A2", plan="Starter"),
    ]
    load = ingest.FeedLoad(feed(spark, ACCOUNT_FEED, lines), ACCOUNT_FEED, bronze, None, LOADED)
    rows = {r.account_id: r for r in load.result().collect()}
    a1 = rows["A1"]
    assert a1.plan is None and a1.mrr == Decimal("7.50") and a1.segment == "SMB" and a1.ingested_at == b.T0
    assert rows["A2"].ingested_at == LOADED and rows["A2"].segment is None
    changes = load.changes().first()
    assert (changes.inserted, changes.changed, changes.unchanged) == (1, 1, 0)


def test_later_file_wins_and_rerun_changes_nothing(spark):
    bronze = b.accounts(spark, [])
    lines = [acc_line("f1.csv", 2, "A1", plan="Growth"), acc_line("f2.csv", 2, "A1", plan="Starter")]
    first = ingest.FeedLoad(feed(spark, ACCOUNT_FEED, lines), ACCOUNT_FEED, bronze, None, LOADED).result()
    assert first.first().plan == "Starter"
    again = ingest.FeedLoad(feed(spark, ACCOUNT_FEED, lines), ACCOUNT_FEED, first, None, LOADED + dt.timedelta(days=1)).result()
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_unknown_account_rejects_contracts_only(spark):
    accounts = b.accounts(spark, [{"account_id": "A1", "billing_email": "a@x"}])
    contracts = b.contracts(spark, [])
    cfeed = feed(spark, CONTRACT_FEED, [
        {"file_name": "c1.csv", "line_no": 2, "contract_id": "C1", "account_id": "A1"},
        {"file_name": "c2.csv", "line_no": 2, "contract_id": "C2", "account_id": "NOPE"},
    ])
    afeed = feed(spark, ACCOUNT_FEED, [acc_line("a1.csv", 2, "A2")])
    out, ledger = ingest_in_memory({"crm_accounts": accounts, "crm_contracts": contracts}, {"account_feed": afeed, "contract_feed": cfeed}, LOADED)
    status = {r.file_name: r.status for r in ledger.collect()}
    assert status == {"a1.csv": "loaded", "c1.csv": "loaded", "c2.csv": "rejected"}
    assert {r.contract_id for r in out["crm_contracts"].collect()} == {"C1"}
    assert {r.account_id for r in out["crm_accounts"].collect()} == {"A1", "A2"}


def test_conform_types(spark):
    lines = [acc_line("f1.csv", 2, "A1", employee_count="3479.0", health_score="7.5", nps_score="abc", created_date="2024-02-30",
                      last_qbr_date="2025-01-01 00:00:00")]
    r = ingest.conform(feed(spark, ACCOUNT_FEED, lines), ACCOUNT_FEED).first()
    assert (r.employee_count, r.health_score, r.nps_score, r.created_date, r.last_qbr_date, r.overflow) == (
        "3479", 8, None, None, dt.date(2025, 1, 1), False)
