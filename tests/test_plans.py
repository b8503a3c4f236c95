"""Physical plan checks: no Python in the score, pruned scans, a broadcast rank."""

from churnwise.operators.silver import silver_accounts, silver_events
from churnwise.plans.context import gold
from tests import builders as b


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_is_jvm_only_and_ranks_by_broadcast(spark, sf_small):
    text = plan_text(gold(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in text


def test_event_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(gold(spark, sf_small))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "event_id" in line]
    assert scans and all("session_id" not in s and "duration_sec" not in s for s in scans)


def test_events_are_cased_once_and_stay_in_place_for_few_accounts(spark):
    accounts = silver_accounts(b.accounts(spark, [{"account_id": "A1", "billing_email": "x@one.example"}]))
    events = b.events(spark, [{"event_id": "e1", "admin_email": "u@one.example", "user_id": "u", "event_date": b.AS_OF, "feature_module": "user-MANAGEMENT"},
                              {"event_id": "e2", "admin_email": "u@one.example", "user_id": "v", "event_date": b.AS_OF, "feature_module": " N/A "}])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the accounts were too large for it
    try:
        found = silver_events(events, accounts, b.AS_OF, few_accounts=True)
        text = found._jdf.queryExecution().toString()
        assert {(r.event_id, r.account_id, r.feature_module) for r in found.collect()} == {("e1", "A1", "User-Management"), ("e2", "A1", None)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    optimized, physical = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")
    assert optimized.count("regexp_extract_all") == 1
    assert "BroadcastHashJoin" in physical and "SortMergeJoin" not in physical
