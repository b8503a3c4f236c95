"""Bad feed lines are set aside alone, and overwritten account states stay known (all values made up)."""

from decimal import Decimal

from churnwise.operators.ingest import FeedLoad
from churnwise.operators.repair import bad_lines
from churnwise.operators.versions import row_versions
from churnwise.sources.feeds import ACCOUNT_FEED, EVENT_FEED
from tests import builders as b
from tests.test_ingest import LOADED, acc_line, feed


def reasons(df):
    return {(r.file_name, r.line_no): (r.row_key, r.reason) for r in df.collect()}


def test_the_first_fault_of_a_line_counts(spark):
    lines = feed(spark, ACCOUNT_FEED, [
        acc_line("a", 2, "A1"), acc_line("a", 3, "NULL", company_name=""), acc_line("a", 4, "A1", mrr="1e12"), acc_line("a", 5, "A2", billing_email="N/A", mrr="1e12"),
        acc_line("a", 6, "A3", mrr="1e12"), acc_line("a", 7, "A2"), acc_line("a", 8, "a1"), acc_line("b", 9, "A1"), acc_line("b", 10, None), acc_line("b", 11, None),
    ])
    assert reasons(bad_lines(lines, ACCOUNT_FEED, None)) == {
        ("a", 3): (None, "missing_key"), ("a", 4): ("A1", "duplicate_key"), ("a", 5): ("A2", "missing_required"), ("a", 6): ("A3", "overflow"),
        ("a", 7): ("A2", "duplicate_key"), ("b", 10): (None, "missing_key"), ("b", 11): (None, "missing_key"),
    }
    event = {"file_name": "e", "org_id": "o", "admin_email": "a@x.example"}
    events = feed(spark, EVENT_FEED, [{**event, "line_no": n, "event_id": str(n), "event_time": t} for n, t in ((2, "25:61:00"), (3, "10:00:00"), (4, ""))])
    assert reasons(bad_lines(events, EVENT_FEED, None)) == {("e", 2): ("2", "bad_time")}


def test_versions_begin_with_the_files_that_change_something(spark):
    bronze = b.accounts(spark, [{"account_id": k, "billing_email": "a@x.example", "plan": "Growth", "mrr": Decimal("5.00"), "company_name": "Co", "status": None, "cs_owner": None}
                                for k in ("A1", "A2", "A3")])
    lines = feed(spark, ACCOUNT_FEED, [
        acc_line("f1", 2, "A1", plan="Growth", mrr="5"), acc_line("f1", 3, "A2", plan=""), acc_line("f1", 4, "A9", plan="growth"),
        acc_line("f2", 2, "A2", segment="SMB"), acc_line("f3", 2, "A2", segment="SMB"), acc_line("f3", 3, "A9", segment=""),
        acc_line("f4", 2, "A2", mrr="1e12"), acc_line("f5", 2, "A9", plan="Growth"),
    ])
    load = FeedLoad(lines, ACCOUNT_FEED, bronze, None, LOADED)
    versions = row_versions(bronze, load.updates, ACCOUNT_FEED)
    got = {(r.account_id, r.version): (r.from_file, r.to_file, r.plan, r.mrr and str(r.mrr), r.segment) for r in versions.collect()}
    assert got == {
        ("A1", 1): (None, None, "Growth", "5.00", None),
        # f1 names plan and mrr, so A2 loses both; f2 lacks them
        ("A2", 1): (None, "f1", "Growth", "5.00", None), ("A2", 2): ("f1", "f2", None, None, None), ("A2", 3): ("f2", None, None, None, "SMB"),
        ("A3", 1): (None, None, "Growth", "5.00", None),
        ("A9", 1): ("f1", "f5", "growth", None, None), ("A9", 2): ("f5", None, "Growth", None, None),
    }
    columns = ACCOUNT_FEED.columns
    current = versions.where("to_file IS NULL").select(columns)
    assert sorted(map(str, current.collect())) == sorted(map(str, load.result().select(columns).collect()))
