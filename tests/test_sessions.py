"""Two-phase sessionization against hand-worked sessions, including one that
crosses midnight (events made up for the test)."""

import datetime as dt

from churnwise.streaming.activity import daily_counts, sessionize


def test_sessions_split_on_gap_and_merge_across_midnight(spark):
    d1, d2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    rows = [
        ("A", "u", d1, "10:00:00"), ("A", "u", d1, "10:30:00"), ("A", "u", d1, "11:00:01"),
        ("A", "u", d1, "23:50:00"), ("A", "u", d2, "00:10:00"), ("A", "u", d2, "00:10:00"),
        ("A", "v", d1, "10:00:00"), ("A", None, d1, "10:00:00"), ("A", "u", d2, None),
    ]
    df = spark.createDataFrame(rows, "account_id string, user_id string, event_date date, event_time string")
    got = sorted((r.user_id, r.session_start, r.session_end, r.events) for r in sessionize(df).collect())
    t = dt.datetime
    assert got == [
        ("u", t(2025, 6, 1, 10, 0), t(2025, 6, 1, 10, 30), 2),
        ("u", t(2025, 6, 1, 11, 0, 1), t(2025, 6, 1, 11, 0, 1), 1),
        ("u", t(2025, 6, 1, 23, 50), t(2025, 6, 2, 0, 10), 3),
        ("v", t(2025, 6, 1, 10, 0), t(2025, 6, 1, 10, 0), 1),
    ]


def test_daily_counts(spark):
    d1 = dt.date(2025, 6, 1)
    df = spark.createDataFrame([("A", d1, "u"), ("A", d1, "u"), ("A", d1, None), ("B", d1, "x")], "account_id string, event_date date, user_id string")
    got = sorted((r.account_id, r.events, r.active_users) for r in daily_counts(df).collect())
    assert got == [("A", 3, 1), ("B", 1, 1)]
