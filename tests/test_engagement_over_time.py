"""Engagement at many dates, with late data and over sliding windows (all values made up)."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from churnwise.operators.active_users import active_user_trend, daily_gaps
from churnwise.operators.corrections import late_data_corrections
from churnwise.operators.renewals import engagement_at, renewal_backtest, renewal_loss_forecast
from churnwise.operators.signals import account_engagement
from churnwise.operators.silver import silver_accounts
from tests import builders as b

DAY = dt.date(2025, 5, 31)
CONTRACTS = "account_id string, end_date date, arr decimal(10,2), renewal_status string"
EVENTS = "account_id string, event_date date, user_id string"


def before(n, day=DAY):
    return day - dt.timedelta(days=n)


def test_each_date_is_scored_as_if_alone(spark):
    pick = random.Random(3)
    events = spark.createDataFrame([(pick.choice("AB"), before(int(pick.triangular(0, 130, 0))), "u") for _ in range(300)], EVENTS)
    dates = [before(n) for n in (0, 1, 29, 30, 31, 59, 60, 61, 100, 200)]
    asked = spark.createDataFrame([(a, d, i) for a in "ABC" for i, d in enumerate([*dates, dates[0]])], "account_id string, as_of date, n int")
    got = engagement_at(asked, events)
    assert got.columns == ["account_id", "as_of", "n", "events_last_30d", "events_prev_30d", "sinal_engajamento"]
    got = {(r.account_id, r.as_of, r.n): tuple(r)[3:] for r in got.collect()}
    assert len(got) == 33
    for day in dates[::3]:
        alone = {r.account_id: (r.events_last_30d, r.events_prev_30d, r.sinal_engajamento) for r in account_engagement(events.where(events.event_date <= day), day).collect()}
        for (account, as_of, _), figures in got.items():
            if as_of == day:
                assert figures == alone.get(account, (0, 0, 30))


def test_backtest_and_forecast_of_renewals(spark):
    end = dt.date(2025, 6, 30)
    # a month before the end A has 4 recent events and 4 earlier ones, B has 1 and 4, C has none
    events = spark.createDataFrame(
        [("A", before(60, end), "u")] * 4 + [("A", before(61, end), "u")] * 4 + [("B", before(60, end), "u")] + [("B", before(61, end), "u")] * 4 + [("C", end, "u")], EVENTS
    )
    ended = [
        ("A", end, "10.00", "Renewed"), ("A", end, None, "Not Renewed"), ("A", end, "5.50", "Not Renewed"), ("B", end, None, "Not Renewed"), ("C", end, "7.00", "Renewed"),
        ("A", before(-1, end), "99.00", "Not Renewed"), ("A", end, "99.00", "Pending"), ("A", end, "99.00", None), ("X", end, "99.00", "Not Renewed"),
    ]
    accounts = spark.createDataFrame([(a,) for a in "ABCD"], "account_id string")

    def contracts(rows):
        return spark.createDataFrame([(a, d, arr and Decimal(arr), s) for a, d, arr, s in rows], CONTRACTS)

    past = renewal_backtest(contracts(ended), accounts, events, before(89, end), end)
    got = {r.sinal_engajamento: tuple(r)[1:] for r in past.collect()}
    assert got == {0: (3, 2, Decimal("66.7"), Decimal("5.50")), 25: (1, 1, Decimal("100.0"), None), 30: (1, 0, Decimal("0.0"), None)}

    points = spark.createDataFrame([("A", 0), ("B", 15)], "account_id string, sinal_engajamento int")
    coming = contracts([
        ("A", dt.date(2025, 7, 1), "100.00", None), ("A", dt.date(2025, 7, 31), "10.00", "Not Renewed"), ("B", dt.date(2025, 7, 9), "50.00", "Pending"),
        ("D", dt.date(2025, 8, 9), "80.00", "Pending"), ("A", dt.date(2025, 8, 1), "40.00", "Renewed"), ("A", dt.date(2025, 8, 1), None, "Pending"),
        ("A", end, "1.00", None), ("A", dt.date(2026, 7, 1), "1.00", None), ("X", dt.date(2025, 7, 1), "1.00", None),
    ])
    got = {r.month: tuple(r)[1:] for r in renewal_loss_forecast(coming, accounts, points, past, end).collect()}
    assert got == {  # no past contract had B's points, so all five count, of which three were lost
        dt.date(2025, 7, 1): (3, Decimal("160.00"), Decimal("10.00"), pytest.approx(10 + 100 * 2 / 3 + 50 * 0.6)), dt.date(2025, 8, 1): (3, Decimal("120.00"), Decimal("0.00"), 0.0),
    }
    nothing = renewal_loss_forecast(coming, accounts, points, past.where("false"), end).collect()
    assert [r.expected_loss for r in nothing] == [None, None]


def test_late_rows_and_late_retries_change_a_past_day(spark):
    accounts = silver_accounts(b.accounts(spark, [{"account_id": k, "billing_email": f"x@{k}.example"} for k in ("a", "b", "c")]))
    noon = dt.datetime(2025, 6, 1, 12)
    late, early = noon + dt.timedelta(seconds=1), noon

    def event(event_id, account, days, when, **more):
        return {"event_id": event_id, "admin_email": f"u@{account}.example", "user_id": event_id, "event_date": before(days), "ingested_at": when, **more}

    same = {"user_id": "retried", "event_time": "09:00:00"}
    events = b.events(spark, [
        event("1", "a", 0, late), event("2", "a", 45, early), event("3", "a", 45, None),  # a was silent only because its event came late
        event("4", "b", 5, early, **same), event("5", "b", 5, late, **same),  # a retry adds nothing
        event("6", "c", 5, early, event_time="08:00:00", user_id="moved"), event("7", "b", 5, late, event_time="08:00:00", user_id="moved"),  # the last copy belongs to b
        event("8", "b", 61, late), event("9", "b", -1, late),  # outside both windows
    ])
    rows = late_data_corrections(events, accounts, DAY, noon.replace(tzinfo=dt.timezone.utc))
    assert rows.columns == ["account_id", "last_then", "prev_then", "points_then", "last_now", "prev_now", "points_now", "false_alarm"]
    assert {r.account_id: tuple(r)[1:] for r in rows.collect()} == {
        "a": (0, 2, 30, 1, 2, 15, True), "b": (1, 0, 0, 2, 0, 0, False), "c": (1, 0, 0, 0, 0, 30, False),
    }


def test_daily_summaries_answer_every_window(spark):
    pick = random.Random(5)
    visits = {(pick.choice("AB"), before(pick.randrange(0, 150)), f"u{pick.randrange(12)}") for _ in range(150)} | {("C", before(140), "u"), ("D", before(3), None)}
    events = spark.createDataFrame([*visits, *list(visits)[:20]], EVENTS)
    trend = active_user_trend(events.select("account_id").distinct(), daily_gaps(events), before(40), DAY, (0, 7, 90))
    assert trend.columns == ["account_id", "day", "users_0d", "users_7d", "users_90d"]
    got = {(r.account_id, r.day): tuple(r)[2:] for r in trend.collect()}
    assert got == {
        (a, before(n)): tuple(float(len({u for x, d, u in visits if x == a and u and before(n + w) <= d <= before(n)})) for w in (0, 7, 90))
        for a in "ABCD" for n in range(41)
    }
