"""Scores at many dates equal the gold score computed separately at each date."""

import datetime as dt

from churnwise.operators import history as hist
from churnwise.plans import jobs
from churnwise.plans.context import gold, silver
from tests.helpers import as_multiset


def test_multi_date_scores_equal_single_date_gold(spark, sf_small):
    dates = [dt.date(2025, 3, 31), dt.date(2025, 5, 4), dt.date(2025, 6, 1), dt.date(2025, 6, 30)]
    many = hist.scores_at(silver(spark, sf_small, max(dates)), dates).collect()
    for d in dates:
        single = gold(spark, sf_small, d).drop("scored_at").collect()
        assert as_multiset(single) == as_multiset([r[1:] for r in many if r.as_of == d]), d


def test_default_date_lists():
    assert hist.DEFAULT_BACKFILL_DATES[0] == dt.date(2025, 1, 31) and hist.DEFAULT_BACKFILL_DATES[-1] == dt.date(2025, 6, 30)
    assert len(hist.DEFAULT_BACKFILL_DATES) == 6
    assert hist.DEFAULT_TREND_DATES[0] == dt.date(2025, 4, 6) and hist.DEFAULT_TREND_DATES[-1] == dt.date(2025, 6, 29)
    assert all(d.weekday() == 6 for d in hist.DEFAULT_TREND_DATES)


def test_transitions_are_level_changes(spark, sf_small):
    rows = jobs.risk_level_transitions(spark, sf_small).collect()
    assert all(r.level_from != r.level_to for r in rows)
    assert all((r.level_from is None) == (r.score_from is None) for r in rows)
