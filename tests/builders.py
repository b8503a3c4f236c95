"""Small hand-built bronze tables for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from churnwise.sources.tables import ACCOUNTS, CONTRACTS, EVENTS, TICKETS

AS_OF = dt.date(2025, 6, 30)
T0 = dt.datetime(2025, 6, 1, 3, 0, 0)


def _rows(schema, rows):
    names = [f.name for f in schema.fields]
    return [tuple(r.get(n) for n in names) for r in rows]


def accounts(spark, rows):
    base = {"company_name": "Acme", "status": "Active", "cs_owner": "Ana Lima", "ingested_at": T0}
    return spark.createDataFrame(_rows(ACCOUNTS, [{**base, **r} for r in rows]), ACCOUNTS)


def contracts(spark, rows):
    base = {"start_date": dt.date(2024, 1, 1), "renewal_status": "Renewed", "payment_status": "Current", "ingested_at": T0}
    return spark.createDataFrame(_rows(CONTRACTS, [{**base, **r} for r in rows]), CONTRACTS)


def events(spark, rows):
    base = {"org_id": "org-1", "event_type": "login", "event_time": "10:00:00", "ingested_at": T0}
    return spark.createDataFrame(_rows(EVENTS, [{**base, **r} for r in rows]), EVENTS)


def tickets(spark, rows):
    base = {"org_id": 1, "priority": "Low", "status": "Resolved", "reopened": False, "ingested_at": T0}
    return spark.createDataFrame(_rows(TICKETS, [{**base, **r} for r in rows]), TICKETS)


def days_ago(n: int) -> dt.date:
    return AS_OF - dt.timedelta(days=n)
