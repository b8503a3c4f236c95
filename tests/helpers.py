"""Comparison helpers: a DataFrame against a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

TABLES = (
    "crm_accounts", "crm_contracts", "user_activity_events", "support_tickets",
    "account_feed", "contract_feed", "event_feed", "ticket_feed", "owner_routes",
)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return rows, [d[0] for d in con.description]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, data_dir: str, sql: str):
    rows, cols = duck_rows(data_dir, sql)
    assert df.columns == cols
    got = as_multiset(df.collect())
    want = as_multiset(rows)
    assert got == want, f"only in Spark: {list((got - want).elements())[:3]}; only in DuckDB: {list((want - got).elements())[:3]}"
