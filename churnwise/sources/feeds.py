"""Raw feed specifications and readers.

A feed holds the data lines of CSV files: ``file_name``, ``line_no`` and one
text column per CSV column. Feeds can come from a table of lines (Parquet) or
straight from a folder of CSV files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnwise.sources.tables import BRONZE_SCHEMAS, read_table


@dataclass(frozen=True)
class FeedSpec:
    """What a feed loads into: its table, key, required columns and typed columns.

    ``types`` maps a column to how its text is read: ``decimal``, ``int``,
    ``date``, ``bool``, ``whole`` (a number kept as whole-number text) or
    ``time`` (text checked as a clock time).
    """

    feed: str
    table: str
    key: str
    required: tuple
    types: dict
    parent: tuple | None = None  # (column, parent table) foreign key

    @property
    def schema(self) -> T.StructType:
        return BRONZE_SCHEMAS[self.table]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if f.name != "ingested_at"]

    @property
    def typed_columns(self) -> list[str]:
        return [c for c in self.columns if c in self.types]


ACCOUNT_FEED = FeedSpec(
    feed="account_feed",
    table="crm_accounts",
    key="account_id",
    required=("company_name", "billing_email"),
    types={
        "employee_count": "whole", "mrr": "decimal", "health_score": "int", "nps_score": "int",
        "created_date": "date", "last_qbr_date": "date",
    },
)
CONTRACT_FEED = FeedSpec(
    feed="contract_feed",
    table="crm_contracts",
    key="contract_id",
    required=("account_id",),
    types={"start_date": "date", "end_date": "date", "arr": "decimal", "auto_renew": "bool"},
    parent=("account_id", "crm_accounts"),
)
EVENT_FEED = FeedSpec(
    feed="event_feed",
    table="user_activity_events",
    key="event_id",
    required=("org_id", "admin_email"),
    types={"event_date": "date", "duration_sec": "int", "event_time": "time"},
)
TICKET_FEED = FeedSpec(
    feed="ticket_feed",
    table="support_tickets",
    key="ticket_id",
    required=("org_id", "requester_email"),
    types={
        "org_id": "int", "created_date": "date", "resolved_date": "date", "resolution_days": "int",
        "satisfaction": "int", "reopened": "bool",
    },
)
FEEDS = (ACCOUNT_FEED, CONTRACT_FEED, EVENT_FEED, TICKET_FEED)
FEED_BY_NAME = {f.feed: f for f in FEEDS}
FEED_BY_TABLE = {f.table: f for f in FEEDS}


def feed_schema(spec: FeedSpec) -> T.StructType:
    return T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in spec.columns]
    )


def read_feed(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    """Feed lines from ``<data_dir>/<feed>.parquet``; repeated copies of a line count once."""
    return read_table(spark, data_dir, spec.feed, feed_schema(spec)).dropDuplicates(["file_name", "line_no"])
