"""Bronze table schemas and readers.

A data folder holds one Parquet dataset per table (``<dir>/<name>.parquet``).
Readers always select the declared columns, so a scan reads only what a job
asks for and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D, B, TS = T.StringType(), T.IntegerType(), T.DateType(), T.BooleanType(), T.TimestampType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNTS = _schema(
    ("account_id", S), ("company_name", S), ("billing_email", S), ("segment", S),
    ("industry", S), ("country", S), ("employee_count", S), ("plan", S), ("mrr", MONEY),
    ("status", S), ("cs_owner", S), ("created_date", D), ("health_score", I),
    ("nps_score", I), ("last_qbr_date", D), ("ingested_at", TS),
)
CONTRACTS = _schema(
    ("contract_id", S), ("account_id", S), ("plan", S), ("start_date", D), ("end_date", D),
    ("arr", MONEY), ("renewal_status", S), ("payment_status", S), ("auto_renew", B),
    ("contract_owner", S), ("ingested_at", TS),
)
EVENTS = _schema(
    ("event_id", S), ("org_id", S), ("admin_email", S), ("user_id", S), ("event_type", S),
    ("event_date", D), ("event_time", S), ("session_id", S), ("platform", S),
    ("feature_module", S), ("duration_sec", I), ("ingested_at", TS),
)
TICKETS = _schema(
    ("ticket_id", S), ("org_id", I), ("requester_email", S), ("subject", S), ("category", S),
    ("priority", S), ("status", S), ("created_date", D), ("resolved_date", D),
    ("resolution_days", I), ("satisfaction", I), ("assigned_agent", S), ("reopened", B),
    ("ingested_at", TS),
)
ROUTES = _schema(("line_no", T.LongType()), ("line", S))

BRONZE_SCHEMAS = {
    "crm_accounts": ACCOUNTS,
    "crm_contracts": CONTRACTS,
    "user_activity_events": EVENTS,
    "support_tickets": TICKETS,
}
BRONZE_ORDER = ("crm_accounts", "crm_contracts", "user_activity_events", "support_tickets")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, projected onto ``schema`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_bronze(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name, BRONZE_SCHEMAS[name])


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "owner_routes", ROUTES)


class Bronze:
    """The four bronze tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def accounts(self) -> DataFrame:
        return read_bronze(self.spark, self.data_dir, "crm_accounts")

    @property
    def contracts(self) -> DataFrame:
        return read_bronze(self.spark, self.data_dir, "crm_contracts")

    @property
    def events(self) -> DataFrame:
        return read_bronze(self.spark, self.data_dir, "user_activity_events")

    @property
    def tickets(self) -> DataFrame:
        return read_bronze(self.spark, self.data_dir, "support_tickets")
