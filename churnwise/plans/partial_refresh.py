"""Bringing silver and gold up to date after a load without building all of silver again.

Silver tables are kept in parts: accounts and contracts by a hash of their id,
events by the week and tickets by the month they are dated. What decides on a
silver row besides the accounts lies in its own part, so a part can be built
alone. The commit log names the current folder of every part; parts that a load
does not touch keep theirs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.parse import null_marker
from churnwise.functions.text import email_domain
from churnwise.operators.score import churn_score_from_silver, default_scored_at
from churnwise.operators.silver import are_few, domain_owners, silver_accounts, silver_contracts, silver_events, silver_tickets
from churnwise.plans.warehouse import Warehouse
from churnwise.session import written
from churnwise.sources.feeds import FEED_BY_TABLE

BUCKETS = 16
LAYER = "silver_parts"
ADDRESSES = {"user_activity_events": "admin_email", "support_tickets": "requester_email"}
SIGNALS = {"sinal_engajamento": "engajamento_change", "sinal_suporte": "suporte_change", "sinal_contrato": "contrato_change", "sinal_crm": "crm_change"}


def part_of(table: str) -> Column:
    """The part of a bronze or silver row; rows without a date have one of their own."""
    if table == "user_activity_events":
        day = F.trunc("event_date", "week")
    elif table == "support_tickets":
        day = F.trunc("created_date", "month")
    else:
        return F.concat(F.lit("b"), F.pmod(F.xxhash64(FEED_BY_TABLE[table].key), F.lit(BUCKETS)))
    return F.coalesce(F.concat(F.lit("d"), day.cast("string")), F.lit("undated"))


class _Silver:
    def __init__(self, **tables: DataFrame):
        self.__dict__.update(tables)


class PartedSilver:
    """Silver tables in parts, on top of a warehouse's bronze tables."""

    def __init__(self, spark: SparkSession, wh: Warehouse, as_of: dt.date, scored_at: dt.datetime | None = None):
        self.spark, self.wh, self.as_of, self.scored_at = spark, wh, as_of, scored_at or default_scored_at(as_of)

    def _built(self, table: str, bronze: DataFrame, few_accounts: bool = False) -> DataFrame:
        if table == "crm_accounts":
            return silver_accounts(bronze)
        if table == "crm_contracts":
            return silver_contracts(bronze, self.as_of)
        if table == "user_activity_events":
            return silver_events(bronze, self.read("crm_accounts"), self.as_of, few_accounts)
        return silver_tickets(bronze, self.read("crm_accounts"), few_accounts)

    def parts(self, table: str) -> dict[str, str]:
        """The current folder of each part; an empty part has none."""
        return {name.split("/")[1]: path for _, _, layer, name, path, _ in self.wh.log() if layer == LAYER and name.startswith(f"{table}/")}

    def read(self, table: str) -> DataFrame:
        empty = self.spark.createDataFrame([], FEED_BY_TABLE[table].schema)
        schema = self._built(table, empty).schema
        paths = [path for path in self.parts(table).values() if path]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _rebuild(self, run_key: str, table: str, parts: list[str] | None = None) -> None:
        """Build the given parts, or all, from bronze. They count from one commit on, all together."""
        bronze = self.wh.read("bronze", table)
        if parts is not None:
            bronze = bronze.where(part_of(table).isin(parts))
        rows = self._built(table, bronze, table in ADDRESSES and are_few(self.read("crm_accounts"))).withColumn("part", part_of(table))
        path = self.wh.new_path(LAYER, table)
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(path)
        filled = {r[0] for r in self.spark.read.schema(rows.schema).parquet(path).select("part").distinct().collect()}
        names = sorted(filled.union(parts or ()))
        self.wh.commit_many([(run_key, f"part.{table}", LAYER, f"{table}/{p}", f"{path}/part={p}" if p in filled else "") for p in names])

    def build(self, run_key: str) -> DataFrame:
        """Build all of silver, and gold, which is returned."""
        for table in FEED_BY_TABLE:
            self._rebuild(run_key, table)
        return self._gold(run_key)

    def _gold(self, run_key: str) -> DataFrame:
        tables = _Silver(
            accounts=self.read("crm_accounts"), contracts=self.read("crm_contracts"), events=self.read("user_activity_events"), tickets=self.read("support_tickets")
        )
        return self.wh.write(churn_score_from_silver(tables, self.as_of, self.scored_at), "gold", "churn_score", run_key)

    def update(self, run_key: str, before: dict[str, DataFrame], touched: dict[str, DataFrame]) -> DataFrame:
        """Build the parts that a load affects, and gold, which is returned.

        ``before`` has the bronze tables that silver was built from and ``touched``
        the keys that the load brought. A row affects the part it was in and the
        one it is in now. If a domain leads to another account than before, the
        parts with its events and tickets are affected too.
        """
        owners = written(domain_owners(self.read("crm_accounts")), "domain-owners")
        moved = None
        for table, keys in touched.items():
            key, now = FEED_BY_TABLE[table].key, self.wh.read("bronze", table)
            # a table of the keys in each task spares sorting all stored rows
            hit = [rows.join(keys.hint("shuffle_hash"), key, "left_semi").select(part_of(table).alias("part")) for rows in (before[table], now)]
            if table in ADDRESSES:
                if moved is None:
                    moved = written(self._moved_domains(owners), "moved-domains")
                hit.append(now.withColumn("_domain", email_domain(ADDRESSES[table])).join(moved, "_domain", "left_semi").select(part_of(table).alias("part")))
            parts = hit[0]
            for more in hit[1:]:
                parts = parts.unionByName(more)
            # as many as weeks, months or buckets
            affected = [r.part for r in parts.distinct().collect()]
            if affected:
                self._rebuild(run_key, table, affected)
        return self._gold(run_key)

    def _moved_domains(self, owners: DataFrame) -> DataFrame:
        now = domain_owners(self.read("crm_accounts")).withColumnRenamed("account_id", "_now")
        return owners.join(now, "_domain", "full").where("NOT account_id <=> _now").select("_domain")


def loaded_keys(feeds: dict[str, DataFrame], ledger: DataFrame) -> dict[str, DataFrame]:
    """For each table, in the order of loading, the keys in the feed files that were loaded."""
    loaded = ledger.where("status = 'loaded'").select("file_name")
    out = {}
    for table, spec in FEED_BY_TABLE.items():
        if spec.feed in feeds:
            lines = feeds[spec.feed].join(loaded, "file_name", "left_semi")
            out[table] = written(lines.select(null_marker(F.col(spec.key)).alias(spec.key)).distinct(), "loaded-keys")
    return out


def score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Accounts whose score, level or signals differ between two gold tables, and which signals moved."""
    same = F.lit(True)
    for c in ("churn_score", "risk_level", *SIGNALS):
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    both = before.alias("b").join(after.alias("a"), F.col("b.account_id") == F.col("a.account_id"), "full").where(~same)
    return both.select(
        F.coalesce("b.account_id", "a.account_id").alias("account_id"),
        F.col("b.churn_score").alias("score_before"), F.col("a.churn_score").alias("score_after"),
        F.col("b.risk_level").alias("level_before"), F.col("a.risk_level").alias("level_after"),
        *[(F.col(f"a.{c}") - F.col(f"b.{c}")).alias(name) for c, name in SIGNALS.items()],
    )
