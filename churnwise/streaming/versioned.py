"""Incrementally maintained results keyed by a set of columns.

A micro-batch recomputes the rows of the keys it affects and publishes them as
a new version; the current result keeps, per key, the rows of its latest
version. Keys that no longer have rows get a tombstone. Versions are written
to their own folder per batch, so replaying a batch overwrites the same folder
and never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class VersionedResult:
    def __init__(self, spark: SparkSession, root: str, key_cols: list[str], schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key_cols = list(key_cols)
        self.schema = schema

    @property
    def _versions(self) -> str:
        return f"{self.root}/versions"

    def _read_versions(self) -> DataFrame | None:
        full = T.StructType(self.schema.fields + [T.StructField("_tomb", T.BooleanType()), T.StructField("_batch", T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(self._versions)
        except AnalysisException:
            return None

    def current(self, before: int | None = None) -> DataFrame:
        """The latest rows of every key, or those that stood before a batch."""
        v = self._read_versions()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        if before is not None:
            v = v.where(F.col("_batch") < before)
        latest = v.groupBy(*self.key_cols).agg(F.max("_batch").alias("_batch"))
        return v.join(latest, [*self.key_cols, "_batch"]).filter(~F.col("_tomb")).select(*self.schema.names)

    def publish(self, rows: DataFrame, batch_id: int, scope: DataFrame | None = None) -> None:
        """Replace the keys of ``rows``, and every other key under ``scope`` (a frame of scope columns)."""
        rows = rows.select(*self.schema.names).persist()
        out = rows.withColumn("_tomb", F.lit(False))
        if scope is not None:
            held = self.current(batch_id).join(scope, scope.columns, "left_semi").select(*self.key_cols).distinct()
            stale = held.join(rows.select(*self.key_cols).distinct(), self.key_cols, "left_anti")
            tomb = stale.select(
                *[F.col(c) if c in self.key_cols else F.lit(None).cast(self.schema[c].dataType).alias(c) for c in self.schema.names]
            )
            out = out.unionByName(tomb.withColumn("_tomb", F.lit(True)))
        out.write.mode("overwrite").parquet(f"{self._versions}/_batch={batch_id}")
        rows.unpersist()
