"""Shared loading for jobs: bronze from a data folder, silver and gold on top."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnwise.config import DEFAULT_AS_OF
from churnwise.operators.score import churn_score_from_silver, priority_order
from churnwise.operators.silver import Silver
from churnwise.session import new_run_dir
from churnwise.sources.tables import Bronze


def to_date(as_of) -> dt.date:
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def silver(spark: SparkSession, data_dir: str, as_of=None) -> Silver:
    return Silver.from_bronze(Bronze(spark, data_dir), to_date(as_of))


def gold(spark: SparkSession, data_dir: str, as_of=None, scored_at=None) -> DataFrame:
    """Unordered gold rows computed in memory from the folder's bronze tables."""
    d = to_date(as_of)
    return churn_score_from_silver(silver(spark, data_dir, d), d, scored_at)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_path(spark: SparkSession, job: str, *parts: str) -> str:
    return "/".join([new_run_dir(spark, job), *parts])


def ordered_gold(df: DataFrame) -> DataFrame:
    return priority_order(df)
