"""Session and storage helpers.

Jobs that write tables put them under a *warehouse root*: the value of the
``spark.churnwise.warehouse`` setting, or else a folder inside the cluster's
shared checkpoint directory (``spark.checkpoint.dir``). Only a local-mode
session with neither setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.churnwise.warehouse"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "churnwise") -> SparkSession:
    """A local session configured like the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; in local mode one is created when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnwise-ckpt-"))
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/churnwise-warehouse"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the warehouse root."""
    return f"{warehouse_root(spark)}/runs/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, step: str) -> DataFrame:
    """``df`` computed once into a new shared folder and read back.

    Cuts the lineage at a point that several later steps read, so that none of
    them computes it again and a lost executor takes nothing with it.
    """
    path = new_run_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas functions).

    Zips the installed package once per session and adds it with ``addPyFile``,
    which is what ``--py-files`` does at submit time.
    """
    import os
    import zipfile

    flag = "spark.churnwise.shipped"
    if spark.conf.get(flag, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="churnwise-pyfiles-"), "churnwise.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(out)
    spark.conf.set(flag, "true")
