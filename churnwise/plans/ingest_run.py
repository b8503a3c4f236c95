"""Feed ingestion into bronze: accounts, then contracts, events and tickets.

Each feed is validated file by file and merged in one pass; a rejected file
never touches its table and never stops later files or feeds. Contracts are
checked against the accounts left by the account feed.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnwise.operators.ingest import FeedLoad
from churnwise.session import written
from churnwise.sources.feeds import ACCOUNT_FEED, FEEDS, FeedSpec

log = logging.getLogger(__name__)

DEFAULT_LOADED_AT = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
LEDGER_COLUMNS = ("feed", "file_name", "rows", "status", "reason")
CHANGE_COLUMNS = ("inserted", "changed", "unchanged")
# ``steps`` counts how often a run decided on a file
STORED_SCHEMA = (
    "feed string, file_name string, rows bigint, status string, reason string, inserted bigint, changed bigint, unchanged bigint, "
    "digest string, steps bigint"
)
FILES_SCHEMA = "file_name string, digest string"
FEW_LINES = 50_000  # so many new lines are sent to the tasks that read the table


def load_feed(feed: DataFrame, spec: FeedSpec, bronze: DataFrame, accounts: DataFrame | None, loaded_at=None) -> FeedLoad:
    parent = accounts if spec.parent is not None else None
    return FeedLoad(feed, spec, bronze, parent, loaded_at or DEFAULT_LOADED_AT)


def file_digests(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """``file_name, lines, digest``: a digest of each file's contents, whatever the order its lines are read in."""
    values = [F.coalesce(F.col(c), F.lit("\x00")) for c in spec.columns]  # a hash skips NULLs, so that they could trade places with values
    total = F.sum(F.xxhash64("line_no", *values).cast("decimal(38,0)"))
    return lines.groupBy("file_name").agg(F.count("*").alias("lines"), F.concat_ws(":", F.count("*"), total).alias("digest"))


def ingest_in_memory(bronze: dict, feeds: dict, loaded_at=None) -> tuple[dict, DataFrame]:
    """New bronze tables and the per-file ledger, without writing anything.

    ``bronze`` maps table name to DataFrame, ``feeds`` maps feed name to lines.
    """
    out, ledgers = dict(bronze), []
    for spec in FEEDS:
        if spec.feed not in feeds:
            continue
        load = load_feed(feeds[spec.feed], spec, out[spec.table], out.get(ACCOUNT_FEED.table), loaded_at)
        out[spec.table] = load.result()
        ledgers.append(load.ledger)
    return out, _union(ledgers)


def _union(frames: list[DataFrame]) -> DataFrame:
    res = frames[0]
    for f in frames[1:]:
        res = res.unionByName(f)
    return res


def _table_of(spark: SparkSession, rows: list[dict], schema: str | StructType) -> DataFrame:
    """A few rows as a table that needs no job to be read."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)))


def _ingest_feed(spark, wh, lines: DataFrame, notes: DataFrame | None, spec: FeedSpec, run_key: str, loaded_at, changes: bool) -> None:
    """Validate and merge the files of one feed whose contents are new, and commit table, ledger and file list together.

    What is known of each arriving file, a row a file, is kept on the driver like
    the commit log, so that a small load takes few jobs. Lines stay on the executors.
    """
    listed = wh.current_path("loaded_files", spec.table)
    seen = spark.read.schema(FILES_SCHEMA).parquet(listed) if listed else _table_of(spark, [], FILES_SCHEMA)
    files = file_digests(lines, spec)
    if notes is not None:
        digest = F.concat_ws(":", F.lit("note"), "records", "fault").alias("digest")
        files = files.withColumn("noted", F.lit(False)).unionByName(
            notes.select("file_name", F.col("records").cast("long").alias("lines"), digest, F.lit(True).alias("noted"), "fault"), allowMissingColumns=True
        )
    arrived = [r.asDict() for r in files.join(seen.withColumn("known", F.lit(True)), ["file_name", "digest"], "left").where("file_name IS NOT NULL").collect()]
    news = {f["file_name"]: f for f in arrived if not f["known"]}
    decided = [
        {"file_name": f["file_name"], "rows": f["lines"], "status": "loaded", "unchanged": f["lines"]} for f in arrived if f["file_name"] not in news
    ] + [
        {"file_name": f["file_name"], "rows": f["lines"], "status": "rejected" if f["fault"] else "loaded", "reason": f["fault"]}
        for f in news.values() if f.get("noted")
    ]
    new_lines = [{"file_name": name} for name, f in news.items() if not f.get("noted")]
    load, kept = None, []
    try:
        if new_lines:
            if len(new_lines) < len(arrived):
                lines = lines.join(F.broadcast(_table_of(spark, new_lines, "file_name string")), "file_name", "left_semi")
            load = load_feed(lines, spec, _bronze(spark, wh, spec), wh.read("bronze", ACCOUNT_FEED.table) if spec.parent else None, loaded_at)
            load.read_from(written(load.conformed, "conformed-lines"))
            checked = sorted((r.asDict() for r in load.ledger.where("file_name IS NOT NULL").collect()), key=lambda f: f["file_name"].encode())
            accepted = [f | {"ver": i} for i, f in enumerate((f for f in checked if f["status"] == "loaded"), 1)]
            if accepted:
                few = sum(f["rows"] for f in accepted) <= FEW_LINES
                columns = [{c: f[c] for c in ("file_name", "given", "ver")} for f in accepted]
                load.accept(_table_of(spark, columns, "file_name string, given int, ver int"), len(accepted) == 1, few)
                kept.extend([load.touched] if few else [])
            counted = {r.file_name: {c: r[c] for c in CHANGE_COLUMNS} for r in load.changes().collect()} if changes and accepted else {}
            decided += [{c: f[c] for c in ("file_name", "rows", "status", "reason")} | counted.get(f["file_name"], {}) for f in checked]
        digests = {f["file_name"]: f["digest"] for f in arrived}
        decided = [{"feed": spec.table, "reason": None, **f, "digest": digests[f["file_name"]]} for f in decided]
        ledger = _with_decisions([r.asDict() for r in _run_ledger(spark, wh, run_key, spec).collect()], decided)
        if ledger is None:
            return
        tables = {"ledger": _table_of(spark, ledger, STORED_SCHEMA)}
        loaded = [{"file_name": f["file_name"], "digest": f["digest"]} for f in decided if f["status"] == "loaded" and f["file_name"] in news]
        if loaded:
            listing = _table_of(spark, loaded, FILES_SCHEMA)
            tables["loaded_files"] = seen.join(F.broadcast(listing), "file_name", "left_anti").unionByName(listing)
            tables["bronze"] = load.result() if load else _bronze(spark, wh, spec)
        wh.write_all([(layer, spec.table, table) for layer, table in tables.items()], run_key, f"ingest.{spec.feed}")
    finally:
        for frame in kept:
            frame.unpersist()


def _bronze(spark: SparkSession, wh, spec: FeedSpec) -> DataFrame:
    stored = wh.read("bronze", spec.table)
    return _table_of(spark, [], spec.schema) if stored is None else stored


def _run_ledger(spark: SparkSession, wh, run_key: str, spec: FeedSpec) -> DataFrame:
    """What the run has said of the files of a feed so far."""
    own = wh.run_paths(run_key, "ledger", spec.table)
    return spark.read.schema(STORED_SCHEMA).parquet(own[-1]) if own else _table_of(spark, [], STORED_SCHEMA)


def _with_decisions(told: list[dict], decided: list[dict]) -> list[dict] | None:
    """The run's ledger with what was decided now, or None if that is no news."""
    def said(f: dict) -> tuple:
        return f["file_name"], f["digest"], f["status"], f["reason"]

    before = {said(f) for f in told}
    new = {f["file_name"]: f for f in decided if said(f) not in before}
    if not new and all(f["file_name"] is not None for f in told):
        return None
    steps = {f["file_name"]: f["steps"] for f in told}
    others = [f for f in told if f["file_name"] is not None and f["file_name"] not in new]
    return others + [f | {"steps": (steps.get(name) or 0) + 1} for name, f in new.items()]


def _note_failure(spark: SparkSession, wh, run_key: str, spec: FeedSpec, status: str, reason: str | None) -> None:
    """Enter a feed of which no file was read into the run's ledger."""
    row = _table_of(spark, [{"feed": spec.table, "rows": 0, "status": status, "reason": reason}], "feed string, rows bigint, status string, reason string")
    told = _run_ledger(spark, wh, run_key, spec)
    if told.where(F.col("file_name").isNull() & (F.col("status") == status) & F.col("reason").eqNullSafe(F.lit(reason))).isEmpty():
        ledger = told.where("file_name IS NOT NULL").unionByName(row, allowMissingColumns=True)
        wh.write(ledger, "ledger", spec.table, run_key, f"note.{spec.feed}")


def ingest_to_warehouse(
    spark: SparkSession, wh, feeds: dict, run_key: str, loaded_at=None, only=FEEDS, notes: dict | None = None, keep_going: bool = True,
    changes: bool = False,
) -> DataFrame:
    """Ingest feeds into the warehouse's bronze layer; returns the run's ledger, one row per file.

    A file is skipped if its name was loaded before, by any run, and last with the
    same contents. All others are validated, so a later export under an old name
    and a corrected file load, and a rerun without news commits nothing. A feed
    that is missing or fails leaves its table as it is (an empty one at the first
    load) while the others go on; the ledger then has a row without a file name,
    of status 'missing' or 'failed'. With ``keep_going`` off a failure ends the
    run. ``notes`` has, for each feed, files without lines: ``file_name, records,
    fault``. With ``changes`` the ledger also counts the keys that each loaded
    file ``inserted``, ``changed`` and left ``unchanged``.
    """
    def load(chain: list[FeedSpec]) -> None:
        for spec in chain:
            if spec.feed in feeds:
                try:
                    _ingest_feed(spark, wh, feeds[spec.feed], (notes or {}).get(spec.feed), spec, run_key, loaded_at, changes)
                except Exception as error:
                    if not keep_going:
                        raise
                    log.exception("feed %s was not loaded", spec.feed)
                    _note_failure(spark, wh, run_key, spec, "failed", f"{type(error).__name__}: {error}".splitlines()[0])
            else:
                log.warning("feed %s is missing", spec.feed)
                _note_failure(spark, wh, run_key, spec, "missing", None)
            if wh.current_path("bronze", spec.table) is None:
                wh.write(spark.createDataFrame([], spec.schema), "bronze", spec.table, run_key, f"create.{spec.table}")

    # a feed waits for the one with its parent keys; the others load meanwhile
    chains = {}
    for spec in only:
        chains.setdefault(spec.parent[1] if spec.parent else spec.table, []).append(spec)
    wh.log()
    if len(chains) == 1:
        load(list(only))
    else:
        with ThreadPoolExecutor(len(chains)) as pool:
            for done in [pool.submit(inheritable_thread_target(spark)(load), chain) for chain in chains.values()]:
                done.result()
    columns = [*LEDGER_COLUMNS, *([F.coalesce(c, F.lit(0)).alias(c) for c in CHANGE_COLUMNS] if changes else ())]
    return _union([_run_ledger(spark, wh, run_key, spec) for spec in only]).select(*columns).orderBy("feed", "file_name")
