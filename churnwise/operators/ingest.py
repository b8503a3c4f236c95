"""Feed validation and upsert into bronze.

Files are validated *whole* and independently: every check (keys, required
columns, overflow, clock times, foreign keys) looks at one file's lines or at
the parent table, so all files of a feed are checked in one aggregation keyed
by file name. Accepted files are then applied in file-name order in a single
keyed merge: per key and column, the value of the latest accepted file that
has that column wins, else the stored value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.parse import is_bad_time, null_marker, parse_bool, parse_date, parse_decimal, parse_int, parse_whole_text
from churnwise.sources.feeds import FeedSpec

BRONZE_VERSION = ""  # sorts before every file name


def _without_markers(feed: DataFrame, spec: FeedSpec, more=()) -> DataFrame:
    """The feed's text with NULL for null markers. A step of its own, so that what reads the text is not built on this condition again and again."""
    return feed.select("file_name", "line_no", *more, *[null_marker(F.col(c)).alias(c) for c in spec.columns])


def conform(feed: DataFrame, spec: FeedSpec, more=()) -> DataFrame:
    """Typed rows from feed text, with ``overflow`` (and ``bad_time`` for events) and ``more`` columns made from the raw text."""
    texts = _without_markers(feed, spec, more)
    out, overflows = [], []
    bad_time = None
    for c in spec.columns:
        text = F.col(c)
        kind = spec.types.get(c)
        dtype = spec.schema[c].dataType.simpleString()
        if kind == "decimal":
            value, over = parse_decimal(text, spec.schema[c].dataType.precision, spec.schema[c].dataType.scale)
            overflows.append(over)
        elif kind == "int":
            value, over = parse_int(text)
            overflows.append(over)
        elif kind == "whole":
            value = parse_whole_text(text)
        elif kind == "date":
            value = parse_date(text)
        elif kind == "bool":
            value = parse_bool(text)
        elif kind == "time":
            value = text
            bad_time = is_bad_time(text)
        else:
            value = text
        out.append(value.cast(dtype).alias(c))
    extra = [reduce(lambda a, b: a | b, overflows, F.lit(False)).alias("overflow")]
    if bad_time is not None:
        extra.insert(0, bad_time.alias("bad_time"))
    return texts.select("file_name", "line_no", *out, *extra, *texts.columns[2 : 2 + len(more)])


def given_columns(spec: FeedSpec) -> Column:
    """A bit for each column that has text on a line. Or-ed over a file they tell its columns; the others it lacks."""
    bits = [F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(spec.columns)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits).cast("int").alias("given")


def with_parent_check(conformed: DataFrame, spec: FeedSpec, parent: DataFrame | None) -> DataFrame:
    """Add ``orphan``: the line names a parent key that does not exist. Without a parent table none exists."""
    if spec.parent is None:
        return conformed.withColumn("orphan", F.lit(False))
    col, _ = spec.parent
    if parent is None:
        return conformed.withColumn("orphan", F.col(col).isNotNull())
    known = parent.select(F.col(col).alias("_pk")).distinct().withColumn("_known", F.lit(True))
    j = conformed.join(known, conformed[col] == known["_pk"], "left")
    return j.withColumn("orphan", F.col(col).isNotNull() & F.col("_known").isNull()).drop("_pk", "_known")


def orphans(conformed: DataFrame, spec: FeedSpec, parent: DataFrame) -> DataFrame:
    """Lines whose non-NULL parent key is not a known parent row."""
    col, _ = spec.parent
    known = parent.select(F.col(col).alias(col)).distinct()
    return conformed.filter(F.col(col).isNotNull()).join(known, col, "left_anti")


def file_checks(conformed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per file: line count and every violation count that rejects a file."""
    k = F.col(spec.key)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(k.isNull()).alias("null_keys"),
        (F.count(k) - F.count_distinct(k)).alias("duplicate_keys"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in spec.required],
        F.count_if(F.col("overflow")).alias("overflows"),
        F.count_if(F.col("orphan")).alias("orphans") if "orphan" in conformed.columns else F.lit(0).cast("long").alias("orphans"),
        F.count_if(F.col("bad_time")).alias("bad_times") if "bad_time" in conformed.columns else F.lit(0).cast("long").alias("bad_times"),
        *([F.bit_or("given").alias("given")] if "given" in conformed.columns else []),
    ]
    return conformed.groupBy("file_name").agg(*aggs)


def _reason(spec: FeedSpec) -> Column:
    def part(count: Column, label: str) -> Column:
        return F.when(count > 0, F.concat(F.lit(label + " ("), count.cast("string"), F.lit(")")))

    parts = [
        part(F.col("null_keys"), f"NULL key {spec.key}"),
        part(F.col("duplicate_keys"), f"duplicate key {spec.key}"),
        *[part(F.col(f"null_{c}"), f"NULL required column {c}") for c in spec.required],
        part(F.col("overflows"), "numeric overflow"),
        part(F.col("bad_times"), "invalid event_time"),
        part(F.col("orphans"), "unknown parent key" if spec.parent is None else f"unknown {spec.parent[1]}.{spec.parent[0]}"),
    ]
    return F.concat_ws("; ", *parts)


def ledger(checks: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per file: feed (target table), file_name, rows, status, reason, and the columns it has as bits."""
    reason = _reason(spec)
    return checks.select(
        F.lit(spec.table).alias("feed"),
        "file_name",
        "rows",
        F.when(reason == "", F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        F.when(reason != "", reason).alias("reason"),
        "given",
    )


def numbered(accepted: DataFrame) -> DataFrame:
    """Adds ``ver``, which counts files from 1 in the order of their names."""
    return accepted.withColumn("ver", F.row_number().over(Window.orderBy("file_name")))


def versioned_updates(conformed: DataFrame, accepted: DataFrame, spec: FeedSpec) -> DataFrame:
    """Lines of ``accepted`` files (``file_name, given, ver``) with a flag for each column that their file has."""
    has = [(F.col("_file_has").bitwiseAND(1 << i) != 0).alias(f"_has_{c}") for i, c in enumerate(spec.columns) if c != spec.key]
    rows = conformed.join(accepted.select("file_name", F.col("given").alias("_file_has"), F.col("ver").alias("_no")), "file_name")
    return rows.select(spec.key, *[c for c in spec.columns if c != spec.key], F.col("file_name").alias("_ver"), "_no", *has)


def touched_rows(bronze: DataFrame, updates: DataFrame, spec: FeedSpec) -> DataFrame:
    """The stored rows whose keys are updated."""
    return bronze.join(updates.select(spec.key).distinct(), spec.key, "left_semi")


def merge_versions(bronze: DataFrame, updates: DataFrame, spec: FeedSpec, loaded_at, one_file: bool = False, touched: DataFrame | None = None) -> DataFrame:
    """Apply versioned updates to ``bronze`` by key.

    The updates are reduced to one row per key first, with the last value that a
    file has for each column; a single file has one row per key already. A new key
    gets ``ingested_at`` = ``loaded_at``; a known key keeps its stored ``ingested_at``.

    The table is shuffled once. If the updates are few, pass the ``touched`` rows:
    then the updates are sent to the tasks that read the table, which stays in place.
    """
    key = spec.key
    data_cols = [c for c in spec.columns if c != key]
    if one_file:
        last = updates.select(key, *[F.when(F.col(f"_has_{c}"), F.struct(F.col(c).alias("v"))).alias(c) for c in data_cols])
    else:
        last = updates.groupBy(key).agg(*[F.max_by(F.struct(F.col(c).alias("v")), F.when(F.col(f"_has_{c}"), F.col("_no"))).alias(c) for c in data_cols])
    cols = [f.name for f in spec.schema.fields]
    now = F.lit(loaded_at).cast("timestamp")
    merged = [F.when(F.col(f"u.{c}").isNull(), F.col(f"b.{c}")).otherwise(F.col(f"u.{c}.v")).alias(c) for c in data_cols]
    if touched is None:
        both = bronze.withColumn("_stored", F.lit(True)).alias("b").join(last.alias("u"), key, "full")
        return both.select(key, *merged, F.when(F.col("_stored"), F.col("b.ingested_at")).otherwise(now).alias("ingested_at")).select(*cols)
    known = bronze.alias("b").join(F.broadcast(last).alias("u"), key, "left").select(key, *merged, "b.ingested_at")
    new = last.join(F.broadcast(touched.select(key)), key, "left_anti").select(key, *[F.col(c)["v"].alias(c) for c in data_cols], now.alias("ingested_at"))
    return known.select(*cols).unionByName(new.select(*cols))


def change_summary(touched: DataFrame, updates: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per accepted file: keys inserted, keys changed, keys left unchanged,
    each line compared with the state just before its file (NULL-safe)."""
    key = spec.key
    data_cols = [c for c in spec.columns if c != key]
    stored = touched.select(key, *data_cols, F.lit(BRONZE_VERSION).alias("_ver"), *[F.lit(True).alias(f"_has_{c}") for c in data_cols])
    both = stored.unionByName(updates.drop("_no"))
    before = Window.partitionBy(key).orderBy("_ver").rowsBetween(Window.unboundedPreceding, -1)
    prev = {c: F.last(F.when(F.col(f"_has_{c}"), F.struct(F.col(c).alias("v"))), ignorenulls=True).over(before) for c in data_cols}
    known = F.count(F.lit(1)).over(before) > 0
    diff = reduce(
        lambda a, b: a | b,
        [F.col(f"_has_{c}") & ~F.col(c).eqNullSafe(prev[c].getField("v")) for c in data_cols],
        F.lit(False),
    )
    lines = both.select("_ver", known.alias("_known"), diff.alias("_diff")).filter(F.col("_ver") != BRONZE_VERSION)
    return lines.groupBy(F.col("_ver").alias("file_name")).agg(
        F.count_if(~F.col("_known")).alias("inserted"),
        F.count_if(F.col("_known") & F.col("_diff")).alias("changed"),
        F.count_if(F.col("_known") & ~F.col("_diff")).alias("unchanged"),
    ).select(F.lit(spec.table).alias("feed"), "file_name", "inserted", "changed", "unchanged")


class FeedLoad:
    """Validation and merge of one feed against a bronze table."""

    def __init__(self, feed: DataFrame, spec: FeedSpec, bronze: DataFrame, parent: DataFrame | None, loaded_at):
        self.spec = spec
        self.bronze = bronze
        self.loaded_at = loaded_at
        self.one_file, self.touched = False, None
        self.read_from(with_parent_check(conform(feed, spec, [given_columns(spec)]), spec, parent))

    def read_from(self, conformed: DataFrame) -> None:
        """Base checks and merge on these conformed lines, such as a stored copy of the load's own."""
        spec, self.conformed = self.spec, conformed
        self.ledger = ledger(file_checks(conformed, spec), spec)
        self.updates = versioned_updates(self.conformed, numbered(self.ledger.filter(F.col("status") == "loaded")), spec)

    def accept(self, files: DataFrame, one_file: bool, few_lines: bool) -> None:
        """Base the merge on known ``files`` (``file_name, given, ver``), so that they are not checked again for it.

        The stored rows that ``few_lines`` touch are kept in memory.
        """
        self.one_file = one_file
        self.updates = versioned_updates(self.conformed, F.broadcast(files), self.spec)
        self.touched = touched_rows(self.bronze, self.updates, self.spec).persist() if few_lines else None

    def result(self) -> DataFrame:
        return merge_versions(self.bronze, self.updates, self.spec, self.loaded_at, self.one_file, self.touched)

    def changes(self) -> DataFrame:
        touched = touched_rows(self.bronze, self.updates, self.spec) if self.touched is None else self.touched
        return change_summary(touched, self.updates, self.spec)


def key_violations(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per file: NULL keys and surplus duplicate keys (compared as exact text)."""
    k = null_marker(F.col(spec.key))
    return feed.groupBy("file_name").agg(
        F.count_if(k.isNull()).alias("null_keys"), (F.count(k) - F.count_distinct(k)).alias("duplicate_keys")
    ).select(F.lit(spec.table).alias("feed"), "file_name", "null_keys", "duplicate_keys")


def required_nulls(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per (file, required column): lines whose converted value is NULL."""
    conformed = conform(feed, spec)
    counts = conformed.groupBy("file_name").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
    long = counts.unpivot("file_name", list(spec.required), "column_name", "nulls")
    return long.select(F.lit(spec.table).alias("feed"), "file_name", "column_name", F.col("nulls").cast("long"))


def type_failures(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per (file, typed column): present text that silently converts to NULL.

    Overflowed numbers are counted as overflows elsewhere, not here.
    """
    typed = spec.typed_columns
    exprs = []
    for c in typed:
        text = F.col(c)
        kind = spec.types[c]
        if kind == "time":
            failed = is_bad_time(text)
        else:
            if kind == "decimal":
                value, over = parse_decimal(text, spec.schema[c].dataType.precision, spec.schema[c].dataType.scale)
            elif kind == "int":
                value, over = parse_int(text)
            else:
                value = {"whole": parse_whole_text, "date": parse_date, "bool": parse_bool}[kind](text)
                over = F.lit(False)
            failed = text.isNotNull() & value.isNull() & ~over
        exprs.append(F.count_if(failed).alias(c))
    counts = _without_markers(feed, spec).groupBy("file_name").agg(*exprs)
    long = counts.unpivot("file_name", typed, "column_name", "failed")
    return long.select(F.lit(spec.table).alias("feed"), "file_name", "column_name", F.col("failed").cast("long"))
