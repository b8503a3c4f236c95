"""CSV files as feed lines, each file bound by its own header.

``csv_scan`` reads a folder: Spark's CSV reader streams every file, of whatever
size, record by record. ``bind_headers`` reads files that come as values of a
table, each of which is in memory anyway.
"""

from __future__ import annotations

import csv
import io
import logging
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.session import written
from churnwise.sources.feeds import FeedSpec, feed_schema

log = logging.getLogger(__name__)


def _fault(header: list[str], records: list[list[str]], columns: list[str], key: str) -> str | None:
    unknown = [c for c in header if c not in columns]
    if key not in header:
        return f"header lacks {key}"
    if len(set(header)) < len(header):
        return "header repeats a column"
    if unknown:
        return f"header names unknown columns: {', '.join(unknown)}"
    if any(len(r) > len(header) for r in records):
        return "a record has more fields than the header"
    return None


def bind_headers(files: DataFrame, spec: FeedSpec) -> DataFrame:
    """Feed lines of ``files`` (``file_name, content``), and notes on files that give none.

    Empty lines and a leading byte-order mark are skipped. Columns that the
    header lacks and fields that a short record lacks are NULL, empty fields are
    ''. ``line_no`` numbers the records, the header being 1. A note has no
    ``line_no`` but the number of ``records`` and the ``fault`` that refuses the
    file; a file with a header only has a note without a fault.
    """
    columns, key = spec.columns, spec.key
    schema = T.StructType([*feed_schema(spec).fields, T.StructField("records", T.LongType()), T.StructField("fault", T.StringType())])

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)
        for frame in frames:
            for name, content in zip(frame["file_name"], frame["content"]):
                rows = [r for r in csv.reader(io.StringIO((content or "").removeprefix("﻿"), newline="")) if r]
                header, records = [h.strip() for h in rows[0]] if rows else [], rows[1:]
                fault = _fault(header, records, columns, key)
                if fault or not records:
                    out = [{"file_name": name, "records": len(records), "fault": fault}]
                else:
                    out = [{"file_name": name, "line_no": i, **dict(zip(header, r))} for i, r in enumerate(records, 2)]
                found = pd.DataFrame(out, columns=schema.names, dtype=object)
                yield found.where(found.notna(), None)

    return files.select("file_name", "content").mapInPandas(parse, schema)


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The header of each file under ``path`` that has one: a line for each file comes to the driver."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0 AND trim(value) != ''").groupBy("file").agg(F.first("value").alias("value"))
    return {r.file: [c.strip() for c in next(csv.reader([r.value.removeprefix("\ufeff")]))] for r in first.collect()}


def csv_scan(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """Feed lines of all headed CSV files under ``path``.

    Files with equal headers are read together. Quoted fields may hold line breaks,
    which become \\n, but not in a header. A column that the header has is '' where it is empty or a
    short record ends before it; the others are NULL. ``line_no`` numbers the
    records, the header being 1. ``file_name`` is the last part of the path, or all
    of it for files that share that part. A file whose header lacks the key,
    repeats a column or names an unknown one gives no lines, nor does one with a
    value beyond the header's columns.
    """
    headers, last = _headers(spark, path), Counter()
    last.update(file.rsplit("/", 1)[-1] for file in headers)
    alike = defaultdict(list)
    for file, header in headers.items():
        fault = _fault(header, [], spec.columns, spec.key)
        if fault:
            log.warning("%s is not read: %s", file, fault)
        else:
            alike[tuple(header)].append(file)
    out = spark.createDataFrame([], feed_schema(spec))
    for header, files in alike.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*header, "_beyond")])
        read = spark.read.schema(schema).csv(files, header=True, multiLine=True, escape='"', mode="PERMISSIVE")
        numbered = read.select("*", F.col("_metadata.file_path").alias("_file")).withColumn("_n", F.monotonically_increasing_id())
        lines = written(numbered, "csv-lines")  # a file's records are numbered in one go, so its first one tells where it begins
        whole = lines.groupBy("_file").agg(F.min("_n").alias("_first"), F.count("_beyond").alias("_long")).where("_long = 0")
        name = F.element_at(F.split("_file", "/"), -1)
        shared = [n for n, files_of in last.items() if files_of > 1]
        out = out.unionByName(lines.join(whole, "_file").select(
            F.when(name.isin(shared), F.col("_file")).otherwise(name).alias("file_name"), (F.col("_n") - F.col("_first") + 2).alias("line_no"),
            *[(F.coalesce(c, F.lit("")) if c in header else F.lit(None).cast("string")).alias(c) for c in spec.columns],
        ))
    return out
