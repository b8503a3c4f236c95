"""Prepare a training corpus: filter, deduplicate, mix and tokenise ``documents``.

Each stage takes the documents that the one before it kept; all but the last
return documents with the columns they came with. Ids may repeat or be missing,
so stages tell rows apart by their place in the Parquet files that they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import queries
from churnwise.llm.exact_dedup import exact_dedup
from churnwise.llm.simhash_near_dup import near_duplicates
from churnwise.llm.source_mixing import mix
from churnwise.llm.toxicity_crf import toxicity
from churnwise.session import written


def keyed(docs: DataFrame) -> DataFrame:
    """Adds ``_key``, which no two rows share; keys are in the order of ids, with NULL last.

    Rows of one id are ordered by their contents, then by file and place in it,
    which stay the same however often the files are read.
    """
    return docs.withColumn("_key", F.struct(
        F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64(*docs.columns).alias("content"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"),
    ))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7."""
    return docs.where(toxicity(queries.toxicity_model(spark, sf_dir), F.col("text"))["score"] < 0.7)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    rows = keyed(docs)
    return rows.join(exact_dedup(rows, "_key").where("not kept").select("_key"), "_key", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    rows = keyed(docs)
    copies = near_duplicates(rows, width=3, radius=3, doc_id="_key").where("_key != component_id")
    return rows.join(copies.select("_key"), "_key", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; those without words stay out."""
    rows = keyed(docs)
    taken = mix(rows, doc_id="_key", drawn_by="_key.content").where("taken > 0")
    taken = taken.select("_key", F.expr("sequence(1L, taken div size)").alias("_copies"))
    return rows.join(taken, "_key").withColumn("_copy", F.explode("_copies")).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix with its source, and digests of the ids and of the decoded bytes."""
    return queries.token_digests(docs, "source", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
