"""The corpus operators over whole tables: functions of ``(spark, data folder)``.

Tokenizer files are found in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.byte_bpe import decode, encode, packed
from churnwise.llm.chat_perspectives import perspectives
from churnwise.llm.exact_dedup import exact_dedup
from churnwise.llm.licence_scan import scan_licences
from churnwise.llm.line_dedup import drop_repeated_lines
from churnwise.llm.quality_embeddings import fit_quality, quality
from churnwise.llm.simhash_near_dup import near_duplicates
from churnwise.llm.source_mixing import mix
from churnwise.llm.token_counts import section_tokens
from churnwise.llm.topk_search import top_k, whole_weights
from churnwise.llm.toxicity_crf import CrfModel, fit_toxicity, toxicity

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _fold_of(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokens_by_section(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return section_tokens(_table(spark, sf_dir, "documents"), rank_file(), SPLIT)


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation once for each participant, with that participant as the assistant."""
    return perspectives(_table(spark, sf_dir, "conversations"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents stay when texts that differ in white space alone are the same."""
    return exact_dedup(_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, sf_dir, "documents"), width=3, radius=3)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the bytes decoded from them."""
    return token_digests(_table(spark, sf_dir, "documents"))


def token_digests(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` and the columns in ``more``, of which ``token_ids`` may be one.

    Ids are hashed as little-endian 32-bit numbers.
    """
    ids = F.col("token_ids")
    encoded = encode(docs.select("doc_id", "text", *[c for c in more if c != "token_ids"]), rank_file())
    return encoded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(packed(ids), 256).alias("ids_sha256"),
        F.sha2(decode(ids), 256).alias("decoded_sha256"), *more,
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = whole_weights(_table(spark, sf_dir, "embeddings"))
    return top_k(vectors.where("id % 50 = 0"), vectors, 5)


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents, or lines of them, that are a known licence or notice."""
    return scan_licences(_table(spark, sf_dir, "documents"))


def toxicity_model(spark: SparkSession, sf_dir: str) -> CrfModel:
    """Trained without the third of the labels that is held out."""
    labels = _table(spark, sf_dir, "labels").where(_fold_of(3) != 1)
    return fit_toxicity(_table(spark, sf_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, with the offending spans."""
    read = toxicity(toxicity_model(spark, sf_dir), F.col("text"))
    scored = _table(spark, sf_dir, "documents").select("doc_id", (_fold_of(3) == 1).alias("held_out"), read.alias("found"))
    return scored.select(
        "doc_id", "held_out", F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.7).cast("int").alias("predicted"), F.col("found.spans").alias("spans"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, from a model trained without the held-out fifth of the labels."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels").where(_fold_of(5) != 0)
    scored = docs.select("doc_id", (_fold_of(5) == 0).alias("held_out"), quality(fit_quality(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mix(_table(spark, sf_dir, "documents"))


def documents_without_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses because others hold them too, and a digest of what is left."""
    kept = drop_repeated_lines(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
