"""Bounded samples of labelled documents for fitting a model."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, limit: int, doc_id: str = "doc_id", text: str = "text", longest: int = 200_000
) -> pd.DataFrame:
    """``text, label`` of at most ``limit`` labelled documents, the same ones at every run.

    Rows without a label or an id take no part; a NULL text is empty. Texts of more
    than ``longest`` code points are left out, so that the sample has a bounded size
    also if an id stands on many rows.
    """
    given = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    chosen = given.orderBy(F.xxhash64("id"), "id").limit(limit)
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    joined = texts.where(F.char_length("text") <= longest).join(F.broadcast(chosen), "id").select("id", "text", "label")
    found = joined.orderBy(F.xxhash64("id"), "id", "text").limit(limit).toPandas()
    return found.sort_values(["id", "text"], ignore_index=True)[["text", "label"]]
