"""Drop lines that many documents share, such as menus, notices and footers.

Lines are compared by a digest of their text without outer white space and
without the case of A-Z. What the tasks exchange is digests and places of
lines; the lines themselves stay with their document, which is put together
again from the places that remain.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.counted_join import join_counted
from churnwise.session import written

WHITE_SPACE = " \t\n\x0b\f\r"


def _digest(line: Column, min_chars: int) -> Column:
    """Digest by which a line is known, or NULL if it is too short to count."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() knows more capitals than A-Z, but is the faster way where there are no others
    key = F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))
    return F.when(F.char_length(key) >= min_chars, F.unhex(F.md5(key)))


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``line, docs, keeper`` for each line that at least ``min_docs`` rows of ``docs`` (``id, lines``) hold."""
    held = F.array_distinct(F.transform("lines", lambda line: _digest(line, min_chars)))
    counted = docs.select("id", F.explode(held).alias("line")).where("line IS NOT NULL").groupBy("line")
    return counted.agg(F.count("*").alias("docs"), F.max("id").alias("keeper")).where(F.col("docs") >= min_docs)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: every document without the lines that it shares.

    A line of at least ``min_chars`` code points that stands in ``min_docs``
    documents or more stays only in the one with the largest id, there as often
    as it occurs. ``n_lines`` counts a document's lines before that. The rest keep
    their order and their white space.

    A NULL or empty text is one empty line. Every row counts as a document, also
    a repeated one; rows that share the largest id all keep the line. A NULL id
    comes before all others. Other columns of ``docs`` are not returned, whatever
    their names. No documents give no rows. A text is split and joined in one
    task, so it has to fit into that task's memory.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("id"), F.md5(content).alias("content"), F.split(content, "\n").alias("lines"))
    repeated = written(repeated_lines(rows, min_chars, min_docs), "repeated-lines")

    digests = F.transform("lines", lambda line: _digest(line, min_chars))
    placed = rows.select("id", "content", F.posexplode(digests).alias("at", "line")).where("line IS NOT NULL")
    shared = join_counted(placed, repeated, "line", "docs").where("NOT id <=> keeper")
    dropped = shared.groupBy("id", "content").agg(F.collect_set("at").alias("dropped"))

    same = F.col("r.id").eqNullSafe(F.col("d.id")) & (F.col("r.content") == F.col("d.content"))
    both = rows.alias("r").join(dropped.alias("d"), same, "left")
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    stay = F.when(F.col("dropped").isNull(), places).otherwise(F.array_except(places, "dropped"))
    return both.select(
        F.col("r.id").alias(doc_id), F.array_join(F.transform(stay, lambda at: F.get("lines", at)), "\n").alias(text),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )
