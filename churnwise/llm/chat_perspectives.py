"""Render a dialogue once for each of its speakers, with that speaker as the assistant.

For every participant the same turns are written in chat markup: the
participant's own turns as the assistant's, everybody else's as those of users
with their names. The mask marks the segments to learn from, which are the
assistant's. All of it is built from DataFrame functions.

Long conversations are cut into parts of equally many rows. Their rows are
sorted over all tasks and counted in that order, so neither a conversation nor
a turn has to fit into one task, however many rows share its number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import written

START, END = "<|im_start|>", "<|im_end|>"


def _harmless(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1| >")


def _in_parts(said: DataFrame, rows_in_part: int) -> DataFrame:
    """Adds ``part``: the number of full parts before this row in its conversation."""
    sizes = said.groupBy("conversation").count().where(F.col("count") > rows_in_part)
    long = written(sizes.select("conversation"), "chat-long").alias("l")
    is_long = F.col("s.conversation").eqNullSafe(F.col("l.conversation"))
    short = said.alias("s").join(long, is_long, "left_anti").withColumn("part", F.lit(0).cast("long"))

    # equal rows are dealt out at random, as nothing tells which comes first
    order = ["conversation", "turn", "speaker", "text"]
    ranged = said.alias("s").join(long, is_long, "left_semi").withColumn("spread", F.rand(1)).repartitionByRange(*order, "spread")
    numbered = ranged.sortWithinPartitions(*order).select(*order, F.monotonically_increasing_id().alias("at"))
    # the upper bits of the number are the range's, the lower 33 count its rows
    numbered = written(numbered, "chat-order").withColumn("range", F.shiftright("at", 33))
    ranges = numbered.groupBy("conversation", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("conversation").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("earlier", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    same = F.col("n.conversation").eqNullSafe(F.col("r.conversation")) & (F.col("n.range") == F.col("r.range"))
    before = F.col("earlier") + F.col("at") - F.col("first")
    placed = numbered.alias("n").join(ranges.alias("r"), same).select("n.*", F.floor(before / rows_in_part).alias("part"))
    return short.unionByName(placed.drop("at", "range"))


def perspectives(
    turns: DataFrame, narrators: tuple[str, ...] = ("system",), rows_in_part: int = 10_000,
    conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
) -> DataFrame:
    """``conversation, speaker, part, text, segment_chars, mask`` for every participant of every conversation.

    ``text`` joins one segment for each turn, ``segment_chars`` has their
    lengths in code points and ``mask`` whether the segment is the assistant's.
    Narrators are no participants: their turns keep their role and are masked.
    A turn without a speaker is one of an unnamed user; a NULL text is empty; a
    turn without a number comes first. Equal turn numbers are ordered by speaker
    and text, and repeated rows stay. Chat markup inside a text or a name is broken
    up by spaces, so that no turn can pose as another. Turns without a conversation
    count as one. A conversation without participants gives no rows, nor does an
    empty table. Other columns have no effect, whatever their names. Conversations of more than ``rows_in_part`` rows come in parts of so
    many, to be read one after another.
    """
    said = turns.select(
        F.col(conversation).alias("conversation"), F.coalesce(F.col(turn), F.lit(-1)).cast("long").alias("turn"),
        _harmless(F.col(speaker)).alias("speaker"), _harmless(F.coalesce(F.col(text), F.lit(""))).alias("text"),
    )
    people = said.where(~F.col("speaker").isin(*narrators)).select("conversation", F.col("speaker").alias("assistant")).distinct()
    parts = _in_parts(said, rows_in_part).groupBy("conversation", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    views = parts.alias("d").join(people.alias("p"), F.col("d.conversation").eqNullSafe(F.col("p.conversation")))

    def head(said_by):
        name = F.regexp_replace(F.coalesce(said_by, F.lit("")), r"[\r\n]+", " ")
        return (
            F.when(said_by == F.col("assistant"), F.lit("assistant")).when(said_by.isin(*narrators), name)
            .otherwise(F.concat(F.lit("user"), F.when(name == "", F.lit("")).otherwise(F.concat(F.lit(" name="), name))))
        )

    segments = F.transform("turns", lambda t: F.concat(F.lit(START), head(t["speaker"]), F.lit("\n"), t["text"], F.lit(END + "\n")))
    return views.select(
        F.col("d.conversation").alias(conversation), F.col("assistant").alias("speaker"), "part", segments.alias("segments"),
        F.transform("turns", lambda t: F.coalesce(t["speaker"] == F.col("assistant"), F.lit(False))).alias("mask"),
    ).select(
        conversation, "speaker", "part", F.array_join("segments", "").alias("text"),
        F.transform("segments", lambda s: F.char_length(s)).alias("segment_chars"), "mask",
    )
