"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A text is cut into words by the split pattern. The bytes of a word are folded:
each step merges the neighbouring pair of the lowest rank, until no pair has a
rank. The ranks are a literal of the query, held as an array of small maps that
a key's remainder selects, so a lookup takes the same time whatever the size of
the vocabulary. Frequent words are folded once and remembered in a second
literal of bounded size; which words are in it changes the speed, not the ids.
Decoding looks up the bytes of each id and joins them.
"""

from __future__ import annotations

import base64

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The published split pattern of the byte_bpe rank files, for Java: white space as in Unicode, no needless backtracking.
SPLIT = r"(?U)'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s++"
PAIR_SLOTS, WORD_SLOTS = 65521, 1 << 16  # a prime: pairs with the same right piece must not share a slot
# A piece is one number: rank of the pair that it starts, place of its first byte, id.
# The smallest number is thus the leftmost pair of the lowest rank.
RANK, PLACE, NONE = 1 << 46, 1 << 16, 1 << 16  # NONE: rank of a pair that the vocabulary lacks
LONGEST_REMEMBERED = 48
PARTS = 64  # tasks that count and fold the remembered words: few bytes, but much work


def _pair_rank(left: str, right: str) -> str:
    key = f"({left} * {PLACE}L + {right})"
    return f"coalesce(bpe_pairs[cast({key} % {PAIR_SLOTS} as int)][{key}], {NONE})"


def _fold(word: str) -> str:
    """Ids of one word; a merged piece's id is its rank."""
    letters = f"split(decode(cast({word} as binary), 'ISO-8859-1'), '')"
    start = f"transform({letters}, c -> ascii(c))"
    begin = f"""transform(array({start}), bytes -> transform(bytes, (b, i) ->
        bpe_starts[b * 257 + if(i + 1 < size(bytes), bytes[i + 1], 256)] + i * {PLACE}L))[0]"""
    # at: place of the pair's left piece in the list, from 1; no two pieces are equal, as each has its own first byte
    before = f"p & {RANK - 1}L | {_pair_rank(f'(p & {PLACE - 1}L)', 'id')} * {RANK}"
    joined = f"low & {RANK - PLACE}L | id | {_pair_rank('id', f'(get(s, at + 1) & {PLACE - 1}L)')} * {RANK}"
    merge = f"transform(array_remove(s, s[at]), (p, i) -> case i when at - 1 then {joined} when at - 2 then {before} else p end)"
    place = "cast(array_position(s, low) as int)"
    merged = f"transform(array(shiftright(low, {RANK.bit_length() - 1})), id -> transform(array({place}), at -> {merge})[0])[0]"
    step = f"transform(array(array_min(s)), low -> if(low >= {NONE * RANK}, s, {merged}))[0]"
    return f"aggregate(sequence(2, octet_length({word})), {begin}, (s, _) -> {step}, s -> transform(s, p -> cast(p & {PLACE - 1}L as int)))"


def _word_ids(word: str) -> str:
    known = f"bpe_words[cast(pmod(xxhash64({word}), {WORD_SLOTS}) as int)][{word}]"
    return f"coalesce({known}, {_fold(word)})"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT), F.lit(0))


def _set(spark: SparkSession, name: str, kind: str, value: DataFrame) -> None:
    """Make the only value of ``value`` a literal of this session's queries."""
    value.toDF("value").createOrReplaceTempView("bpe_value")
    spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {kind}")
    spark.sql(f"SET VAR {name} = (SELECT value FROM bpe_value)")
    spark.catalog.dropTempView("bpe_value")


def load_ranks(spark: SparkSession, rank_file: str) -> dict[bytes, int]:
    """Read a rank file (base64 piece and rank on each line) into literals of the session."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    slots: list[dict[int, int]] = [{} for _ in range(PAIR_SLOTS)]
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                key = left * PLACE + right
                slots[key % PAIR_SLOTS][key] = rank
    # the first numbers of a word: by byte and next byte, 256 for the word's end
    byte = [bytes([b]) for b in range(256)]
    starts = [ranks[b] + ranks.get(b + after, NONE) * RANK if after else ranks[b] + NONE * RANK for b in byte for after in [*byte, b""]]
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    for name, kind, value in (
        ("bpe_pairs", "array<map<bigint, int>>", slots),
        ("bpe_starts", "array<bigint>", starts),
        ("bpe_pieces", "array<string>", pieces),
        ("bpe_codes", "array<string>", [i.to_bytes(4, "little").hex() for i in range(len(pieces))]),
    ):
        _set(spark, name, kind, spark.createDataFrame([(value,)], f"value {kind}"))
    return ranks


def remember_words(docs: DataFrame, ranks: dict[bytes, int], text: str, words: int, counted_docs: int) -> None:
    """Fold the most frequent ``words`` of ``counted_docs`` documents once, for all later lookups.

    Words that are pieces of the vocabulary are always there, with their own id.
    """
    spark = docs.sparkSession
    whole = [(piece.decode(), [rank]) for piece, rank in ranks.items() if _is_text(piece)]
    known = spark.createDataFrame(whole, "word string, ids array<int>")
    seen = docs.select(text).limit(counted_docs).repartition(PARTS).select(F.explode(_words(F.col(text))).alias("word")).groupBy("word").count()
    often = seen.where(F.octet_length("word") <= LONGEST_REMEMBERED).join(known, "word", "left_anti").orderBy(F.desc("count"), "word")
    folded = often.limit(words).repartition(PARTS, "word").select("word", F.expr(_fold("word")).alias("ids"))
    slot = F.pmod(F.xxhash64("word"), F.lit(WORD_SLOTS)).alias("slot")
    filled = known.unionByName(folded).groupBy(slot).agg(F.map_from_entries(F.collect_list(F.struct("word", "ids"))).alias("words"))
    kind = "map<string, array<int>>"
    every = spark.range(WORD_SLOTS).select(F.col("id").alias("slot")).join(filled, "slot", "left")
    every = every.select("slot", F.coalesce("words", F.create_map().cast(kind)).alias("words"))
    _set(spark, "bpe_words", f"array<{kind}>", every.repartition(1).sortWithinPartitions("slot").agg(F.collect_list("words")))


def _is_text(piece: bytes) -> bool:
    try:
        return bool(piece.decode())
    except UnicodeDecodeError:
        return False


def encode(
    docs: DataFrame, rank_file: str, text: str = "text", into: str = "token_ids", words: int = 1 << 18, counted_docs: int = 20_000
) -> DataFrame:
    """``docs`` with the ids of each whole text as ``array<int>`` in column ``into``.

    The ids are those of a plain encoding: strings that look like special tokens
    are ordinary text. NULL and empty texts have no ids. ``words`` and
    ``counted_docs`` bound the table of remembered words.
    """
    remember_words(docs, load_ranks(docs.sparkSession, rank_file), text, words, counted_docs)
    pattern = SPLIT.replace("\\", "\\\\").replace("'", "\\'")
    found = f"regexp_extract_all(coalesce(`{text}`, ''), '{pattern}', 0)"
    return docs.withColumn(into, F.expr(f"flatten(transform({found}, word -> {_word_ids('word')}))"))


def decode(ids: Column) -> Column:
    """The bytes that ids stand for, by the ranks loaded last; an unknown id stands for none."""
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(F.expr("bpe_pieces"), i)), ""))


def packed(ids: Column) -> Column:
    """Ids as little-endian unsigned 32-bit numbers, by the ranks loaded last."""
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(F.expr("bpe_codes"), i)), ""))
