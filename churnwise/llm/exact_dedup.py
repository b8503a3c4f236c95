"""Exact deduplication of whole texts with compressed radix tries.

Two texts are the same when nothing but ASCII white space tells them apart.
Texts are partitioned by byte length and content hash, and each task inserts the
full byte strings of its texts into one Patricia trie, so equality is decided by
the bytes. The terminal node of a text keeps the row that stays. Before the
shuffle every task reduces its own rows in the same way, so a text with very many
copies crosses it about once for each task.

A trie holds a bounded number of bytes. Beyond that it spills: its largest
subtrees are cut off and their owners emitted. A text that comes again after its
subtree was spilled gets a second owner, and the owners of one text are merged by
its SHA-256, on which they are joined to the documents anyway.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

BLANKS = " \t\n\x0b\x0c\r"
TRIE_BYTES = 32 << 20  # what a trie may hold before it spills
NODE_BYTES = 500  # a node, its owner and its table of children
BATCH_ROWS, BATCH_BYTES = 10_000, 8 << 20


class Owner:
    """The row that stays for one text, and how many rows have this text."""

    __slots__ = ("points", "doc_id", "copies")

    def __init__(self, points: int, doc_id, copies: int) -> None:
        self.points, self.doc_id, self.copies = points, doc_id, copies

    def order(self) -> tuple:
        parts = self.doc_id.values() if isinstance(self.doc_id, dict) else [self.doc_id]
        return -self.points, *((part is None, part) for part in parts)

    def absorb(self, other: Owner) -> None:
        if other.order() < self.order():
            self.points, self.doc_id = other.points, other.doc_id
        self.copies += other.copies


class PatriciaTrie:
    """Byte strings with path compression; each distinct string ends in one node with its owner."""

    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes = b"", owner: Owner | None = None) -> None:
        self.label, self.owner = label, owner
        self.children: dict[int, PatriciaTrie] = {}

    def insert(self, key: bytes, owner: Owner) -> int:
        """Add a string or another owner of it; returns by how many bytes the trie grew."""
        node, at, grown = self, 0, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = PatriciaTrie(key[at:], owner)
                return grown + NODE_BYTES + len(key) - at
            if not key.startswith(child.label, at):
                child = node._split(child, _shared(child.label, key[at : at + len(child.label)]))
                grown = NODE_BYTES
            node, at = child, at + len(child.label)
        if node.owner is None:
            node.owner = owner
        else:
            node.owner.absorb(owner)
        return grown

    def held(self) -> int:
        todo, total = [self], 0
        while todo:
            node = todo.pop()
            total += NODE_BYTES + len(node.label)
            todo.extend(node.children.values())
        return total

    def cut(self, wanted: int) -> tuple[PatriciaTrie, int]:
        """Take off the largest subtrees till ``wanted`` bytes are gone; returns these as a trie, and their bytes."""
        spilled, gone = PatriciaTrie(), 0
        for size, byte in sorted(((child.held(), byte) for byte, child in self.children.items()), reverse=True):
            if gone >= wanted:
                break
            spilled.children[byte] = self.children.pop(byte)
            gone += size
        return spilled, gone

    def _split(self, child: PatriciaTrie, length: int) -> PatriciaTrie:
        """Put a node where the key leaves the label of ``child``."""
        upper = PatriciaTrie(child.label[:length])
        child.label = child.label[length:]
        upper.children[child.label[0]] = child
        self.children[upper.label[0]] = upper
        return upper

    def owners(self) -> Iterator[tuple[bytes, Owner]]:
        todo = [(b"", self)]
        while todo:
            before, node = todo.pop()
            key = before + node.label
            if node.owner is not None:
                yield key, node.owner
            todo.extend((key, child) for child in node.children.values())


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings that differ somewhere."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def owned(rows: Iterable[tuple], budget: int = TRIE_BYTES) -> Iterator[tuple[bytes, Owner]]:
    """The distinct texts of ``(text, points, id, copies)`` rows with their owners.

    A text comes more than once if its subtree was spilled in between.
    """
    trie, held = PatriciaTrie(), 0
    for body, points, doc_id, copies in rows:
        held += trie.insert(body, Owner(points, doc_id, copies))
        if held > budget:
            spilled, gone = trie.cut(held - budget // 2)
            held -= gone
            yield from spilled.owners()
    yield from trie.owners()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in ("body", "points", "id", "copies")))


def _batches(rows: Iterator[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded length; the first column may be long."""
    types, some, size = to_arrow_schema(schema).types, [], 0
    for row in rows:
        some.append(row)
        size += len(row[0])
        if len(some) == BATCH_ROWS or size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], schema.names)
            some, size = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], schema.names)


def same_text(text: str) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), BLANKS, "")


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each distinct text: ``text_sha256``, ``keep_id``, ``group_size``.

    Of equal texts the row with the most code points in its original text
    stays, then the one with the smallest id; a NULL id comes last. Ids that are
    structs are compared field by field.
    """
    id_type = docs.schema[doc_id].dataType
    rows = docs.select(
        same_text(text).cast("binary").alias("body"), F.char_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("points"),
        F.col(doc_id).alias("id"), F.lit(1).cast("long").alias("copies"),
    )
    owner = [StructField("points", LongType()), StructField("id", id_type), StructField("copies", LongType())]
    texts, digests = StructType([StructField("body", BinaryType()), *owner]), StructType([StructField("text_sha256", StringType()), *owner])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((body, o.points, o.doc_id, o.copies) for body, o in owned(_rows(batches))), texts)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((hashlib.sha256(body).hexdigest(), o.points, o.doc_id, o.copies) for body, o in owned(_rows(batches))), digests)

    settled = rows.mapInArrow(combine, texts).repartition(F.octet_length("body"), F.xxhash64("body")).mapInArrow(settle, digests)
    parts = [F.col("id")[name] for name in id_type.names] if isinstance(id_type, StructType) else [F.col("id")]
    order = F.struct(-F.col("points"), *[c for part in parts for c in (part.isNull(), part)])
    return settled.groupBy("text_sha256").agg(F.min_by("id", order).alias("keep_id"), F.sum("copies").alias("group_size"))


def exact_dedup(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Empty, blank and NULL texts are one group. Repeated rows with one id share
    their fate: all are kept if this id stays. An empty table gives no rows.
    Other columns of ``docs`` are not read.
    """
    members = docs.select(F.col(doc_id), F.sha2(same_text(text).cast("binary"), 256).alias("text_sha256"))
    groups = exact_groups(docs, doc_id, text)
    return members.join(groups, "text_sha256").select(
        F.col(doc_id), "keep_id", "group_size", F.col(doc_id).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
