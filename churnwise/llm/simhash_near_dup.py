"""SimHash near-duplicates by covering locality-sensitive hashing.

Every text becomes a 64-bit fingerprint; texts whose fingerprints differ in few
bits belong together. To find the pairs, the 64 bit positions are dealt to the
non-zero vectors of a binary space with one dimension more than the radius;
every non-zero vector of that space gives a mask of the positions whose vectors
are not orthogonal to it. For any few differing positions some mask avoids them
all, so a pair within the radius agrees under at least one mask: none is missed.

A mask value that too many fingerprints share is split again by masks over the
positions left free, until a bucket is small or all of its members are within
the radius anyway. Large groups thus never compare all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnwise.operators.components import connected_components
from churnwise.session import written

BITS = 64
HASH_SEED = 42
LANES = np.uint64(0x0101010101010101)


def _shingle_hashes(body: bytes, width: int) -> np.ndarray:
    words = body.lower().split()
    if len(words) <= width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else [], np.uint64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    return np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(words) - width + 1)


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """One fingerprint for each array of hashes: the bits set in over half of them."""
    counts = np.array([len(h) for h in hashes], np.int64)
    out = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    flat, counts = np.concatenate(hashes), counts[full]
    # eight counters share a 64-bit number, so a sum takes 255 hashes at most
    blocks = -(-counts // 255)
    first = np.cumsum(blocks) - blocks
    at = np.repeat(np.cumsum(counts) - counts - 255 * first, blocks) + 255 * np.arange(blocks.sum())
    for bit in range(8):
        lanes = np.add.reduceat((flat >> np.uint64(bit)) & LANES, at).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(lanes.astype(np.int64), first, axis=0)
        for byte in range(8):
            out[full] |= (2 * ones[:, byte] > counts).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, width: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, fp`` for every row: the SimHash of its word shingles as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z in lower case. A text with
    fewer words than ``width`` is one shingle; one without words (NULL, empty)
    has fingerprint 0.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))
    schema = StructType([rows.schema["id"], StructField("fp", LongType())])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, waiting, size = [], [], 0
            for body in batch.column(1):
                waiting.append(_shingle_hashes(body.as_py(), width))
                size += len(waiting[-1])
                if size > 500_000:
                    done.append(_majority_bits(waiting))
                    waiting, size = [], 0
            done.append(_majority_bits(waiting))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(done).view(np.int64))], schema.names)

    return rows.mapInArrow(sketch, schema)


def covering_masks(agreed: int, radius: int) -> list[int]:
    """``agreed`` with more positions, in ``2**(radius + 1) - 1`` ways; any ``radius`` of the others stay free in one."""
    free = [i for i in range(BITS) if not agreed >> i & 1]
    # unit vectors first: then every mask takes up at least one more position
    vectors = sorted(range(1, 2 ** (radius + 1)), key=lambda v: (v.bit_count(), v))
    return [
        agreed | sum(1 << p for i, p in enumerate(free) if (vectors[i % len(vectors)] & v).bit_count() % 2)
        for v in vectors
    ]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _spanning_links(radius: int):
    """For each bucket, links from one member of each component to its others."""

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            src, dst = [], []
            for members in frame["members"]:
                left = np.asarray(members, np.int64)
                while len(left) > 1:
                    root, edge, left = left[0], left[:1], left[1:]
                    while len(edge) and len(left):
                        near = np.zeros(len(left), bool)
                        for at in range(0, len(edge), 512):
                            near |= (np.bitwise_count((edge[at : at + 512, None] ^ left).view(np.uint64)) <= radius).any(0)
                        edge, left = left[near], left[~near]
                        src.extend([root] * len(edge))
                        dst.extend(edge)
            yield pd.DataFrame({"src": np.array(src, np.int64), "dst": np.array(dst, np.int64)})

    return link


def close_links(fps: DataFrame, radius: int = 3, bucket: int = 2048) -> DataFrame:
    """Links ``src, dst`` that connect all distinct values ``fp`` within ``radius`` bits, directly or in steps."""
    links: list[DataFrame] = []
    level, masks = fps.select("fp", F.lit(0).cast("long").alias("agreed")), [0]
    while masks:
        finer = {m: covering_masks(m, radius) for m in masks}
        choice = F.create_map(*(x for m, f in finer.items() for x in (F.lit(_signed(m)), F.array(*map(F.lit, map(_signed, f))))))
        keyed = level.select("fp", F.explode(choice[F.col("agreed")]).alias("agreed"))
        keyed = keyed.withColumn("value", F.col("fp").bitwiseAND(F.col("agreed")))
        groups = keyed.groupBy("agreed", "value").agg(
            F.count_distinct("fp").alias("n") if links else F.count("fp").alias("n"), F.min("fp").alias("low"), F.max("fp").alias("high")
        )
        groups = written(groups.where("n > 1"), "simhash-buckets")
        links.append(groups.where((F.col("n") == 2) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= radius)).select("low", "high"))
        members = keyed.join(groups.where("n > 2"), ["agreed", "value"])
        alike = BITS - F.bit_count("agreed") <= radius
        links.append(members.where(alike).select("low", "fp"))
        small = members.where(~alike & (F.col("n") <= bucket)).groupBy("agreed", "value").agg(F.collect_set("fp").alias("members"))
        links.append(small.select("members").mapInPandas(_spanning_links(radius), "src long, dst long"))
        large = groups.where(~alike & (F.col("n") > bucket))
        masks = [r[0] % (1 << BITS) for r in large.select("agreed").distinct().collect()]
        level = members.where(~alike & (F.col("n") > bucket)).select("fp", "agreed").distinct()
        if masks:
            level = written(level, "simhash-large-buckets")
    return reduce(DataFrame.union, links).toDF("src", "dst")


def near_duplicates(
    docs: DataFrame, width: int = 3, radius: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each row of ``docs``: id, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id that links of at most ``radius``
    differing bits reach, the row's own included. Texts without words share
    fingerprint 0 and are linked like any others. Other columns of ``docs`` are
    not read; an empty table gives no rows.
    """
    prints = written(fingerprints(docs, width, doc_id, text), "simhash-fingerprints")
    owners = written(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "simhash-distinct")
    parts = connected_components(close_links(owners.select("fp"), radius))
    grouped = owners.join(parts, owners.fp == parts.node, "left").select("fp", "first_id", F.coalesce("component", "fp").alias("part"))
    least = grouped.groupBy("part").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(least, "part").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        F.col("id").alias(doc_id), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
