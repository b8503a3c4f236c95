"""The trie of conversation beginnings, to see what many dialogues share.

Each turn becomes an id of fixed width, so a conversation is a byte string and
conversations with the same beginning have the same first bytes. The distinct
strings are sorted over all tasks and cut into slices, and each slice is put into
an adaptive radix tree. Only depths where a turn ends are nodes of the trie.

A slice also gets its two neighbours in sorted order. They tell which beginnings
an earlier slice has counted already, and whether its last conversation goes on
in the next one. So the figures that slices find for a node they share add up,
and no beginning, however common, has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.counted_join import join_counted
from churnwise.llm.radix_tree import RadixTree
from churnwise.session import written

WIDTH = 16  # bytes of a turn's id
LISTED = 1024  # conversation ids joined to one text at a time

SEQUENCES = "path binary, sizes array<int>, convs long, first long, ends string"
NODES = (
    "node binary, parent binary, depth long, n_convs long, conv_id long, n_children long, n_leaves long, saved_tokens long, ends string"
)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path, sizes``: each conversation's turn ids as one string, and the code points of its turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn_id = F.left(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(2 * WIDTH))
    said = turns.select("conv_id", F.struct("turn", role.alias("role"), turn_id.alias("id"), F.char_length(text).alias("size")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id", F.lit(None).cast(said.schema["said"].dataType).alias("said")))
    ordered = said.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("said.id", "")).alias("path"), F.col("said.size").alias("sizes"))


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each path, from its pieces in order; the ids of all pieces are hashed as one text."""
    path = None
    for frame in frames:
        done = []
        for piece in frame.itertuples(index=False):
            if piece.path != path:
                if path is not None:
                    done.append((path, sizes, convs, first, digest.hexdigest()))
                path, sizes, convs, first, digest = piece.path, piece.sizes, 0, piece.first, hashlib.sha256()
            digest.update(("," if convs else "").encode() + piece.ids.encode())
            convs += piece.convs
        yield pd.DataFrame(done, columns=["path", "sizes", "convs", "first", "ends"])
    if path is not None:
        yield pd.DataFrame([(path, sizes, convs, first, digest.hexdigest())], columns=["path", "sizes", "convs", "first", "ends"])


def _sequences(paths: DataFrame) -> DataFrame:
    """Every distinct path once, with the number, the smallest and a digest of all of its conversations."""
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    numbered = written(ordered.withColumn("n", F.monotonically_increasing_id()), "conversation-order")
    pieces = numbered.groupBy("path", F.floor(F.col("n") / LISTED).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.count("*").alias("convs"), F.min("conv_id").alias("first"), F.any_value("sizes").alias("sizes"),
    )
    return pieces.repartition("path").sortWithinPartitions("path", "piece").mapInPandas(_joined, SEQUENCES)


def _with_neighbours(sequences: DataFrame) -> DataFrame:
    """Sequences sorted into parts, each with the last of the part before (``edge`` -1) and the first of the next (1)."""
    ordered = sequences.repartitionByRange("path").sortWithinPartitions("path")
    parts = written(ordered.select(F.spark_partition_id().alias("part"), F.lit(0).alias("edge"), "*"), "conversation-parts")
    ends = parts.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    by_part = Window.orderBy("part")  # one row for each part
    sides = ends.select("part", F.lag("high").over(by_part).alias("before"), F.lead("low").over(by_part).alias("after"))
    beside = [sides.select("part", F.lit(edge).alias("edge"), F.col(side).alias("path")).where("path IS NOT NULL") for edge, side in ((-1, "before"), (1, "after"))]
    return parts.unionByName(beside[0].unionByName(beside[1]), allowMissingColumns=True)


def _slices(frames: Iterator[pd.DataFrame], slice_turns: int) -> Iterator[list[tuple]]:
    """Runs of rows ``(edge, path, sizes, convs, first, ends)`` of one part, each run with its neighbours."""
    rows, part, turns = [], None, 0
    for frame in frames:
        for row in frame.itertuples(index=False):
            item = (row.edge, row.path, row.sizes, row.convs, row.first, row.ends)
            if row.part != part:
                if rows:
                    yield rows
                rows, part, turns = [], row.part, 0
            elif turns > slice_turns:
                yield [*rows, (1, row.path, None, 0, None, None)]
                rows, turns = [(-1, rows[-1][1], None, 0, None, None)], 0
            rows.append(item)
            turns += 1 + len(row.path) // WIDTH
    if rows:
        yield rows


def _trie_nodes(rows: list[tuple]) -> Iterator[tuple]:
    """What one slice knows of the trie's nodes, in the columns of ``NODES``."""
    tree, path, ids = RadixTree(), b"", [hashlib.sha256().digest()[:WIDTH]]
    for row in rows:
        same = 0
        while same < len(ids) - 1 and row[1][same * WIDTH : (same + 1) * WIDTH] == path[same * WIDTH : (same + 1) * WIDTH]:
            same += 1
        path, ids = row[1], ids[: same + 1]
        for at in range(same * WIDTH, len(path), WIDTH):
            ids.append(hashlib.sha256(ids[-1] + path[at : at + WIDTH]).digest()[:WIDTH])
        tree.insert(path, (row, ids))
    found = {}
    for node, end in tree.bottom_up():
        convs = children = leaves = saved = 0
        first, counted, goes_on, member, ends = None, False, False, None, None
        for _, child in node.children.items():
            part = found.pop(id(child))
            convs, children, leaves, saved = convs + part[0], children + part[1], leaves + part[2], saved + part[3]
            first = part[4] if first is None else first if part[4] is None else min(first, part[4])
            counted, goes_on, member = counted or part[5], goes_on or part[6], member or part[7]
        if node.value is not None:
            (edge, _, sizes, here, smallest, ends), own_ids = node.value
            if edge == 0:
                convs, member = convs + here, (sizes, own_ids)
                first = smallest if first is None else min(first, smallest)
            counted = counted or edge < 0
        above = (end - len(node.path)) // WIDTH if end else -1
        for depth in range(end // WIDTH, above, -1):
            if convs:
                sizes, own_ids = member
                size = int(sizes[depth - 1]) if depth else 0
                leaves = leaves if goes_on else 1
                saved += (convs if counted else convs - 1) * size
                yield own_ids[depth], own_ids[depth - 1] if depth else None, depth, convs, first, children, leaves, saved, ends
                children = 0 if counted else 1
            goes_on, ends = True, None
        found[id(node)] = (convs, children, leaves, saved, first, counted, goes_on, member)


def _partial_nodes(slice_turns: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    names = [field.split()[0] for field in NODES.split(", ")]

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _slices(frames, slice_turns):
            nodes = _trie_nodes(rows)
            while block := list(islice(nodes, 10_000)):
                yield pd.DataFrame(block, columns=names, dtype=object)

    return partial


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, slice_turns: int = 50_000) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    The beginning without turns is the root, of depth 0. ``n_convs`` counts the
    conversations that begin so and ``conv_id`` is the smallest of them;
    ``parent_conv_id`` is that of the beginning without the last turn.
    ``n_leaves`` counts the beginnings below, or here, that nothing follows.
    ``saved_tokens`` adds up, here and below, what is saved by storing a last turn
    once instead of for each conversation, in code points. ``ends_sha256`` is the
    digest of the ids of the conversations that end here, joined by commas.

    Turns are ordered by number, a missing number first; turns of equal number by
    role, then in an order of their own that does not change between runs.
    Repeated rows are repeated turns. A NULL role or text is empty. Turns without
    ``conv_id`` belong to no conversation. Conversations without turns end at the
    root; ``conversations`` (``conv_id``) names them, and may name all others too.
    Other columns have no effect. No conversations give no rows. Ids are whole
    numbers. One conversation passes through a task as 20 bytes for each turn, and a
    radix tree takes about ``slice_turns`` turns before the next one begins.
    """
    sequences = _with_neighbours(_sequences(_paths(turns, conversations)))
    partial = sequences.repartition("part").sortWithinPartitions("part", "path", "edge").mapInPandas(_partial_nodes(slice_turns), NODES)
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = written(
        partial.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in counts], F.max("ends").alias("ends")),
        "conversation-nodes",
    )
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("below"))
    placed = join_counted(nodes.where("parent IS NOT NULL"), parents, "parent", "below")
    return placed.unionByName(nodes.where("parent IS NULL"), allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", *counts, F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
