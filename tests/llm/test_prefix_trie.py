import hashlib
import random
from collections import Counter, defaultdict

import pytest

from churnwise.llm.prefix_trie import prefix_trie
from churnwise.llm.radix_tree import Few, Full, Indexed, RadixTree

TURNS = "conv_id long, turn int, role string, text string, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_hand(talks):
    """The trie of ``{conv_id: [(role, text), ...]}`` by looking at every beginning."""
    members = defaultdict(list)
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    out = Counter()
    for start, convs in members.items():
        below = [s for s in members if s[: len(start)] == start]
        parents = {s[:-1] for s in members if s}
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(start))
        out[
            min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs), sum(s[:-1] == start for s in below if s),
            sum(s not in parents for s in below), sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s),
            hashlib.sha256(ends.encode()).hexdigest(),
        ] += 1
    return out


def found(spark, talks, partitions=5, **options):
    rows = [(c, i, *t, "x") for c, said in talks.items() for i, t in enumerate(said)]
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    out = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(partitions), ids, **options)
    assert out.columns == COLUMNS
    return Counter(map(tuple, out.collect()))


@pytest.mark.parametrize("slice_turns", [0, 7, 50_000])
def test_equals_the_trie_built_by_hand(spark, slice_turns):
    # made-up dialogues that often begin alike
    pick = random.Random(slice_turns)
    talks = {c: [(pick.choice("ua"), pick.choice(["yes", "no", "é" * 5])) for _ in range(pick.choice([0, 1, 2, 3, 4, 9]))] for c in range(150)}
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several parts, with edges between them
    assert found(spark, talks, slice_turns=slice_turns) == by_hand(talks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)


def test_many_equal_conversations_and_a_long_one(spark):
    talks = {c: [("user", "hello"), ("assistant", "hi")] for c in range(3000)}
    talks[5000] = [("user", str(i)) for i in range(300)]
    got = found(spark, talks)
    ids = ",".join(map(str, range(3000)))
    assert got[0, 2, 0, 3000, 0, 1, 2999 * 2, hashlib.sha256(ids.encode()).hexdigest()] == 1
    assert got[0, 0, None, 3001, 2, 2, 2999 * 7, hashlib.sha256(b"").hexdigest()] == 1
    assert sum(got.values()) == 1 + 2 + 300


def test_odd_turns(spark):
    none = hashlib.sha256(b"").hexdigest()
    assert not found(spark, {})
    rows = [(1, 2, None, None, "x"), (1, None, "user", "first", "x"), (1, None, "user", "first", "x"), (None, 1, "user", "nobody's", "x")]
    got = prefix_trie(spark.createDataFrame(rows, TURNS)).orderBy("depth").collect()
    assert [tuple(r)[:7] for r in got] == [(1, 0, None, 1, 1, 1, 0), (1, 1, 1, 1, 1, 1, 0), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0)]
    assert [r.ends_sha256 for r in got] == [none] * 3 + [hashlib.sha256(b"1").hexdigest()]


def test_radix_tree_grows_its_nodes():
    pick = random.Random(1)
    for children, layout in ((16, Few), (17, Indexed), (48, Indexed), (49, Full), (256, Full)):
        keys = [bytes([b]) + bytes(pick.randbytes(3)) for b in pick.sample(range(256), children)]
        keys += [k[:2] for k in keys] + [b""]
        tree = RadixTree()
        for key in keys:
            tree.insert(key, key)
        assert type(tree.root.children) is layout
        stored = {node.value: end for node, end in tree.bottom_up() if node.value is not None}
        assert stored == {key: len(key) for key in keys}
