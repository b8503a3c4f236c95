import hashlib
import random
from itertools import combinations

import pytest
import xxhash

from churnwise.llm.exact_dedup import NODE_BYTES, Owner, PatriciaTrie, exact_dedup, owned
from churnwise.llm.simhash_near_dup import covering_masks, close_links, near_duplicates
from churnwise.operators.components import connected_components

DOCS = "doc_id long, text string, kept string, fp string, n int"


def odd_docs():
    """Made-up rows: copies that differ in white space, blank, missing and long texts, a repeated row."""
    draw = random.Random(3)
    words = ["alpha", "beta", "Gamma", "delta", "été", "漢字", "x"]
    texts = ["a b", "ab", " a\tb\n", "", None, " \x0b\x0c\r", " ", "ab" * 50_000, "one", "two words", "ABC", "abc"]
    texts += [" ".join(draw.choice(words) for _ in range(draw.randint(1, 40))) for _ in range(60)]
    base = [draw.choice(words) + str(i) for i in range(400)]
    for i in range(40):  # near copies of one text
        some = list(base)
        some[draw.randrange(400)] = f"new{i}"
        texts.append(" ".join(some))
    rows = [(i, t, "clash", "clash", i) for i, t in enumerate(texts)]
    return rows + [rows[0]]


def test_trie_keeps_one_owner_for_each_string():
    draw = random.Random(1)
    keys = [bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 7))) for _ in range(500)]
    trie = PatriciaTrie()
    for i, key in enumerate(keys):
        trie.insert(key, Owner(0, i, 1))
    got = {key: (owner.doc_id, owner.copies) for key, owner in trie.owners()}
    assert got == {key: (keys.index(key), keys.count(key)) for key in keys}


def test_a_full_trie_spills_subtrees_and_loses_no_copy():
    draw = random.Random(2)
    keys = [bytes(draw.choice(b"abc") for _ in range(draw.randint(0, 6))) for _ in range(3000)]
    trie = PatriciaTrie()
    assert sum(trie.insert(key, Owner(0, i, 1)) for i, key in enumerate(keys)) == trie.held() - NODE_BYTES

    found = list(owned(((key, 0, i, 1) for i, key in enumerate(keys)), budget=100 * NODE_BYTES))
    assert len(found) > len(set(keys))  # some texts came again after their subtree was spilled
    merged = {}
    for key, owner in found:
        merged.setdefault(key, Owner(0, owner.doc_id, 0)).absorb(owner)
    assert {key: (o.doc_id, o.copies) for key, o in merged.items()} == {key: (keys.index(key), keys.count(key)) for key in keys}


def test_exact_dedup_against_brute_force(spark):
    rows = odd_docs()
    bare = {i: "".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r") for i, t, *_ in rows}
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(bare[i], []).append((-len(t or ""), i))
    want = sorted(
        (i, min(groups[bare[i]])[1], len(groups[bare[i]]), min(groups[bare[i]])[1] == i, hashlib.sha256(bare[i].encode()).hexdigest())
        for i, *_ in rows
    )
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    assert sorted(map(tuple, exact_dedup(docs).collect())) == want
    assert exact_dedup(docs.limit(0)).count() == 0


def simhash(text, width=3):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_near_duplicates_against_all_pairs(spark):
    rows = odd_docs()
    prints = {i: simhash(t) for i, t, *_ in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = components(prints, links)
    got = near_duplicates(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(want) - 20
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_every_close_pair_agrees_under_some_mask():
    draw = random.Random(5)
    for agreed in (0, (1 << 40) - 1, (1 << 60) - 1):
        masks = covering_masks(agreed, 3)
        free = [i for i in range(64) if not agreed >> i & 1]
        for _ in range(300):
            differing = sum(1 << p for p in draw.sample(free, 3))
            assert any(not m & differing for m in masks)
        assert all(m.bit_count() > agreed.bit_count() for m in masks)


@pytest.mark.parametrize("bucket", [2, 2048])
def test_large_buckets_lose_no_link(spark, bucket):
    draw = random.Random(9)
    base = draw.getrandbits(64)
    values = {base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(120)}
    values |= {draw.getrandbits(64) for _ in range(30)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    want = components(signed, [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 3])
    links = [tuple(r) for r in close_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 3, bucket).collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 3 or want[a] == want[b] for a, b in links)
    assert components(signed, links) == want
    found = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert {r.node: r.component for r in found} == {n: want[n] for pair in links for n in pair}
