import hashlib

import pytest
from pyspark.sql import functions as F

from churnwise.llm.merkle_manifest import fold, manifest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, fan_out):
    """Root of a list of digests, and the siblings of each on its way up."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, place):
            first = at - at % fan_out
            proof.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + fan_out])))
        place = [at // fan_out for at in place]
        nodes = [sha("".join(nodes[i : i + fan_out])) for i in range(0, len(nodes), fan_out)]
    return nodes[0], proofs


def by_hand(rows, fan_out):
    first = lambda v: (v is not None, v)  # missing values come first
    groups = sorted({g for _, g, _ in rows}, key=first)
    subroots, out = [], []
    for g in groups:
        own = sorted((r for r in rows if r[1] == g), key=lambda r: (first(r[0]), r[2]))
        subroot, proofs = climb([r[2] for r in own], fan_out)
        subroots.append(subroot)
        out.append([(*r, subroot, p) for r, p in zip(own, proofs)])
    root, above = climb(subroots, fan_out)
    return sorted(str((*r[:4], root, r[4] + up)) for part, up in zip(out, above) for r in part)


@pytest.mark.parametrize("fan_out", [2, 128])
@pytest.mark.parametrize("sizes", [(1,), (3, 1, 128, 129, 700)])
def test_equals_a_tree_built_by_hand(spark, fan_out, sizes):
    rows = [(i * 7 % 1009, f"g{g}" if g else None, sha(f"{g}:{i}")) for g, size in enumerate(sizes) for i in range(size)]
    rows += [(None, "g1", sha("x")), (5, "g1", sha("same")), (5, "g1", sha("same"))]
    out = manifest(spark.createDataFrame(rows, "id long, group string, leaf string").repartition(5), fan_out)
    assert out.columns == ["id", "group", "leaf", "subroot", "root", "proof"]
    got = [(*r[:5], [tuple(s) for s in r[5]]) for r in out.collect()]
    assert sorted(map(str, got)) == by_hand(rows, fan_out)
    assert out.where(fold(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert out.where(fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).isEmpty()


def test_row_digest_tells_missing_from_empty_and_joined_fields_apart(spark):
    df = spark.createDataFrame([("é", None, 12), ("", "é", 1), ("1:a", "", None)], "a string, b string, n long")
    got = [r[0] for r in df.select(row_digest(F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert got == [sha("2:é-2:12"), sha("0:2:é1:1"), sha("3:1:a0:-")]


def test_no_rows_and_names_that_clash(spark):
    empty = spark.createDataFrame([], "id long, group string, leaf string")
    assert manifest(empty).columns == ["id", "group", "leaf", "subroot", "root", "proof"] and manifest(empty).isEmpty()
    one = spark.createDataFrame([(1, None, sha("a"), "t", "u", "v", "w")], "id long, group string, leaf string, total string, at string, root string, n string")
    assert [tuple(r) for r in manifest(one).collect()] == [(1, None, sha("a"), "t", "u", "w", sha("a"), sha("a"), [])]
