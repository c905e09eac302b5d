"""Merkle manifests against trees that plain Python builds level by level."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from prepflow.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf its steps."""
    proofs, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, at in enumerate(places):
            start = at - at % fanout
            proofs[i].append(("".join(level[start:at]), "".join(level[at + 1: start + fanout])))
            places[i] = at // fanout
        level = [sha("".join(level[i: i + fanout])) for i in range(0, len(level), fanout)]
    return level[0], proofs


def expected(rows: list[tuple], fanout: int) -> set[tuple]:
    """``(id, source, leaf, subroot, root, proof)`` of rows ``(id, source, leaf)``."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, r[2]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    lower = [tree([r[2] for r in g], fanout) for g in groups]
    root, upper = tree([t[0] for t in lower], fanout)
    return {(*r, subroot, root, tuple(steps + above))
            for g, (subroot, proofs), above in zip(groups, lower, upper) for r, steps in zip(g, proofs)}


@pytest.mark.parametrize("fanout, block_leaves", [(3, 3), (3, 30), (2, 4), (3, 1_000)])
def test_manifest_equals_trees_built_level_by_level(spark, fanout, block_leaves):
    sizes = {None: 4, "": 1, "a": 97, "b": 3, "é": 10, "Z": 28, "z": 2}
    rows = [(i * 7 % 1_000, source, sha(f"{source}{i}")) for source, n in sizes.items() for i in range(n)]
    rows += [(None, "a", sha("no id")), (3, "b", sha("x")), (3, "b", sha("y")), (3, "b", sha("y"))]
    leaves = spark.createDataFrame(rows, "id long, source string, leaf string").repartition(5)
    found = merkle.manifest(leaves, ["source"], ["id"], fanout=fanout, block_leaves=block_leaves)
    got = [(*r[:5], tuple((s.left, s.right) for s in r.proof)) for r in found.collect()]
    assert len(got) == len(rows)
    assert set(got) == expected(rows, fanout)


def test_ranges_of_leaves_are_numbered_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(merkle, "RANGE_ROWS", 50)
    rows = [(i, "hot" if i % 3 else "cold", sha(str(i))) for i in range(400)]
    leaves = spark.createDataFrame(rows, "id long, source string, leaf string")
    found = merkle.manifest(leaves, ["source"], ["id"], block_leaves=9).collect()
    assert {(*r[:5], tuple((s.left, s.right) for s in r.proof)) for r in found} == expected(rows, 3)


def test_only_the_true_record_leads_to_the_root(spark):
    rows = spark.createDataFrame([(i, None if i == 3 else f"text {i}") for i in range(40)], "id long, text string")
    leaf = merkle.record_digest([F.col("id"), F.col("text")])
    changed = merkle.record_digest([F.col("id"), F.concat("text", F.lit(" "))])
    leaves = rows.select("id", leaf.alias("leaf"), changed.alias("changed"))
    found = merkle.manifest(leaves, [], ["id"])
    folds = found.select("id", "root", merkle.folded(F.col("leaf"), F.col("proof")).alias("true"),
                         merkle.folded(F.col("changed"), F.col("proof")).alias("false"), "leaf", "subroot").collect()
    assert all(r.true == r.root == r.subroot for r in folds)
    assert {r.id for r in folds if r.false == r.root} == {3}
    assert {r.id: r.leaf for r in folds}[3] == sha("1:3-") and {r.id: r.leaf for r in folds}[12] == sha("2:127:text 12")


def test_columns_may_have_any_names(spark):
    rows = [(i, "a", sha(str(i)), i, i, i, "old") for i in range(12)]
    leaves = spark.createDataFrame(rows, "place long, block string, leaf string, size long, levels long, _1 long, root string")
    found = merkle.manifest(leaves, ["block"], ["place"]).collect()
    assert {(r.place, r.size, r["_1"]) for r in found} == {(i, i, i) for i in range(12)}
    assert {(r.place, r.block, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof)) for r in found} == \
        expected([r[:3] for r in rows], 3)


def test_one_leaf_and_none(spark):
    one = spark.createDataFrame([(1, "a", "00")], "id long, source string, leaf string")
    row = merkle.manifest(one, ["source"], ["id"]).first()
    assert (row.subroot, row.root, row.proof) == ("00", "00", [])
    assert merkle.manifest(one.limit(0), ["source"], ["id"]).count() == 0
