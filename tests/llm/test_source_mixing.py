"""Mixing of sources: targets against resharing in rounds, and what the mix takes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from prepflow.llm import source_mixing


def targets_of(records, share=1.5, most=2.0):
    weight = F.get(F.array(F.lit(5), F.lit(2), F.lit(1)), F.col("place") % 3)
    return source_mixing.source_targets(records, "source", "size", weight, share, most)


def reshared(sizes: dict, share: float, most: float) -> dict:
    """Deal the total by weight, stop full sources, and deal their excess again until none is full."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    targets, left, still_open = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and still_open:
        total = sum(weights[s] for s in still_open)
        for s in still_open:
            targets[s] += left * weights[s] / total
        left = sum(max(0.0, targets[s] - most * sizes[s]) for s in names)
        still_open -= {s for s in names if targets[s] >= most * sizes[s]}
        targets = {s: min(t, most * sizes[s]) for s, t in targets.items()}
    return targets


@pytest.mark.parametrize("share, most", [(1.5, 2.0), (0.4, 2.0), (2.5, 2.0), (1.9, 3.0)])
def test_targets_equal_resharing_in_rounds(spark, share, most):
    for seed in range(3):
        rng = random.Random(seed)
        sizes = {s: rng.choice([0, 1, 10, 300, 5_000, 90_000]) for s in ["b", "a", "Z", "é", None, "", "aa"]}
        rows = [(s, n // 2) for s, n in sizes.items()] + [(s, n - n // 2) for s, n in sizes.items()] + [("a", None)]
        records = spark.createDataFrame(rows, "source string, size long")
        found = targets_of(records, share, most).collect()
        assert {r.source: r.source_size for r in found} == sizes
        assert {r.source: r.target for r in found} == pytest.approx(reshared(sizes, share, most))


def test_the_mix_comes_near_its_targets_and_repeats_itself(spark):
    records = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 7))
        .alias("source"), (F.col("id") % 90 + 1).alias("size"), F.lit("x").alias("target"), F.lit("y").alias("seed"))
    targets = targets_of(records)
    seeded = source_mixing.with_seeds(records, targets, "source", "size", ["id"])
    mix = source_mixing.mixed(records, seeded, "source", ["id"])
    taken = {r.source: r.n for r in mix.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    want = {r.source: r.target for r in targets.collect()}
    assert mix.columns == [*records.columns, "copy"]
    assert taken == pytest.approx(want, rel=0.01)
    assert mix.groupBy("id").count().agg(F.max("count")).first()[0] == 2
    shuffled = records.repartition(13)
    again = source_mixing.mixed(shuffled, source_mixing.with_seeds(shuffled, targets, "source", "size", ["id"]), "source", ["id"])
    assert mix.exceptAll(again).count() == 0 and again.count() == mix.count()
    other = source_mixing.with_seeds(records, targets, "source", "size", ["id"], first=100)
    assert source_mixing.mixed(records, other, "source", ["id"]).exceptAll(mix).count() > 0


def test_small_sources_of_unequal_records_come_near_their_targets(spark):
    rng = random.Random(8)
    rows = [(i, f"s{i % 12}", int(rng.lognormvariate(5, 1.2)) + 1) for i in range(600)]
    records = spark.createDataFrame(rows, "id long, source string, size long")
    targets = source_mixing.with_seeds(records, targets_of(records), "source", "size", ["id"])
    taken = source_mixing.with_copies(records, targets, "source", ["id"]).groupBy("source", "target").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert all(abs(r.taken / r.target - 1) < 0.05 for r in taken)


def test_nothing_to_mix(spark):
    none = spark.createDataFrame([], "source string, size long, id long")
    targets = targets_of(none)
    seeded = lambda records: source_mixing.with_seeds(records, targets_of(records), "source", "size", ["id"])
    assert targets.count() == 0 and source_mixing.mixed(none, seeded(none), "source", ["id"]).count() == 0
    empty = spark.createDataFrame([("a", None, 1), (None, 0, None)], "source string, size long, id long")
    targets = targets_of(empty)
    assert [r.target for r in targets.collect()] == [0.0, 0.0]
    assert source_mixing.mixed(empty, seeded(empty), "source", ["id"]).count() == 0
