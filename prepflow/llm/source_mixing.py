"""Mixing sources to target weights.

Sources get shares of a total by weight. A source that would be repeated more
than ``most`` times stops there, and what it can't take goes to the others by
their weights. Target over size is a source's repetition rate: each record is
taken ``floor(rate)`` times, and once more if a draw from a hash of its key falls
below the rest. The draws need no state, so a mix comes out alike on every run.

Everything is DataFrame expressions. Only the table of sources, one row for
each configured source, passes through a window of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepflow.llm.storage import stored

# Seeds that are tried for each source.
SEEDS = 16


def source_targets(records: DataFrame, source_col: str, size_col: str, weight: Column, share: float,
                   most: float) -> DataFrame:
    """``source, place, source_size, target`` for each source; the targets add up to ``share`` of all sizes.

    ``weight`` is a positive number for each source, as an expression over
    ``source`` and ``place``, the source's number by code point from 0 with null
    last. Null sizes count as 0. A source of size 0 has target 0. If ``share``
    exceeds ``most``, every source stops at ``most`` times its size.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (records.groupBy(F.col(source_col).alias("source"))
               .agg(F.coalesce(F.sum(F.col(size_col)), F.lit(0)).cast("long").alias("source_size"))
               .withColumn("place", F.row_number().over(by_name) - 1)
               .withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * F.lit(float(most))))
    # Sources reach their caps in the order of cap over weight. If the first k are full,
    # the rest share what is left; the level at which that settles is the highest of all k.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "place", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _copies(keys: Sequence[str], seed: Column) -> Column:
    """Times that a record is taken: the whole part of its source's rate, and once more with the rest as probability."""
    rate = F.when(F.col("_size") > 0, F.col("_target") / F.col("_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(seed, *keys), 11).cast("double") / float(1 << 53)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def _joined(records: DataFrame, targets: DataFrame, source_col: str) -> DataFrame:
    """``records`` with ``_source, _size, _target`` and, if ``targets`` has seeds, ``_seed``."""
    rates = targets.drop("place").withColumnsRenamed(
        {"source": "_source", "source_size": "_size", "target": "_target", "seed": "_seed"})
    # Stored, the table's true size is known: a small one is broadcast, and else the join may split a hot source.
    rates = stored(rates, "targets")
    return records.join(rates, records[source_col].eqNullSafe(rates["_source"]))


def with_seeds(records: DataFrame, targets: DataFrame, source_col: str, size_col: str, key_cols: Sequence[str],
               first: int = 0, tries: int = SEEDS) -> DataFrame:
    """``targets`` with the ``seed`` of each source's draws.

    A source of few or very unequal records may miss its target by far with any one
    seed. Of ``tries`` seeds from ``first`` on, it gets the one that comes nearest; all are
    tried in one pass.
    """
    size = F.coalesce(F.col(size_col), F.lit(0))
    off = lambda seed: F.abs(F.sum(size * _copies(key_cols, F.lit(seed))) - F.max("_target"))
    tried = F.array(*[F.struct(off(seed).alias("off"), F.lit(seed).alias("seed")) for seed in range(first, first + tries)])
    best = (_joined(records, targets, source_col).groupBy("_source").agg(F.array_min(tried)["seed"].alias("seed")))
    return targets.join(best, targets["source"].eqNullSafe(best["_source"])).drop("_source")


def with_copies(records: DataFrame, targets: DataFrame, source_col: str, key_cols: Sequence[str]) -> DataFrame:
    """``records`` with ``source_size``, ``target`` and ``copies``, the times that the mix takes a record.

    ``targets`` has a ``seed`` for each source. Rows that are equal in ``key_cols`` share
    their draw. Nulls in these columns are values like others. Columns of ``records``
    with the new names are replaced.
    """
    new = {"source_size": F.col("_size"), "target": F.col("_target"), "copies": _copies(key_cols, F.col("_seed"))}
    return _joined(records, targets, source_col).withColumns(new).drop("_source", "_size", "_target", "_seed")


def mixed(records: DataFrame, targets: DataFrame, source_col: str, key_cols: Sequence[str]) -> DataFrame:
    """The mix itself: every record as many times as it is taken, numbered by ``copy`` from 0."""
    taken = _joined(records, targets, source_col).withColumn("_copies", _copies(key_cols, F.col("_seed"))).where("_copies > 0")
    return (taken.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
            .select(*[c for c in records.columns if c != "copy"], "copy"))
