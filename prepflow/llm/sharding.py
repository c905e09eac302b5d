"""Shard assignment by weighted rendezvous hashing.

Every shard draws a score for a record from a hash of the record's key and the
shard's number; the best score takes the record. Nothing but the key and the
shards decides, so a new shard only takes records into itself, and the others
keep the rest. A shard of weight two gets twice the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of a shard that are numbered apart: bounds the rows that meet in a task.
SLOT_PARTS = 1_024


def _score(key: Column, shard: int, weight: float) -> Column:
    """Lower is better: an exponential variate with the weight as its rate."""
    drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
    return -F.log((drawn + 0.5) / float(1 << 53)) / F.lit(float(weight))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that takes ``key``; shard ``i`` has ``weights[i]``.

    Equal scores, which need equal hashes, go to the lower number. A null key is
    a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")
    scores = F.array(*[F.struct(_score(key, i, w).alias("score"), F.lit(i).alias("shard"))
                       for i, w in enumerate(weights)])
    return F.array_min(scores)["shard"]


def with_slots(records: DataFrame, shard_col: str, key_cols: Sequence[str], slot_col: str = "slot") -> DataFrame:
    """Number the records of each shard from 0 without a gap, in no special order.

    A shard is cut into ``SLOT_PARTS`` parts by a hash of the key columns. Counts
    of the parts give each its first number; only within a part are rows sorted.
    """
    parted = records.withColumn("_part", F.pmod(F.xxhash64(*key_cols), F.lit(SLOT_PARTS)))
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (parted.groupBy(shard_col, "_part").count()
             .select(shard_col, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    inside = Window.partitionBy(shard_col, "_part").orderBy(*key_cols)
    return (parted.withColumn("_place", F.row_number().over(inside)).join(first, [shard_col, "_part"])
            .withColumn(slot_col, (F.col("_first") + F.col("_place") - 1).cast("long"))
            .drop("_part", "_first", "_place"))
