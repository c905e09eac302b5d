"""Manifest of a dataset as Merkle trees, with a proof for every record.

The records of a group, in order, are the leaves of its tree. While a level has
several nodes, every ``fanout`` consecutive ones become one: the SHA-256 of their
hexadecimal digests, put together; the last run may be shorter. What remains is
the group's root. The groups' roots, in order, are the leaves of a tree above.

Leaves are dealt to aligned blocks of ``fanout ** height``. A block hashes its own
subtree. Then blocks swap subtree roots round by round, as in a butterfly: each
gets the roots beside its own from one block of every neighbouring subtree, and
hashes their common parent itself. So after the last round every block knows the
root and all nodes its leaves' proofs need from above, and nothing is handed down.

A proof is a list of steps from leaf to root, each with the digests to the left
and to the right of the node at hand.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepflow.llm.storage import stored

FANOUT = 3

# Leaves that a block holds at most; also bounds what one row and one task's sort need.
BLOCK_LEAVES = 1_000

# Rows of a range while leaves are numbered.
RANGE_ROWS = 250_000


def digest(text: Column) -> Column:
    """SHA-256 of a string's UTF-8 bytes in lower-case hexadecimal."""
    return F.sha2(text.cast("binary"), 256)


def record_digest(values: Sequence[Column]) -> Column:
    """Digest of a record: each value as its length in bytes, a colon and its text; null as ``-``."""
    fields = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in fields]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the nodes of ``proof``; the true root only for the true leaf."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests in a proof, from leaf to root and left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))


def _numbered(leaves: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Add ``place``, the row's number in its group from 0, and ``size``, the group's rows.

    Rows are sorted by ranges, so a large group spreads over several; counts of
    each range give the number that it starts with.
    """
    groups = list(group_cols)
    ranges = leaves.count() // RANGE_ROWS + 1
    # The id holds a row's range in its upper bits and its position there in the lower 33.
    ranged = stored(leaves.repartitionByRange(ranges, *groups, *order_cols).sortWithinPartitions(*groups, *order_cols)
                    .withColumn("_id", F.monotonically_increasing_id())
                    .withColumn("_range", F.shiftright("_id", 33)), "leaves")
    one = Window.partitionBy(*groups)
    before = one.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("rows"), F.min("_id").alias("first"))
    starts = stored(counts.select(
        *[F.col(c).alias(f"_{c}") for c in groups], F.col("_range").alias("_in"), "first",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), F.sum("rows").over(one).alias("size")), "starts")
    same = ranged["_range"] == starts["_in"]
    for c in groups:
        same = same & ranged[c].eqNullSafe(starts[f"_{c}"])
    return (ranged.join(starts, same).withColumn("place", F.col("start") + F.col("_id") - F.col("first"))
            .select(*leaves.columns, "place", "size"))


def _run(level: Column, at: Column, fanout: int) -> Column:
    """The up to ``fanout`` nodes of a level from number ``at`` on."""
    return F.slice(level, at + 1, F.lit(fanout))


def _levels(leaves: Column, height: int, alone: Column, fanout: int) -> Column:
    """All levels of a block's subtree, the leaves first.

    A block that is its group's whole tree ends with its first single node; the
    others reach the full height.
    """
    def above(level):
        starts = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / fanout).cast("int"))
        return F.transform(starts, lambda i: digest(F.array_join(_run(level, i * fanout, fanout), "")))

    def grow(levels, _):
        last = F.element_at(levels, -1)
        return F.when(alone & (F.size(last) == 1), levels).otherwise(F.concat(levels, F.array(above(last))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(height)), F.array(leaves), grow)


def _inner_proof(levels: Column, place: Column, fanout: int) -> Column:
    """Steps from the leaf at ``place`` of a block up to the block's root."""
    def step(level, height):
        at = F.floor(place / F.pow(F.lit(float(fanout)), height)).cast("int")
        start = at - at % fanout
        return F.struct(F.array_join(F.slice(level, start + 1, at - start), "").alias("left"),
                        F.array_join(F.slice(level, at + 2, start + fanout - at - 1), "").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _swap_roots(blocks: DataFrame, group_cols: Sequence[str], most_blocks: int, fanout: int) -> DataFrame:
    """``groups..., block, root, upper``: each block's group root, and the steps to it from the block's root.

    ``blocks`` has the columns ``block``, ``blocks`` (of its group) and ``root``.
    """
    keys = [*group_cols, "block", "blocks"]
    state = blocks.select(*keys, "root", F.array().cast("array<struct<left:string,right:string>>").alias("upper"))
    width = 1  # blocks of a full subtree in this round
    while width < most_blocks:
        inside = F.col("block") % width
        own = F.floor(F.col("block") / width)
        members = lambda tree: F.least(F.lit(width), F.col("blocks") - tree * width)

        # A block serves the block with its own number in the next subtree. If its
        # subtree is the short last one, its blocks take turns for those without a match.
        def served(tree):
            takers = F.when((tree != own) & (members(tree) > inside),
                            F.sequence(inside, members(tree) - 1, members(own)))
            return F.transform(F.coalesce(takers, F.array().cast("array<bigint>")), lambda i: tree * width + i)

        first = own - own % fanout
        trees = F.filter(F.sequence(first, first + fanout - 1), lambda t: t * width < F.col("blocks"))
        others = F.flatten(F.transform(trees, served))
        to = F.when(F.col("blocks") > width, F.concat(F.array("block"), others)).otherwise(F.array("block"))
        sent = state.select(*group_cols, F.explode(to).alias("to"), "blocks", own.alias("tree"), "root",
                            F.when(F.col("to") == F.col("block"), F.col("upper")).alias("upper"))
        got = sent.groupBy(*group_cols, F.col("to").alias("block"), "blocks").agg(
            F.array_sort(F.collect_list(F.struct("tree", "root"))).alias("nodes"), F.max("upper").alias("upper"))
        beside = lambda keep: F.array_join(F.transform(F.filter("nodes", keep), lambda n: n["root"]), "")
        step = F.struct(beside(lambda n: n["tree"] < own).alias("left"), beside(lambda n: n["tree"] > own).alias("right"))
        state = got.select(
            *keys, F.when(F.col("blocks") > width, digest(F.array_join("nodes.root", "")))
            .otherwise(F.col("nodes")[0]["root"]).alias("root"),
            F.when(F.col("blocks") > width, F.concat("upper", F.array(step))).otherwise(F.col("upper")).alias("upper"))
        width *= fanout
    return state


def _blocks(leaves: DataFrame, groups: list[str], order_cols: Sequence[str], leaf_col: str, fanout: int,
            capacity: int) -> DataFrame:
    """``groups..., block, blocks, leaves, levels``: the leaves of each block, in order, and its subtree."""
    placed = _numbered(leaves, groups, [*order_cols, leaf_col])
    packed = placed.groupBy(*groups, F.floor(F.col("place") / capacity).alias("block"),
                            F.floor((F.col("size") - 1) / capacity + 1).alias("blocks")).agg(
        F.array_sort(F.collect_list(F.struct("place", *[c for c in leaves.columns if c not in groups]))).alias("leaves"))
    height = round(math.log(capacity, fanout))
    return stored(packed.withColumn("levels", _levels(F.col(f"leaves.{leaf_col}"), height, F.col("blocks") == 1, fanout)),
                  "blocks")


def _matching(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition on columns that ``right`` has with an underscore before their names; nulls match."""
    found = [left[c].eqNullSafe(right[f"_{c}"]) for c in cols]
    return reduce(operator.and_, found, F.lit(True))


def manifest(leaves: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], leaf_col: str = "leaf",
             fanout: int = FANOUT, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """``leaves`` with ``subroot`` of their group, ``root`` of the dataset, and ``proof`` from leaf to root.

    ``leaf_col`` holds the records' digests; more columns are carried along, so keep
    them few. Without ``group_cols`` there is one tree, and ``subroot`` is ``root``.
    Nulls in group and order columns are values like others and come first. Rows
    that are equal in the order columns are put in order by their digests. No
    leaves give no rows. Columns of ``leaves`` with the new names are replaced.
    """
    # Inside, columns go by number, so that no name clashes.
    number = {c: f"_{i}" for i, c in enumerate(leaves.columns)}
    found = _manifest(leaves.toDF(*number.values()), [number[c] for c in group_cols], [number[c] for c in order_cols],
                      number[leaf_col], fanout, block_leaves)
    added = ["subroot", "root", "proof"]
    return found.select(*[F.col(n).alias(c) for c, n in number.items() if c not in added], *added)


def _manifest(leaves: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], leaf_col: str, fanout: int,
              block_leaves: int) -> DataFrame:
    groups = list(group_cols)
    capacity = fanout
    while capacity * fanout <= block_leaves:
        capacity *= fanout
    blocks = _blocks(leaves, groups, order_cols, leaf_col, fanout, capacity)
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    roots = blocks.select(*groups, "block", "blocks", F.element_at("levels", -1)[0].alias("root"))
    tops = stored(_swap_roots(roots, groups, most, fanout).select(
        *[F.col(c).alias(f"_{c}") for c in [*groups, "block"]], F.col("root").alias("subroot"), "upper"), "roots")
    if groups:
        names = [f"_{c}" for c in groups]
        above = manifest(tops.where("_block = 0").select(*[F.col(n).alias(f"_{n}") for n in names], F.col("subroot").alias("leaf")),
                         [], [f"_{n}" for n in names], "leaf", fanout, block_leaves)
        above = stored(above.drop("leaf", "subroot"), "tops")
        tops = (tops.join(above, _matching(tops, above, names))
                .select(*names, "_block", "subroot", "root", F.concat("upper", "proof").alias("upper")))
    else:
        tops = tops.withColumn("root", F.col("subroot"))
    every = (blocks.join(tops, _matching(blocks, tops, [*groups, "block"]))
             .select(*groups, "levels", "subroot", "root", "upper", F.explode("leaves").alias("_leaf")))
    inner = _inner_proof(F.col("levels"), (F.col("_leaf.place") % capacity), fanout)
    own = [F.col(c) if c in groups else F.col("_leaf")[c].alias(c) for c in leaves.columns]
    return every.select(*own, "subroot", "root", F.concat(inner, "upper").alias("proof"))
