"""Preparing model inputs: feature selection, coercion, task detection,
label encoding, seeded splits and stratified folds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepflow.functions.values import number_or_zero, parse_number
from prepflow.operators.ranking import rank_within

LABEL_NAMES = ("label", "target", "y", "class")
MAX_CLASSES = 20


def training_features(columns: Sequence[str], label_col: str) -> list[str]:
    """Every column except the label, in table order."""
    return [c for c in columns if c != label_col]


def scoring_features(columns: Sequence[str], given: Sequence[str] | None = None) -> list[str]:
    """The given list, or every column not named label, target, y or class (any case)."""
    if given:
        return list(given)
    return [c for c in columns if c.lower() not in LABEL_NAMES]


def coerce_features(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus each feature as a double; missing or unparseable values are 0.0."""
    names = list(names) if names is not None else list(columns)
    return df.select(*keep, *[number_or_zero(F.col(c)).alias(n) for c, n in zip(columns, names)])


def label_text(col: str) -> Column:
    """Raw label string with null read as ``""`` (exact, untrimmed)."""
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def detect_task_frame(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """One row per label column: ``label_col, task, distinct_values``.

    Missing (null or ``""``) values are ignored. Classification if any
    remaining value is not a number, or all are whole numbers with at most 20
    distinct values, or none remain; otherwise regression. One aggregation
    covers all columns.
    """
    aggs, rows = [], []
    for i, c in enumerate(label_cols):
        v = F.col(c).cast("string")
        present = v.isNotNull() & (v != "")
        x = parse_number(v)
        aggs += [F.count_if(present & x.isNull()).alias(f"_bad{i}"),
                 F.count_if(present & x.isNotNull() & ((x % 1 != 0) | F.isnan(x) | (F.abs(x) == float("inf"))))
                 .alias(f"_frac{i}"),
                 F.count_distinct(F.when(present, x)).alias(f"_nd{i}"),
                 F.count_distinct(F.when(present, v)).alias(f"_raw{i}")]
        classify = (F.col(f"_bad{i}") > 0) | ((F.col(f"_frac{i}") == 0) & (F.col(f"_nd{i}") <= MAX_CLASSES))
        rows.append(F.struct(F.lit(c).alias("label_col"),
                             F.when(classify, "classification").otherwise("regression").alias("task"),
                             F.col(f"_raw{i}").cast("long").alias("distinct_values")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def detect_task(df: DataFrame, label_col: str) -> str:
    return detect_task_frame(df, [label_col]).first()["task"]


def label_codes(df: DataFrame, label_col: str) -> DataFrame:
    """``label, code, rows``: distinct label strings coded 0..k-1 in code-point order.

    The per-row work is a partial aggregation; the codes are numbered over
    the class table (one row per class) only.
    """
    counts = df.groupBy(label_text(label_col).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    code = F.row_number().over(Window.orderBy("label")) - 1
    return counts.select("label", code.cast("int").alias("code"), "rows")


def split_key(key_cols: Sequence[str], seed: int) -> Column:
    """A seeded 64-bit hash of the row key: the shuffle order for splits."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])


def train_test_split(df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Label exactly ``ceil(test_fraction * n)`` rows ``test``, the rest ``train``.

    Rows are ordered by a seeded hash of their key (ties by the key), so the
    choice does not depend on partitioning, row order or cluster size; the
    exact rank comes from :func:`rank_within` (no single-partition window).
    """
    n = df.count()
    k = math.ceil(test_fraction * n)
    ranked = rank_within(df.withColumn("_h", split_key(key_cols, seed)), [], "_h", key_cols, "_r")
    return ranked.withColumn(split_col, F.when(F.col("_r") < k, "test").otherwise("train")).drop("_h", "_r")


def assign_folds(df: DataFrame, label_col: str, key_cols: Sequence[str], k: int = 3,
                 fold_col: str = "fold") -> DataFrame:
    """Stratified, unshuffled folds: within each class, rows in key order get 0, 1, .., k-1, 0, ..."""
    labelled = df.withColumn("_label", label_text(label_col))
    ranked = rank_within(labelled, ["_label"], key_cols[0], key_cols[1:], "_r")
    return ranked.withColumn(fold_col, (F.col("_r") % k).cast("int")).drop("_label", "_r")
