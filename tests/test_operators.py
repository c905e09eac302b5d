"""Operators on small hand-built rows, checked against plain Python.

All rows here are made up for the tests; they include nulls, blanks,
repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import random


from prepflow.functions.values import parse_number
from prepflow.operators import  features
from prepflow.streaming.jobs import BATCH_COL, latest_rows


def _py_float(s):
    if s is None:
        return None
    try:
        return float(s)
    except ValueError:
        return None


def test_parse_number_reads_what_python_reads(spark):
    values = ["1", " 2.5 ", "1e3", "-0.5", "+.5", "5.", "1_000", "1__0", "_1", "1d", "0x1p3", "",
              "   ", "abc", "1.2.3", "nan", "-inf", "Infinity", "1e", ".", None, "\t7\n"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", parse_number("v").alias("x")).collect()}
    for i, v in enumerate(values):
        want = _py_float(v)
        if want is not None and math.isnan(want):
            assert got[i] is not None and math.isnan(got[i]), v
        else:
            assert got[i] == want, (v, got[i], want)


def _py_windows(text, size, overlap):
    words = (text or "").split()
    out, start = [], 0
    while words and start < len(words):
        piece = words[start:start + size]
        out.append((" ".join(piece), len(piece)))
        if start + size >= len(words):
            break
        start += size - overlap
    return out


def test_split_is_exact_and_stable(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "row_key")
    a = features.train_test_split(df, ["row_key"], 0.2, seed=42)
    b = features.train_test_split(df.repartition(7), ["row_key"], 0.2, seed=42)
    test_a = {r.row_key for r in a.where("split = 'test'").collect()}
    test_b = {r.row_key for r in b.where("split = 'test'").collect()}
    assert len(test_a) == math.ceil(0.2 * 1003)
    assert test_a == test_b
    assert a.count() == 1003


def test_folds_are_stratified(spark):
    rows = [(i, ["x", "y", None][i % 3] if i % 7 else "y") for i in range(100)]
    df = spark.createDataFrame(rows, "row_key long, label string")
    out = features.assign_folds(df, "label", ["row_key"], 3).collect()
    by_label = {}
    for r in out:
        by_label.setdefault(r.label, []).append((r.row_key, r.fold))
    for pairs in by_label.values():
        pairs.sort()
        assert [f for _, f in pairs] == [i % 3 for i in range(len(pairs))]


def test_latest_rows_take_the_last_batch(spark):
    rows = [("k1", 5, 0), ("k1", 7, 2), ("k1", 6, 1), ("k2", 1, 0), (None, 9, 3), (None, 8, 1)]
    df = spark.createDataFrame(rows, f"key string, n int, {BATCH_COL} long")
    got = sorted((tuple(r) for r in latest_rows(df, ["key"]).collect()), key=repr)
    assert got == sorted([("k1", 7), ("k2", 1), (None, 9)], key=repr)
