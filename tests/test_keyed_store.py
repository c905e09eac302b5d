"""A stored table that is changed bucket by bucket, and the chunk index kept in it."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from prepflow.sources import keyed_store
from prepflow.sources.keyed_store import ConcurrentChangeError, KeyedStore

SCHEMA = "key string, n long"


def _files(root) -> dict[str, tuple[float, int]]:
    return {p: (os.stat(p).st_mtime_ns, os.stat(p).st_size) for p in glob.glob(f"{root}/**/*.parquet", recursive=True)}


def _rows(store) -> dict[str, int]:
    found = store.rows().collect()
    assert len(found) == len({r.key for r in found})
    return {r.key: r.n for r in found}


def _put(spark, store, values: dict[str, int], **more):
    new = spark.createDataFrame(list(values.items()), SCHEMA)
    return store.change(new, lambda old: new, **more)


def test_a_change_writes_only_the_buckets_of_its_keys(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), "key", SCHEMA, buckets=16)
    assert store.rows().count() == 0
    want = {f"k{i}": i for i in range(300)}
    assert len(_put(spark, store, want)) == 16
    before = _files(tmp_path)
    assert len(_put(spark, store, {"k3": -3, "new": 1})) <= 2
    assert {p: v for p, v in _files(tmp_path).items() if p in before} == before
    assert _rows(store) == want | {"k3": -3, "new": 1}
    written = [p for p in _files(tmp_path) if p not in before]
    assert len(written) <= 2 and spark.read.parquet(*written).count() < 60


def test_marks_hide_rows_until_they_are_written_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_store, "MOST_MARKS", 2)
    store = KeyedStore(spark, str(tmp_path), "key", SCHEMA, buckets=2)
    _put(spark, store, {c: ord(c) for c in "abcdef"})
    keys = lambda names: spark.createDataFrame([(c,) for c in names], "key string")
    for names in ("ab", "bz", "c"):
        store.change(removed=keys(names))
    assert sorted(_rows(store)) == ["d", "e", "f"]
    assert {r.key for r in store.rows(with_removed=True).where("removed").collect()} == {"a", "b", "c"}
    _put(spark, store, {"a": 1, "g": 7}, removed=keys("d"), notes={"by": "test"})
    assert sorted(_rows(store)) == ["a", "e", "f", "g"] and _rows(store)["a"] == 1
    assert store.state()["notes"] == {"by": "test"} and len(store.state()["marks"]) <= 2


def test_a_failed_or_overtaken_change_leaves_the_table_as_it_was(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), "key", SCHEMA, buckets=2)
    _put(spark, store, {"a": 1, "b": 2})
    broken = spark.createDataFrame([("a", 5)], SCHEMA)
    with pytest.raises(Exception, match="midway"):
        store.change(broken, lambda old: broken.withColumn("n", F.when(F.col("key") == "a", F.raise_error(F.lit("midway"))).cast("long")))
    assert _rows(store) == {"a": 1, "b": 2}

    def overtaken(old):
        _put(spark, store, {"a": 3})
        return broken

    with pytest.raises(ConcurrentChangeError):
        store.change(broken, overtaken)
    assert _rows(store) == {"a": 3, "b": 2}
