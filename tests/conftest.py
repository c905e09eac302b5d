"""Shared fixtures: one local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from prepflow.session import build_session


def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001 / sf0.01 / sf0.1 tables")
    return value.rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", 8, app_name="prepflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """``name -> folder`` for the table sets the SQL agreement tests run on."""
    root = data_dir()
    found = {name: f"{root}/{name}" for name in ("sf0.001", "odd") if os.path.isdir(f"{root}/{name}")}
    if not found:
        raise RuntimeError(f"no sf0.001 or odd tables under {root}")
    return found


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of the folder as a view of the same name."""
    con = duckdb.connect()
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> list:
    """Rows as a sorted list of plain tuples (floats to 6 places, structs as tuples)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, sql: str, con: duckdb.DuckDBPyConnection) -> None:
    got = as_bag(df.collect())
    want = as_bag(con.sql(sql).fetchall())
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"extra {[x for x in got if x not in w][:3]}; "
                             f"missing {[x for x in want if x not in g][:3]}")
