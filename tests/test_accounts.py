"""Accounts merged file by file, in any order, also late and twice."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from prepflow.plans import accounts

COLUMNS = ("source_file string, line_no int, id string, name string, email string, joined_on string, amount string, "
           "referral string, ingested_at timestamp")


def _signups(seed: int = 3) -> dict[str, list[tuple]]:
    """Made-up sign-ups of a few people in twelve files; one address makes up a third of the lines."""
    rng = random.Random(seed)
    files = {}
    for i in range(12):
        arrived = dt.datetime(2024, 1, 1 + i // 2, tzinfo=dt.timezone.utc)
        name = f"in/{i:02}.csv"
        files[name] = [(name, n, f"{i}-{n}", rng.choice(["Ann", "Bo", None, ""]),
                        "Shared@x.org" if n % 3 == 0 else rng.choice(["a@x.org", "A@x.org", "b@x.org", "c@X.org"]),
                        "2024-01-01", rng.choice(["1", ""]), None, arrived) for n in range(1, 9)]
    return files


def _expected(rows: list[tuple]) -> list[tuple]:
    people = {}
    for r in rows:
        people.setdefault(r[4].lower(), []).append(r)
    result = []
    for email, own in people.items():
        last = max(own, key=lambda r: (r[8], r[0], r[1]))
        times = [r[8].replace(tzinfo=None) for r in own]
        result.append((email, last[2], last[3], last[5], last[6], last[7], len(own), min(times), max(times)))
    return sorted(result)


@pytest.mark.parametrize("order", [1, 2])
def test_any_order_of_files_gives_the_same_accounts(spark, tmp_path, order):
    files = _signups()
    names = random.Random(order).sample(sorted(files), len(files))
    store = accounts.stored_accounts(spark, str(tmp_path), buckets=4)
    for part in (names[:5], names[3:6], names[5:], names):  # some files come again
        found = accounts.merge_signups(store, spark.createDataFrame([r for n in part for r in files[n]], COLUMNS))
    assert sorted(map(tuple, found.collect())) == _expected([r for f in files.values() for r in f])
    version = store.state()["version"]
    accounts.merge_signups(store, spark.createDataFrame(files[names[0]], COLUMNS))
    assert store.state()["version"] == version


def test_no_files_make_no_accounts(spark, tmp_path):
    store = accounts.stored_accounts(spark, str(tmp_path))
    assert accounts.merge_signups(store, spark.createDataFrame([], COLUMNS)).count() == 0
