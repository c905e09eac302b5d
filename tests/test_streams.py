"""Streams over files that arrive in steps: late and repeated rows, and restarts from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from prepflow.sources import sinks
from prepflow.streaming import jobs

TURNS = "conv_id long, turn int, role string, content string"


def _histories(turns: set[tuple]) -> dict[tuple, list[tuple]]:
    return {(c, t): [(r, x) for d, s, r, x in sorted(turns) if d == c and s <= t] for c, t, role, _ in turns if role == "user"}


def test_chat_histories_take_late_and_repeated_turns_and_write_single_entries(spark, tmp_path):
    # Made-up chat.
    turns = [(c, t, "user" if t % 2 else "assistant", f"{c}:{t}") for c in range(5) for t in range(12)]
    random.Random(4).shuffle(turns)
    source, checkpoint, output = (f"{tmp_path}/{n}" for n in ("source", "checkpoint", "output"))

    def arrive(rows):
        spark.createDataFrame(rows, TURNS).coalesce(1).write.mode("append").parquet(source)
        return jobs.run_chat_histories(spark, source, TURNS, checkpoint, output).recentProgress

    def found():
        return {(r.conv_id, r.turn): [tuple(m) for m in r.messages] for r in jobs.read_chat_histories(spark, output).collect()}

    arrive(turns[:30] + turns[:4])
    assert found() == _histories(set(turns[:30]))
    arrive(turns[20:])
    assert found() == _histories(set(turns))
    late = [(2, 100, "user", "last"), (2, -1, "system", "late first turn")]
    for i, row in enumerate(late, 1):
        progress = arrive([row, turns[0]])
        assert sum(op["numRowsUpdated"] for p in progress for op in p["stateOperators"]) == 1
        assert found() == _histories({*turns, *late[:i]})


def test_daily_counts_are_read_from_few_files_after_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "SNAPSHOT_EVERY", 4)
    day = lambda i: dt.date(2024, 1, 1 + i % 3)
    counts = lambda i: spark.createDataFrame([(day(i), i + 1)], jobs.COUNTS)
    read = lambda: {r.day: r.record_count for r in jobs.read_daily_counts(spark, str(tmp_path)).collect()}
    want = {}
    assert read() == want
    for i in range(14):
        want[day(i)] = want.get(day(i), 0) + i + 1
        jobs.write_counts(counts(i), i, str(tmp_path))
        assert read() == want
        assert len(jobs.read_daily_counts(spark, str(tmp_path)).inputFiles()) <= 4
    jobs.write_counts(counts(13), 13, str(tmp_path))  # a replay
    assert read() == want
    # The stream stops while it writes the next snapshot, and starts again.
    want[day(14)] += 15
    want[day(15)] += 16
    jobs.write_counts(counts(14), 14, str(tmp_path))
    jobs.write_counts(counts(15), 15, str(tmp_path))
    os.remove(f"{tmp_path}/snapshot-15/_SUCCESS")
    assert read() == want
    jobs.write_counts(counts(15), 15, str(tmp_path))
    assert read() == want and len(jobs.read_daily_counts(spark, str(tmp_path)).inputFiles()) == 1


def test_landed_files_with_percent_signs_are_cleaned(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, name in enumerate(["a%41.csv", "50%.csv", "plus+ and space.csv"]):
        (landing / name).write_text(f"id,name\n{i},x\n")
    jobs.run_landed_cleaning(spark, str(landing), f"{tmp_path}/checkpoint", f"{tmp_path}/out", clean_kwargs={})
    found = jobs.read_cleaned(spark, f"{tmp_path}/out", "source_file string, id string, name string")
    assert sorted((r.source_file, r.id) for r in found.collect()) == [
        ("50%.csv", "1"), ("a%41.csv", "0"), ("plus+ and space.csv", "2")]


def test_a_failed_write_leaves_the_file_as_it_was(tmp_path):
    fs, path = sinks.pafs.LocalFileSystem(), f"{tmp_path}/out.csv"
    with sinks.published_text(fs, path) as text:
        text.write("whole")
        assert not os.path.exists(path)
    with pytest.raises(RuntimeError), sinks.published_text(fs, path) as text:
        text.write("cut")
        raise RuntimeError("the task failed")
    assert os.listdir(tmp_path) == ["out.csv"] and open(path).read() == "whole"


def test_a_few_landed_files_are_cleaned_by_a_few_tasks(spark, tmp_path):
    for i in range(4):
        (tmp_path / f"in/{i}.csv").parent.mkdir(exist_ok=True)
        (tmp_path / f"in/{i}.csv").write_text("id\n" + "".join(f"{n}\n" for n in range(200)))
    jobs.run_landed_cleaning(spark, str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out"), clean_kwargs={},
                             max_files_per_trigger=2)
    batches = sorted((tmp_path / "out").glob("_batch=*"))
    assert len(batches) == 2 and all(len(list(b.glob("part-*"))) <= 2 for b in batches)
    assert jobs.read_cleaned(spark, str(tmp_path / "out"), "source_file string, id string").distinct().count() == 800
