"""Landed files: odd files are read or reported, and outputs mirror their inputs."""

from __future__ import annotations

import json

import pytest
from prepflow.sources.files import discover_files, readable_documents, scan_documents, scan_landed


def put(root, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(root)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_files_are_found_at_any_depth_and_under_any_name(spark, tmp_path):
    root = put(tmp_path / "in", {"_a.csv": "x\n1\n", "b/.c.json": "{}", "b/c/d/e/f.csv": "", "b/g.CSV": "x", "h.txt": "",
                                 "i.csv/j.json": "[]"})
    assert rows(discover_files(spark, root), "path", "ext") == [
        ("_a.csv", "csv"), ("b/.c.json", "json"), ("b/c/d/e/f.csv", "csv"), ("i.csv/j.json", "json")]
    assert discover_files(spark, str(tmp_path / "missing")).count() == 0


def test_odd_files_are_read_or_reported(spark, tmp_path):
    wide = [f"column_{i:06d}" for i in range(80_000)]  # a header of over a megabyte
    root = put(tmp_path, {
        "_hidden.csv": 'a,b,c\n,"x,\n""y""",\n1\n',
        "mixed.json": '[{"a": 1.50, "d": {"k": [true, null]}}, 5, {"a": null}]',
        "number.json": "7", "cut.json": '[{"a": "lost"}, {"a"', "open.csv": 'a\nlost\n"never closed\n',
        "latin.json": '{"a": "é"}'.encode("latin-1"), "empty.csv": ""})
    scan = scan_landed(spark, root)
    assert rows(scan.rows, "source_file", "a", "b", "c", "d") == [
        ("_hidden.csv", "", 'x,\n"y"', "", None), ("_hidden.csv", "1", None, None, None),
        ("mixed.json", "1.50", None, None, '{"k": [true, null]}'), ("mixed.json", None, None, None, None)]
    assert rows(scan.bad_files, "source_file") == [("cut.json",), ("latin.json",), ("open.csv",)]
    assert (scan.csv_columns, scan.json_columns, scan.first_columns) == (("a", "b", "c"), ("a", "d"), ("a", "b", "c"))
    scan.release()
    root = put(tmp_path / "wide", {"wide.csv": ",".join(wide) + "\n" + "," * 79_998 + ",last\n"})
    assert rows(scan_landed(spark, root, columns=wide[-1:]).rows, wide[-1]) == [("last",)]


def test_documents_are_read_whole(spark, tmp_path):
    root = put(tmp_path, {"_a.md": " one\r\ntwo ", "b/c.html": "<p>x</p>", "d.txt": " \n", "e.MD": "no"})
    (tmp_path / "f.md").mkdir()
    docs = scan_documents(spark, root)
    assert rows(docs, "path", "text") == [("_a.md", " one\r\ntwo "), ("b/c.html", "x"), ("d.txt", " \n"), ("f.md", None)]
    assert readable_documents(docs).count() == 2


def test_long_files_are_read_whole_or_not_at_all(spark, tmp_path):
    lines = "".join(f"{i},x,{i % 7}\n" for i in range(12_000))
    root = put(tmp_path, {"long.csv": "a,b,a\n" + lines, "open.csv": "a,b,a\n" + lines + '"never closed\n'})
    scan = scan_landed(spark, root)
    assert rows(scan.bad_files, "source_file") == [("open.csv",)]
    assert rows(scan.rows.groupBy("source_file", "a", "b").count(), "source_file", "a", "b", "count") == [
        ("long.csv", str(i), "x", 12_000 // 7 + (i < 12_000 % 7)) for i in range(7)]
    scan.release()
