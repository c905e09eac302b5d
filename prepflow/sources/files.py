"""Reading landed files: discovery, CSV, whole-file JSON, tolerant scans, documents.

Every reader returns a DataFrame with ``source_file``, the file's path
relative to the landing root. Listing, opening and parsing all happen in
tasks, spread by path; the driver learns only the column names. A quoted CSV
cell may hold line breaks and a JSON array is one value, so one file is read
by one task, which is why landing zones should keep files moderate in size
(or land JSON Lines / Parquet instead).
"""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import islice

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prepflow.functions.text import clean_html, has_extension, is_blank

LANDED_EXTENSIONS = (".csv", ".json")
DOCUMENT_EXTENSIONS = (".txt", ".md", ".rst", ".html", ".htm")
HTML_EXTENSIONS = (".html", ".htm")
# A row's place in its file, from 0.
POSITION = "_pos"

# Folder levels that are spread over tasks before each task lists all below its own.
SPREAD_LEVELS = 2

# Rows and characters that a reading task hands on at once.
BATCH_ROWS = 5_000
BATCH_CHARS = 16_000_000


def _strip_scheme(root: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", root).lstrip("/").rstrip("/")


def relative_path(file_path: Column, root: str) -> Column:
    """Path of a file, as Spark's binary file source gives it, relative to ``root`` and without scheme."""
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?/*\Q" + _strip_scheme(root) + r"\E/"
    return F.regexp_replace(file_path, pattern, "")


def _filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://", root):
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), re.sub(r"^file:", "", root)


def read_file(path: str) -> bytes:
    """Content of one small file, such as a rules file, on any file system."""
    fs, local = _filesystem(path)
    with fs.open_input_stream(local) as stream:
        return stream.read()


def list_tree(spark: SparkSession, root: str, extensions: Sequence[str] | None = None) -> DataFrame:
    """Every entry under ``root`` (recursively) as ``path, is_dir, size``.

    ``path`` is relative to ``root``. With ``extensions`` only entries whose
    name ends in one of them (exact case) are kept; a directory with such a
    name is kept too, since a job that expects a file there cannot read it.
    Empty files and names that start with ``_`` or ``.`` are listed as well.
    A missing folder has no entries.
    """
    def listed(recursive: bool):
        def entries(batches):
            fs, base = _filesystem(root)
            base = base.rstrip("/")
            for batch in batches:
                for row in batch.to_pylist():
                    found = [row]
                    if row["open"]:
                        under = f"{base}/{row['path']}".rstrip("/")
                        found = [{"path": e.path[e.path.index(base) + len(base) + 1:],
                                  "is_dir": e.type == pafs.FileType.Directory, "size": e.size,
                                  "open": e.type == pafs.FileType.Directory and not recursive}
                                 for e in fs.get_file_info(pafs.FileSelector(under, recursive=recursive,
                                                                             allow_not_found=True))]
                        if row["path"]:
                            found.append({**row, "open": False})
                    yield pa.RecordBatch.from_pylist(found, schema=batch.schema)
        return entries

    schema = "path string, is_dir boolean, size long, open boolean"
    tree = spark.range(1, numPartitions=1).select(F.lit("").alias("path"), F.lit(True).alias("is_dir"),
                                                  F.lit(None).cast("long").alias("size"), F.lit(True).alias("open"))
    for _ in range(SPREAD_LEVELS):
        tree = tree.mapInArrow(listed(False), schema).repartition(spark.sparkContext.defaultParallelism, "path")
    tree = tree.mapInArrow(listed(True), schema).drop("open")
    return tree if extensions is None else tree.where(has_extension("path", extensions))


def discover_files(spark: SparkSession, root: str, extensions: Sequence[str] = LANDED_EXTENSIONS) -> DataFrame:
    """Files (not folders) under ``root`` ending in one of ``extensions``: ``path, ext``."""
    listing = list_tree(spark, root, extensions).where(~F.col("is_dir"))
    return listing.select("path", F.regexp_extract("path", r"\.([^./]+)$", 1).alias("ext"))


def _spread(files: DataFrame) -> DataFrame:
    """Paths dealt to as many tasks as the session shuffles to."""
    return files.select("path").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")


_END = "\x1eend of file"


def _csv_records(stream) -> Iterator[list[str]]:
    """Records of a CSV file; ``csv.Error`` if its last quoted cell never closes."""
    def lines():
        yield from io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace", newline="")
        yield _END

    csv.field_size_limit(2 ** 31 - 1)
    record = None
    for record in csv.reader(lines()):
        if record and record != [_END]:
            yield record
    if record != [_END]:
        raise csv.Error("a quoted cell does not end")


def _json_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, (dict, list, bool)):
        return json.dumps(value, ensure_ascii=False, default=float)
    return str(value)


def _csv_rows(records: Iterator[list[str]], header: list[str]) -> Iterator[tuple[tuple[str, ...], list[str | None]]]:
    """Each record's columns and values; of columns with one name the last counts."""
    names, last, width = tuple(dict.fromkeys(header)), {name: i for i, name in enumerate(header)}, len(header)
    places = [last[name] for name in names]
    for record in records:
        if len(record) < width:
            record += [None] * (width - len(record))
        yield names, record if len(record) == len(names) else [record[i] for i in places]


def _parse(fs: pafs.FileSystem, full: str) -> Iterator[tuple[tuple[str, ...], list[str | None]] | None]:
    """Columns and values of a file's records, after what is known before the first: a
    CSV file's columns without values, None for JSON. Raises before that if the file is bad."""
    if full.endswith(".csv"):
        with fs.open_input_stream(full) as stream:
            records = _csv_records(stream)
            start = list(islice(records, BATCH_ROWS))
            whole = len(start) < BATCH_ROWS
            for _ in records:  # a long file is read to its end before the first record is handed on
                pass
        header = start[0] if start else []
        names = tuple(dict.fromkeys(header))
        yield names, [None] * len(names)
        if whole:
            yield from _csv_rows(iter(start[1:]), header)
            return
        del start
        with fs.open_input_stream(full) as stream:
            yield from _csv_rows(islice(_csv_records(stream), 1, None), header)
        return
    with fs.open_input_stream(full) as stream:
        value = json.loads(stream.read().decode("utf-8-sig"), parse_float=Decimal, parse_constant=str)
    yield None
    for record in value if isinstance(value, list) else [value]:
        if isinstance(record, dict):
            yield tuple(record), [v if type(v) is str else _json_text(v) for v in record.values()]


_PARSED = pa.schema([("source_file", pa.string()), (POSITION, pa.int64()), ("cells", pa.map_(pa.string(), pa.string())),
                     ("names", pa.list_(pa.string())), ("problem", pa.string())])


class _Records:
    """Parsed records on their way into an Arrow batch."""

    def __init__(self):
        self.paths, self.places, self.names, self.problems = [], [], [], []
        self.keys, self.values, self.starts, self.chars = [], [], [], 0

    def add(self, path: str, place: int, cells: tuple | None, new: bool = False, problem: str | None = None) -> None:
        self.paths.append(path)
        self.places.append(place)
        self.problems.append(problem)
        self.names.append(cells[0] if new else None)
        self.starts.append(None if cells is None else len(self.keys))
        if cells is not None:
            self.keys += cells[0]
            self.values += cells[1]
            self.chars += sum(map(len, filter(None, cells[1])))

    def batch(self) -> pa.RecordBatch:
        def text(values: list) -> pa.Array:
            try:
                return pa.array(values, pa.string())
            except UnicodeEncodeError:  # half of a surrogate pair, which JSON can spell out
                return pa.array([v and v.encode("utf-8", "replace").decode() for v in values], pa.string())

        names = [n and [v.encode("utf-8", "replace").decode() for v in n] for n in self.names]
        cells = pa.MapArray.from_arrays(pa.array([*self.starts, len(self.keys)], pa.int32()), text(self.keys), text(self.values))
        return pa.RecordBatch.from_arrays([text(self.paths), pa.array(self.places, pa.int64()), cells,
                                           pa.array(names, pa.list_(pa.string())), text(self.problems)], schema=_PARSED)


def parse_files(root: str, files: DataFrame) -> DataFrame:
    """Records of landed files: ``source_file``, ``_pos``, ``cells`` by column name, ``names``, ``problem``.

    ``names`` are the record's columns if no earlier one of its file has the same.
    Each file also has one row at position -1. Its ``problem`` says why a bad
    file has no records; its ``cells`` name a CSV file's columns.
    """
    def parsed(batches):
        fs, base = _filesystem(root)
        rows = _Records()
        for batch in batches:
            for path in batch.column(0).to_pylist():
                seen = set()
                try:
                    for place, cells in enumerate(_parse(fs, f"{base.rstrip('/')}/{path}"), -1):
                        new = cells is not None and cells[0] not in seen
                        if new:
                            seen.add(cells[0])
                        rows.add(path, place, cells, new)
                        if len(rows.paths) >= BATCH_ROWS or rows.chars >= BATCH_CHARS:
                            yield rows.batch()
                            rows = _Records()
                except (OSError, ValueError, RecursionError, csv.Error) as error:
                    rows.add(path, -1, None, problem=f"{type(error).__name__}: {error}"[:500])
        if rows.paths:
            yield rows.batch()

    return _spread(files).mapInArrow(parsed, f"source_file string, {POSITION} long, cells map<string,string>, "
                                             "names array<string>, problem string")


@dataclass
class ScanResult:
    """Rows of the readable files, all files, and the columns in first-seen order."""

    rows: DataFrame                    # source_file, the columns, _pos
    files: DataFrame                   # path, ext, problem (null for a good file)
    csv_columns: tuple[str, ...] = ()
    json_columns: tuple[str, ...] = ()
    first_columns: tuple[str, ...] = ()  # those of the first row; CSV files come first
    kept: DataFrame | None = None

    @property
    def bad_files(self) -> DataFrame:
        return self.files.where("problem is not null").select(F.col("path").alias("source_file"),
                                                              F.col("problem").alias("reason"))

    def release(self) -> None:
        """Free the stored records; later use reads the files again."""
        if self.kept is not None:
            self.kept.unpersist()


def is_csv(path: str = "source_file") -> Column:
    return F.col(path).endswith(".csv")


def scan_landed(spark: SparkSession, root: str, files: DataFrame | None = None,
                columns: Sequence[str] | None = None) -> ScanResult:
    """CSV and JSON files pooled by column name (absent columns are null), all values as text.

    - CSV: quoted commas, quotes and line breaks stay inside cells. An empty
      cell is ``""``; a row shorter than its header has null for the missing
      cells, and cells beyond the header are dropped.
    - JSON: an array gives a row per object in it, an object one row, anything
      else none. Nested values are JSON text.
    - A file that cannot be read or parsed gives no rows at all, does not stop
      the others, and is listed with its problem.

    With ``columns`` the files are parsed once, as the rows are used. Without,
    parsed records are kept until ``release``, since finding the columns needs them first.
    """
    parsed = parse_files(root, files if files is not None else discover_files(spark, root))
    kept, found = None, []
    if columns is None:
        kept = parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        found = (parsed.where("names is not null").groupBy((~is_csv()).alias("json"), "names")
                 .agg(F.min(F.struct("source_file", POSITION)).alias("first"))
                 .select("json", "first", F.posexplode("names").alias("place", "name"))
                 .groupBy("json", "name").agg(F.min(F.struct("first", "place")).alias("at"))
                 .select("json", "at", "name", "at.first").collect())
        found.sort(key=lambda r: (r["json"], r["at"], r["name"]))
        columns = list(dict.fromkeys(r["name"] for r in found))
    rows = parsed.where(F.col(POSITION) >= 0).select(
        "source_file", *[F.try_element_at("cells", F.lit(c)).alias(c) for c in columns], POSITION)
    listed = parsed.where(F.col(POSITION) < 0).select(
        F.col("source_file").alias("path"), F.regexp_extract("source_file", r"\.([^./]+)$", 1).alias("ext"), "problem")
    return ScanResult(rows, listed, tuple(r["name"] for r in found if not r["json"]),
                      tuple(r["name"] for r in found if r["json"]),
                      tuple(r["name"] for r in found if (r["json"], r["first"]) == (found[0]["json"], found[0]["first"])),
                      kept)


def scan_csv(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of the CSV files under ``root``; see :func:`scan_landed`."""
    return scan_landed(spark, root, discover_files(spark, root, (".csv",)), columns).rows


def scan_json(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> ScanResult:
    """Rows of the whole-file JSON documents under ``root``; see :func:`scan_landed`."""
    return scan_landed(spark, root, discover_files(spark, root, (".json",)), columns)


def in_layout(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with exactly ``columns`` in that order; a column no file had is null text."""
    have = set(df.columns)
    return df.select(*[F.col(f"`{c}`") if c in have else F.lit(None).cast("string").alias(c) for c in columns])


def without_position(df: DataFrame) -> DataFrame:
    return df.drop(POSITION) if POSITION in df.columns else df


def scan_documents(spark: SparkSession, root: str, extensions: Sequence[str] = DOCUMENT_EXTENSIONS,
                   clean: bool = True) -> DataFrame:
    """One row per document path under ``root``: ``path, text``.

    ``text`` is the whole file as UTF-8 text; HTML files are reduced to text
    (see :func:`prepflow.functions.text.clean_html`) when ``clean``. An
    entry that cannot be read as a file has null text. Blank documents are
    kept here, so callers can count them; see :func:`readable_documents`.
    """
    schema = pa.schema([("path", pa.string()), ("text", pa.string())])

    def read(batches):
        paths, texts, chars = [], [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                try:
                    text = read_file(f"{root.rstrip('/')}/{path}").decode("utf-8", "replace")
                except OSError:
                    text = None
                paths.append(path)
                texts.append(text)
                chars += len(text or "")
                if chars >= BATCH_CHARS:
                    yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(texts, pa.string())], schema=schema)
                    paths, texts, chars = [], [], 0
        if paths:
            yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(texts, pa.string())], schema=schema)

    docs = _spread(list_tree(spark, root, extensions)).mapInArrow(read, "path string, text string")
    if clean:
        docs = docs.withColumn("text", F.when(has_extension("path", HTML_EXTENSIONS), clean_html("text"))
                               .otherwise(F.col("text")))
    return docs


def readable_documents(docs: DataFrame) -> DataFrame:
    """Documents that were read and hold more than whitespace."""
    return docs.where(F.col("text").isNotNull() & ~is_blank("text"))


def scan_jsonl(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON Lines records read with a declared schema (no inference), splittable."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
