"""Writing tables: CSV, JSON Lines and output mirrored per source file.

Every task writes its own files; nothing is coalesced to one task or
collected to the driver.
"""

from __future__ import annotations

import csv
import io
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import repeat

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.sources.files import POSITION, _filesystem, scan_landed

CSV_WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "escapeQuotes": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "quote": '"'}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Header CSV part files; values written exactly, null as an empty cell.

    Spark trims cell values when writing by default; both trims are turned
    off so leading and trailing spaces survive. Cells with commas, quotes or
    line breaks are quoted, quotes doubled.
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read header CSV written by :func:`write_csv` back as text; empty cells as ``""``."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines part files keeping null-valued keys in every object."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_mirrored(rows: DataFrame, files: DataFrame, out_root: str, *, csv_columns: Sequence[str],
                   json_columns: Sequence[str]) -> None:
    """Write each input file's rows to a file at its own relative path, in its own format.

    ``rows`` has ``source_file``, the columns and ``_pos``, the order in the
    file; ``files`` names every input file in ``path``. CSV files get a header,
    JSON files one array of objects. A file without rows gets an output
    without rows. Writing a file again replaces its output and leaves the
    others alone.

    Rows are sorted by file and streamed, so a task never holds a whole file,
    and no file is larger than the one it came from. A file appears under its name
    when it is complete; a task that fails or runs twice leaves no partial one.
    """
    columns = list(dict.fromkeys([*csv_columns, *json_columns]))

    def write(batches):
        fs, base = _filesystem(out_root)
        with ExitStack() as opened:
            current = add = None
            for batch in batches:
                for path, place, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                              zip(*(c.to_pylist() for c in batch.columns[2:])) if columns else repeat(())):
                    if path != current:
                        opened.close()
                        full, current = f"{base.rstrip('/')}/{path}", path
                        fs.create_dir(full.rsplit("/", 1)[0], recursive=True)
                        text = opened.enter_context(published_text(fs, full))
                        add = (_csv_rows(text, csv_columns, columns) if path.endswith(".csv")
                               else opened.enter_context(_json_rows(text, json_columns, columns)))
                    if place >= 0:
                        add(cells)
        yield from ()

    every = files.select(F.col("path").alias("source_file"), F.lit(-1).cast("long").alias(POSITION))
    (rows.select("source_file", POSITION, *[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
     .unionByName(every, allowMissingColumns=True)
     .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_file")
     .sortWithinPartitions("source_file", POSITION)
     .mapInArrow(write, "source_file string").write.format("noop").mode("overwrite").save())


@contextmanager
def published_text(fs: pafs.FileSystem, path: str) -> Iterator[io.TextIOBase]:
    """A text file that is written under another name and renamed to ``path`` once it is complete."""
    draft = f"{path}.{uuid.uuid4().hex}.part"
    try:
        with io.TextIOWrapper(fs.open_output_stream(draft), encoding="utf-8", newline="") as text:
            yield text
    except BaseException:
        fs.delete_file(draft)
        raise
    fs.move(draft, path)


def _csv_rows(text: io.TextIOBase, columns: Sequence[str], given: list[str]) -> Callable[[tuple], None]:
    """Writes rows that have a value for each of the ``given`` columns."""
    writer, places = csv.writer(text), [given.index(c) for c in columns]
    writer.writerow(columns)
    return lambda row: writer.writerow([row[i] for i in places])


@contextmanager
def _json_rows(text: io.TextIOBase, columns: Sequence[str], given: list[str]) -> Iterator[Callable[[tuple], None]]:
    before, encode = "[", json.JSONEncoder(ensure_ascii=False).encode
    places = [(c, given.index(c)) for c in columns]

    def add(row: tuple) -> None:
        nonlocal before
        text.write(before + encode({c: row[i] for c, i in places}))
        before = ",\n"

    yield add
    text.write("[]" if before == "[" else "]")


def read_mirrored(spark: SparkSession, out_root: str, columns: Sequence[str]) -> DataFrame:
    """Rows of :func:`write_mirrored` output of both formats: ``source_file`` and ``columns``."""
    return scan_landed(spark, out_root, columns=columns).rows.select("source_file", *columns)


def exists(path: str) -> bool:
    fs, local = _filesystem(path)
    return fs.get_file_info(local).type != pafs.FileType.NotFound
