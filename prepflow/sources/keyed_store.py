"""A stored table of keyed rows that changes only where its rows change.

Rows lie in buckets by a hash of their key. A change writes the buckets that it
touches anew, into a folder of its own, and leaves all other files as they are. A
small JSON file for each version lists the buckets' folders; it is published in
one step, so readers see the table before or after a change, and a change that
failed midway, or ran twice, leaves no trace but unused files.

Rows can also be marked as removed. This writes their keys only; the rows
themselves go when their bucket is next written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from prepflow.sources.files import _filesystem

BUCKETS = 64
MOST_MARKS = 20  # folders of marks that pile up before they are written together
WRITTEN = "_written"  # version in which a row was last written
_BUCKET = "_bucket"


class ConcurrentChangeError(RuntimeError):
    """Another writer published the same version first."""


class KeyedStore:
    """The table under ``root``, with rows of ``schema`` and one row for each value of ``key``.

    A bucket is written by one task, so choose ``buckets`` by the size that the table
    will have; it is fixed when the first rows are written.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, buckets: int = BUCKETS):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        fields = StructType.fromDDL(schema)
        self.schema = StructType([*fields, StructField(WRITTEN, LongType())])
        self._marks_schema = StructType([fields[key], StructField("_marked", LongType())])
        self._buckets = buckets

    # --- versions ---------------------------------------------------------------------------

    def state(self) -> dict[str, Any]:
        """The latest version: its number, folders of buckets, marks and tables, and notes."""
        fs, base = _filesystem(f"{self.root}/versions")
        found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        names = sorted(f.path for f in found if f.path.endswith(".json"))
        if not names:
            return {"version": 0, "buckets": self._buckets, "rows": {}, "marks": [], "tables": {}, "notes": {}}
        with fs.open_input_stream(names[-1]) as file:
            return json.loads(file.read().decode("utf-8"))

    def _publish(self, state: dict[str, Any]) -> None:
        fs, base = _filesystem(f"{self.root}/versions")
        fs.create_dir(base, recursive=True)
        final = f"{base}/{state['version']:08}.json"
        if fs.get_file_info(final).type != pafs.FileType.NotFound:
            raise ConcurrentChangeError(f"version {state['version']} of {self.root} exists already")
        draft = f"{base}/{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(draft) as file:
            file.write(json.dumps(state).encode("utf-8"))
        fs.move(draft, final)

    # --- reading ----------------------------------------------------------------------------

    def _read(self, schema: StructType | str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def _marked(self, state: dict[str, Any], folders: Sequence[str]) -> DataFrame:
        rows = self._read(self.schema, folders)
        if not state["marks"]:
            return rows.withColumn("removed", F.lit(False))
        marks = self._read(self._marks_schema, state["marks"]).groupBy(F.col(self.key).alias("_key")).agg(F.max("_marked").alias("_marked"))
        # A row that was written after its key was removed has come back.
        return (rows.join(marks, rows[self.key] == marks["_key"], "left")
                .withColumn("removed", F.coalesce(F.col("_marked") > F.col(WRITTEN), F.lit(False))).drop("_key", "_marked"))

    def rows(self, with_removed: bool = False) -> DataFrame:
        """The current rows; ``with_removed`` adds those marked, and a column ``removed`` that tells them apart."""
        state = self.state()
        rows = self._marked(state, list(state["rows"].values())).drop(WRITTEN)
        return rows if with_removed else rows.where(~F.col("removed")).drop("removed")

    def table(self, name: str, schema: str) -> DataFrame:
        """A table kept along with the rows, empty at first."""
        return self._read(schema, [self.state()["tables"][name]] if name in self.state()["tables"] else [])

    # --- changing ---------------------------------------------------------------------------

    def change(self, keys: DataFrame | None = None, build: Callable[[DataFrame], DataFrame] | None = None, *,
               removed: DataFrame | None = None, tables: dict[str, DataFrame] | None = None,
               notes: dict[str, Any] | None = None) -> list[int]:
        """Replace the rows of ``keys`` by those that ``build`` makes of their present rows.

        ``build`` gets the present rows with these keys and returns rows with these keys
        only; keys it leaves out are gone. ``keys`` has the key column; it is read twice,
        as is what ``build`` reads. The rows of ``removed``, other keys, are marked.
        ``tables`` replace whole side tables, and ``notes`` are kept. All of it is
        published in one step. Returns the buckets that were written.
        """
        state = self.state()
        version, buckets = state["version"] + 1, state["buckets"]
        folder = f"v{version:08}-{uuid.uuid4().hex[:8]}"
        touched: list[int] = []
        if keys is not None:
            bucket = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
            keys = keys.select(self.key).distinct()
            touched = [r[0] for r in keys.select(bucket.alias("b")).distinct().collect()]  # one for each bucket at most
        if touched:
            old = self._marked(state, [state["rows"][str(b)] for b in touched if str(b) in state["rows"]])
            old = old.where(~F.col("removed")).drop("removed")
            new = build(old.drop(WRITTEN).join(keys, self.key, "left_semi")).withColumn(WRITTEN, F.lit(version).cast("long"))
            columns = self.schema.names
            (old.join(keys, self.key, "left_anti").select(*columns).union(new.select(*columns))
             .withColumn(_BUCKET, bucket).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.root}/{folder}"))
            kept = {b: f for b, f in state["rows"].items() if int(b) not in touched}
            state["rows"] = kept | self._written(folder)
        if removed is not None:
            marks = removed.select(self.key).distinct().withColumn("_marked", F.lit(version).cast("long"))
            if len(state["marks"]) >= MOST_MARKS:
                marks, state["marks"] = marks.union(self._read(self._marks_schema, state["marks"])), []
            marks.write.parquet(f"{self.root}/{folder}-marks")
            state["marks"] = [*state["marks"], f"{folder}-marks"]
        for name, table in (tables or {}).items():
            table.write.parquet(f"{self.root}/{folder}-{name}")
            state["tables"][name] = f"{folder}-{name}"
        self._publish({**state, "version": version, "notes": {**state["notes"], **(notes or {})}})
        return sorted(touched)

    def _written(self, folder: str) -> dict[str, str]:
        fs, base = _filesystem(f"{self.root}/{folder}")
        names = [f.base_name for f in fs.get_file_info(pafs.FileSelector(base)) if f.base_name.startswith(f"{_BUCKET}=")]
        return {n.split("=")[1]: f"{folder}/{n}" for n in names}
