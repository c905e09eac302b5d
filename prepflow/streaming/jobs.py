"""Structured Streaming jobs: daily report counts, chat histories, landed-file cleaning.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into a folder per micro-batch id, overwriting that folder
if the batch is replayed. A restart after a failure therefore neither loses
nor double-counts rows: the checkpoint says which batch to run, and a
replayed batch replaces its own output. Readers take, per key, the row of
the latest batch (:func:`latest_rows`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from prepflow.sources.files import _filesystem

BATCH_COL = "_batch"

COUNTS = "day date, record_count long"
SNAPSHOT_EVERY = 20  # micro-batches from one snapshot of the daily counts to the next

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows to ``path/_batch=<id>``, replacing a replay's earlier output."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch` with their batch id."""
    return spark.read.schema(f"{schema}, {BATCH_COL} long").parquet(path)


def latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row from the latest batch (a partial aggregation, no sort)."""
    values = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _run(query_builder, checkpoint: str):
    """Start a query that processes what is available, wait for it and stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


# --- daily report counts -------------------------------------------------------------------------

def daily_counts(rows: DataFrame, ts_col: str) -> DataFrame:
    """Rows per UTC day of ``ts_col``, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))
    return rows.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("record_count"))


def _folders(path: str, prefix: str) -> dict[int, str]:
    """Complete outputs under ``path`` named ``prefix`` and a batch number."""
    fs, base = _filesystem(path)
    found = {}
    for entry in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        number = entry.base_name.removeprefix(prefix)
        if entry.base_name.startswith(prefix) and number.isdigit() and \
                fs.get_file_info(f"{entry.path}/_SUCCESS").type == pafs.FileType.File:
            found[int(number)] = f"{path.rstrip('/')}/{entry.base_name}"
    return found


def _count_folders(output: str, until: int | None = None) -> list[str]:
    """The latest snapshot and the batches after it, up to batch ``until``."""
    within = lambda folders: {n: f for n, f in folders.items() if until is None or n <= until}
    snapshots, batches = within(_folders(output, "snapshot-")), within(_folders(output, f"{BATCH_COL}="))
    last = max(snapshots, default=-1)
    return [*([snapshots[last]] if snapshots else []), *[f for n, f in sorted(batches.items()) if n > last]]


def write_counts(counts: DataFrame, batch_id: int, output: str) -> None:
    """Write a micro-batch's counts; every ``SNAPSHOT_EVERY`` batches also the sums so far, as a snapshot.

    A snapshot counts once it is complete. If the stream stops before that, readers
    use the one before, and the batch and its snapshot are written again.
    """
    write_batch(counts.coalesce(1), batch_id, output)
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        spark = counts.sparkSession
        # The batch's own snapshot may be there from an earlier try; it is not read to write it anew.
        before = [*_count_folders(output, batch_id - 1), f"{output.rstrip('/')}/{BATCH_COL}={batch_id}"]
        _summed(spark, before).coalesce(1).write.mode("overwrite").parquet(f"{output.rstrip('/')}/snapshot-{batch_id}")


def _summed(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    rows = spark.read.schema(COUNTS).parquet(*folders) if folders else spark.createDataFrame([], COUNTS)
    return rows.groupBy("day").agg(F.sum("record_count").alias("record_count"))


def run_daily_counts(spark: SparkSession, source: str, schema: str, ts_col: str, checkpoint: str, output: str,
                     max_files_per_trigger: int = 1) -> None:
    """Count Parquet files arriving under ``source``: each micro-batch writes its own days' counts.

    Nothing is kept in state, so a row counts in its own day however late it comes.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    _run(stream.writeStream.foreachBatch(
        lambda df, batch_id: write_counts(daily_counts(df, ts_col), batch_id, output)), checkpoint)


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Rows per day so far: the latest snapshot and the few micro-batches after it."""
    return _summed(spark, _count_folders(output))


# --- chat histories ----------------------------------------------------------------------------------

HISTORY_SCHEMA = "conv_id long, turn int, messages array<struct<role:string,content:string>>"


class ConversationTurns(StatefulProcessor):
    """Keeps a conversation's turns, one state entry each, and emits the user turns whose history changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._turns = handle.getMapState("turns", "turn int", "role string, content string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = set()
        for pdf in rows:
            for turn, role, content in zip(pdf["turn"], pdf["role"], pdf["content"]):
                if not self._turns.containsKey((int(turn),)):
                    self._turns.updateValue((int(turn),), (role, content))
                    new.add(int(turn))
        if not new:
            return
        found, history = [], []
        for (turn,), (role, content) in sorted(self._turns.iterator()):
            history.append({"role": role, "content": content})
            if role == "user" and turn >= min(new):
                found.append((key[0], turn, list(history)))
        yield pd.DataFrame(found, columns=["conv_id", "turn", "messages"])

    def close(self) -> None:
        pass


def chat_histories(stream: DataFrame) -> DataFrame:
    """Emits ``conv_id, turn, messages`` for every user turn whose history changed.

    Turns may arrive late or twice: a repeated turn is ignored, a late one re-emits
    the user turns after it. A new turn adds its own entry to the state; the other
    turns of the conversation are only read.
    """
    return stream.select("conv_id", F.col("turn").cast("int"), "role", "content").groupBy("conv_id") \
        .transformWithStateInPandas(ConversationTurns(), HISTORY_SCHEMA, "Append", "None")


def run_chat_histories(spark: SparkSession, source: str, schema: str, checkpoint: str, output: str,
                       max_files_per_trigger: int = 1) -> StreamingQuery:
    """Process the turns that arrived under ``source``; returns the finished query."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    builder = chat_histories(stream).writeStream.outputMode("append").foreachBatch(
        lambda df, batch_id: write_batch(df, batch_id, output))
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the only store that keeps single entries
    try:
        return _run(builder, checkpoint)
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def read_chat_histories(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(read_batches(spark, output, HISTORY_SCHEMA), ["conv_id", "turn"])


# --- cleaning landed files as they arrive ---------------------------------------------------------------

def run_landed_cleaning(spark: SparkSession, landing: str, checkpoint: str, output: str, *, clean_kwargs: dict,
                        max_files_per_trigger: int = 10) -> None:
    """Clean each newly landed CSV/JSON file once, appending its rows to ``output``.

    The file source's checkpoint records which files were taken, so a file
    is never processed twice, even across restarts; each micro-batch runs
    the batch cleaning job on exactly its new files and writes its own batch
    folder.
    """
    from prepflow.plans.etl import run_etl

    usual = int(spark.conf.get(PARTITIONS))
    listing = "path string, modificationTime timestamp, length long, content binary"
    files = (spark.readStream.format("binaryFile").schema(listing).option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.{csv,json}").option("maxFilesPerTrigger", max_files_per_trigger)
             .load(landing).select("path"))

    def process(batch: DataFrame, batch_id: int) -> None:
        from prepflow.sources.files import relative_path
        new = batch.select(relative_path(F.col("path"), landing).alias("path"))
        new = new.select("path", F.regexp_extract("path", r"\.([^./]+)$", 1).alias("ext"))
        taken = new.collect()  # at most max_files_per_trigger
        if not taken:
            return
        # A few files need a few tasks; starting the session's usual number takes longer than the cleaning.
        session = batch.sparkSession
        session.conf.set(PARTITIONS, min(len(taken), usual))
        result = run_etl(session, landing, None, files=session.createDataFrame(taken, new.schema).coalesce(1), **clean_kwargs)
        try:
            write_batch(result.cleaned, batch_id, output)
        finally:
            result.release()
            session.conf.set(PARTITIONS, usual)

    builder = files.writeStream.foreachBatch(process)
    _run(builder, checkpoint)


def read_cleaned(spark: SparkSession, output: str, schema: str) -> DataFrame:
    return read_batches(spark, output, schema).drop(BATCH_COL)
