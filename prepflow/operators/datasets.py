"""Fine-tuning and chat datasets: instruction records, chat histories, format conversion."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prepflow.sources.sinks import CSV_WRITE_OPTIONS, write_json

DEFAULT_SYSTEM = "You are a helpful AI assistant."
MESSAGE = "struct<role:string,content:string>"


def _message(role: str, content) -> F.Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def instruction_to_chat(records: DataFrame, system: str = DEFAULT_SYSTEM, id_col: str = "rec_id") -> DataFrame:
    """``id, messages``: system, then user (instruction, a blank line, input), then assistant (output).

    With an empty input the user turn is the instruction alone; null
    instruction or output read as ``""``. Text is copied exactly.
    """
    instruction = F.coalesce(F.col("instruction"), F.lit(""))
    inp = F.coalesce(F.col("input"), F.lit(""))
    user = F.when(inp == "", instruction).otherwise(F.concat(instruction, F.lit("\n\n"), inp))
    messages = F.array(_message("system", F.lit(system)), _message("user", user),
                       _message("assistant", F.coalesce(F.col("output"), F.lit(""))))
    return records.select(id_col, messages.alias("messages"))


def write_chat_jsonl(chats: DataFrame, path: str) -> None:
    """One JSON object ``{"messages": [...]}`` per line, in parallel part files."""
    write_json(chats.select("messages"), path)


def chat_history(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, messages`` for each user turn: the conversation up to and including it.

    Identical repeated rows count once; arrival order does not matter (turns
    are ordered by ``turn``). A conversation is ordered within one window
    partition; the history arrays are built incrementally along it.
    """
    distinct = turns.select("conv_id", "turn", "role", "content").dropDuplicates()
    w = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = distinct.withColumn("messages", F.collect_list(F.struct("role", "content")).over(w))
    return hist.where(F.col("role") == "user").select("conv_id", F.col("turn").cast("int").alias("turn"),
                                                       "messages")


# --- format conversion --------------------------------------------------------------------

def write_json_arrays(df: DataFrame, path: str) -> None:
    """Write each partition as one part file holding a JSON array of its records (nulls kept)."""
    def arrays(batches):
        lines = []
        for pdf in batches:
            lines.extend(pdf["j"].tolist())
        if lines:
            yield pd.DataFrame({"value": ["[" + ",\n".join(lines) + "]"]})

    records = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j"))
    records.mapInPandas(arrays, "value string").write.mode("overwrite").text(path)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", True).json(path)


def write_csv_cells(df: DataFrame, path: str) -> None:
    """Header CSV with values exactly as they are (quoted where needed, null as empty)."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_cells(spark: SparkSession, path: str, schema: StructType, text_cols: Sequence[str]) -> DataFrame:
    """Read header CSV with a declared schema; empty text cells come back as ``""``."""
    df = spark.read.schema(schema).options(header=True, multiLine=True, escape='"', quote='"').csv(path)
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if f.name in text_cols
                       else F.col(f.name) for f in schema.fields])


def convert_dataset(spark: SparkSession, records: DataFrame, folder: str, schema: StructType) -> DataFrame:
    """JSON Lines -> JSON arrays -> CSV -> Parquet, each written as files and read back.

    Returns the records as read from the final Parquet. CSV cannot tell a
    null text from ``""``, so nulls come back as ``""`` after that step.
    """
    base = folder.rstrip("/")
    write_json(records, f"{base}/jsonl")
    step = spark.read.schema(schema).json(f"{base}/jsonl")
    write_json_arrays(step, f"{base}/json")
    step = read_json_arrays(spark, f"{base}/json", schema)
    write_csv_cells(step, f"{base}/csv")
    text_cols = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]
    step = read_csv_cells(spark, f"{base}/csv", schema, text_cols)
    step.write.mode("overwrite").parquet(f"{base}/parquet")
    return spark.read.schema(schema).parquet(f"{base}/parquet")
