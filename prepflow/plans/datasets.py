"""Dataset jobs over fine-tuning records, chat logs and inference requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from prepflow.functions.text import is_blank
from prepflow.operators import datasets as ds
from prepflow.session import read_table

INSTRUCTION_SCHEMA = StructType([
    StructField("rec_id", LongType()), StructField("instruction", StringType()),
    StructField("input", StringType()), StructField("output", StringType()),
    StructField("src_format", StringType()),
])

# Input widths of the vector model types; the other types take text.
VECTOR_WIDTHS = {"binary-classification": 2, "regression": 3, "image-classification": 64,
                 "audio-classification": 13}


def chat_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every instruction record as a three-message chat example."""
    return ds.instruction_to_chat(read_table(spark, tables_dir, "instructions"))


def user_turn_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user turn, the messages a chatbot sends to its model."""
    return ds.chat_history(read_table(spark, tables_dir, "chat_turns"))


def request_inputs(requests: DataFrame, widths: dict[str, int] = VECTOR_WIDTHS) -> DataFrame:
    """One row per input vector (vector types) or per request (text types), flagged ``valid``.

    Vector rows need a vector of the type's width; an empty or null input
    list gives one row with null ``pos`` and ``vector``. Text rows need a
    non-blank text, and zero-shot rows at least one candidate label.
    """
    width = F.create_map(*[x for k, v in widths.items() for x in (F.lit(k), F.lit(v))])[F.col("model_type")]
    is_vec = F.col("model_type").isin(*widths)
    vec = requests.where(is_vec).select(
        "request_id", "model_type", F.posexplode_outer("inputs").alias("pos", "vector"), width.alias("_w"))
    vec = vec.select("request_id", "model_type", F.col("pos").cast("int"), "vector",
                     F.lit(None).cast("string").alias("text"),
                     F.lit(None).cast("array<string>").alias("candidate_labels"),
                     F.coalesce(F.col("vector").isNotNull() & (F.size("vector") == F.col("_w")), F.lit(False))
                     .alias("valid"))
    txt_ok = F.col("text").isNotNull() & ~is_blank("text")
    zero_ok = F.when(F.col("model_type") == "zero-shot-classification",
                     F.coalesce(F.size("candidate_labels") > 0, F.lit(False))).otherwise(F.lit(True))
    txt = requests.where(~is_vec).select(
        "request_id", "model_type", F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("array<double>").alias("vector"), "text", "candidate_labels",
        F.coalesce(txt_ok & zero_ok, F.lit(False)).alias("valid"))
    return vec.unionByName(txt)


def scanned_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inference requests as one row per input, flagged valid or not."""
    return request_inputs(read_table(spark, tables_dir, "requests"))


CHAT_EXAMPLES_SQL = """
SELECT rec_id, [{'role': 'system', 'content': 'You are a helpful AI assistant.'},
                {'role': 'user', 'content': CASE WHEN coalesce(input, '') = '' THEN coalesce(instruction, '')
                                                 ELSE coalesce(instruction, '') || chr(10) || chr(10) || input END},
                {'role': 'assistant', 'content': coalesce(output, '')}] AS messages
FROM instructions
"""

USER_TURN_HISTORIES_SQL = """
WITH t AS (SELECT DISTINCT conv_id, turn, role, content FROM chat_turns)
SELECT conv_id, turn, messages FROM (
  SELECT conv_id, turn, role,
         list({'role': role, 'content': content}) OVER (PARTITION BY conv_id ORDER BY turn
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS messages
  FROM t) WHERE role = 'user'
"""
