"""Clean a table of documents and encode what stays, for language-model training.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage
before it kept. ``run`` applies the stages to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm import contamination, language_id, near_duplicates, weak_quality
from prepflow.llm.byte_pairs import BytePairCodec, token_count
from prepflow.llm.jobs import vocabulary_path
from prepflow.llm.storage import limit_batches, stored
from prepflow.session import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rejects; those without words are among them."""
    limit_batches(spark)
    scorer = weak_quality.fit_quality(docs)
    return docs.where(scorer.score(F.col("text")) >= weak_quality.ACCEPTED)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; nothing is dropped if no row names a language."""
    limit_batches(spark)
    dictionaries = language_id.learn_dictionaries(docs)
    if not dictionaries:
        return docs
    return docs.where(language_id.language(F.col("text"), dictionaries)["accepted"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    limit_batches(spark)
    return near_duplicates.one_of_each(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return contamination.without_items(docs, read_table(spark, tables_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of each document and their number."""
    limit_batches(spark)
    encoded = docs.select("doc_id", "lang", "source",
                          BytePairCodec(spark, vocabulary_path()).encode(F.col("text")).alias("token_ids"))
    return encoded.withColumn("n_tokens", token_count(F.col("token_ids")))


STAGES = [
    ("quality classifier", keep_good_text),
    ("language identification", keep_known_languages),
    ("near-duplicate join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_items),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return docs
