"""Jobs that run the operators over whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.llm import (collocations, contamination, language_id, near_duplicates, sharding, source_mixing,
                          token_counts, url_reputation, weak_quality)
from prepflow.llm.byte_pairs import BytePairCodec
from prepflow.llm.storage import limit_batches, stored
from prepflow.session import read_table

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

SHARDS = 40

# Weights that sources take in turn, the words of a mix over those of all documents,
# and how often a source is repeated at most.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_REPEATS = 2.0

# Editors' decisions on hosts and folders; they go before a host's reputation.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def vocabulary_path(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file in ``tokenizer_dir``, by default the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table, with the session set for its long texts."""
    limit_batches(spark)
    return read_table(spark, tables_dir, "documents")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by rules and by its host's reputation.

    A page's url ends in the number of the document made from it; the labels of
    that document are the page's outcome: good if it is of quality and not toxic.
    """
    pages = read_table(spark, tables_dir, "pages")
    made = pages.select(url_reputation.url_host(F.col("url")).alias("host"), F.regexp_extract(
        url_reputation.url_path(F.col("url")), r"/(\d+)[^/]*/?$", 1).try_cast("long").alias("doc_id"))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0))
                                                            .alias("good"))
    return url_reputation.judge_urls(pages, made.join(labels, "doc_id"), URL_RULES)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place in it of every document, and its shard if there were one more."""
    text = F.col("text")
    records = read_documents(spark, tables_dir).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return sharding.with_slots(records, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    scores = token_counts.load_scores(vocabulary_path(name=PIECES))
    return read_documents(spark, tables_dir).select(
        "doc_id", token_counts.token_count(spark, F.col("text"), scores).alias("n_tokens"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    codec = BytePairCodec(spark, vocabulary_path())
    documents = read_documents(spark, tables_dir)
    return documents.select("doc_id", codec.digests(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good text, and whether it is accepted."""
    documents = read_documents(spark, tables_dir)
    scorer = weak_quality.fit_quality(documents)
    return (documents.select("doc_id", scorer.score(F.col("text")).alias("score"))
            .withColumn("accepted", F.col("score") >= weak_quality.ACCEPTED))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of learning."""
    documents = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = language_id.learn_dictionaries(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             language_id.language(F.col("text"), dictionaries).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contamination.contaminated_documents(read_documents(spark, tables_dir),
                                                read_table(spark, tables_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links."""
    return near_duplicates.duplicate_classes(read_documents(spark, tables_dir))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    documents = read_documents(spark, tables_dir)
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    sizes = stored(documents.select("doc_id", "source", words.alias("size")), "sizes")
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.col("place") % len(SOURCE_WEIGHTS))
    targets = source_mixing.source_targets(sizes, "source", "size", weight, MIX_SHARE, MOST_REPEATS)
    targets = source_mixing.with_seeds(sizes, targets, "source", "size", ["doc_id"])
    taken = source_mixing.with_copies(sizes, targets, "source", ["doc_id"])
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations.collocations(read_documents(spark, tables_dir))
