"""Benchmark decontamination: short test items found inside long documents.

Everything here is DataFrame expressions. Texts are sets of five-word
shingles; a document is contaminated by an item if it contains at least
``threshold`` of the item's shingles, however long the document is.

Search: the items are partitioned by size. An item keeps a few of its shingle
hashes (its MinHash sketch), and its size says how many it takes so that a
document with enough of the item cannot miss all of them. Documents' shingles
are looked up in these sketches, which gives candidate pairs; exact shingle
containment then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepflow.llm.storage import stored

WIDTH = 5
THRESHOLD = 0.8


def _given(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), then)[0]


def shingles(text: Column, width: int = WIDTH) -> Column:
    """Hashes of all runs of ``width`` lower-cased words; empty for shorter texts."""
    words = F.transform(F.array_remove(F.split(F.lower(text), r"\s+"), ""), lambda w: F.xxhash64(w))
    none = F.array().cast("array<bigint>")
    return _given(words, lambda w: F.when(F.size(w) >= width, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))).otherwise(none))


def item_sketches(items: DataFrame, id_col: str, text_col: str, threshold: float = THRESHOLD) -> DataFrame:
    """``key, item, size, shingle, sketched``: the distinct shingles of each item that has any.

    At most ``m`` shingles can be missing from a document that contains enough of the
    item, so it holds one of any ``m + 1``. That is the sketch's length, by the item's
    size. It takes the shingles that the fewest items hold, of these the smallest
    hashes, so that a phrase common to many items leads to none of them.
    """
    sets = (items.select(F.col(id_col).alias("item"), F.array_distinct(shingles(F.col(text_col))).alias("shingles"))
            .where(F.size("shingles") > 0).distinct())
    rows = stored(sets.select(F.xxhash64("item", F.array_sort("shingles")).alias("key"), "item",
                              F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")).distinct(), "items")
    holders = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    place = F.row_number().over(Window.partitionBy("key").orderBy("holders", "shingle"))
    missing = F.floor(F.col("size") * (1 - threshold) + 1e-9)
    return rows.join(holders, "shingle").select("key", "item", "size", "shingle", (place <= missing + 1).alias("sketched"))


def contaminations(documents: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``digest, item, containment``: which texts, by their MD5, contain which items.

    Equal texts give one row. Null texts, and documents or items of fewer than
    five words, match nothing. Items that share an id are told apart by text.
    Of the documents, only shingles that an item holds are shuffled.
    """
    sketches = stored(item_sketches(items, item_id_col, item_text_col, threshold), "sketches")
    known = stored(sketches.select("shingle").distinct(), "shingles")
    texts = documents.select(F.col(text_col).alias("text")).where("text is not null")
    held = stored(texts.select(F.unhex(F.md5("text")).alias("digest"), F.explode(shingles(F.col("text"))).alias("shingle"))
                  .join(known, "shingle").distinct(), "held")
    candidates = held.join(sketches.where("sketched"), "shingle").select("digest", "key").distinct()
    shared = (candidates.join(sketches, "key").join(held, ["digest", "shingle"])
              .groupBy("digest", "key", "item", "size").agg(F.count(F.lit(1)).alias("shared")))
    return (shared.select(F.lower(F.hex("digest")).alias("digest"), "item", (F.col("shared") / F.col("size")).alias("containment"))
            .where(F.col("containment") >= threshold - 1e-9).distinct())


def contaminated_documents(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text",
                           threshold: float = THRESHOLD) -> DataFrame:
    """One row per document and item that it contains: ``doc_id, item_id, containment``."""
    found = stored(contaminations(documents, items, text_col, item_id_col, item_text_col, threshold), "contaminated")
    return (documents.select(F.col(id_col), F.md5(F.col(text_col)).alias("digest")).join(found, "digest")
            .select(F.col(id_col), F.col("item").alias(item_id_col), "containment"))


def without_items(documents: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` that contain no item; columns and remaining rows stay as they are."""
    found = contaminations(documents, items, text_col, item_id_col, item_text_col, threshold)
    marks = stored(found.select(F.col("digest").alias("contaminated_digest")).distinct(), "contaminated")
    return documents.join(marks, F.md5(documents[text_col]) == marks["contaminated_digest"], "left_anti")
