"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language
gets a raw-content zstandard dictionary of sample texts; a text is encoded
with every dictionary, and the one that leaves the fewest bytes names the
language. Close results are marked as not accepted.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"

# Texts of one language that its dictionary is made of, the characters taken of
# each, and the dictionary's size: equal for all, as a larger one finds more.
SAMPLE_TEXTS = 160
SAMPLE_CHARS = 500
DICTIONARY_BYTES = 60_000

# A long text is encoded in blocks, as it would otherwise soon be its own dictionary.
BLOCK_BYTES = 1_024

LEVEL = 6

# How sharply the score falls with the distance between two encoded sizes.
SHARPNESS = 30.0

# Below this score the two best languages are too close to choose.
NARROW = 0.55


def learn_dictionaries(texts: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary for each language of ``texts``, the most frequent language first.

    The sample takes the ``sample_texts`` texts of a language with the lowest
    hashes, whatever the table's size, so a text that fills the table counts
    once. Rows without a text or a language teach nothing.
    """
    order = Window.partitionBy("lang").orderBy("mark")
    usable = (texts.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .where("lang is not null and trim(text) != ''"))
    found: dict[str, list[str]] = {
        row.lang: [] for row in usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    rows = (usable
            .select("lang", F.substring("text", 1, sample_chars).alias("text"), F.xxhash64("text").alias("mark")).distinct()
            .withColumn("place", F.rank().over(order)).where(F.col("place") <= sample_texts)
            .select("lang", "text", "mark").orderBy("lang", "mark").collect())
    for row in rows:
        found[row.lang].append(row.text.lower())
    return {lang: "\n".join(some).encode("utf-8", "replace")[:DICTIONARY_BYTES] for lang, some in found.items()}


@lru_cache(maxsize=4)
def _encoders(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, content in dictionaries:
        own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(level=LEVEL)
        made.append((lang, zstandard.ZstdCompressor(dict_data=own, write_content_size=False)))
    return made


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """Language and score of one text; equal sizes go to the language listed first."""
    if not text or not dictionaries or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    data = text.lower().encode("utf-8", "replace")
    blocks = [data[i: i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = {lang: sum(len(one.compress(b)) for b in blocks) for lang, one in _encoders(dictionaries)}
    best = min(sizes, key=sizes.get)
    least = sizes[best]
    return best, 1 / sum(2.718281828 ** (SHARPNESS * (1 - size / least)) for size in sizes.values())


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for a text column.

    A text that is null or has no letters is ``und`` with score 0. A score
    under ``NARROW`` means that another language comes close: not accepted.
    """
    known = tuple(dictionaries.items())

    @F.pandas_udf("lang string, score double, accepted boolean")
    def guess(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([classify(t, known) for t in texts], columns=["lang", "score"])
        return out.assign(accepted=(out["lang"] != UNKNOWN) & (out["score"] >= NARROW))

    return guess(text)
