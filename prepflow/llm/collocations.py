"""Phrases whose words occur together far more often than apart.

Every word of a piece of text begins one window of the longest phrase length,
padded with nulls at the piece's end. Only these windows are counted. ROLLUP over
their columns then sums them to all shorter phrases, as every occurrence of a
phrase begins exactly one window.

A phrase that counts has frequent parts only, so scores and the search for
longer phrases around it need nothing but the table of frequent phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepflow.llm.storage import stored

LONGEST = 4
AT_LEAST = 30
TOP = 2_000

# A phrase goes if a longer one around it has at least this percentage of its occurrences.
COVERED = 80

# Scores are twice the phrase's count over the counts of its two parts, in millionths.
SCALE = 2_000_000

PIECE_ENDS = r"[.,;:!?\n-\r]"

# Groups in which a language's best phrases are picked before all of them meet.
RANK_PARTS = 32

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(text: Column) -> Column:
    """A-Z in lower case; a text of ASCII only takes the faster built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def _windows(documents: DataFrame, lang_col: str, text_col: str, longest: int) -> DataFrame:
    """``opening, window``: for each word its language, itself and the words that follow it, up to ``longest``.

    A window is one string with spaces between. ``opening`` is a hash of its language
    and first two words, by which the rows are dealt.
    """
    # Languages are encoded, as they might hold spaces.
    pieces = documents.where(F.col(text_col).isNotNull()).select(
        F.url_encode(F.coalesce(F.col(lang_col), F.lit("und"))).alias("lang"),
        F.explode(F.split(F.replace(_ascii_lower(F.col(text_col)), F.lit("\t"), F.lit(" ")), PIECE_ENDS)).alias("piece"))
    words = pieces.select("lang", F.array_remove(F.split("piece", " "), "").alias("words"))
    columns = [f"w{i}" for i in range(1, longest + 1)]
    leads = words.select("lang", F.explode(F.arrays_zip(*[
        F.slice("words", i, F.size("words")).alias(c) for i, c in enumerate(columns, 1)])).alias("at")).select("lang", "at.*")
    # Windows that begin alike compress to much less when they are shuffled side by side. Sorting by a
    # number is fast; hashes of the first words serve. Observed, as the optimizer would drop the sort.
    bits = lambda column, n: F.hash(column).cast("long").bitwiseAND((1 << n) - 1)
    alike = F.shiftleft(bits("w1", 24), 40).bitwiseOR(F.shiftleft(bits("w2", 24), 16)).bitwiseOR(bits("w3", 16))
    dealt = (leads.select(alike.alias("alike"), F.concat_ws(" ", "lang", *columns).alias("window"))
             .sortWithinPartitions("alike").select("window").observe("windows", F.count(F.lit(1)).alias("rows")))
    opening = F.xxhash64(F.substring_index("window", " ", 3))
    return dealt.repartition(opening).select(opening.alias("opening"), "window")


def phrase_counts(documents: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = LONGEST,
                  at_least: int = AT_LEAST) -> DataFrame:
    """``lang, words, count`` of every phrase of up to ``longest`` words that occurs ``at_least`` times.

    An empty ``words`` counts all words of the language. A null text is empty. A
    null language is ``und``.
    """
    windows = _windows(documents, lang_col, text_col, longest)
    prefix = lambda words: F.substring_index("window", " ", words + 1)
    total = F.sum("n").alias("n")
    # Equal openings are in one task, so rare ones, most of the windows, go without another shuffle. Hashes
    # that meet by chance only keep more windows; the last filter drops what is rare.
    often = windows.groupBy("opening").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= at_least).select("opening")
    counted = (windows.join(often.hint("shuffle_hash"), "opening").groupBy("opening", "window")
               .agg(F.count(F.lit(1)).alias("n")))
    # Of the others, a rare window counts for its longest frequent prefix alone.
    counted = counted.withColumn("window", F.when(F.col("n") < at_least, prefix(longest - 1)).otherwise(F.col("window")))
    for i in range(longest - 1, 2, -1):
        alike = F.sum("n").over(Window.partitionBy("opening", "start"))
        counted = (counted.withColumn("start", F.xxhash64(prefix(i))).withColumn("all", alike)
                   .withColumn("window", F.when(F.col("all") < at_least, prefix(i - 1)).otherwise(F.col("window"))))
    counted = counted.groupBy("opening", "window").agg(total)
    names = [f"w{i}" for i in range(1, longest + 1)]
    parts = F.split("window", " ")
    columns = [F.url_decode(F.get(parts, F.lit(0))).alias("lang"),
               *[F.get(parts, F.lit(i)).alias(c) for i, c in enumerate(names, 1)]]
    firsts = windows.groupBy(prefix(1).alias("window")).agg(F.count(F.lit(1)).alias("n"))
    summed = _rolled_up(counted.select(*columns, "n"), names).where(F.size("words") > 1).union(
        _rolled_up(firsts.select(*columns[:2], "n"), names[:1]))
    return summed.where((F.col("count") >= at_least) | (F.size("words") == 0))


def _rolled_up(windows: DataFrame, columns: list[str]) -> DataFrame:
    """``lang, words, count`` of the windows and all their prefixes."""
    summed = windows.rollup("lang", *columns).agg(F.sum("n").alias("count"), F.grouping_id().alias("level"))
    # The level has a bit for each column that was summed over. What remains is a phrase unless it is padded.
    words = F.slice(F.array(*columns), F.lit(1), len(columns) - F.bit_count("level"))
    return (summed.where("lang is not null").select("lang", words.alias("words"), "count")
            .where(~F.exists("words", lambda w: w.isNull())))


def _scored(phrases: DataFrame) -> DataFrame:
    """Add ``l, r, score`` of the lowest-scoring cut; the shortest first part wins ties."""
    size = F.size("words")
    cuts = phrases.where(size > 1).select(
        "lang", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    sides = cuts.select("lang", "words", "a", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("first"), F.slice("words", F.lit(1), F.col("k")).alias("part")),
        F.struct(F.lit(False).alias("first"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("part"))))
        .alias("side")).select("lang", "words", "a", "k", "side.*")
    parts = phrases.select("lang", F.col("words").alias("part"), F.col("count").alias("f"))
    met = sides.join(parts, ["lang", "part"]).groupBy("lang", "words", "a", "k").agg(
        F.max(F.when(F.col("first"), F.col("f"))).alias("l"), F.max(F.when(~F.col("first"), F.col("f"))).alias("r"))
    # Decimals: the product may pass 64 bits.
    score = F.expr(f"({SCALE} * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    return met.groupBy("lang", "words", "a").agg(best).select("lang", "words", "a", "best.l", "best.r", "best.score")


def _covering(phrases: DataFrame) -> DataFrame:
    """``lang, words, longer``: the highest count of a longer phrase around each phrase."""
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("words", at, n))))
    return (phrases.where(size > 2).select("lang", "count", F.explode(inner).alias("words"))
            .groupBy("lang", "words").agg(F.max("count").alias("longer")))


def collocations(documents: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = LONGEST,
                 at_least: int = AT_LEAST, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, and
    ``n`` all words of the language. Equal scores are ranked by ``a``, then by
    phrase. Without a phrase of ``at_least`` occurrences a language has no rows.
    """
    frequent = stored(phrase_counts(documents, lang_col, text_col, longest, at_least), "phrases")
    totals = frequent.where(F.size("words") == 0).select("lang", F.col("count").alias("n"))
    phrases = frequent.where(F.size("words") > 0)
    kept = (_scored(phrases).join(_covering(phrases), ["lang", "words"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 <
                                               F.col("a").cast("decimal(20,0)") * covered))
            .withColumn("phrase", F.array_join("words", " ")))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = (kept.withColumn("part", part)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
             .where(F.col("rank") <= top))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
