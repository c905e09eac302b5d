"""Text quality from weak labels.

Simple heuristics vote on each document. Nobody labels documents by hand:
expectation-maximisation over the counts of vote patterns estimates how often
each heuristic is right on good and on bad text, and with that the
probability that a document with a given pattern is good. Those probabilities
then train a linear scorer on hashed character patterns, which judges every document
by its whole text rather than by the few thresholds.
"""

from __future__ import annotations

import unicodedata
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Documents that train the scorer at most, about: the only bounded sample here.
TRAINING_DOCUMENTS = 10_000

DIMENSION_BITS = 11

# A document is rejected if it is good with less than this probability.
ACCEPTED = 0.5

HEURISTICS = ("few_different_words", "stuttering", "capitals", "odd_word_ends", "many_signs", "bare_signs",
              "few_sentences")


# Marks that end sentences, and those within or after them, in the scripts of the world.
SENTENCE_ENDS = ".!?…।॥。！？｡؟۔።፧။։"
PAUSES = ",;:\"')]}”’»、，；：」』）،؛፣፤၊"

# Kinds of characters; other signs count as themselves.
_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE = range(1, 7)


def _kind(c: str) -> int:
    if c.isspace():
        return _SPACE
    if c.isalpha() or unicodedata.category(c)[0] == "M":  # marks, such as vowel signs, are parts of letters
        return _UPPER if c.isupper() else _LOWER
    if c.isdigit():
        return _DIGIT
    return _STOP if c in SENTENCE_ENDS else _PAUSE if c in PAUSES else 32 + ord(c)


# Kinds of the first 65,536 characters; later ones, such as emoji, share one.
_KINDS = np.array([_kind(chr(i)) for i in range(1 << 16)] + [7], np.uint32)


def kinds(text: str) -> np.ndarray:
    """The kind of every character, with a space before and after."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    return _KINDS[np.minimum(codes, 1 << 16)]


def votes(text: str | None) -> str | None:
    """One sign per heuristic: ``-`` for bad, ``+`` for good; null without words.

    The heuristics overlap: most kinds of bad text trip several of them.
    """
    words = text.split() if text else []
    n = len(words)
    if not n:
        return None
    kind = kinds(text)
    space, sign = kind == _SPACE, kind >= _STOP
    starts, ends = space[:-1] & ~space[1:], ~space[:-1] & space[1:]
    upper, lower = np.count_nonzero(kind == _UPPER), np.count_nonzero(kind == _LOWER)
    marks = kind[:-1][ends]
    bare = np.count_nonzero(starts[:-1] & ends[1:] & sign[1:-1])
    bad = (
        n >= 10 and len(set(words)) < 0.6 * n ** 0.9,
        n >= 10 and sum(map(str.__eq__, words, words[1:])) > 0.1 * n,
        upper > 0.3 * (upper + lower),
        np.count_nonzero(marks > _PAUSE) > 0.15 * n,
        np.count_nonzero(sign) > 0.12 * len(text),
        bare > 0.15 * n,
        n >= 20 and np.count_nonzero(marks == _STOP) < n / 50,
    )
    return "".join("-" if b else "+" for b in bad)


def fit_accuracies(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability of good text for each vote pattern, by expectation-maximisation.

    ``counts`` holds the documents of each pattern: at most two to the number
    of heuristics, whatever the corpus. The heuristics count as independent
    given the truth. The start trusts them: a pattern is good as far as its
    votes are.
    """
    if not counts:
        return {}
    good = {p: 0.98 if "-" not in p else 0.5 / (1 + p.count("-")) for p in counts}
    total = sum(counts.values())
    for _ in range(rounds):
        share = (sum(good[p] * n for p, n in counts.items()) + 1) / (total + 2)
        # How often each heuristic objects, to good and to bad text.
        objects = [[(sum(w(p) * n for p, n in counts.items() if p[i] == "-") + 0.1)
                    / (sum(w(p) * n for p, n in counts.items()) + 1)
                    for w in (good.get, lambda p: 1 - good[p])] for i in range(len(HEURISTICS))]
        new = {}
        for p in counts:
            odds = log(share / (1 - share))
            for sign, (on_good, on_bad) in zip(p, objects):
                odds += log(on_good / on_bad) if sign == "-" else log((1 - on_good) / (1 - on_bad))
            new[p] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
        change, good = max(abs(new[p] - good[p]) for p in counts), new
        if change < 1e-6:
            break
    return good


def features(text: str | None) -> np.ndarray | None:
    """Shares of hashed features; None without words.

    They are the runs of three characters by kind, and in the first two places
    the words that repeat the one before and those that occurred anywhere before.
    """
    words = text.split() if text else []
    if not words:
        return None
    kind = kinds(text)
    runs = (kind[:-2] * np.uint32(0x9E3779B1) + kind[1:-1]) * np.uint32(0x85EBCA6B) + kind[2:]
    found = np.bincount(((runs * np.uint32(0xC2B2AE35)) >> np.uint32(32 - DIMENSION_BITS)).astype(np.int32),
                        minlength=1 << DIMENSION_BITS) / len(text)
    found[0] = sum(map(str.__eq__, words, words[1:])) / len(words)
    found[1] = 1 - len(set(words)) / len(words)
    return found


@F.pandas_udf(StringType())
def vote_pattern(texts: pd.Series) -> pd.Series:
    return texts.map(votes)


@F.udf(VectorUDT())
def _vector(text):
    found = features(text)
    return Vectors.sparse(len(found), *(x.tolist() for x in (found.nonzero()[0], found[found.nonzero()])))


class QualityScorer:
    """A linear scorer fitted on weak labels; ``score`` gives a column."""

    def __init__(self, weights: np.ndarray, intercept: float, patterns: dict[str, float]):
        self.weights, self.intercept, self.patterns = weights, intercept, patterns

    def score(self, text: Column) -> Column:
        """Probability that a text is good; 0 for one that is null or has no words."""
        weights, intercept = self.weights, self.intercept

        def one(text: str | None) -> float:
            found = features(text)
            return 0.0 if found is None else 1 / (1 + exp(-max(-30.0, min(30.0, intercept + float(found @ weights)))))

        @F.pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            return pd.Series([one(t) for t in texts], dtype="float64")

        return probability(text)


def fit_quality(documents: DataFrame, text_col: str = "text",
                training_documents: int = TRAINING_DOCUMENTS) -> QualityScorer:
    """Fit the scorer on ``documents``.

    The votes of all documents count. The scorer itself trains on about
    ``training_documents`` of them, chosen by a hash of the text. Where all
    texts look alike to the heuristics there is nothing to learn, and every
    text with words scores as its pattern does.
    """
    texts = documents.select(F.col(text_col).alias("text"))
    counts = {r.votes: r["count"] for r in
              texts.select(vote_pattern("text").alias("votes")).where("votes is not null")
              .groupBy("votes").count().collect()}
    patterns = fit_accuracies(counts)
    if len(counts) < 2:
        p = min(max(next(iter(patterns.values()), 0.5), 1e-6), 1 - 1e-6)
        return QualityScorer(np.zeros(1 << DIMENSION_BITS), log(p / (1 - p)), patterns)
    part = min(1.0, training_documents / sum(counts.values()))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(part * 1_000_000) + 1).distinct()
    posterior = F.create_map(*[F.lit(x) for pair in patterns.items() for x in pair])
    labelled = (chosen.withColumn("good", posterior[vote_pattern("text")]).where("good is not null")
                .select(_vector("text").alias("features"), "good")
                .select("features", F.explode(F.array(
                    F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
                    F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("x"))
                .select("features", "x.*").where("weight > 0").persist())
    try:
        model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=25).fit(labelled)
    finally:
        labelled.unpersist()
    return QualityScorer(model.coefficients.toArray(), float(model.intercept), patterns)
