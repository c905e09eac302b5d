"""Collocations against counts made phrase by phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from prepflow.llm import collocations

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, at_least, top):
    found = {}
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER_TO_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts.update(tuple(words[i: i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in found.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= at_least}
        best = []
        for p, a in often.items():
            inside = lambda q: any(q[i: i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in often.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("at_least, top", [(3, 2_000), (5, 7)])
def test_phrases_equal_brute_force(spark, at_least, top):
    rng = random.Random(5)
    words = ["New", "york", "city", "a", "b", "É", "é", "of", "the", "x y", "q"]
    glue = [" ", " ", " ", "\t ", ", ", "\n", "  ", "\u000b", "! "]
    text = lambda n: "".join(rng.choice(words) + rng.choice(glue) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, "und"]), text(rng.choice([0, 1, 3, 40, 200]))) for _ in range(60)]
    rows += [("en", "New York City hall. " * 30), ("fr", None), ("fr", "  "), ("fr", "a a a a a a a a a"), (None, "")]
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    found = collocations.collocations(documents, at_least=at_least, top=top).collect()
    assert sorted(tuple(r) for r in found) == brute(rows, at_least, top)


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    many = 9_000_000_000_000_001
    phrases = spark.createDataFrame([("en", ["a"], many), ("en", ["b"], many + 1), ("en", ["a", "b"], many - 2)],
                                    "lang string, words array<string>, count long")
    row = collocations._scored(phrases).first()
    assert row.score == 2_000_000 * (many - 2) // (2 * many + 1)
