"""Documents that filters must keep or drop: scripts without capitals, copies under clashing ids."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from prepflow.llm import near_duplicates, weak_quality
from tests.llm.test_text_operators import prose

# Syllables of made-up words, and the mark that ends a sentence.
SCRIPTS = {
    "devanagari": (["का", "मि", "ने", "रो", "ती", "सं", "पु", "ल"], "।", " "),
    "arabic": (["با", "كت", "من", "سل", "در", "نو", "هم"], ".", " "),
    "greek": (["κα", "λη", "με", "ρα", "στο", "νη"], ".", " "),
    "thai": (["กา", "นี่", "ที่", "มั", "ดู", "เรื"], ".", " "),
    "amharic": (["ሰላ", "ም", "አዲ", "ስ", "ቤት", "ልጅ"], "።", " "),
}


@pytest.mark.parametrize("script", SCRIPTS)
def test_ordinary_text_of_any_script_is_accepted(spark, script):
    syllables, stop, blank = SCRIPTS[script]
    rng = random.Random(9)
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    foreign = [blank.join(blank.join(word() for _ in range(11)) + stop for _ in range(8)) for _ in range(30)]
    good = [". ".join(s.capitalize() for s in prose(i, 60).split(" b")) + "." for i in range(200)]
    bad = [" ".join(f"{w}***" for w in prose(i, 50).split()) for i in range(40)] + \
          [" | ".join(prose(i, 40).split()) for i in range(40)]
    docs = spark.createDataFrame([(t,) for t in good + bad + foreign], "text string")
    scorer = weak_quality.fit_quality(docs)
    accepted = {r[0] for r in docs.where(scorer.score(F.col("text")) >= weak_quality.ACCEPTED).collect()}
    assert len(accepted & set(foreign)) >= 29 and not accepted & set(bad)


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    a, b, c, d = (prose(i, 80) for i in range(4))
    near = lambda text: text + " end"
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a, ""),  # repeated rows and a copy
            (5, b, ""), (5, near(a), ""), (6, near(b), ""),     # a near copy under the id of a clean text
            (7, c, ""), (7, near(c), ""),                       # near copies under one id
            (8, d, ""), (None, d, ""), (9, None, ""), (10, "", ""), (11, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    texts_of_seven = [t for i, t in found if i == 7]
    assert len(texts_of_seven) == 1 and texts_of_seven[0] in (c, near(c))
    assert [r for r in found if r[0] != 7] == sorted([(1, a), (5, b), (8, d), (None, d), (9, None), (10, "")], key=str)
    classes = {(r.doc_id, r.class_id) for r in near_duplicates.duplicate_classes(docs).collect()}
    assert {(1, 1), (2, 1), (5, 1), (5, 5), (6, 5), (7, 7), (8, 8), (9, 9), (11, 10)} <= classes
