"""Entity search against a search term by term, and text classifiers on labelled texts that they haven't seen."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F
from prepflow.plans import text
from prepflow.session import read_table


@pytest.mark.parametrize("label, better_than", [("topic", 0.5), ("sentiment", 0.6)])
def test_text_classifier_on_held_out_reviews(spark, tables, label, better_than):
    reviews = read_table(spark, list(tables.values())[-1], "reviews").where(F.col("text").isNotNull())
    labelled, held_out = reviews.where(F.col(label).isNotNull()), F.crc32(F.col("review_id").cast("string")) % 4 == 0
    model = text.fit_text_classifier(labelled.where(~held_out), "text", label)
    found = text.classify_texts(model, labelled.where(held_out), "text").cache()
    classes = [r[0] for r in labelled.select(label).distinct().collect()]
    low, right = found.agg(F.min("probability"), F.avg((F.col(label) == F.col("predicted")).cast("double"))).first()
    assert right > better_than and low >= 1 / len(classes)
    assert {r[0] for r in found.select("predicted").distinct().collect()} <= set(classes)
    loud = found.select("review_id", F.concat(F.lit(" \t"), F.upper("text"), F.lit("\n")).alias("text"))
    again = text.classify_texts(model, loud, "text").select("review_id", F.col("predicted").alias("again"))
    assert found.count() == found.join(again, "review_id").where("predicted = again").count()


def test_classifier_size_does_not_depend_on_the_vocabulary(spark):
    rows = [(i, f"good word{i} term{i * 7}" if i % 2 else f"bad word{i} term{i * 7}", str(i % 2)) for i in range(600)]
    train = spark.createDataFrame(rows, "id long, text string, label string")
    model = text.fit_text_classifier(train, "text", "label", features=256)
    assert model.stages[3].numFeatures == 256
    fresh = spark.createDataFrame([(1, "good unseen"), (2, "bad unseen"), (3, "")], "id long, text string")
    found = {r.id: r.predicted for r in text.classify_texts(model, fresh, "text").collect()}
    assert (found[1], found[2]) == ("1", "0") and found[3] in "01"
