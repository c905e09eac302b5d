"""Sign-up reports and missing terms on small made-up rows with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from prepflow.plans import knowledge_gaps, signup_reports

LINES = ("source_file string, line_no int, id string, name string, email string, signup_date string, amount string, "
         "referral string, ingested_at timestamp")


def test_every_dropped_line_has_its_reason_and_raw_values(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("a.csv", 1, "1", "Ann", "a@x", "01/02/2024", "5", None, at), ("a.csv", 2, " 1 ", "Ann", "a@x", "2024-01-02", "5", None, at),
            ("a.csv", 3, None, "Bo", " ", "", "", None, at), ("b.json", 1, "1", "Ann", "a@x", "2024-01-02", "5", None, at),
            ("b.json", 2, "2", None, "b@x", None, None, "r", at), ("b.json", 2, "2", None, "b@x", None, None, "r", at),
            ("b.json", 3, "2", "", "b@x", None, None, "r", at)]
    found = signup_reports.rejected_lines(spark.createDataFrame(rows, LINES)).collect()
    assert sorted(tuple(r)[:6] for r in found) == [
        ("a.csv", 2, ["repeat"], 1, " 1 ", "Ann"), ("a.csv", 3, ["missing_id", "missing_email"], None, "", "Bo"),
        ("b.json", 2, ["repeat"], 2, "2", None)]
    assert signup_reports.rejected_lines(spark.createDataFrame([], LINES)).count() == 0


def test_people_are_active_for_a_week(spark):
    visits = [("A@x", 1, "5"), ("a@x", 1, "1e1"), ("a@x", 5, "-1"), ("b@x", 7, None), ("c@x", 8, "10000"), ("b@x", 12, "x"), ("a@x", 30, "2")]
    rows = spark.createDataFrame([(e, dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc), a) for e, d, a in visits],
                                 "email string, ingested_at timestamp, amount string")
    found = {r.day.day: tuple(r)[1:] for r in signup_reports.daily_metrics(rows).collect()}
    assert found == {1: (2, 1, 1, 15.0, 0), 5: (1, 0, 1, 0.0, 1), 7: (1, 1, 2, 0.0, 1), 8: (1, 1, 3, 10000.0, 0),
                     12: (1, 0, 2, 0.0, 1), 30: (1, 0, 1, 2.0, 0)}
    assert signup_reports.daily_metrics(rows.limit(0)).count() == 0


def test_terms_in_a_document_are_no_gaps(spark):
    questions = spark.createDataFrame([("Refund, refund?", 1, True), ("REFUND my order", 3, False), (None, 2, True)],
                                      "text string, asked_at int, from_chat boolean")
    documents = spark.createDataFrame([("Your order.",), (None,)], "text string")
    found = {tuple(r) for r in knowledge_gaps.missing_terms(questions, documents).collect()}
    assert found == {("refund", 1, 1, 1, 3), ("my", 0, 1, 3, 3)}
    assert knowledge_gaps.missing_terms(questions, documents.withColumn("text", F.lit("refund my order"))).count() == 0
