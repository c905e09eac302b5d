"""Details that once went wrong, each on the value that showed it."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from prepflow.functions.text import tokens
from prepflow.functions.values import standardize_date
from prepflow.operators import models
from prepflow.streaming import jobs


def _one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v"))).first()[0]


def test_a_date_with_a_line_break_stays(spark):
    assert _one(spark, "1/5/2024\n", standardize_date) == "1/5/2024\n"
    assert _one(spark, "1/5/2024", standardize_date) == "2024-01-05"


def test_tokens_are_cut_before_they_are_lower_cased(spark):
    assert len(_one(spark, "İstanbul, ok", tokens)) == 2


def test_a_saved_pipeline_that_cannot_predict_is_refused(spark, tmp_path):
    from pyspark.ml import Pipeline
    rows = spark.createDataFrame([(1.0,)], "x double")
    models.save_model(Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="f")]).fit(rows), str(tmp_path), {})
    with pytest.raises(models.NotAModelError):
        models.load_model(str(tmp_path))


def test_late_rows_count_in_their_own_day_across_a_restart(spark, tmp_path):
    source, start = tmp_path / "in", datetime(2024, 3, 1)
    days = [0, 0, 1, -45, 2, -45, -90, 1]
    for part in (days[:4], days[4:]):  # each part is landed before a run; the second run resumes
        for day in part:
            spark.createDataFrame([(start + timedelta(days=day),)] * 3, "at timestamp").coalesce(1).write.parquet(
                f"{source}/{len(list(source.glob("*")))}")
        jobs.run_daily_counts(spark, f"{source}/*", "at timestamp", "at", str(tmp_path / "ck"), str(tmp_path / "out"))
    found = {r.day: r.record_count for r in jobs.read_daily_counts(spark, str(tmp_path / "out")).collect()}
    assert found == {(start + timedelta(days=d)).date(): 3 * days.count(d) for d in days}
