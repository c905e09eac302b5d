"""Scoring rows with a user-supplied Python model.

The model is any picklable object with ``predict(list_of_feature_rows)``
returning one value per row. It is shipped once to the executors and called
on Arrow batches of ``batch_size`` rows; a batch that raises is scored again
row by row, and a row that raises on its own fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ModelNotUsableError(TypeError):
    """The object has no callable ``predict``."""


def check_model(model) -> None:
    if not callable(getattr(model, "predict", None)):
        raise ModelNotUsableError(f"{type(model).__name__} has no predict method")


def _score(model, rows: list[list[float]], batch_size: int) -> list:
    out: list = []
    for start in range(0, len(rows), batch_size):
        batch = rows[start:start + batch_size]
        try:
            preds = list(model.predict(batch))
        except Exception:
            preds = []
            for row in batch:
                preds.extend(list(model.predict([row])))
        if len(preds) != len(batch):
            raise ValueError(f"model returned {len(preds)} predictions for {len(batch)} rows")
        out.extend(preds)
    return out


def predict_with_model(df: DataFrame, model, feature_cols: Sequence[str], keep: Sequence[str],
                       batch_size: int = 1000, result_type: str = "double") -> DataFrame:
    """``keep`` columns plus ``prediction`` from ``model.predict`` on ``feature_cols`` (as doubles)."""
    check_model(model)
    feature_cols = list(feature_cols)
    keep = list(keep)
    broadcast = df.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = broadcast.value
        for pdf in batches:
            rows = pdf[feature_cols].astype("float64").values.tolist()
            out = pdf[keep].copy()
            out["prediction"] = pd.Series(_score(m, rows, batch_size), index=pdf.index)
            yield out

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields]
                       + [f"prediction {result_type}"])
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in feature_cols if c not in keep]) \
        .mapInPandas(run, schema)
