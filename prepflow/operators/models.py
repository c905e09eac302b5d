"""Model fitting, saving, loading and scoring on MLlib.

Features are numeric columns assembled into a vector inside the pipeline;
class labels are raw strings indexed in code-point order and predictions are
decoded back to those strings. A saved model is a ``PipelineModel`` folder
with a ``metadata.json`` beside it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepflow.operators.deep_forest import DeepForest
from prepflow.sources.sinks import _filesystem, exists

# MLlib trees cannot grow past depth 30; "unlimited depth" maps to it.
UNLIMITED_DEPTH = 30
SEED = 42
# Memory each task may use for node statistics when growing a forest. Deep
# trees have many open nodes per level; a larger budget splits more of them
# per pass over the data (MLlib's default of 256 MB needs far more passes).
FOREST_NODE_MEMORY_MB = 1024


# Partitions of a fit's input: one for so many rows, but a few at least. From MANY_PARTITIONS on they
# grow in size first: every round of a fit sends the driver a result per partition.
FITTING_ROWS = 50_000
LEAST_PARTITIONS = 8
MANY_PARTITIONS = 24
MOST_FITTING_ROWS = 500_000


def fitting_partitions(rows: int) -> int:
    return max(LEAST_PARTITIONS, min(-(-rows // FITTING_ROWS), MANY_PARTITIONS), -(-rows // MOST_FITTING_ROWS))


def fitting_input(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` persisted for an iterative fit, in a layout that its rows alone decide.

    Forests draw their samples partition by partition, so a refit gives the same
    model only if the same rows meet in the same order. Rows are dealt by a hash of
    ``keys``, which are unique, and sorted; the number of partitions follows from the
    number of rows, not from the cores or from how the input came.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    dealt = cached.repartition(fitting_partitions(cached.count()), *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    dealt.count()
    cached.unpersist()
    return dealt


class NotAModelError(ValueError):
    """A saved object that cannot predict."""


def forest_classifier(n_trees: int = 100, max_depth: int | None = None, min_instances: int = 1,
                      seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth or UNLIMITED_DEPTH,
                                  minInstancesPerNode=min_instances, seed=seed, labelCol="label_idx",
                                  featuresCol="features", predictionCol="prediction_idx",
                                  cacheNodeIds=True, maxMemoryInMB=FOREST_NODE_MEMORY_MB)


def deep_forest_classifier(n_trees: int = 100, seed: int = SEED, max_depth: int | None = None,
                           min_split: int = 2) -> DeepForest:
    """A forest for any number of rows, without a limit on depth unless one is given."""
    return DeepForest(n_trees, True, "label_idx", "prediction_idx", seed, max_depth=max_depth, min_split=min_split)


def forest_regressor(n_trees: int = 100, seed: int = SEED) -> DeepForest:
    return DeepForest(n_trees, False, "label", "prediction", seed)


def gbm_classifier(stages: int = 100, depth: int = 3, rate: float = 0.1, seed: int = SEED):
    """Multiclass gradient boosting: one log-loss booster per class, scored one-vs-rest."""
    gbt = GBTClassifier(maxIter=stages, maxDepth=depth, stepSize=rate, seed=seed, lossType="logistic")
    return OneVsRest(classifier=gbt, labelCol="label_idx", featuresCol="features",
                     predictionCol="prediction_idx", parallelism=4)


def gbm_regressor(stages: int = 100, depth: int = 3, rate: float = 0.1, seed: int = SEED) -> GBTRegressor:
    return GBTRegressor(maxIter=stages, maxDepth=depth, stepSize=rate, lossType="squared", seed=seed,
                        labelCol="label", featuresCol="features")


def label_indexer(label_col: str = "label") -> StringIndexer:
    """Class strings to codes in code-point order, with a spare code for unseen labels."""
    return StringIndexer(inputCol=label_col, outputCol="label_idx", stringOrderType="alphabetAsc",
                         handleInvalid="keep")


def classification_pipeline(features: Sequence[str], estimator, label_col: str = "label",
                            decode: bool = True) -> Pipeline:
    """Assemble features, index string labels (code-point order), fit, decode predictions.

    Without ``decode`` predictions stay class indexes (as model searches score them).
    """
    stages = [VectorAssembler(inputCols=list(features), outputCol="features"), label_indexer(label_col), estimator]
    if decode:
        stages.append(IndexToString(inputCol="prediction_idx", outputCol="prediction"))
    return Pipeline(stages=stages)


def regression_pipeline(features: Sequence[str], estimator) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), estimator])


def fit_classifier(train: DataFrame, features: Sequence[str], estimator, label_col: str = "label") -> PipelineModel:
    """The fitted classification pipeline (assemble, index, estimator, decode).

    The indexer keeps one spare code for labels it has not seen, so scoring
    rows with a new label does not fail; its column metadata would count that
    spare code as a class. The estimator is fitted on the codes without that
    metadata, so it counts only the classes present in ``train``.
    """
    assemble = VectorAssembler(inputCols=list(features), outputCol="features")
    indexer = label_indexer(label_col).fit(train)
    coded = indexer.transform(assemble.transform(train))
    coded = coded.withColumn("label_idx", F.col("label_idx").alias("label_idx", metadata={}))
    fitted = estimator.fit(coded)
    labels = list(indexer.labels)
    decode = IndexToString(inputCol="prediction_idx", outputCol="prediction", labels=labels)
    return PipelineModel(stages=[assemble, indexer, fitted, decode])


def class_labels(model: PipelineModel) -> list[str]:
    for stage in model.stages:
        if hasattr(stage, "labels") and stage.__class__.__name__ == "StringIndexerModel":
            return list(stage.labels)
    return []


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``prediction`` (a class string or a number)."""
    return model.transform(df).select(*keep, "prediction")


def linear_coefficients(model: PipelineModel, names: Sequence[str]) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(n, float(c)) for n, c in zip(names, lr.coefficients)]


def logistic(n_rows: int, max_iter: int = 1000, binary: bool = False) -> LogisticRegression:
    """L2 logistic regression with C = 1 in the usual sum-of-losses objective.

    MLlib minimises the *mean* loss plus ``regParam/2 * ||w||^2``, so
    ``regParam = 1/n`` gives the same minimiser; features are not scaled.
    """
    return LogisticRegression(maxIter=max_iter, regParam=1.0 / max(n_rows, 1), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, tol=1e-12,
                              family="binomial" if binary else "multinomial", labelCol="label_idx",
                              featuresCol="features", predictionCol="prediction_idx")


def least_squares() -> LinearRegression:
    return LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, labelCol="label", featuresCol="features")


@dataclass
class SavedModel:
    model: PipelineModel
    metadata: dict


def save_model(model: PipelineModel, path: str, metadata: dict) -> None:
    """Save the pipeline under ``path/model`` and its metadata as ``path/metadata.json``."""
    model.write().overwrite().save(f"{path.rstrip('/')}/model")
    fs, base = _filesystem(f"{path.rstrip('/')}/metadata.json")
    with fs.open_output_stream(base) as out:
        out.write(json.dumps(metadata, indent=2, sort_keys=True).encode("utf-8"))


def load_model(path: str) -> SavedModel:
    """Load a model saved by :func:`save_model`; refuse anything that cannot predict."""
    model_path = f"{path.rstrip('/')}/model"
    if not exists(model_path):
        raise NotAModelError(f"no model at {path}")
    try:
        model = PipelineModel.load(model_path)
    except Exception as exc:
        raise NotAModelError(f"{path} does not hold a loadable model: {exc}") from exc
    if not any(stage.hasParam("predictionCol") for stage in model.stages):
        raise NotAModelError(f"{path} holds an object that cannot predict")
    fs, base = _filesystem(f"{path.rstrip('/')}/metadata.json")
    metadata = {}
    if exists(f"{path.rstrip('/')}/metadata.json"):
        with fs.open_input_stream(base) as f:
            metadata = json.loads(f.read().decode("utf-8"))
    return SavedModel(model, metadata)


def model_kind(model: PipelineModel) -> str:
    """A readable name of the fitted estimator inside a pipeline."""
    for stage in model.stages:
        name = stage.__class__.__name__
        if name.endswith("Model") and name not in ("StringIndexerModel", "VectorAssembler"):
            return name[: -len("Model")]
    return model.__class__.__name__

