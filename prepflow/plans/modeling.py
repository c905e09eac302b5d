"""Training, tuning and scoring jobs over the labelled and unlabelled row tables.

``train_rows`` holds text features ``f1..f6``, a class label ``target`` and a
numeric label ``amount_next``; ``score_rows`` holds rows to score. Features
are parsed as numbers with missing or unparseable values as 0.0.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.functions.values import parse_number
from prepflow.operators import features as feat
from prepflow.operators import logistic, metrics, models
from prepflow.operators.drift import feature_drift
from prepflow.operators.forest_search import Setting, score_settings
from prepflow.session import read_table

RAW_FEATURES = ["f1", "f2", "f3", "f4", "f5", "f6"]
FEATURES = ["x1", "x2", "x3", "x4", "x5", "x6"]
SEED = 42
TEST_FRACTION = 0.2


def _train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_rows")


def class_rows(df: DataFrame, label_col: str = "target") -> DataFrame:
    """``row_key, x1..x6, label`` with the raw label string (null read as "")."""
    return df.select("row_key", *[F.coalesce(parse_number(c), F.lit(0.0)).alias(x)
                                  for c, x in zip(RAW_FEATURES, FEATURES)],
                     feat.label_text(label_col).alias("label"))


def numeric_rows(df: DataFrame, label_col: str = "amount_next") -> DataFrame:
    """``row_key, x1..x6, label`` for rows whose label parses as a number."""
    y = parse_number(label_col)
    return df.where(y.isNotNull()).select(
        "row_key", *[F.coalesce(parse_number(c), F.lit(0.0)).alias(x) for c, x in zip(RAW_FEATURES, FEATURES)],
        y.alias("label"))


def split(df: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The seeded train and test parts (exactly ceil(20%) test rows), persisted once."""
    s = models.fitting_input(feat.train_test_split(df, ["row_key"], TEST_FRACTION, seed), ["row_key"])
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")


# --- feature preparation ------------------------------------------------------------

def feature_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns chosen as features for training (label target) and for scoring."""
    train_cols = feat.training_features(_train_rows(spark, tables_dir).columns, "target")
    score_cols = feat.scoring_features(read_table(spark, tables_dir, "score_rows").columns)
    rows = [("train", i, c) for i, c in enumerate(train_cols)] + [("predict", i, c) for i, c in enumerate(score_cols)]
    return spark.createDataFrame(rows, "use string, pos int, column_name string")


def coerced_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training features parsed as numbers (missing or unparseable as 0.0)."""
    return feat.coerce_features(_train_rows(spark, tables_dir), RAW_FEATURES, FEATURES, keep=["row_key"])


def stacked_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows then scoring rows, matched by column name, with their origin."""
    a = _train_rows(spark, tables_dir).withColumn("origin", F.lit("train_rows"))
    b = read_table(spark, tables_dir, "score_rows").withColumn("origin", F.lit("score_rows"))
    out = a.unionByName(b, allowMissingColumns=True)
    return out.select("origin", "row_key", *RAW_FEATURES, "target", "amount_next", "prediction", "batch")


def label_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification or regression for four candidate label columns."""
    return feat.detect_task_frame(_train_rows(spark, tables_dir), ["target", "amount_next", "f1", "f5"])


def label_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class label strings with their codes and row counts."""
    return feat.label_codes(_train_rows(spark, tables_dir), "target")


def seeded_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row as train or test (seed 42, exactly ceil(20%) test)."""
    return feat.train_test_split(_train_rows(spark, tables_dir).select("row_key"), ["row_key"], TEST_FRACTION, SEED)


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three folds per class in row-key order."""
    df = _train_rows(spark, tables_dir).select("row_key", "target")
    return feat.assign_folds(df, "target", ["row_key"], 3).select(
        "row_key", feat.label_text("target").alias("label"), "fold")


# --- scoring built predictions --------------------------------------------------------

def _rule_prediction(x3):
    return F.when(x3 < 3.3, "0").when(x3 < 6.6, "1").otherwise("2")


def rule_classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted precision/recall/F1 of a threshold rule on x3."""
    rows = class_rows(_train_rows(spark, tables_dir))
    return metrics.classification_metrics(rows.withColumn("prediction", _rule_prediction(F.col("x3"))))


def formula_regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, MAE and R squared of a fixed linear formula."""
    rows = numeric_rows(_train_rows(spark, tables_dir))
    pred = 3 * F.col("x2") - 0.7 * F.col("x4") + 0.05 * F.col("x6")
    return metrics.regression_metrics(rows.withColumn("prediction", pred))


def threshold_top_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best of twenty threshold rules by mean stratified 3-fold accuracy."""
    rows = class_rows(_train_rows(spark, tables_dir))
    folded = feat.assign_folds(rows, "label", ["row_key"], 3)
    trials = metrics.threshold_trials(folded, F.col("x1") + F.col("x3"), "label", "fold", 20,
                                      lambda t: 8 + 0.25 * t, "2", "0")
    return metrics.top_trials(trials, 10)


# --- fitting models -------------------------------------------------------------------

def rf_classifier_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 100-tree forest fitted on the train split, predicting the test split."""
    train, test = split(class_rows(_train_rows(spark, tables_dir)))
    model = models.fit_classifier(train, FEATURES, models.deep_forest_classifier(100))
    return models.predict(model, test, ["row_key", "label"])


def rf_regressor_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = split(numeric_rows(_train_rows(spark, tables_dir)))
    model = models.regression_pipeline(FEATURES, models.forest_regressor(100)).fit(train)
    return models.predict(model, test, ["row_key", "label"])


def gbm_classifier_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = split(class_rows(_train_rows(spark, tables_dir)))
    model = models.fit_classifier(train, FEATURES, models.gbm_classifier())
    return models.predict(model, test, ["row_key", "label"])


def gbm_regressor_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = split(numeric_rows(_train_rows(spark, tables_dir)))
    model = models.regression_pipeline(FEATURES, models.gbm_regressor()).fit(train)
    return models.predict(model, test, ["row_key", "label"])


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class and term, the coefficients of L2 logistic regression (C = 1) on all rows.

    Fitted by Newton's method over partition sums (a few dozen passes over
    the rows); with too many classes for a dense Hessian, by MLlib's L-BFGS.
    """
    rows = models.fitting_input(class_rows(_train_rows(spark, tables_dir)), ["row_key"])
    indexer = models.label_indexer().fit(rows)
    labels = list(indexer.labels)
    k = len(labels)
    out = []
    if logistic.fits_newton(k, len(FEATURES)):
        coded = indexer.transform(rows)
        coef = logistic.fit_newton(coded, FEATURES, k, scales=logistic.feature_scales(rows, FEATURES))
        named = [labels[1]] if k == 2 else labels
        for label, w in zip(named, coef):
            out.append((label, "intercept", float(w[0])))
            out += [(label, f, float(c)) for f, c in zip(FEATURES, w[1:])]
    else:
        model = models.fit_classifier(rows, FEATURES, models.logistic(rows.count(), binary=(k == 2)))
        lr = model.stages[2]
        mat = lr.coefficientMatrix.toArray()
        for i, label in enumerate(models.class_labels(model)):
            out.append((label, "intercept", float(lr.interceptVector[i])))
            out += [(label, f, float(mat[i][j])) for j, f in enumerate(FEATURES)]
    rows.unpersist()
    return spark.createDataFrame(out, "label string, term string, coef double")


def linear_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary least squares with intercept on rows with a numeric label."""
    rows = numeric_rows(_train_rows(spark, tables_dir))
    model = models.regression_pipeline(FEATURES, models.least_squares()).fit(rows)
    return spark.createDataFrame(models.linear_coefficients(model, FEATURES), "term string, coef double")


# --- the training job -------------------------------------------------------------------

@dataclass
class TrainResult:
    model: object
    metrics: DataFrame
    metadata: dict


def train_job(spark: SparkSession, train: DataFrame, output: str, *, label_col: str = "target",
              task: str | None = None, algorithm: str = "rf", seed: int = SEED,
              feature_cols: list[str] | None = None) -> TrainResult:
    """Coerce, detect the task, split, fit, score on the held-out rows, save model and metadata."""
    feature_cols = feature_cols or feat.training_features(
        [c for c in train.columns if c != "row_key"], label_col)
    feature_cols = [c for c in feature_cols if c != "amount_next" or label_col == "amount_next"]
    task = task or feat.detect_task(train, label_col)
    names = [f"x{i + 1}" for i in range(len(feature_cols))]
    xs = [F.coalesce(parse_number(c), F.lit(0.0)).alias(x) for c, x in zip(feature_cols, names)]
    if task == "classification":
        rows = train.select("row_key", *xs, feat.label_text(label_col).alias("label"))
    else:
        y = parse_number(label_col)
        rows = train.where(y.isNotNull()).select("row_key", *xs, y.alias("label"))
    tr, te = split(rows, seed)
    n_train, n_test = tr.count(), te.count()
    if task == "classification":
        est = {"rf": models.deep_forest_classifier(100, seed=seed), "gbm": models.gbm_classifier(seed=seed),
               "lr": models.logistic(n_train)}[algorithm]
        model = models.fit_classifier(tr, names, est)
        scores = metrics.classification_metrics(models.predict(model, te, ["label"]))
        classes = models.class_labels(model)
    else:
        est = {"rf": models.forest_regressor(100, seed=seed), "gbm": models.gbm_regressor(seed=seed),
               "lr": models.least_squares()}[algorithm]
        model = models.regression_pipeline(names, est).fit(tr)
        scores = metrics.regression_metrics(models.predict(model, te, ["label"]))
        classes = None
    scores = scores.select("metric", "value", F.lit(n_train).cast("long").alias("train_size"),
                           F.lit(n_test).cast("long").alias("test_size")).persist()
    metadata = {"task": task, "algorithm": algorithm, "feature_columns": feature_cols, "label_column": label_col,
                "train_size": n_train, "test_size": n_test,
                "metrics": {r["metric"]: r["value"] for r in scores.collect()}}
    if classes is not None:
        metadata["classes"] = classes
    models.save_model(model, output, metadata)
    return TrainResult(model, scores, metadata)


# --- searching settings ------------------------------------------------------------------

GRID = [(n, d, s) for n in (50, 100, 200) for d in (None, 5, 10, 20) for s in (2, 5)]


def sample_trials(n_trials: int = 20, seed: int = SEED) -> list[Setting]:
    """``n_trials`` distinct settings of the grid, drawn by a seeded sample, in draw order."""
    return random.Random(seed).sample(GRID, min(n_trials, len(GRID)))


def _best(trials: list[Setting], scores: list[float]) -> int:
    """Number of the best trial; of equal ones the first."""
    return max(range(len(trials)), key=lambda i: (round(scores[i], 12), -i))


def _trial_table(spark: SparkSession, trials: list[Setting], scores: list[float]) -> DataFrame:
    return spark.createDataFrame(
        [(i, *setting, score) for i, (setting, score) in enumerate(zip(trials, scores))],
        "trial int, n_estimators int, max_depth int, min_samples_split int, mean_score double")


def tune_job(spark: SparkSession, train: DataFrame, output: str, label_col: str = "target",
             n_trials: int = 20, folds: int = 3) -> DataFrame:
    """Search forest settings, keep the ten best trials, refit the best on all rows and save it."""
    rows = class_rows(train, label_col)
    trials = sample_trials(n_trials)
    folded = feat.assign_folds(rows, "label", ["row_key"], folds)
    indexed = models.label_indexer().fit(folded).transform(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(folded))
    scored = models.fitting_input(indexed.select("row_key", "features", "label_idx", "fold"), ["row_key"])
    scores = score_settings(scored, trials, folds, f"{output.rstrip('/')}/search")
    scored.unpersist()
    best = _best(trials, scores)
    n, d, s = trials[best]
    model = models.fit_classifier(models.fitting_input(rows, ["row_key"]), FEATURES,
                                  models.deep_forest_classifier(n, max_depth=d, min_split=s))
    top = metrics.top_trials(_trial_table(spark, trials, scores), 10)
    params = F.to_json(F.struct(F.col("n_estimators"), F.col("max_depth"), F.col("min_samples_split")),
                       {"ignoreNullFields": "false"})
    top = top.select("rank", "trial", params.alias("params"), "mean_score").persist()
    models.save_model(model, output, {"best_params": {"n_estimators": n, "max_depth": d, "min_samples_split": s},
                                      "best_score": scores[best],
                                      "top_trials": [r.asDict() for r in top.collect()]})
    return top


# --- prediction ------------------------------------------------------------------------------

class EmptyInputError(ValueError):
    """Nothing to score."""


@dataclass
class PredictResult:
    predictions: DataFrame
    summary: DataFrame


def predict_job(spark: SparkSession, rows: DataFrame, model_path: str, output: str | None = None,
                feature_cols: list[str] | None = None) -> PredictResult:
    """Score ``rows`` with a saved model; a stale ``prediction`` column is replaced.

    Features are the given list or every column not named like a label; they
    are matched to the model by name and parsed as numbers (missing as 0.0).
    Empty input is an error. Predictions are written as header CSV when an
    output folder is given, with a one-row summary beside them.
    """
    if rows.limit(1).count() == 0:
        raise EmptyInputError("no rows to score")
    saved = models.load_model(model_path)
    feature_cols = feature_cols or saved.metadata.get("feature_columns") or feat.scoring_features(rows.columns)
    names = [f"x{i + 1}" for i in range(len(feature_cols))]
    base = rows.drop("prediction") if "prediction" in rows.columns else rows
    scored = saved.model.transform(base.select(
        "*", *[F.coalesce(parse_number(c), F.lit(0.0)).alias(x) for c, x in zip(feature_cols, names)]))
    out = scored.select(*base.columns, F.col("prediction").cast("string").alias("prediction")
                        if saved.metadata.get("task", "classification") == "classification" else "prediction")
    summary = spark.createDataFrame([(models.model_kind(saved.model),)], "model_type string").select(
        "model_type", F.lit(None).cast("long").alias("rows_in"), F.lit(None).cast("long").alias("rows_out"),
        F.array(*[F.lit(c) for c in feature_cols]).alias("feature_cols"))
    if output is not None:
        from prepflow.sources.sinks import write_csv, write_json
        write_csv(out, f"{output.rstrip('/')}/predictions")
        rows_in, rows_out = rows.count(), spark.read.option("header", True).option("multiLine", True).csv(
            f"{output.rstrip('/')}/predictions").count()
        summary = summary.withColumns({"rows_in": F.lit(rows_in).cast("long"), "rows_out": F.lit(rows_out).cast("long")})
        write_json(summary, f"{output.rstrip('/')}/summary")
    return PredictResult(out, summary)


# --- ready-made feature vectors -----------------------------------------------------------

VECTOR_WIDTHS = {"image": 64, "audio": 13}


def _fit_vectors(rows: DataFrame, estimator):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import IndexToString, StringIndexer
    model = Pipeline(stages=[StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc"), estimator,
                             IndexToString(inputCol="prediction_idx", outputCol="prediction")]).fit(rows)
    model.stages[-1].setLabels(model.stages[0].labels)
    return model


def _as_vectors(df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    return df.withColumn("features", array_to_vector(F.col("features")))


def fit_vector_forest(vectors: DataFrame, kind: str, width: int, n_trees: int = 100):
    """A forest fitted on the labelled vectors of one kind and the right width; predicts class strings."""
    of_kind = vectors.where((F.col("kind") == kind) & F.col("label").isNotNull() & (F.size("features") == width))
    return _fit_vectors(models.fitting_input(_as_vectors(of_kind), ["vec_id"]), models.deep_forest_classifier(n_trees))


def classify_vectors(vectors: DataFrame, widths: dict[str, int] = VECTOR_WIDTHS, n_trees: int = 100) -> DataFrame:
    """Per kind, a forest trained on labelled vectors of the right width scores the unlabelled ones.

    Output: ``vec_id, kind, valid, label``; a vector of the wrong width is
    not valid and gets no label. Labelled rows are not output.
    """
    parts = []
    for kind, width in widths.items():
        of_kind = vectors.where(F.col("kind") == kind)
        valid = F.size("features") == width
        model = fit_vector_forest(vectors, kind, width, n_trees)
        todo = of_kind.where(F.col("label").isNull()).withColumn("valid", F.coalesce(valid, F.lit(False)))
        scored = model.transform(_as_vectors(todo.where("valid"))).select("vec_id", "prediction")
        parts.append(todo.join(scored, "vec_id", "left").select(
            "vec_id", "kind", "valid", F.col("prediction").alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def signal_vector_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted classes of unlabelled image and audio vectors."""
    return classify_vectors(read_table(spark, tables_dir, "signal_vectors"))


def vector_grid_search(vectors: DataFrame, output: str, kind: str = "image", n_trials: int = 20,
                       folds: int = 3) -> DataFrame:
    """Search forest settings on labelled vectors of one kind; refit and save the best.

    Returns one row per trial: ``trial, n_estimators, max_depth,
    min_samples_split, mean_score`` (mean stratified-fold accuracy).
    """
    width = VECTOR_WIDTHS[kind]
    rows = vectors.where((F.col("kind") == kind) & F.col("label").isNotNull() & (F.size("features") == width))
    folded = _as_vectors(feat.assign_folds(rows, "label", ["vec_id"], folds))
    indexed = models.fitting_input(models.label_indexer().fit(folded).transform(folded), ["vec_id"])
    trials = sample_trials(n_trials)
    scores = score_settings(indexed, trials, folds, f"{output.rstrip('/')}/search")
    best = _best(trials, scores)
    n, d, s = trials[best]
    refit = _fit_vectors(indexed.drop("label_idx"), models.deep_forest_classifier(n, max_depth=d, min_split=s))
    models.save_model(refit, output, {"kind": kind, "best_params": {"n_estimators": n, "max_depth": d,
                                                                    "min_samples_split": s},
                                      "best_score": scores[best]})
    return _trial_table(vectors.sparkSession, trials, scores)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

def _x_sql() -> str:
    from prepflow.plans.sql_helpers import number_or_zero_sql
    return ", ".join(f"{number_or_zero_sql(c)} AS {x}" for c, x in zip(RAW_FEATURES, FEATURES))


COERCED_FEATURES_SQL = f"SELECT row_key, {_x_sql()} FROM train_rows"

STACKED_SOURCES_SQL = """
SELECT 'train_rows' AS origin, row_key, f1, f2, f3, f4, f5, f6, target, amount_next,
       NULL::VARCHAR AS prediction, NULL::VARCHAR AS batch FROM train_rows
UNION ALL
SELECT 'score_rows', row_key, f1, f2, f3, f4, f5, f6, NULL, NULL, prediction, batch FROM score_rows
"""


def _task_sql(col: str) -> str:
    from prepflow.plans.sql_helpers import number_sql
    x = number_sql(col)
    present = f"({col} IS NOT NULL AND {col} <> '')"
    return f"""
SELECT '{col}' AS label_col,
       CASE WHEN count_if({present} AND ({x}) IS NULL) > 0
              OR (count_if({present} AND ({x}) IS NOT NULL AND (isinf({x}) OR isnan({x}) OR ({x}) % 1 <> 0)) = 0
                  AND count(DISTINCT CASE WHEN {present} THEN {x} END) <= 20)
            THEN 'classification' ELSE 'regression' END AS task,
       CAST(count(DISTINCT CASE WHEN {present} THEN {col} END) AS BIGINT) AS distinct_values
FROM train_rows"""


LABEL_TASKS_SQL = " UNION ALL ".join(_task_sql(c) for c in ["target", "amount_next", "f1", "f5"])

LABEL_CODE_TABLE_SQL = """
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code, rows
FROM (SELECT coalesce(target, '') AS label, count(*) AS rows FROM train_rows GROUP BY 1)
"""

STRATIFIED_FOLDS_SQL = """
SELECT row_key, coalesce(target, '') AS label,
       CAST((row_number() OVER (PARTITION BY coalesce(target, '') ORDER BY row_key) - 1) % 3 AS INTEGER) AS fold
FROM train_rows
"""

_CLASS_ROWS_SQL = f"SELECT row_key, {_x_sql()}, coalesce(target, '') AS label FROM train_rows"

RULE_CLASSIFICATION_METRICS_SQL = f"""
WITH r AS (SELECT label AS t, CASE WHEN x3 < 3.3 THEN '0' WHEN x3 < 6.6 THEN '1' ELSE '2' END AS p
           FROM ({_CLASS_ROWS_SQL})),
c AS (SELECT t AS c FROM r UNION SELECT p FROM r),
per AS (SELECT c.c, (SELECT count(*) FROM r WHERE r.t = c.c) AS support,
               (SELECT count(*) FROM r WHERE r.p = c.c) AS predicted,
               (SELECT count(*) FROM r WHERE r.t = c.c AND r.p = c.c) AS tp FROM c),
s AS (SELECT support, tp, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS pr,
             CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rc FROM per)
SELECT 'accuracy' AS metric, sum(tp) / sum(support) AS value FROM s
UNION ALL SELECT 'precision', sum(pr * support) / sum(support) FROM s
UNION ALL SELECT 'recall', sum(rc * support) / sum(support) FROM s
UNION ALL SELECT 'f1', sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END * support) / sum(support)
FROM s
"""


def _formula_sql() -> str:
    from prepflow.plans.sql_helpers import number_sql
    return (f"SELECT {number_sql('amount_next')} AS y, 3 * x2 - 0.7 * x4 + 0.05 * x6 AS p "
            f"FROM (SELECT amount_next, {_x_sql()} FROM train_rows) WHERE {number_sql('amount_next')} IS NOT NULL")


FORMULA_REGRESSION_METRICS_SQL = f"""
WITH r AS ({_formula_sql()})
SELECT 'mse' AS metric, avg((y - p) * (y - p)) AS value FROM r
UNION ALL SELECT 'mae', avg(abs(y - p)) FROM r
UNION ALL SELECT 'r2', CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y)
                            WHEN avg((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END FROM r
"""

THRESHOLD_TOP_TRIALS_SQL = f"""
WITH r AS (SELECT *, (row_number() OVER (PARTITION BY label ORDER BY row_key) - 1) % 3 AS fold
           FROM ({_CLASS_ROWS_SQL})),
t AS (SELECT range AS trial FROM range(20)),
f AS (SELECT t.trial, r.fold,
             avg(CASE WHEN (x1 + x3 >= 8 + 0.25 * t.trial AND label = '2')
                        OR (x1 + x3 < 8 + 0.25 * t.trial AND label = '0') THEN 1.0 ELSE 0.0 END) AS acc
      FROM t, r GROUP BY t.trial, r.fold),
m AS (SELECT trial, avg(acc) AS mean_score FROM f GROUP BY trial)
SELECT CAST(row_number() OVER (ORDER BY round(mean_score, 12) DESC, trial) AS INTEGER) AS rank,
       CAST(trial AS INTEGER) AS trial, mean_score
FROM m ORDER BY rank LIMIT 10
"""


def batch_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every score batch's features from the training rows."""
    return feature_drift(read_table(spark, tables_dir, "train_rows"), read_table(spark, tables_dir, "score_rows"),
                         ["f1", "f2", "f3", "f4", "f5", "f6"])
