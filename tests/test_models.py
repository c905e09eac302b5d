"""Model fitting on small hand-built rows: held-out accuracy, brute-force coefficients, round trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from prepflow.operators import logistic, models

FEATURES = ["x1", "x2"]


def _rows(spark, n=400, seed=7):
    """Two features on a grid of made-up points; the class follows a fixed rule on x1 + x2."""
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 10, size=(n, 2))
    labels = np.where(x.sum(axis=1) < 7, "low", np.where(x.sum(axis=1) < 13, "mid", "high"))
    data = [(i, float(a), float(b), str(c)) for i, ((a, b), c) in enumerate(zip(x, labels))]
    return spark.createDataFrame(data, "row_key long, x1 double, x2 double, label string"), x, labels


def test_fitting_input_spreads_small_input_and_keeps_every_row(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(50)] + [(3, 3.0)], "row_key long, v double")
    one = df.coalesce(1)
    spread = models.fitting_input(one, ["row_key"])
    assert spread.rdd.getNumPartitions() == models.LEAST_PARTITIONS
    assert sorted(spread.collect()) == sorted(df.collect())


def test_more_rows_make_larger_partitions_before_more_of_them():
    assert [models.fitting_partitions(n) for n in (0, 30_000, 600_000, 3_000_000, 18_000_000)] == [8, 8, 12, 24, 36]


def test_forest_learns_a_rule_on_held_out_rows(spark):
    df, _, _ = _rows(spark)
    train = models.fitting_input(df.where(F.col("row_key") % 5 != 0), ["row_key"])
    test = df.where(F.col("row_key") % 5 == 0)
    model = models.fit_classifier(train, FEATURES, models.forest_classifier(30))
    got = models.predict(model, test, ["label"])
    acc = got.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= 0.85
    assert {r[0] for r in got.select("prediction").distinct().collect()} <= {"low", "mid", "high"}


def test_a_refit_is_the_same_however_the_rows_come(spark):
    rng = np.random.default_rng(5)
    rows = [(i, *map(float, rng.uniform(0, 9, 2)), str(rng.integers(3))) for i in range(1_500)]
    df = spark.createDataFrame(rows, "row_key long, x1 double, x2 double, label string")
    found = []
    for partitions in (1, 8, 16):
        train = models.fitting_input(df.repartition(partitions, F.rand(partitions)), ["row_key"])
        model = models.fit_classifier(train, FEATURES, models.forest_classifier(10))
        found.append(sorted(map(tuple, models.predict(model, df.withColumn("x1", F.col("x1") + 0.3), ["row_key"]).collect())))
    assert found[0] == found[1] == found[2]


def test_regression_forest_tracks_a_linear_target(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 10, size=(300, 2))
    y = 2 * x[:, 0] - x[:, 1]
    df = spark.createDataFrame([(i, float(a), float(b), float(t)) for i, ((a, b), t) in enumerate(zip(x, y))],
                               "row_key long, x1 double, x2 double, label double")
    model = models.regression_pipeline(FEATURES, models.forest_regressor(30)).fit(df)
    pred = np.array([r[0] for r in models.predict(model, df.orderBy("row_key"), ["label"]).select("prediction")
                     .collect()])
    assert 1 - ((pred - y) ** 2).sum() / ((y - y.mean()) ** 2).sum() > 0.9


def _newton_logistic(x, y):
    """Binary L2 logistic regression, C = 1, intercept unpenalised, by Newton's method."""
    a = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(a.shape[1])
    pen = np.eye(a.shape[1])
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (p - y) + pen @ w
        hess = a.T @ (a * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    return w


def test_binary_logistic_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(200, 2))
    y = (x[:, 0] - 0.5 * x[:, 1] + rng.normal(scale=0.8, size=200) > 0).astype(float)
    df = spark.createDataFrame([(i, float(a), float(b), "1" if t else "0") for i, ((a, b), t) in enumerate(zip(x, y))],
                               "row_key long, x1 double, x2 double, label string")
    model = models.fit_classifier(df, FEATURES, models.logistic(200, binary=True))
    lr = model.stages[2]
    want = _newton_logistic(x, y)
    got = np.array([lr.intercept, *lr.coefficients])
    assert np.allclose(got, want, atol=1e-4)


def test_newton_binary_logistic_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(200, 2))
    y = (x[:, 0] - 0.5 * x[:, 1] + rng.normal(scale=0.8, size=200) > 0).astype(float)
    df = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(x, y)],
                               "x1 double, x2 double, label_idx int").repartition(4)
    got = logistic.fit_newton(df, FEATURES, 2, scales=logistic.feature_scales(df, FEATURES))
    assert got.shape == (1, 3)
    assert np.allclose(got[0], _newton_logistic(x, y), atol=1e-8)


def _multinomial_gradient(a, y, w):
    z = a @ w.T
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(y)), y] -= 1.0
    g = p.T @ a
    g[:, 1:] += w[:, 1:]
    return g


def test_newton_multinomial_logistic_is_at_the_minimum(spark):
    """Zero gradient of the penalised loss, on made-up rows with odd ones mixed in.

    The odd rows: a class with a single row, a feature a million times larger
    than the other, repeated identical rows and an all-zero row.
    """
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=300), rng.normal(size=300) * 1e6])
    y = np.argmax(np.column_stack([x[:, 0], -x[:, 0], x[:, 1] / 1e6]) + rng.normal(size=(300, 3)), axis=1)
    x = np.vstack([x, [[5.0, 0.0]], [[0.5, 2e6]] * 3, [[0.0, 0.0]]])
    y = np.concatenate([y, [3], [0, 0, 0], [1]])
    df = spark.createDataFrame([(float(a), float(b), int(t)) for (a, b), t in zip(x, y)],
                               "x1 double, x2 double, label_idx int").repartition(5)
    w = logistic.fit_newton(df, FEATURES, 4, scales=logistic.feature_scales(df, FEATURES))
    assert w.shape == (4, 3)
    a = np.hstack([np.ones((len(x), 1)), x])
    g = _multinomial_gradient(a, y, w)
    # Gradient per unit of each feature's size: a feature a million times
    # larger has a gradient a million times larger for the same misfit.
    assert np.abs(g / np.array([1.0, 1.0, 1e6])).max() < 1e-7
    # The penalty makes every non-intercept term sum to zero over classes.
    assert np.allclose(w[:, 1:].sum(axis=0), 0.0, atol=1e-9)


def test_newton_fit_is_offered_only_for_small_coefficient_counts():
    assert logistic.fits_newton(7, 6)
    assert not logistic.fits_newton(1000, 6)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(100, 2))
    y = 1.5 + 2 * x[:, 0] - 3 * x[:, 1] + rng.normal(scale=0.1, size=100)
    df = spark.createDataFrame([(i, float(a), float(b), float(t)) for i, ((a, b), t) in enumerate(zip(x, y))],
                               "row_key long, x1 double, x2 double, label double")
    model = models.regression_pipeline(FEATURES, models.least_squares()).fit(df)
    got = [c for _, c in models.linear_coefficients(model, FEATURES)]
    want = np.linalg.lstsq(np.hstack([np.ones((100, 1)), x]), y, rcond=None)[0]
    assert np.allclose(got, want, atol=1e-8)


def test_saved_model_predicts_the_same_after_loading(spark, tmp_path):
    df, _, _ = _rows(spark, n=200)
    model = models.fit_classifier(df, FEATURES, models.forest_classifier(10))
    models.save_model(model, str(tmp_path / "m"), {"task": "classification"})
    loaded = models.load_model(str(tmp_path / "m"))
    assert loaded.metadata == {"task": "classification"}
    before = models.predict(model, df, ["row_key"]).orderBy("row_key").collect()
    after = models.predict(loaded.model, df, ["row_key"]).orderBy("row_key").collect()
    assert before == after
