"""L2 logistic regression fitted by Newton's method over partition sums.

L-BFGS makes one pass over the rows per iteration and needs hundreds of
iterations to reach the exact minimiser on unscaled features. Newton's
method needs a few dozen: each pass computes, per partition with numpy, the
loss, gradient and Hessian of the objective at the current coefficients;
Spark sums those partial statistics (map-side combined, so the shuffle holds
one small record per partition and statistic) and the driver solves one
linear system whose size is the number of coefficients, independent of the
number of rows. When there are too many coefficients for a dense Hessian,
the fit goes to MLlib's L-BFGS instead.

Objective: 0.5 * (sum of squared non-intercept coefficients) + sum over rows
of -log P(true class); intercepts unpenalised. With two classes the
single-logit form is used, otherwise one logit per class (the symmetric
multinomial form, whose intercepts are identified up to a shared shift).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many coefficients the dense Hessian (its square) is no longer
# small next to a pass over the data; such fits use MLlib's L-BFGS.
MAX_NEWTON_COEFFICIENTS = 400
MAX_ITERATIONS = 1000
# Stop when half the Newton decrement, the predicted loss reduction, falls
# below this share of the loss.
RELATIVE_TOLERANCE = 1e-13


def _partition_statistics(w: np.ndarray, n_cols: int, n_classes: int, binary: bool, features: Sequence[str],
                          label_col: str):
    """Per batch of rows: loss, gradient and Hessian of the data term, as (idx, val) rows."""
    width = (1 if binary else n_classes) * n_cols
    size = 1 + width + width * width

    def run(batches):
        acc = np.zeros(size)
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf[list(features)].to_numpy(dtype=float)
            a = np.hstack([np.ones((len(x), 1)), x])
            y = pdf[label_col].to_numpy(dtype=int)
            if binary:
                z = (a @ w.reshape(n_cols)).ravel()
                t = (y == 1).astype(float)
                loss = np.sum(np.logaddexp(0.0, z) - t * z)
                p = 0.5 * (1.0 + np.tanh(0.5 * z))
                grad = a.T @ (p - t)
                hess = a.T @ (a * (p * (1.0 - p))[:, None])
            else:
                z = a @ w.reshape(n_classes, n_cols).T
                top = z.max(axis=1, keepdims=True)
                e = np.exp(z - top)
                tot = e.sum(axis=1, keepdims=True)
                p = e / tot
                loss = np.sum(np.log(tot[:, 0]) + top[:, 0] - z[np.arange(len(y)), y])
                r = p.copy()
                r[np.arange(len(y)), y] -= 1.0
                grad = (r.T @ a).ravel()
                hess = np.zeros((n_classes, n_cols, n_classes, n_cols))
                for k in range(n_classes):
                    for m in range(k, n_classes):
                        weight = p[:, k] * ((1.0 if k == m else 0.0) - p[:, m])
                        block = a.T @ (a * weight[:, None])
                        hess[k, :, m, :] = block
                        hess[m, :, k, :] = block.T
                hess = hess.reshape(width, width)
            acc[0] += loss
            acc[1:1 + width] += grad
            acc[1 + width:] += hess.ravel()
        if seen:
            yield pd.DataFrame({"idx": np.arange(size, dtype=np.int32), "val": acc})

    return run


def _pass(coded: DataFrame, w: np.ndarray, n_cols: int, n_classes: int, binary: bool, features: Sequence[str],
          label_col: str, penalty: np.ndarray):
    """Objective, gradient and Hessian at ``w`` (one pass over the rows)."""
    width = w.size
    stats = (coded.mapInPandas(_partition_statistics(w, n_cols, n_classes, binary, features, label_col),
                               "idx int, val double")
             .groupBy("idx").agg(F.sum("val").alias("val")).collect())
    acc = np.zeros(1 + width + width * width)
    for row in stats:
        acc[row["idx"]] = row["val"]
    loss = acc[0] + 0.5 * float(np.sum(penalty * w * w))
    grad = acc[1:1 + width] + penalty * w
    hess = acc[1 + width:].reshape(width, width) + np.diag(penalty)
    return loss, grad, hess


def fit_newton(coded: DataFrame, features: Sequence[str], n_classes: int, label_col: str = "label_idx",
               scales: Sequence[float] | None = None) -> np.ndarray:
    """Coefficients as an array of shape (rows of logits, 1 + len(features)), intercept first.

    ``coded`` holds the numeric ``features`` and integer class codes in
    ``label_col`` (0 .. n_classes - 1). Each feature is divided by its
    ``scales`` entry inside the fit (the penalty is rescaled to match), which
    keeps the Hessian well conditioned for features of very different sizes;
    the result is on the original scale.
    """
    binary = n_classes == 2
    n_cols = 1 + len(features)
    rows_of_logits = 1 if binary else n_classes
    s = np.ones(n_cols)
    if scales is not None:
        s[1:] = [v if v and np.isfinite(v) and v > 0 else 1.0 for v in scales]
    scaled = coded.select(*[(F.col(c) / float(v)).alias(c) for c, v in zip(features, s[1:])],
                          F.col(label_col).cast("int").alias(label_col))
    # In scaled units a coefficient v stands for v / s on the original scale,
    # so the penalty 0.5 * (v / s)^2 has weight 1 / s^2.
    per_term = np.concatenate([[0.0], 1.0 / (s[1:] ** 2)])
    penalty = np.tile(per_term, rows_of_logits)
    w = np.zeros(rows_of_logits * n_cols)
    loss, grad, hess = _pass(scaled, w, n_cols, n_classes, binary, features, label_col, penalty)
    for _ in range(MAX_ITERATIONS):
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        decrement = float(grad @ step)
        if decrement / 2.0 <= RELATIVE_TOLERANCE * max(1.0, abs(loss)):
            break
        t = 1.0
        while True:
            cand = w - t * step
            c_loss, c_grad, c_hess = _pass(scaled, cand, n_cols, n_classes, binary, features, label_col, penalty)
            if c_loss <= loss - 1e-4 * t * decrement or t < 1e-10:
                break
            t /= 2.0
        if c_loss > loss:
            break
        w, loss, grad, hess = cand, c_loss, c_grad, c_hess
    return (w.reshape(rows_of_logits, n_cols) / s[None, :])


def feature_scales(df: DataFrame, features: Sequence[str]) -> list[float]:
    """Largest absolute value of each feature (one aggregation pass)."""
    row = df.agg(*[F.max(F.abs(F.col(c))).alias(c) for c in features]).first()
    return [float(row[c]) if row[c] is not None else 1.0 for c in features]


def fits_newton(n_classes: int, n_features: int) -> bool:
    return (1 if n_classes == 2 else n_classes) * (1 + n_features) <= MAX_NEWTON_COEFFICIENTS
