"""Linear support-vector classifier, one class against the rest, with the squared hinge loss.

Objective per class c: 1/2 |w|^2 + C * sum_i max(0, 1 - y_i w.x_i)^2 over x = (features, 1), so
the bias is regularised like any weight. Each (region, class) problem is one group: the rows of
one region's training days, labelled +1 for the class and -1 otherwise; it is solved with a
generalised Newton method (a few p x p solves) inside that task. Scoring is a column expression:
the class with the highest margin wins, ties to the smallest level.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


PARAMS_SCHEMA = "region string, label int, weights array<double>"


def _solve(x: np.ndarray, y: np.ndarray, c: float, max_iter: int = 50, tol: float = 1e-6) -> np.ndarray:
    n, p = x.shape
    w = np.zeros(p)

    def objective(v: np.ndarray) -> float:
        slack = np.maximum(0.0, 1.0 - y * (x @ v))
        return 0.5 * float(v @ v) + c * float(slack @ slack)

    for _ in range(max_iter):
        margin = 1.0 - y * (x @ w)
        active = margin > 0
        xa, ya, ma = x[active], y[active], margin[active]
        grad = w - 2.0 * c * (xa.T @ (ya * ma))
        if float(np.linalg.norm(grad)) <= tol * max(1.0, float(np.linalg.norm(w))):
            break
        hess = np.eye(p) + 2.0 * c * (xa.T @ xa)
        step = -np.linalg.solve(hess, grad)
        f0, t = objective(w), 1.0
        while t > 1e-8 and objective(w + t * step) > f0 + 1e-4 * t * float(grad @ step):
            t *= 0.5
        w = w + t * step
    return w


def fit_linear_svm(train: DataFrame, features: Column, c: float = 1.0) -> DataFrame:
    """Weights ``(region, label, weights)`` of one binary problem per region and training label.

    Every training row is repeated once per label of its region (a handful of copies) so each
    one-against-the-rest problem is its own group.
    """
    rows = train.select("region", "label", features.alias("x"))
    classes = rows.groupBy("region").agg(F.collect_set("label").alias("classes"))
    expanded = (rows.join(classes, "region")
                .select("region", F.explode("classes").alias("cls"),
                        F.when(F.col("label") == F.col("cls"), 1.0).otherwise(-1.0).alias("y"), "x"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.vstack(pdf["x"].to_numpy()).astype(float)
        x = np.hstack([x, np.ones((x.shape[0], 1))])
        w = _solve(x, pdf["y"].to_numpy(dtype=float), c)
        return pd.DataFrame({"region": [pdf["region"].iloc[0]], "label": [int(pdf["cls"].iloc[0])],
                             "weights": [w.tolist()]})

    return expanded.groupBy("region", "cls").applyInPandas(solve, PARAMS_SCHEMA)


def predict_linear_svm(rows: DataFrame, params: DataFrame, features: Column) -> DataFrame:
    """``rows`` with ``prediction``: the label whose margin w.(x, 1) is highest."""
    classes = params.groupBy("region").agg(
        F.collect_list(F.struct("label", "weights")).alias("classes"))
    x = F.concat(features, F.array(F.lit(1.0)))

    def margin(cls: Column) -> Column:
        dot = F.aggregate(F.zip_with(cls["weights"], x, lambda a, b: a * b), F.lit(0.0),
                          lambda s, t: s + t)
        return F.struct(dot.alias("m"), (-cls["label"]).alias("neg"))

    best = F.array_max(F.transform(F.col("classes"), margin))
    return (rows.join(classes, "region")
            .withColumn("prediction", (-best["neg"]).cast("int")).drop("classes"))


def fourier_map(features: Column, feature_count: int, gamma: float, components: int = 200,
                seed: int = 10) -> Column:
    """Random Fourier features ``sqrt(2/D) cos(W x + b)``, W ~ N(0, 2 gamma), b ~ U[0, 2 pi]
    (Rahimi and Recht 2007): a linear classifier on them approximates an RBF-kernel SVM."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, feature_count))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    scale = math.sqrt(2.0 / components)
    w_lit = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in w])
    b_lit = F.array(*[F.lit(float(v)) for v in b])
    return F.zip_with(w_lit, b_lit, lambda wi, bi: F.lit(scale) * F.cos(
        F.aggregate(F.zip_with(wi, features, lambda a, c: a * c), F.lit(0.0), lambda s, t: s + t) + bi))


def rbf_gamma(train: DataFrame, features: Column, feature_count: int) -> float:
    """gamma = 1 / (features * variance of all training feature values); one number."""
    var = train.select(F.explode(features).alias("v")).agg(F.var_pop("v")).first()[0] or 0.0
    return 1.0 / (feature_count * var) if var > 0 else 1.0 / max(feature_count, 1)

