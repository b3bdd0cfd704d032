"""Residual diagnostics of a fitted model: autocorrelation, partial autocorrelation, normal
probability plot, residual against features, and variance inflation of the design."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from firnline.functions.stats import safe_corr
from firnline.operators.features import col, features_array

MAX_LAG = 20


def _positioned(residuals: DataFrame) -> DataFrame:
    """Training residuals numbered by day within their region (row positions, not days)."""
    w = Window.partitionBy("region").orderBy("day")
    return residuals.select("region", "day", F.col("residual").cast("double").alias("e"),
                            F.row_number().over(w).alias("t"))


def residual_acf(residuals: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """r_k = sum_{t>k} (e_t - m)(e_{t-k} - m) / sum_t (e_t - m)^2 for k = 0..min(max_lag, n-1).

    All lags come from one window (one sort per region) and one aggregate.
    """
    pos = _positioned(residuals)
    stats = pos.groupBy("region").agg(F.avg("e").alias("m"), F.count("*").alias("n"))
    centred = pos.join(stats, "region").withColumn("c", F.col("e") - F.col("m"))
    w = Window.partitionBy("region").orderBy("t")
    sums = centred.select("region", "n", *[
        (F.col("c") * F.lag("c", k).over(w)).alias(f"p{k}") for k in range(max_lag + 1)]) \
        .groupBy("region", "n").agg(*[F.sum(f"p{k}").alias(f"s{k}") for k in range(max_lag + 1)])
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"s{k}").alias("s"))
                               for k in range(max_lag + 1)])).alias("x")
    long = sums.select("region", "n", "s0", rows).select("region", "n", "s0", "x.*")
    acf = F.when(F.col("s0") > 0, F.coalesce(F.col("s"), F.lit(0.0)) / F.col("s0"))
    return (long.where(F.col("lag") <= F.col("n") - 1)
            .select("region", F.col("lag").cast("int"), F.col("n").cast("long"), acf.alias("acf")))


def _yule_walker(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("lag")
    r = pdf["acf"].to_numpy(dtype=float)
    out = []
    for k in pdf["lag"].astype(int):
        if k == 0:
            out.append(1.0 if not np.isnan(r[0]) else np.nan)
            continue
        if np.isnan(r[: k + 1]).any():
            out.append(np.nan)
            continue
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        try:
            if np.linalg.matrix_rank(toeplitz) < k:
                raise np.linalg.LinAlgError
            phi = np.linalg.solve(toeplitz, r[1:k + 1])
            out.append(float(phi[-1]))
        except np.linalg.LinAlgError:
            out.append(np.nan)
    return pd.DataFrame({"region": pdf["region"].iloc[0], "lag": pdf["lag"].astype("int32"),
                         "pacf": out})


def residual_pacf(acf: DataFrame) -> DataFrame:
    """Partial autocorrelation by Yule-Walker from each region's autocorrelations (a few dozen
    numbers per region, solved in the task that holds them)."""
    return acf.groupBy("region").applyInPandas(_yule_walker, "region string, lag int, pacf double") \
        .withColumn("pacf", F.when(~F.isnan("pacf"), F.col("pacf")))


@F.pandas_udf(DoubleType())
def normal_quantile(p: pd.Series) -> pd.Series:
    """Standard normal quantile function."""
    dist = NormalDist()
    return p.map(lambda v: dist.inv_cdf(v) if 0.0 < v < 1.0 else np.nan)


def residual_qq(residuals: DataFrame) -> DataFrame:
    """Sorted residuals against normal quantiles at Filliben's plotting positions, with the
    least-squares line of residual on quantile per region."""
    w = Window.partitionBy("region").orderBy("residual", "day")
    n = F.count("*").over(Window.partitionBy("region"))
    ranked = residuals.select("region", "day", "residual", F.row_number().over(w).alias("i"), n.alias("n"))
    mn = F.pow(F.lit(0.5), 1.0 / F.col("n"))
    m = (F.when(F.col("i") == F.col("n"), mn)
         .when(F.col("i") == 1, 1 - mn)
         .otherwise((F.col("i") - 0.3175) / (F.col("n") + 0.365)))
    points = ranked.withColumn("q", normal_quantile(m))
    line = points.groupBy("region").agg(
        F.regr_slope(F.col("residual").cast("double"), "q").alias("slope"),
        F.regr_intercept(F.col("residual").cast("double"), "q").alias("intercept"),
        F.count("*").alias("cnt"))
    return (points.join(line, "region")
            .select("region", F.col("i").cast("int"), "q", F.col("residual").cast("int"),
                    F.when(F.col("cnt") >= 2, F.col("slope")).alias("slope"),
                    F.when(F.col("cnt") >= 2, F.col("intercept")).alias("intercept")))


def residual_long(train_rows: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """``(region, day, feature, value, residual)`` for every feature of every training row."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), col(c).cast("double").alias("value"))
        for c in feature_cols])).alias("f")
    return train_rows.select("region", "day", "residual", stacked).select(
        "region", "day", "f.feature", "f.value", F.col("residual").cast("int").alias("residual"))


def residual_feature_correlation(train_rows: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    long = residual_long(train_rows, feature_cols)
    return long.groupBy("region", "feature").agg(
        F.count("*").alias("n"), safe_corr(F.col("residual").cast("double"), "value").alias("r"))


def _merged(parts: pd.DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and sums of centred products of all parts together (Chan, Golub and LeVeque
    1983). Means are taken into account part by part, so large means cost no digits."""
    n, mean, products = 0, 0.0, 0.0
    for more, other, centred in parts[["n", "mean", "products"]].itertuples(index=False):
        step = other - mean
        products = products + centred.reshape(len(other), -1) + np.outer(step, step) * n * more / (n + more)
        mean, n = mean + step * more / (n + more), n + more
    return n, mean, products


def _inflation(mean: np.ndarray, covariance: np.ndarray) -> list[float]:
    """Variance inflation of each feature and of the constant; NaN where the others explain it fully."""
    out = []
    for j, variance in enumerate(np.diag(covariance)):
        rest = np.delete(np.delete(covariance, j, 0), j, 1)
        with_rest = np.delete(covariance[j], j)
        explained = with_rest @ np.linalg.pinv(rest, rcond=1e-12, hermitian=True) @ with_rest
        left = 1 - explained / variance if variance > 0 else 0.0
        out.append(1 / left if left > 1e-12 else np.nan)
    full = len(mean) and np.linalg.matrix_rank(covariance, hermitian=True) == len(mean)
    return [*out, 1 + mean @ np.linalg.solve(covariance, mean) if full else np.nan]


def variance_inflation(train_rows: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """VIF of each feature (1 / (1 - R^2) against the other features and a constant) and of the
    constant (1 + mu' S^-1 mu); null where the fit is exact or S is singular.

    Each task adds up one small matrix of products per region, and only these are brought together.
    """
    names = list(feature_cols)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for region, rows in batch.groupby("region"):
                x = np.stack(rows["x"])
                centred = x - x.mean(axis=0)
                yield pd.DataFrame({"region": [region], "n": [len(x)], "mean": [x.mean(axis=0)],
                                    "products": [(centred.T @ centred).ravel()]})

    def compute(parts: pd.DataFrame) -> pd.DataFrame:
        n, mean, products = _merged(parts)
        return pd.DataFrame({"region": parts["region"].iloc[0], "feature": [*names, "const"],
                             "vif": _inflation(mean, products / n)})

    parts = train_rows.select("region", features_array(names).alias("x")).mapInPandas(
        add_up, "region string, n long, mean array<double>, products array<double>")
    return (parts.groupBy("region").applyInPandas(compute, "region string, feature string, vif double")
            .withColumn("vif", F.when(~F.isnan("vif"), F.col("vif"))))
