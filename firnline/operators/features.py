"""Daily design tables for the danger models: imputation, scaling, lags and labels.

All tables stay keyed by ``(region, split, day)``; each region and split is imputed, scaled and
lagged separately, so nothing ever crosses the modelling cutoff. Groups handed to pandas hold
one region's days of one split (bounded by the calendar, not by the number of readings).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnline.functions.grid import CUTOFF, split_by_day
from firnline.operators.grid import Grid
from firnline.operators.profile import MODELLED_METRICS, daily_aggregate

KNN_NEIGHBOURS = 10
KEYS = ("region", "split", "day")


def feature_name(metric: str, lag: int) -> str:
    return f"{metric}-{lag}"


def feature_names(metrics: Sequence[str], min_lag: int, max_lag: int) -> list[str]:
    """Lagged feature columns ordered by lag, then by metric."""
    return [feature_name(m, k) for k in range(min_lag, max_lag + 1) for m in metrics]


def col(name: str):
    """Column by exact name (feature names contain dots and dashes)."""
    return F.col("`" + name.replace("`", "``") + "`")


# --- daily means ------------------------------------------------------------------------------

def daily_means(grid: Grid, metrics: Sequence[str] = MODELLED_METRICS,
                cutoff: dt.date = CUTOFF) -> DataFrame:
    """``(region, split, day, metric, value)``: the daily mean of every modelled metric of every
    grid region on every grid day (null when the day has no value or the region lacks the
    metric)."""
    means = (daily_aggregate(grid).where(F.col("metric").isin(list(metrics)))
             .select("region", "metric", "day", F.col("mean").alias("value")))
    first_day, last_day = grid.start.date(), grid.end.date()
    calendar = (grid.sources.select("region").distinct()
                .select("region", F.explode(F.sequence(F.lit(first_day), F.lit(last_day),
                                                       F.expr("INTERVAL 1 DAY"))).alias("day"))
                .select("region", "day", F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric")))
    return (calendar.join(means, ["region", "metric", "day"], "left")
            .select("region", split_by_day(F.col("day"), cutoff).alias("split"), "day", "metric", "value"))


# --- k-nearest-neighbour imputation -----------------------------------------------------------

def _impute_table(x: np.ndarray, k: int, chunk: int = 256) -> np.ndarray:
    """Fill NaN cells of ``x`` (days x metrics, days in time order) from the ``k`` nearest
    other days that have the metric; distance over the metrics both days have, scaled by
    (metrics / shared). Ties go to the earlier day. Without a donor, the column mean."""
    n, p = x.shape
    out = x.copy()
    present = ~np.isnan(x)
    filled = np.where(present, x, 0.0)
    col_mean = np.array([x[present[:, j], j].mean() if present[:, j].any() else np.nan
                         for j in range(p)])
    for j in range(p):
        recipients = np.flatnonzero(~present[:, j])
        donors = np.flatnonzero(present[:, j])
        if recipients.size == 0:
            continue
        if donors.size == 0:
            out[recipients, j] = np.nan
            continue
        d_mask, d_val = present[donors], filled[donors]
        for s in range(0, recipients.size, chunk):
            r = recipients[s:s + chunk]
            r_mask, r_val = present[r], filled[r]
            shared = r_mask[:, None, :] & d_mask[None, :, :]
            diff = np.where(shared, r_val[:, None, :] - d_val[None, :, :], 0.0)
            n_shared = shared.sum(axis=2)
            dist = np.where(n_shared > 0, (p / np.maximum(n_shared, 1)) * (diff * diff).sum(axis=2),
                            np.inf)
            order = np.argsort(dist, axis=1, kind="stable")[:, :k]
            best = np.take_along_axis(dist, order, axis=1)
            vals = x[donors[order], j]
            usable = np.isfinite(best)
            counts = usable.sum(axis=1)
            sums = np.where(usable, vals, 0.0).sum(axis=1)
            out[r, j] = np.where(counts > 0, sums / np.maximum(counts, 1), col_mean[j])
    return out


KNN_SCHEMA = "region string, split string, day date, metric string, value double, imputed boolean"


def knn_impute(means: DataFrame, k: int = KNN_NEIGHBOURS) -> DataFrame:
    """Impute missing daily means within each (region, split) from the ``k`` most similar days.

    Only metrics with at least one value in the region and split are coordinates of its table.
    Each group is one region's days of one split; the distance search runs vectorised in numpy
    inside that task, in chunks of recipient days.
    """
    def impute(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot_table(index="day", columns="metric", values="value", aggfunc="first",
                               dropna=False)
        days = sorted(pdf["day"].unique())
        wide = wide.reindex(days)
        keep = [m for m in wide.columns if wide[m].notna().any()]
        wide = wide[sorted(keep)]
        if not keep:
            return pd.DataFrame(columns=["region", "split", "day", "metric", "value", "imputed"])
        x = wide.to_numpy(dtype=float)
        out = _impute_table(x, k)
        res = pd.DataFrame(out, index=wide.index, columns=wide.columns).stack(future_stack=True)
        was_missing = pd.DataFrame(np.isnan(x), index=wide.index, columns=wide.columns).stack(
            future_stack=True)
        frame = res.rename("value").reset_index()
        frame["imputed"] = was_missing.to_numpy()
        frame["region"] = pdf["region"].iloc[0]
        frame["split"] = pdf["split"].iloc[0]
        return frame[["region", "split", "day", "metric", "value", "imputed"]]

    return means.groupBy("region", "split").applyInPandas(impute, KNN_SCHEMA)


# --- scaling ------------------------------------------------------------------------------------

def standardize(values: DataFrame, fit_on: str = "split") -> DataFrame:
    """``z = (value - mu) / sigma`` per region, split and metric with the population deviation;
    0 where sigma is 0, null where the value is null. ``fit_on='train'`` scales both splits
    with the training statistics."""
    if fit_on not in ("split", "train"):
        raise ValueError("fit_on must be 'split' or 'train'")
    stats = values.groupBy("region", "split", "metric").agg(
        F.avg("value").alias("mu"), F.stddev_pop("value").alias("sigma"))
    if fit_on == "train":
        train = stats.where(F.col("split") == "train").drop("split")
        joined = values.join(train, ["region", "metric"], "left")
    else:
        joined = values.join(stats, ["region", "split", "metric"], "left")
    z = F.when(F.col("value").isNull(), F.lit(None).cast("double")) \
        .when(F.col("sigma") == 0, F.lit(0.0)) \
        .otherwise((F.col("value") - F.col("mu")) / F.col("sigma"))
    return joined.select("region", "split", "metric", "day", "value", z.alias("z"))


# --- lags and labels ----------------------------------------------------------------------------

def lag_columns(wide: DataFrame, columns: Sequence[str], min_lag: int, max_lag: int,
                partition: Sequence[str], order: str) -> DataFrame:
    """Every column at lags ``min_lag..max_lag`` by row position, named ``<col>-<lag>`` and
    ordered by lag then column; rows where any lagged value is missing are dropped. All lags
    share one window specification (one sort per partition)."""
    w = Window.partitionBy(*partition).orderBy(order)
    lagged = [F.lag(col(c), k).over(w).alias(feature_name(c, k))
              for k in range(min_lag, max_lag + 1) for c in columns]
    names = [feature_name(c, k) for k in range(min_lag, max_lag + 1) for c in columns]
    complete = F.lit(True)
    for n in names:
        complete = complete & col(n).isNotNull()
    return wide.select(*[F.col(p) for p in partition], F.col(order), *lagged).where(complete)


def design_table(scaled: DataFrame, days: DataFrame, labels: DataFrame,
                 metrics: Sequence[str] = MODELLED_METRICS, min_lag: int = 1, max_lag: int = 3,
                 include_label_lags: bool = False) -> DataFrame:
    """Lagged features joined to the day's label: ``(region, day, split, label, <metric>-<lag>…)``.

    ``days`` is the ``(region, split, day)`` calendar. Metrics without any value in a region's
    split carry z = 0 (that split's mean). With ``include_label_lags`` the unscaled label is
    lagged too, so a day survives only when its lagged days were rated.
    """
    if include_label_lags and min_lag < 1:
        raise ValueError("lag 0 with a lagged label would make the target a feature")
    pivoted = (scaled.groupBy("region", "split", "day").pivot("metric", list(metrics)).agg(F.first("z"))
               .toDF("region", "split", "day", *[f"m{i}" for i in range(len(metrics))]))
    wide = days.select("region", "split", "day").join(pivoted, ["region", "split", "day"], "left")
    wide = wide.select("region", "split", "day", *[
        F.coalesce(F.col(f"m{i}"), F.lit(0.0)).alias(m) for i, m in enumerate(metrics)])
    columns = list(metrics)
    if include_label_lags:
        wide = wide.join(labels.select("region", "day", F.col("label").cast("double").alias("level")),
                         ["region", "day"], "left")
        columns.append("level")
    lagged = lag_columns(wide, columns, min_lag, max_lag, ["region", "split"], "day")
    names = feature_names(columns, min_lag, max_lag)
    return (lagged.join(labels.select("region", "day", "label"), ["region", "day"])
            .select("region", "day", "split", F.col("label").cast("int").alias("label"),
                    *[col(n) for n in names]))


def label_join(design: DataFrame) -> DataFrame:
    """Keys and label of the labelled design rows: ``(region, day, split, label)``."""
    return design.select("region", "day", "split", "label")


def features_array(names: Sequence[str] | str) -> Column:
    """The named feature columns as one ``array<double>`` column, in the given order; a
    single name means a column that holds such an array already."""
    if isinstance(names, str):
        return col(names)
    return F.array(*[col(n).cast("double") for n in names])


def design_features(design: DataFrame) -> list[str]:
    """Feature column names of a design table (everything after the key and label columns)."""
    fixed = {"region", "day", "split", "label", "is_synthetic", "features"}
    return [c for c in design.columns if c not in fixed]
