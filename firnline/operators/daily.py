"""From the readings of each region's core station to the features of single days.

A region has one table of days, or one on each side of a cutoff. A table holds every calendar day
from the region's first reading to its last. Its gaps are filled and its metrics scaled from its own
days only, so that nothing crosses the cutoff. Pandas code sees one such table at a time, which the
calendar bounds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnline.functions.grid import on_grid, split_by_day
from firnline.operators.features import KNN_NEIGHBOURS, _impute_table

AGGREGATES = ("mean", "max", "min", "sum", "median")


def clean_core_readings(records: DataFrame) -> DataFrame:
    """``(region, metric, ts, value)``: on-grid readings, one per station, metric and slot; the one
    that was loaded last counts, ties to the greatest ``reading_id``."""
    last = F.max(F.struct("loaded_at", "reading_id", "value", "region")).alias("last")
    return (records.where(on_grid(F.col("ts"))).groupBy("station_id", "metric", "ts").agg(last)
            .select("last.region", "metric", "ts", "last.value"))


def daily_values(readings: DataFrame, agg: str = "mean") -> DataFrame:
    """``(region, metric, day, value, n_obs, first, last)`` for every day with a reading of the metric;
    ``first`` and ``last`` are the days of the region's first and last reading of any metric.

    A day has at most 144 values. They are added up in order, so that equal inputs give equal means.
    """
    if agg not in AGGREGATES:
        raise ValueError(f"agg must be one of {', '.join(AGGREGATES)}")
    values, n = F.col("values"), F.size("values")
    total = F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    middle = (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2
    value = {"mean": F.when(n > 0, total / n), "max": F.array_max(values), "min": F.array_min(values), "sum": total,
             "median": middle}[agg]
    region = Window.partitionBy("region")
    return (readings.groupBy("region", "metric", F.to_date("ts").alias("day"))
            .agg(F.sort_array(F.collect_list("value")).alias("values"))
            .select("region", "metric", "day", value.alias("value"), n.cast("long").alias("n_obs"),
                    F.min("day").over(region).alias("first"), F.max("day").over(region).alias("last")))


def before(daily: DataFrame, day: dt.date | Column) -> DataFrame:
    """Daily values as they were known when ``day`` began."""
    region = Window.partitionBy("region")
    return (daily.where(F.col("day") < F.lit(day)).withColumn("last", F.max("day").over(region)))


def _split(day: Column, cutoff: dt.date | Column | None) -> Column:
    return F.lit("all") if cutoff is None else split_by_day(day, cutoff)


def missing_metrics(daily: DataFrame, metrics: Sequence[str], cutoff: dt.date | Column | None) -> DataFrame:
    """``(region, reason)`` for regions that lack any value of one of ``metrics`` in a table."""
    splits = ["all"] if cutoff is None else ["train", "test"]
    wanted = (daily.select("region").distinct()
              .select("region", F.explode(F.lit(splits)).alias("split"))
              .select("region", "split", F.explode(F.lit(list(metrics))).alias("metric")))
    there = daily.where("n_obs > 0").select("region", _split(F.col("day"), cutoff).alias("split"), "metric").distinct()
    lacks = F.concat(F.lit("no value of "), "metric", F.lit("") if cutoff is None else F.concat(F.lit(" in "), "split"))
    return (wanted.join(there, ["region", "split", "metric"], "left_anti").groupBy("region")
            .agg(F.array_join(F.sort_array(F.collect_list(lacks)), ", ").alias("reason")))


def common_to_splits(daily: DataFrame, cutoff: dt.date) -> DataFrame:
    """``(region, metric)``: metrics with a value on both sides of the cutoff."""
    return (daily.where("n_obs > 0").groupBy("region", "metric")
            .agg(F.count_distinct(_split(F.col("day"), cutoff)).alias("splits")).where("splits = 2")
            .select("region", "metric"))


TABLE = "region string, split string, day date, weather array<double>"


def day_tables(daily: DataFrame, metrics: Sequence[str] | None, cutoff: dt.date | Column | None,
               empty: float | None = None, ahead: int = 0, k: int = KNN_NEIGHBOURS) -> DataFrame:
    """``(region, split, day, weather)``: every day of every table with its scaled metrics.

    ``metrics`` gives their order; None takes all that the region has in ``daily``, by name. An empty
    cell takes the mean of the ``k`` most similar days, or the value ``empty``. Then each metric gets
    mean 0 and population deviation 1; one that never varies is 0. ``ahead`` more days follow without
    weather. The cutoff may be an expression of ``region``.
    """
    first, last = F.col("first"), F.col("last")
    if cutoff is not None:
        train = F.col("day") < F.lit(cutoff)
        first, last = (F.when(train, first).otherwise(F.greatest(first, F.lit(cutoff))),
                       F.when(train, F.least(last, F.date_sub(F.lit(cutoff), 1))).otherwise(last))
    rows = daily.select("region", _split(F.col("day"), cutoff).alias("split"), "metric", "day", "value",
                        first.alias("first"), last.alias("last"))
    if metrics is not None:
        rows = rows.where(F.col("metric").isin(list(metrics)))

    def fill_and_scale(rows: pd.DataFrame) -> pd.DataFrame:
        split, first, last = rows["split"].iloc[0], rows["first"].iloc[0], rows["last"].iloc[0]
        names = list(metrics) if metrics is not None else sorted(rows["metric"].unique())
        x = np.full(((last - first).days + 1, len(names)), np.nan if empty is None else empty)
        at = [(day - first).days for day in rows["day"]], [names.index(name) for name in rows["metric"]]
        x[at] = rows["value"].astype(float)
        x = _impute_table(x, k)
        deviation = x.std(axis=0)
        varies = deviation > 1e-12 * np.abs(x).max(axis=0)
        x = np.where(varies, (x - x.mean(axis=0)) / np.where(varies, deviation, 1), 0.0)
        days = [first + dt.timedelta(days=i) for i in range(len(x) + ahead)]
        return pd.DataFrame({"region": rows["region"].iloc[0], "split": split, "day": days,
                             "weather": [*x, *[None] * ahead]})

    return rows.groupBy("region", "split").applyInPandas(fill_and_scale, TABLE)


def day_features(tables: DataFrame, labels: DataFrame, lags: Iterable[int], lagged_level: bool) -> DataFrame:
    """``(region, day, split, label, features)`` for every day whose earlier days lie in its table.

    ``features`` holds, for each lag in rising order, the weather of that many days before and, with
    ``lagged_level``, that day's danger level, which must be known. ``label`` is the day's own level,
    null if unknown.
    """
    lags = sorted(set(lags))
    if lags and lags[0] < 1:
        raise ValueError("lags must be 1 or more: a day is not known before it is over")
    levels = labels.select("region", "day", F.col("label").cast("int").alias("label"))
    days = tables.join(levels, ["region", "day"], "left")
    known = F.col("weather")
    if lagged_level:
        known = F.when(F.col("label").isNotNull(), F.concat("weather", F.array(F.col("label").cast("double"))))
    in_order = Window.partitionBy("region", "split").orderBy("day")
    earlier = [F.lag("known", lag).over(in_order) for lag in lags]
    return (days.withColumn("known", known).withColumn("features", F.concat(*earlier))
            .where(F.col("features").isNotNull()).select("region", "day", "split", "label", "features"))
