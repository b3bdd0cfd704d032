"""Profiles of the regional grid: daily aggregates, summaries, missing shares, frequencies.

All of them aggregate the sparse observed slots and take slot counts from the calendar
(:meth:`Grid.days`), so their cost follows the number of readings, not the number of slots.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.functions.grid import CUTOFF, STEP_MINUTES, minutes_between, split_by_ts, ts_lit
from firnline.operators.grid import Grid

SERIES = ("region", "metric")

# The ten metrics the danger models use, as named in the station files (case matters).
MODELLED_METRICS = ("N.MengeParsivel", "N", "SW", "GS", "LT", "HS", "TS.100", "WG.Boe",
                    "TS.080", "LF")


def daily_aggregate(grid: Grid) -> DataFrame:
    """Per series and calendar day: mean, max, min, sum, median and count of observed values.

    Days without a value keep null statistics except ``sum``, which is 0 (the convention of
    the modelling pipeline), and ``n_obs`` = 0.
    """
    stats = (grid.observed()
             .groupBy("region", "metric", F.to_date("ts").alias("day"))
             .agg(F.avg("value").alias("mean"), F.max("value").alias("max"),
                  F.min("value").alias("min"), F.sum("value").alias("sum"),
                  F.median("value").alias("median"), F.count("value").alias("n_obs")))
    return (grid.days().select("region", "metric", "day")
            .join(stats, ["region", "metric", "day"], "left")
            .select("region", "metric", "day", "mean", "max", "min",
                    F.coalesce("sum", F.lit(0.0)).alias("sum"), "median",
                    F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs")))


def series_slots(grid: Grid) -> DataFrame:
    """``(region, metric, n_slots)``: grid slots of each series."""
    return grid.days().groupBy(*SERIES).agg(F.sum("n_slots").alias("n_slots"))


def metric_summary(grid: Grid) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per series."""
    stats = (grid.observed().groupBy(*SERIES)
             .agg(F.count("value").alias("n_values"), F.avg("value").alias("mean"),
                  F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                  F.percentile("value", [0.25, 0.5, 0.75]).alias("q"),
                  F.max("value").alias("max")))
    return (series_slots(grid).join(stats, list(SERIES), "left")
            .select("region", "metric", F.col("n_slots").alias("n_rows"),
                    F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
                    "mean", "std", "min",
                    F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"), "max"))


def missing_share(grid: Grid) -> DataFrame:
    """Percent missing and present slots per series, overall (year null) and per year."""
    slots = grid.days().withColumn("year", F.year("day"))
    present = grid.observed().withColumn("year", F.year("ts"))
    per_year = (slots.groupBy("region", "metric", "year").agg(F.sum("n_slots").alias("n_slots"))
                .join(present.groupBy("region", "metric", "year").agg(F.count("*").alias("n_present")),
                      ["region", "metric", "year"], "left"))
    overall = (per_year.groupBy("region", "metric")
               .agg(F.sum("n_slots").alias("n_slots"),
                    F.sum(F.coalesce("n_present", F.lit(0))).alias("n_present"))
               .withColumn("year", F.lit(None).cast("int")))
    both = per_year.unionByName(overall)
    pct_missing = 100.0 * (F.col("n_slots") - F.coalesce("n_present", F.lit(0))) / F.col("n_slots")
    return both.select("region", "metric", F.col("year").cast("int").alias("year"),
                       F.col("n_slots").cast("long").alias("n_slots"),
                       pct_missing.alias("pct_missing"),
                       (100.0 - pct_missing).alias("pct_present"))


def drop_sparse_metrics(shares: DataFrame, max_missing_pct: float = 50.0) -> DataFrame:
    """Series whose overall missing share is at most ``max_missing_pct`` percent."""
    return (shares.where(F.col("year").isNull() & (F.col("pct_missing") <= max_missing_pct))
            .select("region", "metric", "pct_missing"))


def missing_map(grid: Grid, window_minutes: int = 1440,
                anchor: dt.datetime | None = None) -> DataFrame:
    """Share of missing slots per series and time window (a heat-map matrix).

    Windows of ``window_minutes`` are aligned to ``anchor`` (midnight of the grid's first day
    by default). Slot counts per window come from arithmetic on slot positions; only the
    observed slots are aggregated.
    """
    anchor = anchor or dt.datetime(grid.start.year, grid.start.month, grid.start.day)
    w = int(window_minutes)
    offset0 = int((grid.start - anchor).total_seconds() // 60)
    k_last = int((grid.end - grid.start).total_seconds() // 60) // STEP_MINUTES
    first_w, last_w = offset0 // w, (offset0 + STEP_MINUTES * k_last) // w
    j = F.col("j")
    # slots k (0-based from grid start) with j*w <= offset0 + 10k < (j+1)*w
    k_lo = F.greatest(F.lit(0), F.ceil((j * w - offset0) / STEP_MINUTES))
    k_hi = F.least(F.lit(k_last), F.ceil(((j + 1) * w - offset0) / STEP_MINUTES) - 1)
    windows = grid.sources.select(
        "region", "metric", F.explode(F.sequence(F.lit(first_w), F.lit(last_w))).alias("j"))
    windows = windows.withColumn("n_slots", (k_hi - k_lo + 1).cast("long"))
    present = (grid.observed()
               .withColumn("j", F.floor(minutes_between(ts_lit(anchor), F.col("ts")) / w).cast("int"))
               .groupBy("region", "metric", "j").agg(F.count("*").alias("n_present")))
    return (windows.join(present, ["region", "metric", "j"], "left")
            .select("region", "metric",
                    F.timestamp_add("MINUTE", j * w, ts_lit(anchor)).alias("window_start"),
                    "n_slots",
                    ((F.col("n_slots") - F.coalesce("n_present", F.lit(0))) / F.col("n_slots"))
                    .alias("missing_share")))


def value_frequencies(grid: Grid) -> DataFrame:
    """Share of each distinct value per series; missing slots form their own (null) value."""
    counts = grid.observed().groupBy("region", "metric", "value").agg(F.count("*").alias("n"))
    totals = series_slots(grid)
    observed_total = counts.groupBy(*SERIES).agg(F.sum("n").alias("n_present"))
    nulls = (totals.join(observed_total, list(SERIES), "left")
             .select("region", "metric", F.lit(None).cast("double").alias("value"),
                     (F.col("n_slots") - F.coalesce("n_present", F.lit(0))).alias("n"))
             .where(F.col("n") > 0))
    return (counts.unionByName(nulls).join(totals, list(SERIES))
            .select("region", "metric", "value", F.col("n").cast("long").alias("n"),
                    (F.col("n") / F.col("n_slots")).alias("share")))


def histogram(grid: Grid, bins: int = 20) -> DataFrame:
    """Equal-width histogram between each series' minimum and maximum, empty bins included."""
    return histogram_of(grid.observed(), list(SERIES), "value", bins)


def histogram_of(df: DataFrame, keys: Sequence[str], value: str, bins: int) -> DataFrame:
    """Histogram of ``value`` per ``keys`` group with ``bins`` equal-width bins.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum; a constant
    group puts every value in bin 1 with all edges equal to the value.
    """
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v"))
    bounds = vals.groupBy(*keys).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    near = F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1
    # the division may round across an edge; the edges as they are returned decide
    raw = (near + F.when(F.col("v") >= F.col("lo") + near * width, 1)
           .when(F.col("v") < F.col("lo") + (near - 1) * width, -1).otherwise(0))
    binned = (vals.join(bounds, keys)
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1))
                          .otherwise(F.least(F.lit(bins), raw)))
              .groupBy(*keys, "bin").agg(F.count("*").alias("n")))
    all_bins = bounds.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (all_bins.join(binned, keys + ["bin"], "left")
            .select(*keys, "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def empty_metric_check(grid: Grid, metrics: Sequence[str] = MODELLED_METRICS,
                       cutoff: dt.date = CUTOFF) -> DataFrame:
    """(region, split, metric) combinations with no value at all in the grid."""
    wanted = (grid.sources.select("region").distinct()
              .select("region", F.explode(F.array(F.lit("train"), F.lit("test"))).alias("split"))
              .select("region", "split",
                      F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric")))
    have = (grid.observed().where(F.col("metric").isin(list(metrics)))
            .select("region", split_by_ts(F.col("ts"), cutoff).alias("split"), "metric")
            .distinct())
    return wanted.join(have, ["region", "split", "metric"], "left_anti")


def series_head(grid: Grid, n: int = 5) -> DataFrame:
    """The ``n`` earliest slots of each series (nulls included), numbered by ``rn``."""
    last = grid.start + dt.timedelta(minutes=STEP_MINUTES * (n - 1))
    head_vals = grid.values.where(F.col("ts") <= ts_lit(last)).select("region", "metric", "ts", "value")
    slots = grid.sources.select(
        "region", "metric", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("rn"))
    slots = (slots.withColumn("ts", F.timestamp_add("MINUTE", (F.col("rn") - 1) * STEP_MINUTES,
                                                    ts_lit(grid.start)))
             .where(F.col("ts") <= ts_lit(grid.end)))
    return (slots.join(head_vals, ["region", "metric", "ts"], "left")
            .select("region", "metric", "ts", "value", F.col("rn").cast("int").alias("rn")))


def approx_quantiles(readings: DataFrame, probabilities: Sequence[float] = (
        0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of each station's metric in one pass (mergeable sketches).

    The sketch aggregates partially on every task before the shuffle, so a station holding a
    large share of all rows costs no more than its share of the scan.
    """
    probs = [float(p) for p in probabilities]
    agg = (readings.where(F.col("value").isNotNull())
           .groupBy("station_id", "metric")
           .agg(F.count("value").alias("n_values"),
                F.percentile_approx("value", probs, accuracy).alias("qs")))
    return agg.select("station_id", "metric",
                      F.posexplode("qs").alias("pos", "q"), "n_values") \
        .select("station_id", "metric",
                F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("pos") + 1).alias("p"),
                "n_values", "q")


def common_metrics(readings: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Metrics with at least one non-null reading in every listed region (default: all).

    The region vocabulary is small; its size is fetched as a scalar and the per-metric
    region counts are filtered against it.
    """
    present = readings.where(F.col("region").isNotNull() & F.col("value").isNotNull())
    if regions is not None:
        present = present.where(F.col("region").isin(list(regions)))
    per_metric = present.select("metric", "region").distinct()
    n_regions = len(set(regions)) if regions is not None else \
        per_metric.select("region").distinct().count()
    return (per_metric.groupBy("metric").agg(F.count("*").alias("n"))
            .where(F.col("n") == n_regions)
            .select("metric", F.lit(n_regions).cast("long").alias("n_regions")))
