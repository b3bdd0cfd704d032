"""The regional 10-minute grid.

For each region and metric one source station supplies the whole series: the region's station
with the lowest ``station_rank`` (ties to the smallest id) among those that reported the metric
at least once. Other stations never fill its gaps.

The grid is held in two forms. ``values`` is sparse: only the slots where the source station
has a reading. Every profile of the grid (daily aggregates, missing shares, frequencies,
quantiles) is computed from it plus slot counts derived from the calendar, so nothing
densifies the series before aggregating. ``dense()`` materialises one row per slot for the jobs
whose output really is one row per slot.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnline.functions.grid import GRID_END, GRID_START, SLOTS_PER_DAY, STEP_MINUTES, slot_in_day, slot_ts, ts_lit
from firnline.sources.tables import station_regions


def source_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """``(region, metric, station_id)`` of the station that supplies each regional series."""
    reported = readings.select("station_id", "metric").distinct()
    ranked = (station_regions(stations).where(F.col("region").isNotNull())
              .select("station_id", "region", "station_rank"))
    best = F.min(F.struct("station_rank", "station_id")).alias("best")
    return (reported.join(ranked, "station_id")
            .groupBy("region", "metric").agg(best)
            .select("region", "metric", F.col("best.station_id").alias("station_id")))


@dataclass(frozen=True)
class Grid:
    """A dense grid described sparsely: series sources, observed slots and inclusive bounds."""

    sources: DataFrame  # region, metric, station_id
    values: DataFrame   # region, metric, ts, station_id, value  (value may be null)
    start: dt.datetime
    end: dt.datetime

    def days(self) -> DataFrame:
        """``(region, metric, station_id, day, n_slots)`` for every calendar day of the grid."""
        start, end = ts_lit(self.start), ts_lit(self.end)
        first_day, last_day = F.to_date(start), F.to_date(end)
        days = self.sources.select(
            "region", "metric", "station_id",
            F.explode(F.sequence(first_day, last_day, F.expr("INTERVAL 1 DAY"))).alias("day"))
        lo = F.when(F.col("day") == first_day, slot_in_day(start)).otherwise(F.lit(0))
        hi = F.when(F.col("day") == last_day, slot_in_day(end)).otherwise(F.lit(SLOTS_PER_DAY - 1))
        return days.withColumn("n_slots", (hi - lo + 1).cast("long"))

    def observed(self) -> DataFrame:
        """Sparse slots with a non-null value."""
        return self.values.where(F.col("value").isNotNull())

    def day_slots(self) -> DataFrame:
        """Day calendar of every series with that day's readings as a ``slot -> value`` map.

        Readings are gathered per series and day (at most one entry per slot), so joining them
        to the calendar happens at day granularity, never per slot.
        """
        by_day = (self.values
                  .groupBy("region", "metric", F.to_date("ts").alias("day"))
                  .agg(F.map_from_entries(F.collect_list(
                      F.struct(slot_in_day(F.col("ts")), F.col("value")))).alias("slot_values")))
        return self.days().join(by_day, ["region", "metric", "day"], "left")

    def explode_slots(self, day_table: DataFrame, partitions: int | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
        """Generate the slots of each day row of ``day_table`` (a :meth:`day_slots` result).

        Day rows are spread over ``partitions`` tasks (default: the cluster's parallelism) first,
        so the 144-fold expansion runs on every core. The day table is small next to its
        expansion, so adaptive execution may leave it in a few partitions, and a plain
        ``repartition`` on (region, metric, day) is dropped as redundant after a sort-merge
        calendar join on the same keys; spreading by a hash of the keys into a fixed count keeps
        the exchange and its size.
        Every day row explodes the same constant list of slot numbers; the slot's timestamp is
        arithmetic on the day and its value a lookup in the day's (usually absent) reading map,
        so the expansion stays inside generated code with no per-day arrays or lambdas.
        """
        spark = day_table.sparkSession
        n = partitions or spark.sparkContext.defaultParallelism
        spread = day_table.repartition(n, F.xxhash64("region", "metric", "day"))
        slots = F.explode(F.array(*[F.lit(i) for i in range(SLOTS_PER_DAY)])).alias("slot")
        exploded = spread.select("region", "metric", "station_id", "day", "slot_values", *keep, slots)
        rows = exploded.select("region", "metric", slot_ts(F.col("day"), F.col("slot")).alias("ts"),
                               "station_id",
                               F.try_element_at("slot_values", F.col("slot")).cast("double").alias("value"),
                               *keep)
        if self.start.time() != dt.time(0, 0) or self.end.time() != dt.time(23, 50):
            rows = rows.where(F.col("ts").between(ts_lit(self.start), ts_lit(self.end)))
        return rows

    def dense(self, partitions: int | None = None) -> DataFrame:
        """One row per region, metric and slot: ``(region, metric, ts, station_id, value)``."""
        return self.explode_slots(self.day_slots(), partitions)


def build_grid(readings: DataFrame, stations: DataFrame, start: dt.datetime = GRID_START,
               end: dt.datetime = GRID_END, reported: DataFrame | None = None) -> Grid:
    """Grid over merged ``readings`` (region attached) between inclusive bounds.

    ``reported`` are rows that hold the same stations and metrics as ``readings`` but are cheaper
    to get: merging keeps every key, so the on-grid records before the merge will do.
    """
    sources = source_stations(readings if reported is None else reported, stations)
    in_range = readings.where(F.col("ts").between(ts_lit(start), ts_lit(end)))
    values = in_range.join(sources, ["region", "metric", "station_id"]) \
        .select("region", "metric", "ts", "station_id", "value")
    return Grid(sources=sources, values=values, start=start, end=end)


def time_slice(grid: Grid, from_date: dt.date, to_date: dt.date, metrics: list[str]) -> Grid:
    """The grid restricted to chosen metrics and days; ``to_date`` is included whole."""
    lo = max(grid.start, dt.datetime(from_date.year, from_date.month, from_date.day))
    end_excl = dt.datetime(to_date.year, to_date.month, to_date.day) + dt.timedelta(days=1)
    hi = min(grid.end, end_excl - dt.timedelta(minutes=10))
    sources = grid.sources.where(F.col("metric").isin(list(metrics)))
    values = grid.values.where(F.col("metric").isin(list(metrics))
                               & F.col("ts").between(ts_lit(lo), ts_lit(hi)))
    return Grid(sources=sources, values=values, start=lo, end=hi)


def rolling_mean(grid: Grid, n: int) -> DataFrame:
    """``(region, metric, ts, rolling_mean)`` for every slot: the mean of the values in it and the
    ``n - 1`` slots before it, null if there are none.

    The mean changes only where a value enters the window or leaves it. Running sums are taken over
    these changes alone, and the stretch up to the next change is then written out slot by slot.
    """
    step = F.expr(f"INTERVAL {STEP_MINUTES} MINUTES")
    enter = grid.observed().select("region", "metric", "ts", "value", F.lit(1).alias("n"))
    leave = enter.select("region", "metric", F.timestamp_add("MINUTE", F.lit(n * STEP_MINUTES), "ts").alias("ts"),
                         -F.col("value"), F.lit(-1)).where(F.col("ts") <= ts_lit(grid.end))
    start = grid.sources.select("region", "metric", ts_lit(grid.start), F.lit(0.0), F.lit(0))
    changes = (enter.union(leave).union(start).groupBy("region", "metric", "ts")
               .agg(F.sum("value").alias("value"), F.sum("n").alias("n")))
    in_order = Window.partitionBy("region", "metric").orderBy("ts")
    total, count = F.sum("value").over(in_order), F.sum("n").over(in_order)
    last = F.coalesce(F.lead("ts").over(in_order) - step, ts_lit(grid.end))
    stretches = changes.select("region", "metric", "ts", last.alias("last"),
                               F.when(count > 0, total / count).alias("rolling_mean"))
    tasks = stretches.sparkSession.sparkContext.defaultParallelism
    return (stretches.repartition(tasks, F.xxhash64("region", "metric", "ts"))
            .select("region", "metric", F.explode(F.sequence("ts", "last", step)).alias("ts"), "rolling_mean"))
