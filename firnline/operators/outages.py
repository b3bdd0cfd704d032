"""Outages of station series: unbroken runs of missing 10-minute slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnline.functions.grid import STEP_MINUTES, minutes_between


def outages(readings: DataFrame) -> DataFrame:
    """``(station_id, metric, start_ts, end_ts, n_slots, n_null)`` of every longest run of slots
    without a value between a series' first and last row.

    ``readings`` holds one row per station, metric and slot. A run ends before the next value or
    at the last row, so one ordered pass over each series finds them without listing the slots.
    A series has at most as many rows as its time span has slots, however many records arrive.
    """
    series = Window.partitionBy("station_id", "metric").orderBy("ts")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    known = F.col("value").isNotNull()
    rows = readings.select(
        "station_id", "metric", "ts", known.alias("known"),
        F.first("ts").over(series).alias("first_ts"),
        F.lead("ts").over(series).isNull().alias("is_last"),
        F.last(F.when(known, F.col("ts")), ignorenulls=True).over(earlier).alias("seen_ts"),
        F.count(F.when(~known, 1)).over(series).alias("nulls"))
    # nulls up to the last value, carried forward to the row that closes the run
    rows = rows.withColumn("nulls_before", F.coalesce(
        F.last(F.when(F.col("known"), F.col("nulls")), ignorenulls=True).over(earlier), F.lit(0)))
    step = lambda n, ts: F.timestamp_add("MINUTE", F.lit(n * STEP_MINUTES), ts)
    runs = rows.where("known OR is_last").select(
        "station_id", "metric", F.coalesce(step(1, F.col("seen_ts")), "first_ts").alias("start_ts"),
        F.when(F.col("known"), step(-1, F.col("ts"))).otherwise(F.col("ts")).alias("end_ts"),
        (F.col("nulls") - F.col("nulls_before")).alias("n_null"))
    slots = (minutes_between(F.col("start_ts"), F.col("end_ts")) / STEP_MINUTES + 1).cast("long")
    return runs.where("start_ts <= end_ts").select(
        "station_id", "metric", "start_ts", "end_ts", slots.alias("n_slots"), "n_null")
