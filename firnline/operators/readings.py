"""Merging delivered measurement records into one clean readings table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.functions.grid import on_grid
from firnline.sources.store import read_slices, upsert
from firnline.sources.tables import station_regions

READING_KEY = ("station_id", "metric", "ts")
READING_COLUMNS = ("station_id", "metric", "ts", "value", "delivery", "loaded_at", "reading_id")


def latest_per_key(records: DataFrame) -> DataFrame:
    """One row per (station_id, metric, ts): the latest ``loaded_at`` wins, ties to the greatest
    ``reading_id``; exact repeats therefore count once and a null winner value stays null.

    Expressed as ``max`` over a struct whose leading fields are the ordering, so Spark
    aggregates partially before the shuffle instead of sorting whole groups.
    """
    best = F.max(F.struct("loaded_at", "reading_id", "value", "delivery")).alias("w")
    return (records.groupBy(*READING_KEY).agg(best)
            .select(*READING_KEY, "w.value", "w.delivery", "w.loaded_at", "w.reading_id"))


def with_region(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach the lower-case, trimmed region of each station (null when unknown)."""
    regions = station_regions(stations).select("station_id", "region")
    return readings.join(regions, "station_id", "left")


def merge_readings(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean readings: on-grid rows only, one winner per key, region attached."""
    on = measurements.where(on_grid(F.col("ts"))).select(*READING_COLUMNS)
    return with_region(latest_per_key(on), stations).select(*READING_COLUMNS, "region")


# Stored readings are sliced by month of ts, so that an upsert of late or corrected rows rewrites
# only the months it touches, and partitioned by delivery within. A correction may arrive in
# another delivery than the row that it replaces.
STORED_SLICE = "ts_month"
STORED_PARTITIONS = ("delivery",)


def month_of(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def _resolve_stored(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("loaded_at", "reading_id", "value", "delivery", "region", "ts_month"))
    return (rows.groupBy(*READING_KEY).agg(best.alias("w"))
            .select(*READING_KEY, "w.value", "w.delivery", "w.loaded_at", "w.reading_id",
                    "w.region", "w.ts_month"))


def upsert_readings(spark: SparkSession, records: DataFrame, stations: DataFrame,
                    path: str) -> None:
    """Merge a batch of delivered records into the stored readings table at ``path``.

    Off-grid records are dropped, and the rest is reduced to one winner per key together with what
    is stored for the months it touches. Merging batches one after another gives the same table as
    merging everything at once.
    """
    batch = (with_region(records.where(on_grid(F.col("ts"))).select(*READING_COLUMNS), stations)
             .select(*READING_COLUMNS, "region").withColumn("ts_month", month_of(F.col("ts"))))
    upsert(spark, batch, path, STORED_SLICE, STORED_PARTITIONS, _resolve_stored)


def read_readings(spark: SparkSession, path: str, months: Sequence[str] | None = None) -> DataFrame:
    """The stored readings table in its public column order, or only some months of it."""
    return read_slices(spark, path, STORED_SLICE, months).select(*READING_COLUMNS, "region")
