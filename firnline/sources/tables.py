"""Readers for the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("measurements", "stations", "station_files", "sensor_lines", "bulletin_pages",
          "rating_sheet", "zones")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "measurements")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def station_regions(stations_df: DataFrame) -> DataFrame:
    """``(station_id, region, station_rank)`` with the region normalised to lower case, trimmed.

    Stations whose region is null keep a null region.
    """
    return stations_df.select(
        "station_id",
        F.lower(F.trim(F.col("region"))).alias("region"),
        "station_rank",
    )


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zones")


def rating_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_sheet")


def bulletin_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bulletin_pages")


def sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_lines")


def station_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_files")
