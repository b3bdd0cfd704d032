"""Structured Streaming ingestion of delivered measurement records.

Records arrive as files in a landing folder (any batch size, in arrival order). Every micro-batch
is merged into the stored readings table (latest load wins, off-grid records dropped) and the
daily statistics of the station, metric and day keys it touches are recomputed from the stored
readings and upserted. No watermark is used, so arbitrarily late records are still applied.

Restart safety: the stream's checkpoint records which files were committed. A batch that is
replayed after a failure is merged again, and since merging is idempotent (the same winner per
key) the stored tables end up the same, with no lost and no doubled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.functions.grid import on_grid
from firnline.operators.readings import READING_COLUMNS, month_of, read_readings, upsert_readings
from firnline.sources.store import read_slices, upsert

DAILY_KEY = ("station_id", "metric", "day")
DAILY_SLICE = "day_month"

# Parquet bytes of a micro-batch at most. Every batch rewrites the months that it touches, so many
# small ones would write the same months again and again.
BATCH_BYTES = 1 << 30


def daily_station_stats(readings: DataFrame) -> DataFrame:
    """Per station, metric and day of the merged readings: slots, non-null values, mean, min,
    max and the latest load time."""
    return (readings.groupBy("station_id", "metric", F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("n_slots"), F.count("value").alias("n_values"),
                 F.avg("value").alias("mean"), F.min("value").alias("min"),
                 F.max("value").alias("max"), F.max("loaded_at").alias("last_loaded_at")))


def _replace_daily(rows: DataFrame) -> DataFrame:
    """Recomputed days replace stored ones: keep the row computed last for each key."""
    best = F.max(F.struct("computed_at", "n_slots", "n_values", "mean", "min", "max",
                          "last_loaded_at", "day_month"))
    return (rows.groupBy(*DAILY_KEY).agg(best.alias("w"))
            .select(*DAILY_KEY, "w.n_slots", "w.n_values", "w.mean", "w.min", "w.max",
                    "w.last_loaded_at", "w.computed_at", "w.day_month"))


def apply_batch(batch: DataFrame, batch_id: int, stations: DataFrame, readings_path: str,
                daily_path: str | None) -> None:
    """Merge one micro-batch into the stored readings and refresh the days it touches."""
    spark = batch.sparkSession
    upsert_readings(spark, batch, stations, readings_path)
    if daily_path is None:
        return
    touched = (batch.where(on_grid(F.col("ts")))
               .select("station_id", "metric", F.to_date("ts").alias("day")).distinct())
    months = [r[0] for r in touched.select(month_of(F.col("day"))).distinct().collect()]
    if not months:
        return
    current = (read_readings(spark, readings_path, months)
               .withColumn("day", F.to_date("ts"))
               .join(touched, ["station_id", "metric", "day"], "left_semi"))
    fresh = (daily_station_stats(current)
             .withColumn("computed_at", F.lit(batch_id).cast("long"))
             .withColumn("day_month", month_of(F.col("day"))))
    upsert(spark, fresh, daily_path, DAILY_SLICE, (), _replace_daily, months)


def ingest(spark: SparkSession, landing: str, schema, stations: DataFrame, readings_path: str,
           checkpoint: str, daily_path: str | None = None, bytes_per_batch: int = BATCH_BYTES,
           run_until_idle: bool = True):
    """Start the ingestion stream over ``landing``. A micro-batch takes as many of the waiting files as
    ``bytes_per_batch`` allows (one at least), however small they are. With ``run_until_idle`` every file present
    is processed (``availableNow``) and the call returns when done; otherwise the running query
    is returned."""
    source = (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
              .parquet(landing).select(*READING_COLUMNS))
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: apply_batch(df, bid, stations, readings_path, daily_path))
              .option("checkpointLocation", checkpoint))
    if run_until_idle:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    return read_slices(spark, path, DAILY_SLICE).select(
        "station_id", "metric", "day", "n_slots", "n_values", "mean", "min", "max", "last_loaded_at")
