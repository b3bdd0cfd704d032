"""Shared inputs of the jobs: merged readings, the regional grid, ratings and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.functions.grid import GRID_END, GRID_START, on_grid
from firnline.operators.grid import Grid, build_grid
from firnline.operators.ratings import band1_labels, dedupe_labels, ratings_from_sheet
from firnline.operators.readings import merge_readings
from firnline.sources import tables as T


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Merged readings of both deliveries (one row per station, metric and slot)."""
    return merge_readings(T.measurements(spark, folder), T.stations(spark, folder))


def grid(spark: SparkSession, folder: str, start: dt.datetime = GRID_START,
         end: dt.datetime = GRID_END) -> Grid:
    records = T.measurements(spark, folder)
    return build_grid(readings(spark, folder), T.stations(spark, folder), start, end,
                      reported=records.where(on_grid(F.col("ts"))))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings_from_sheet(T.rating_sheet(spark, folder), T.zones(spark, folder))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """``(region, day, label)``: first band-1 rating per region and day, known levels only."""
    return band1_labels(dedupe_labels(ratings(spark, folder)))


# --- SQL building blocks of the reference queries (DuckDB dialect) -----------------------------
# The reference SQL states each result directly from the stored tables, with the dense grid
# generated slot by slot, so that it checks the sparse Spark plans independently.

READINGS_CTE = """
on_grid AS (
  SELECT * FROM measurements
  WHERE minute(ts) % 10 = 0 AND ts = date_trunc('minute', ts)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, metric, ts
                               ORDER BY loaded_at DESC, reading_id DESC) AS rn
  FROM on_grid
),
st AS (SELECT station_id, lower(trim(region)) AS region, station_rank FROM stations),
readings AS (
  SELECT r.station_id, r.metric, r.ts, r.value, r.delivery, r.loaded_at, r.reading_id, st.region
  FROM ranked r LEFT JOIN st USING (station_id)
  WHERE r.rn = 1
)"""

GRID_CTE = READINGS_CTE + """,
candidates AS (
  SELECT st.region, d.metric, d.station_id,
         row_number() OVER (PARTITION BY st.region, d.metric
                            ORDER BY st.station_rank, d.station_id) AS pick
  FROM (SELECT DISTINCT station_id, metric FROM readings) d JOIN st USING (station_id)
  WHERE st.region IS NOT NULL
),
sources AS (SELECT region, metric, station_id FROM candidates WHERE pick = 1),
slots AS (
  SELECT unnest(generate_series(TIMESTAMP '2008-07-01 00:00:00', TIMESTAMP '2019-06-30 23:50:00',
                                INTERVAL 10 MINUTE)) AS ts
),
grid AS (
  SELECT s.region, s.metric, t.ts, s.station_id, r.value
  FROM sources s CROSS JOIN slots t
  LEFT JOIN readings r ON r.station_id = s.station_id AND r.metric = s.metric AND r.ts = t.ts
)"""

RATINGS_CTE = """
cells AS (
  SELECT row_id, date_text, z.zone, z.cell
  FROM rating_sheet,
       LATERAL (VALUES (1, zone_1), (2, zone_2), (3, zone_3),
                       (4, zone_4), (5, zone_5), (6, zone_6)) AS z(zone, cell)
  WHERE z.cell IS NOT NULL
),
coded AS (
  SELECT row_id, date_text, zone,
         CASE WHEN length(cell) > 3 THEN substr(cell, 1, length(cell) - 3) ELSE cell END AS code
  FROM cells
),
banded AS (
  SELECT c.row_id, c.date_text, c.zone, b.band,
         CASE WHEN regexp_full_match(substr(c.code, b.band, 1), '[0-9]')
              THEN CAST(substr(c.code, b.band, 1) AS INTEGER) END AS level
  FROM coded c, (VALUES (1), (2)) AS b(band)
),
ratings AS (
  SELECT b.row_id AS seq, b.zone, b.band,
         CAST(try_strptime(b.date_text, '%d.%m.%Y') AS DATE) AS day,
         z.region, b.level
  FROM banded b LEFT JOIN zones z ON z.zone = b.zone
  WHERE b.level IS DISTINCT FROM 0
),
ratings_full AS (
  SELECT *, year(day) AS year,
         CASE WHEN day IS NOT NULL THEN
           1 + greatest(0, least(10, year(day) - 2008
                                    + CASE WHEN day > make_date(year(day), 8, 1) THEN 1 ELSE 0 END))
         END AS season
  FROM ratings
)"""

LABELS_CTE = RATINGS_CTE + """,
first_rating AS (
  SELECT region, band, day, level, seq,
         row_number() OVER (PARTITION BY region, band, day ORDER BY seq) AS k
  FROM ratings_full WHERE day IS NOT NULL
),
labels AS (
  SELECT region, day, level AS label FROM first_rating
  WHERE k = 1 AND band = 1 AND level IS NOT NULL
)"""
