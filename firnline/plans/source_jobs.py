"""Jobs that turn raw inputs (sensor text lines, stored bulletin pages) into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firnline.operators.ratings import dedupe_labels, reconcile
from firnline.plans import common as C
from firnline.session import scratch_path
from firnline.sources import bulletins as B
from firnline.sources import sensor_files as S
from firnline.sources import store
from firnline.sources import tables as T

SENSOR_READING_COLUMNS = ("path", "line_no", "station", "metric", "ts", "value", "delivery")
WIDE_CODES_SCHEMA = ("page_id bigint, date_text string, zone_1 string, zone_2 string, "
                     "zone_3 string, zone_4 string, zone_5 string, zone_6 string")


def sensor_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse sensor text lines into readings (stored partitioned by delivery); lines whose time
    does not parse are written to a quarantine table beside it."""
    lines = T.sensor_lines(spark, folder)
    root = scratch_path(spark, "sensor-ingest")
    readings = S.parse_sensor_lines(lines)
    store.write_table(readings, f"{root}/readings", ["delivery"])
    store.write_table(S.quarantined_lines(lines), f"{root}/quarantine")
    return store.read_stored(spark, f"{root}/readings", readings.schema).select(*SENSOR_READING_COLUMNS)


_SENSOR_NAMES_SQL = """
named AS (
  SELECT path, line_no, line, regexp_extract(path, '([^/]*)$', 1) AS base FROM sensor_lines
),
sensor AS (
  SELECT path, line_no, line, substr(base, 1, 8) AS station,
         regexp_extract(base, '^.*?-([^0-9].*)-[^-]*$', 1) AS metric
  FROM named
  WHERE regexp_full_match(base, '[0-9]{8}-.+-[^-]*\\.csv')
    AND regexp_extract(base, '^.*?-([^0-9].*)-[^-]*$', 1) <> ''
),
split AS (
  SELECT *, regexp_replace(line, '\\r$', '') AS body FROM sensor WHERE line_no > 15
),
fields AS (
  SELECT path, line_no, station, metric,
         trim(CASE WHEN strpos(body, ';') > 0 THEN substr(body, 1, strpos(body, ';') - 1)
                   ELSE body END) AS time_text,
         trim(CASE WHEN strpos(body, ';') > 0 THEN substr(body, strpos(body, ';') + 1) END)
           AS value_text,
         CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 1) END AS delivery
  FROM split
)"""

SENSOR_FILE_INGEST_SQL = "WITH " + _SENSOR_NAMES_SQL + """
SELECT path, line_no::INTEGER AS line_no, station, metric,
       try_strptime(time_text, '%d.%m.%Y %H:%M:%S') AS ts,
       TRY_CAST(replace(value_text, ',', '.') AS DOUBLE) AS value, delivery
FROM fields
WHERE regexp_full_match(time_text, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(time_text, '%d.%m.%Y %H:%M:%S') IS NOT NULL"""


def sensor_file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return S.file_catalog(T.sensor_lines(spark, folder), T.station_files(spark, folder))


SENSOR_FILE_CATALOG_SQL = """
WITH seen AS (SELECT DISTINCT path FROM sensor_lines),
listed AS (SELECT DISTINCT path FROM station_files),
paths AS (
  SELECT path, s.path IS NOT NULL AS has_lines, l.path IS NOT NULL AS catalogued
  FROM seen s FULL JOIN listed l USING (path)
),
named AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS base FROM paths)
SELECT path, base AS base_name,
       nullif(regexp_extract(base, '(?:^|[^0-9])([0-9]{8})(?:[^0-9]|$)', 1), '') AS station,
       CASE WHEN regexp_full_match(base, '[0-9]{8}-.+-[^-]*\\.csv')
            THEN nullif(regexp_extract(base, '^.*?-([^0-9].*)-[^-]*$', 1), '') END AS metric,
       CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 1) END AS delivery,
       has_lines, catalogued
FROM named"""


def bulletin_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Danger levels per page, zone and band from stored bulletins; stored by region."""
    ratings = B.bulletin_ratings(T.bulletin_pages(spark, folder), T.zones(spark, folder))
    path = scratch_path(spark, "bulletin-ratings")
    store.write_table(ratings, path, ["region"])
    return store.read_stored(spark, path, ratings.schema).select(
        "page_id", "url", "date_text", "day", "zone", "region", "band", "level")


def bulletin_sheet_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Where the stored rating export and the bulletin pages it came from agree and differ."""
    pages = B.bulletin_ratings(T.bulletin_pages(spark, folder), T.zones(spark, folder))
    return reconcile(pages, dedupe_labels(C.ratings(spark, folder)))


def ratings_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Wide export of the extracted bulletins: one CSV folder with a header line."""
    wide = B.bulletin_wide(T.bulletin_pages(spark, folder))
    path = scratch_path(spark, "bulletins-csv")
    wide.write.mode("overwrite").option("header", True).csv(path)
    return spark.read.option("header", True).schema(WIDE_CODES_SCHEMA).csv(path)


def archive_links(spark: SparkSession, folder: str) -> DataFrame:
    return B.archive_links(T.bulletin_pages(spark, folder))
