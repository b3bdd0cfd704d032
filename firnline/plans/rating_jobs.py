"""Jobs over the stored rating export: long ratings, labels and distribution reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from firnline.functions.grid import CUTOFF
from firnline.operators import ratings as R
from firnline.plans import common as C
from firnline.session import scratch_path
from firnline.sources import store
from firnline.sources import tables as T

RATING_COLUMNS = ("seq", "zone", "band", "day", "region", "level", "year", "season")


def rating_sheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Long ratings from the wide export, stored partitioned by region."""
    ratings = C.ratings(spark, folder)
    path = scratch_path(spark, "ratings")
    store.write_table(ratings, path, ["region"])
    return store.read_stored(spark, path, ratings.schema).select(*RATING_COLUMNS)


RATING_SHEET_INGEST_SQL = "WITH " + C.RATINGS_CTE + """
SELECT seq, zone, band, day, region, level, year, season FROM ratings_full"""


def select_target(spark: SparkSession, folder: str, band: int = 1) -> DataFrame:
    return R.select_target(C.ratings(spark, folder), band)


SELECT_TARGET_SQL = "WITH " + C.RATINGS_CTE + """
SELECT region, day, seq, level FROM ratings_full WHERE band = 1 AND day IS NOT NULL"""


def temporal_split(spark: SparkSession, folder: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return R.temporal_split(C.ratings(spark, folder), cutoff)


TEMPORAL_SPLIT_SQL = "WITH " + C.RATINGS_CTE + """
SELECT seq, zone, band, day,
       CASE WHEN day < DATE '2017-08-01' THEN 'train' ELSE 'test' END AS split
FROM ratings_full WHERE day IS NOT NULL"""


def dedupe_labels(spark: SparkSession, folder: str) -> DataFrame:
    return R.dedupe_labels(C.ratings(spark, folder))


DEDUPE_LABELS_SQL = "WITH " + C.RATINGS_CTE + """,
numbered AS (
  SELECT region, band, day, level, seq,
         row_number() OVER (PARTITION BY region, band, day ORDER BY seq) AS k,
         count(*) OVER (PARTITION BY region, band, day) AS n_repeats
  FROM ratings_full WHERE day IS NOT NULL
)
SELECT region, band, day, level, seq, n_repeats::BIGINT AS n_repeats FROM numbered WHERE k = 1"""


def band_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return R.band_agreement(T.rating_sheet(spark, folder), T.zones(spark, folder))


_SHEET_BANDS_SQL = """
cells AS (
  SELECT z.zone, z.cell
  FROM rating_sheet,
       LATERAL (VALUES (1, zone_1), (2, zone_2), (3, zone_3),
                       (4, zone_4), (5, zone_5), (6, zone_6)) AS z(zone, cell)
  WHERE z.cell IS NOT NULL
),
coded AS (
  SELECT zone, CASE WHEN length(cell) > 3 THEN substr(cell, 1, length(cell) - 3) ELSE cell END AS code
  FROM cells
),
bands AS (
  SELECT zone, nullif(substr(code, 1, 1), '') AS upper, nullif(substr(code, 2, 1), '') AS lower
  FROM coded
)"""

BAND_AGREEMENT_SQL = "WITH " + _SHEET_BANDS_SQL + """
SELECT b.zone::INTEGER AS zone, z.region, count(*)::BIGINT AS n,
       100.0 * count(*) FILTER (WHERE b.upper = b.lower) / count(*) AS pct_equal
FROM bands b LEFT JOIN zones z ON z.zone = b.zone
GROUP BY b.zone, z.region"""


def band_difference(spark: SparkSession, folder: str) -> DataFrame:
    return R.band_difference(T.rating_sheet(spark, folder), T.zones(spark, folder))


BAND_DIFFERENCE_SQL = "WITH " + _SHEET_BANDS_SQL + """,
diffs AS (
  SELECT zone, CAST(upper AS INTEGER) - CAST(lower AS INTEGER) AS diff FROM bands
  WHERE regexp_full_match(upper, '[0-9]') AND regexp_full_match(lower, '[0-9]')
),
totals AS (SELECT zone, count(*) AS total FROM diffs GROUP BY zone),
seen AS (SELECT DISTINCT diff FROM diffs),
counts AS (SELECT zone, diff, count(*) AS n FROM diffs GROUP BY zone, diff)
SELECT t.zone::INTEGER AS zone, s.diff::INTEGER AS diff, coalesce(c.n, 0)::BIGINT AS n,
       round_even(100.0 * coalesce(c.n, 0) / t.total, 2) AS pct
FROM totals t CROSS JOIN seen s LEFT JOIN counts c ON c.zone = t.zone AND c.diff = s.diff"""


def level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.level_counts(C.ratings(spark, folder))


LEVEL_COUNTS_SQL = "WITH " + C.RATINGS_CTE + """
SELECT region, year, band, level, count(*)::BIGINT AS n FROM ratings_full
WHERE day IS NOT NULL AND level IS NOT NULL GROUP BY ALL"""


def level_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return R.level_crosstab(C.ratings(spark, folder))


LEVEL_CROSSTAB_SQL = "WITH " + C.RATINGS_CTE + """,
b1 AS (SELECT * FROM ratings_full WHERE band = 1 AND day IS NOT NULL AND level IS NOT NULL),
per AS (
  SELECT region, NULL::INTEGER AS year, level FROM b1
  UNION ALL
  SELECT region, year, level FROM b1 WHERE year > 2008
)
SELECT region, year,
       count(*) FILTER (WHERE level = 1)::BIGINT AS level_1,
       count(*) FILTER (WHERE level = 2)::BIGINT AS level_2,
       count(*) FILTER (WHERE level = 3)::BIGINT AS level_3,
       count(*) FILTER (WHERE level = 4)::BIGINT AS level_4,
       count(*) FILTER (WHERE level = 5)::BIGINT AS level_5
FROM per GROUP BY region, year"""


def level_shares(spark: SparkSession, folder: str) -> DataFrame:
    return R.level_shares(C.ratings(spark, folder))


LEVEL_SHARES_SQL = "WITH " + C.RATINGS_CTE + """,
b1 AS (SELECT * FROM ratings_full
       WHERE band = 1 AND day IS NOT NULL AND level IS NOT NULL AND year > 2008),
levels AS (SELECT DISTINCT level FROM b1),
totals AS (SELECT region, year, count(*) AS total FROM b1 GROUP BY ALL),
counts AS (SELECT region, year, level, count(*) AS n FROM b1 GROUP BY ALL)
SELECT t.region, t.year::INTEGER AS year, l.level::INTEGER AS level,
       coalesce(c.n, 0)::BIGINT AS n, coalesce(c.n, 0) / t.total AS share
FROM totals t CROSS JOIN levels l
LEFT JOIN counts c ON c.region = t.region AND c.year = t.year AND c.level = l.level"""


def rolling_mean_days(spark: SparkSession, folder: str, days: int = 10) -> DataFrame:
    return R.rolling_mean_days(C.ratings(spark, folder), days)


ROLLING_MEAN_DAYS_SQL = "WITH " + C.RATINGS_CTE + """,
known AS (SELECT * FROM ratings_full
          WHERE day IS NOT NULL AND level IS NOT NULL AND season IS NOT NULL),
all_days AS (SELECT DISTINCT season, band, day FROM known),
region_days AS (SELECT DISTINCT season, region, band, day FROM known)
SELECT d.season, NULL AS region, d.band, d.day, avg(k.level) AS mean_level, count(*)::BIGINT AS n
FROM all_days d JOIN known k
  ON k.season = d.season AND k.band = d.band AND k.day > d.day - 10 AND k.day <= d.day
GROUP BY d.season, d.band, d.day
UNION ALL
SELECT d.season, d.region, d.band, d.day, avg(k.level), count(*)::BIGINT
FROM region_days d JOIN known k
  ON k.season = d.season AND k.region IS NOT DISTINCT FROM d.region AND k.band = d.band
 AND k.day > d.day - 10 AND k.day <= d.day
GROUP BY d.season, d.region, d.band, d.day"""
