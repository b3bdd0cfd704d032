"""Jobs over merged readings and the regional grid.

Each job takes a session and the folder holding the tables and returns a DataFrame. Jobs whose
product is a stored table write it (partitioned as documented) into the shared checkpoint
folder and return the stored table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firnline.functions.grid import slot_in_day
from firnline.operators import align as A
from firnline.operators import grid as G
from firnline.operators import profile as P
from firnline.operators.correlate import correlation_matrix
from firnline.operators.outages import outages
from firnline.operators.readings import read_readings, upsert_readings
from firnline.plans import common as C
from firnline.session import scratch_path
from firnline.sources import store
from firnline.sources import tables as T

SLICE_FROM = dt.date(2014, 12, 1)
SLICE_TO = dt.date(2015, 3, 31)
SLICE_METRICS = ("HS", "LT")


# --- readings ---------------------------------------------------------------------------------

def readings_merge(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Merge both deliveries into the stored readings table (latest load wins) and return it.

    ``path`` names the stored table; by default a new one is made in the shared scratch folder.
    """
    path = path or scratch_path(spark, "readings")
    upsert_readings(spark, T.measurements(spark, folder), T.stations(spark, folder), path)
    return read_readings(spark, path)


READINGS_MERGE_SQL = "WITH " + C.READINGS_CTE + """
SELECT station_id, metric, ts, value, delivery, loaded_at, reading_id, region FROM readings"""


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When and for how long each station's metric series had no values."""
    return outages(C.readings(spark, folder))


STATION_OUTAGES_SQL = "WITH " + C.READINGS_CTE + """,
bounds AS (SELECT station_id, metric, min(ts) AS lo, max(ts) AS hi FROM readings GROUP BY ALL),
known AS (
  SELECT station_id, metric, ts FROM readings WHERE value IS NOT NULL
  UNION ALL SELECT station_id, metric, lo - INTERVAL 10 MINUTE FROM bounds
  UNION ALL SELECT station_id, metric, hi + INTERVAL 10 MINUTE FROM bounds
),
gaps AS (
  SELECT station_id, metric, ts + INTERVAL 10 MINUTE AS start_ts,
         lead(ts) OVER (PARTITION BY station_id, metric ORDER BY ts) - INTERVAL 10 MINUTE AS end_ts
  FROM known
)
SELECT g.station_id, g.metric, g.start_ts, g.end_ts,
       CAST(date_diff('minute', g.start_ts, g.end_ts) // 10 + 1 AS BIGINT) AS n_slots,
       count(r.ts) AS n_null
FROM gaps g LEFT JOIN readings r
  ON r.station_id = g.station_id AND r.metric = g.metric AND r.value IS NULL
     AND r.ts BETWEEN g.start_ts AND g.end_ts
WHERE g.start_ts <= g.end_ts GROUP BY ALL"""


def common_metrics(spark: SparkSession, folder: str, regions: Sequence[str] | None = None) -> DataFrame:
    return P.common_metrics(C.readings(spark, folder), regions)


COMMON_METRICS_SQL = "WITH " + C.READINGS_CTE + """,
present AS (SELECT DISTINCT metric, region FROM readings
            WHERE region IS NOT NULL AND value IS NOT NULL),
nr AS (SELECT count(DISTINCT region) AS n FROM present)
SELECT metric, count(*)::BIGINT AS n_regions FROM present GROUP BY metric
HAVING count(*) = (SELECT n FROM nr)"""


def approx_metric_quantiles(spark: SparkSession, folder: str,
                            probabilities: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
                            ) -> DataFrame:
    return P.approx_quantiles(C.readings(spark, folder), probabilities)


# --- grid ---------------------------------------------------------------------------------------

def region_grid_build(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 10-minute grid per region and metric, stored partitioned by region."""
    dense = C.grid(spark, folder).dense()
    path = scratch_path(spark, "grid")
    store.write_table(dense, path, ["region"])
    return store.read_stored(spark, path, dense.schema).select("region", "metric", "ts", "station_id", "value")


REGION_GRID_BUILD_SQL = "WITH " + C.GRID_CTE + """
SELECT region, metric, ts, station_id, value FROM grid"""


def time_slice(spark: SparkSession, folder: str, from_date: dt.date = SLICE_FROM,
               to_date: dt.date = SLICE_TO, metrics: Sequence[str] = SLICE_METRICS) -> DataFrame:
    sliced = G.time_slice(C.grid(spark, folder), from_date, to_date, list(metrics))
    return sliced.dense().select("region", "metric", "ts", "value")


TIME_SLICE_SQL = "WITH " + C.GRID_CTE + """
SELECT region, metric, ts, value FROM grid
WHERE metric IN ('HS', 'LT') AND ts >= TIMESTAMP '2014-12-01' AND ts < TIMESTAMP '2015-04-01'"""


def daily_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return P.daily_aggregate(C.grid(spark, folder))


DAILY_AGGREGATE_SQL = "WITH " + C.GRID_CTE + """
SELECT region, metric, CAST(ts AS DATE) AS day, avg(value) AS mean, max(value) AS max,
       min(value) AS min, coalesce(sum(value), 0) AS sum, median(value) AS median,
       count(value)::BIGINT AS n_obs
FROM grid GROUP BY region, metric, CAST(ts AS DATE)"""


def metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.metric_summary(C.grid(spark, folder))


METRIC_SUMMARY_SQL = "WITH " + C.GRID_CTE + """
SELECT region, metric, count(*)::BIGINT AS n_rows, count(value)::BIGINT AS n_values,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM grid GROUP BY region, metric"""


def missing_share(spark: SparkSession, folder: str) -> DataFrame:
    return P.missing_share(C.grid(spark, folder))


MISSING_SHARE_SQL = "WITH " + C.GRID_CTE + """,
per AS (
  SELECT region, metric, NULL::INTEGER AS year, count(*) AS n, count(value) AS p FROM grid
  GROUP BY region, metric
  UNION ALL
  SELECT region, metric, year(ts)::INTEGER AS year, count(*) AS n, count(value) AS p FROM grid
  GROUP BY region, metric, year(ts)
)
SELECT region, metric, year, n::BIGINT AS n_slots, 100.0 * (n - p) / n AS pct_missing,
       100.0 - 100.0 * (n - p) / n AS pct_present
FROM per"""


def drop_sparse_metrics(spark: SparkSession, folder: str, max_missing_pct: float = 50.0) -> DataFrame:
    return P.drop_sparse_metrics(P.missing_share(C.grid(spark, folder)), max_missing_pct)


DROP_SPARSE_METRICS_SQL = "WITH " + C.GRID_CTE + """,
per AS (SELECT region, metric, 100.0 * (count(*) - count(value)) / count(*) AS pct_missing
        FROM grid GROUP BY region, metric)
SELECT region, metric, pct_missing FROM per WHERE pct_missing <= 50"""


def missing_map(spark: SparkSession, folder: str, window_minutes: int = 1440) -> DataFrame:
    return P.missing_map(C.grid(spark, folder), window_minutes)


MISSING_MAP_SQL = "WITH " + C.GRID_CTE + """
SELECT region, metric,
       TIMESTAMP '2008-07-01' + to_minutes(
         (floor(date_diff('minute', TIMESTAMP '2008-07-01', ts) / 1440) * 1440)::BIGINT)
         AS window_start,
       count(*)::BIGINT AS n_slots, (count(*) - count(value)) / count(*) AS missing_share
FROM grid GROUP BY ALL"""


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return P.value_frequencies(C.grid(spark, folder))


VALUE_FREQUENCIES_SQL = "WITH " + C.GRID_CTE + """,
counts AS (SELECT region, metric, value, count(*) AS n FROM grid GROUP BY region, metric, value)
SELECT region, metric, value, n::BIGINT AS n,
       n / sum(n) OVER (PARTITION BY region, metric) AS share
FROM counts"""


def histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    return P.histogram(C.grid(spark, folder), bins)


HISTOGRAM_SQL = "WITH " + C.GRID_CTE + """,
vals AS (SELECT region, metric, value AS v FROM grid WHERE value IS NOT NULL),
bounds AS (SELECT region, metric, min(v) AS lo, max(v) AS hi FROM vals GROUP BY region, metric),
binned AS (
  SELECT v.region, v.metric,
         CASE WHEN b.hi = b.lo THEN 1
              ELSE 1 + len(list_filter(range(1, 20), lambda k: v.v >= b.lo + k * ((b.hi - b.lo) / 20))) END
           AS bin
  FROM vals v JOIN bounds b USING (region, metric)
),
counts AS (SELECT region, metric, bin, count(*) AS n FROM binned GROUP BY ALL),
all_bins AS (SELECT region, metric, lo, hi, unnest(range(1, 21)) AS bin FROM bounds)
SELECT a.region, a.metric, a.bin::INTEGER AS bin,
       a.lo + (a.bin - 1) * ((a.hi - a.lo) / 20) AS lower,
       a.lo + a.bin * ((a.hi - a.lo) / 20) AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM all_bins a LEFT JOIN counts c USING (region, metric, bin)"""


def empty_metric_check(spark: SparkSession, folder: str,
                       metrics: Sequence[str] = P.MODELLED_METRICS) -> DataFrame:
    return P.empty_metric_check(C.grid(spark, folder), metrics)


EMPTY_METRIC_CHECK_SQL = "WITH " + C.GRID_CTE + """,
regions AS (SELECT DISTINCT region FROM sources),
wanted AS (
  SELECT r.region, s.split, m.metric
  FROM regions r,
       (VALUES ('train'), ('test')) AS s(split),
       (VALUES ('N.MengeParsivel'), ('N'), ('SW'), ('GS'), ('LT'), ('HS'), ('TS.100'),
               ('WG.Boe'), ('TS.080'), ('LF')) AS m(metric)
),
have AS (
  SELECT DISTINCT region, metric,
         CASE WHEN ts < TIMESTAMP '2017-08-01' THEN 'train' ELSE 'test' END AS split
  FROM grid WHERE value IS NOT NULL
)
SELECT w.region, w.split, w.metric FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.region = w.region AND h.split = w.split
                  AND h.metric = w.metric)"""


def series_head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return P.series_head(C.grid(spark, folder), n)


SERIES_HEAD_SQL = "WITH " + C.GRID_CTE + """,
numbered AS (SELECT region, metric, ts, value,
                    row_number() OVER (PARTITION BY region, metric ORDER BY ts) AS rn FROM grid)
SELECT region, metric, ts, value, rn::INTEGER AS rn FROM numbered WHERE rn <= 5"""


def correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_matrix(C.grid(spark, folder))


CORRELATION_MATRIX_SQL = "WITH " + C.GRID_CTE + """,
pairs AS (
  SELECT a.region, a.metric AS metric_a, b.metric AS metric_b
  FROM sources a JOIN sources b ON a.region = b.region AND a.metric < b.metric
),
obs AS (SELECT region, metric, ts, value FROM grid WHERE value IS NOT NULL),
joined AS (
  SELECT p.region, p.metric_a, p.metric_b, x.value AS va, y.value AS vb
  FROM pairs p
  JOIN obs x ON x.region = p.region AND x.metric = p.metric_a
  JOIN obs y ON y.region = p.region AND y.metric = p.metric_b AND y.ts = x.ts
),
stats AS (
  SELECT region, metric_a, metric_b, count(*) AS n,
         regr_sxy(vb, va) / nullif(sqrt(regr_sxx(vb, va) * regr_syy(vb, va)), 0) AS r
  FROM joined GROUP BY ALL
)
SELECT p.region, p.metric_a, p.metric_b, coalesce(s.n, 0)::BIGINT AS n,
       CASE WHEN s.r IS NOT NULL THEN greatest(-1.0, least(1.0, s.r)) END AS r
FROM pairs p LEFT JOIN stats s USING (region, metric_a, metric_b)"""


def cumulative_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running total per series in time order; null slots keep a null total.

    The total only changes at observed slots, so it is computed on the sparse observed values:
    daily totals are accumulated over days (one short series per metric), the running sum
    within a day is a window over that day's few observations, and the result is attached to
    the day calendar as a slot -> (value, total) map before the slots are generated. No window
    ever runs over the dense grid or holds a whole series.
    """
    grid = C.grid(spark, folder)
    obs = (grid.observed()
           .select("region", "metric", F.to_date("ts").alias("day"),
                   slot_in_day(F.col("ts")).alias("slot"), "value"))
    day_totals = obs.groupBy("region", "metric", "day").agg(F.sum("value").alias("day_total"))
    before = Window.partitionBy("region", "metric").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = day_totals.withColumn("carried", F.coalesce(F.sum("day_total").over(before), F.lit(0.0)))
    within = Window.partitionBy("region", "metric", "day").orderBy("slot") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (obs.join(carried.select("region", "metric", "day", "carried"), ["region", "metric", "day"])
              .withColumn("total", F.col("carried") + F.sum("value").over(within))
              .groupBy("region", "metric", "day")
              .agg(F.map_from_entries(F.collect_list(F.struct("slot", "total"))).alias("slot_totals")))
    days = grid.day_slots().join(totals, ["region", "metric", "day"], "left")
    slots = grid.explode_slots(days, keep=("day", "slot_totals"))
    cum = F.try_element_at("slot_totals", slot_in_day(F.col("ts")))
    return slots.select("region", "metric", "ts", "value",
                        F.when(F.col("value").isNotNull(), cum).alias("cum_sum"))


CUMULATIVE_SUM_SQL = "WITH " + C.GRID_CTE + """
SELECT region, metric, ts, value,
       CASE WHEN value IS NOT NULL THEN
         sum(value) OVER (PARTITION BY region, metric ORDER BY ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_sum
FROM grid"""


def rolling_mean_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Trailing mean over the last ``n`` slots of each sliced series (one value suffices)."""
    if n not in (10, 50, 100, 1000):
        raise ValueError("n must be one of 10, 50, 100, 1000")
    sliced = G.time_slice(C.grid(spark, folder), SLICE_FROM, SLICE_TO, list(SLICE_METRICS))
    return G.rolling_mean(sliced, n).select("region", "metric", "ts", F.lit(n).alias("n"), "rolling_mean")


ROLLING_MEAN_ROWS_SQL = "WITH " + C.GRID_CTE + """,
sliced AS (SELECT region, metric, ts, value FROM grid
           WHERE metric IN ('HS', 'LT') AND ts >= TIMESTAMP '2014-12-01'
             AND ts < TIMESTAMP '2015-04-01')
SELECT region, metric, ts, 10 AS n,
       avg(value) OVER (PARTITION BY region, metric ORDER BY ts
                        ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM sliced"""



# --- one station ----------------------------------------------------------------------------------

DEFAULT_STATION = "00007350"


def station_align(spark: SparkSession, folder: str, station: str = DEFAULT_STATION) -> DataFrame:
    """The station's metric series side by side on its timestamps, columns sorted by name."""
    return A.station_align(C.readings(spark, folder), station)[0]


def melt_metrics(spark: SparkSession, folder: str, station: str = DEFAULT_STATION) -> DataFrame:
    """The aligned station table back in long form, missing values kept."""
    aligned, metrics = A.station_align(C.readings(spark, folder), station)
    return A.melt_metrics(aligned, metrics)


MELT_METRICS_SQL = "WITH " + C.READINGS_CTE + """,
st_rows AS (SELECT ts, metric, value FROM readings WHERE station_id = '00007350'),
times AS (SELECT DISTINCT ts FROM st_rows),
names AS (SELECT DISTINCT metric FROM st_rows)
SELECT '00007350' AS station_id, t.ts, n.metric, r.value
FROM times t CROSS JOIN names n
LEFT JOIN st_rows r ON r.ts = t.ts AND r.metric = n.metric"""
