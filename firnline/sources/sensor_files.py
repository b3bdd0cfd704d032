"""Sensor text files: one file per station and metric, 15 preamble lines, then
``dd.MM.yyyy HH:mm:ss;value`` rows with a decimal comma and ``---`` for a missing value.

The parser works on a table of lines ``(path, line_no, line)``. Such a table comes either from
stored line records or from a folder of files (:func:`lines_from_files`), so one Spark plan
parses both; no file is ever read on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREAMBLE_LINES = 15

# <8 digits>-<metric>-<suffix>.csv; the metric starts after the first '-' that is followed by a
# non-digit and runs to the last '-'.
SENSOR_NAME = r"^[0-9]{8}-.+-[^-]*\.csv$"
METRIC_IN_NAME = r"^.*?-([^0-9].*)-[^-]*$"
EIGHT_DIGITS = r"(?<![0-9])([0-9]{8})(?![0-9])"
DATA_TIME = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

DECIMAL = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?$"


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def first_folder(path: Column) -> Column:
    """Text before the first '/' (the delivery a file belongs to); null without a folder."""
    return F.when(path.contains("/"), F.regexp_extract(path, r"^([^/]*)/", 1))


def name_metric(base: Column) -> Column:
    """Metric named in a sensor file name, null when the name is not a sensor file name."""
    metric = F.regexp_extract(base, METRIC_IN_NAME, 1)
    return F.when(base.rlike(SENSOR_NAME) & (F.length(metric) > 0), metric)


def name_station(base: Column) -> Column:
    """First run of exactly eight digits in the name, null when there is none."""
    station = F.regexp_extract(base, EIGHT_DIGITS, 1)
    return F.when(F.length(station) == 8, station)


def parse_wall_clock(text: Column) -> Column:
    """``dd.MM.yyyy HH:mm:ss`` as a zone-less timestamp; null when malformed or impossible.

    Built from the parsed fields, so a time inside a daylight-saving gap is kept as written and
    31 February gives null instead of an error.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, DATA_TIME, i).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), part(6))
    return F.when(text.rlike(DATA_TIME), ts)


def parse_decimal_comma(text: Column) -> Column:
    """Decimal-comma number; ``---``, empty or unparsable text gives null (``NaN`` and the like,
    which a cast alone would accept, too)."""
    return F.when(text.rlike(DECIMAL), F.regexp_replace(text, ",", ".").try_cast("double"))


def _data_lines(lines: DataFrame) -> DataFrame:
    base = base_name(F.col("path"))
    body = F.regexp_replace(F.col("line"), r"\r$", "")
    parts = F.split(body, ";", 2)
    return (lines.where(F.col("line_no") > PREAMBLE_LINES)
            .select("path", F.col("line_no").cast("int").alias("line_no"), "line",
                    name_station(base).alias("station"), name_metric(base).alias("metric"),
                    F.trim(F.element_at(parts, 1)).alias("time_text"),
                    F.trim(F.try_element_at(parts, F.lit(2))).alias("value_text"))
            .where(F.col("metric").isNotNull())
            .withColumn("ts", parse_wall_clock(F.col("time_text"))))


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Typed readings ``(path, line_no, station, metric, ts, value, delivery)`` of every data line
    of a sensor file whose time parses; repeated lines give repeated rows."""
    data = _data_lines(lines)
    return data.where(F.col("ts").isNotNull()).select(
        "path", "line_no", "station", "metric", "ts",
        parse_decimal_comma(F.col("value_text")).alias("value"),
        first_folder(F.col("path")).alias("delivery"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines of sensor files whose time does not parse: ``(path, line_no, line)``."""
    data = _data_lines(lines)
    return (data.where(F.col("ts").isNull() & (F.length(F.trim(F.col("line"))) > 0))
            .select("path", "line_no", "line"))


def lines_from_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """``(path, line_no, line)`` for every file below ``root`` matching ``pattern``.

    Each file is read whole (one station-metric series, bounded by its time span) and split
    into numbered lines inside the task that read it; ``path`` is relative to ``root``.
    """
    root = root.rstrip("/")
    files = (spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern)
             .select(F.col("_metadata.file_path").alias("abs_path"), F.col("value")))
    rel = F.regexp_replace("abs_path", r"^.*?" + re.escape(root) + "/", "")
    return files.select(rel.alias("path"),
                        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line")) \
        .select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def file_catalog(line_paths: DataFrame, listed_paths: DataFrame) -> DataFrame:
    """One row per distinct path seen in line records or in the file catalog, with station and
    metric taken from the file name, and flags for where the path occurs."""
    seen = line_paths.select("path").distinct().withColumn("has_lines", F.lit(True))
    listed = listed_paths.select("path").distinct().withColumn("catalogued", F.lit(True))
    both = seen.join(listed, "path", "full")
    base = base_name(F.col("path"))
    return both.select(
        "path", base.alias("base_name"), name_station(base).alias("station"),
        name_metric(base).alias("metric"), first_folder(F.col("path")).alias("delivery"),
        F.coalesce("has_lines", F.lit(False)).alias("has_lines"),
        F.coalesce("catalogued", F.lit(False)).alias("catalogued"))
