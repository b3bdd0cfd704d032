"""One station's metric series side by side, and back to long rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_metrics(readings: DataFrame, station_id: str) -> list[str]:
    """The station's metric names in code-point order (case kept; a short list)."""
    return sorted(r["metric"] for r in readings.where(F.col("station_id") == station_id)
                  .select("metric").distinct().collect())


def column_names(metrics: Sequence[str]) -> list[str]:
    """Names that stay distinct when case is ignored."""
    seen: Counter[str] = Counter()
    names = []
    for metric in metrics:
        seen[metric.lower()] += 1
        n = seen[metric.lower()]
        names.append(metric if n == 1 else f"{metric}~{n}")
    return names


def station_align(readings: DataFrame, station_id: str, anchor_metric: str | None = None
                  ) -> tuple[DataFrame, list[str]]:
    """``(station_id, ts, <metric>…)`` with one column per metric, sorted by name, on every
    timestamp the station reported (or only those of ``anchor_metric``).

    Rows are grouped by timestamp, which spreads even a station holding a large share of all
    readings over every task. Names that differ only by case (``LT``, ``Lt``) are distinct
    metrics, but Spark would take their columns for one: the second gets the suffix ``~2``, and so
    on. The metric of each column is returned beside the table.
    """
    rows = readings.where(F.col("station_id") == station_id).select("ts", "metric", "value")
    metrics = station_metrics(readings, station_id)
    wide = (rows.groupBy("ts").pivot("metric", metrics).agg(F.first("value"))
            .toDF("ts", *[f"m{i}" for i in range(len(metrics))]))
    if anchor_metric is not None:
        anchor = rows.where(F.col("metric") == anchor_metric).select("ts").distinct()
        wide = wide.join(anchor, "ts", "left_semi")
    aligned = wide.select(F.lit(station_id).alias("station_id"), "ts",
                          *[F.col(f"m{i}") for i in range(len(metrics))])
    return aligned.toDF("station_id", "ts", *column_names(metrics)), metrics


def melt_metrics(aligned: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Long rows ``(station_id, ts, metric, value)`` from an aligned table; missing values are
    kept as null rows. Metric columns are addressed by position, so names differing only by
    case stay apart."""
    positional = aligned.toDF("station_id", "ts", *[f"m{i}" for i in range(len(metrics))])
    cells = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"m{i}").cast("double").alias("value"))
        for i, m in enumerate(metrics)])).alias("c")
    return positional.select("station_id", "ts", cells).select("station_id", "ts", "c.metric", "c.value")
