"""Physical shape of the grid plans: the dense expansion and the stored-table writes."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from firnline.operators import grid as G
from firnline.plans import common as C
from firnline.sources import store


def test_slot_expansion_runs_in_the_requested_number_of_tasks(spark, small):
    # The day table is small next to its 144-fold expansion, so the expansion asks for its own
    # task count; every requested task must produce slot rows.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dense = C.grid(spark, small).dense(partitions=n)
    used = dense.select(F.spark_partition_id().alias("p")).distinct().count()
    assert used == n


def test_slot_expansion_is_whole_and_in_bounds(spark, small):
    grid = C.grid(spark, small)
    dense = grid.dense(partitions=3)
    n_series = grid.sources.count()
    per_series = int((grid.end - grid.start).total_seconds() // 600) + 1
    assert dense.count() == n_series * per_series
    bounds = dense.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    assert (bounds["lo"], bounds["hi"]) == (grid.start, grid.end)


def test_partial_day_bounds_cut_the_expansion(spark, small):
    grid = C.grid(spark, small)
    cut = G.Grid(grid.sources, grid.values, dt.datetime(2014, 1, 1, 3, 20),
                 dt.datetime(2014, 1, 2, 0, 10))
    dense = cut.dense(partitions=2)
    slots = int((cut.end - cut.start).total_seconds() // 600) + 1
    assert dense.count() == grid.sources.count() * slots


def test_balanced_write_gives_few_files_per_partition(spark):
    # 40 small partition values spread over 8 input tasks: a plain partitioned write leaves a
    # file per task and value, a balanced one about one file per value.
    rows = spark.range(0, 4000, 1, 8).select((F.col("id") % 40).alias("month"), F.col("id").alias("v"))
    root = tempfile.mkdtemp(prefix="firnline-balanced-")
    store.write_table(rows, f"{root}/t", ["month"], balanced=True)
    files = [f for d, _, fs in os.walk(f"{root}/t") for f in fs if f.endswith(".parquet")]
    assert len(files) <= 2 * 40
    assert store.read_stored(spark, f"{root}/t").count() == 4000


@pytest.mark.parametrize("n", [1, 10, 50, 1000])
def test_rolling_mean_equals_a_window_over_all_slots(spark, n):
    rng = np.random.default_rng(n)
    start, slots = dt.datetime(2015, 1, 1), 400
    times = [start + i * dt.timedelta(minutes=10) for i in range(slots)]
    series = {"HS": [float(v) if rng.random() < .2 else None for v in rng.normal(size=slots)], "hs": [None] * slots}
    rows = [("r", name, t, "1", v) for name, values in series.items() for t, v in zip(times, values)
            if v is not None or rng.random() < .3]
    grid = G.Grid(spark.createDataFrame([("r", name, "1") for name in series], "region string, metric string, station_id string"),
                  spark.createDataFrame(rows, "region string, metric string, ts timestamp_ntz, station_id string, value double"),
                  times[0], times[-1])
    got = {(r.metric, r.ts): r.rolling_mean for r in G.rolling_mean(grid, n).collect()}
    assert len(got) == 2 * slots == G.rolling_mean(grid, n).count()
    for name, values in series.items():
        for i, t in enumerate(times):
            inside = [v for v in values[max(0, i - n + 1):i + 1] if v is not None]
            assert got[name, t] == (pytest.approx(np.mean(inside), abs=1e-9) if inside else None)
