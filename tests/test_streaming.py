"""Stored readings: batch upserts and the restartable stream reach the one-shot merge."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from firnline.operators.readings import merge_readings, read_readings, upsert_readings
from firnline.sources import tables as T
from firnline.streaming import readings as R

SCHEMA = ("reading_id bigint, station_id string, metric string, ts timestamp_ntz, value double, "
          "delivery string, loaded_at timestamp_ntz")


def _records():
    # made-up delivery records for the test: late rows, a correction, a repeat, off-grid times
    t = dt.datetime
    return [
        (1, "00000001", "HS", t(2014, 1, 1, 0, 0), 10.0, "weather_data", t(2014, 1, 1, 0, 5)),
        (2, "00000001", "HS", t(2014, 1, 1, 0, 10), None, "weather_data", t(2014, 1, 1, 0, 15)),
        (3, "00000001", "HS", t(2014, 1, 1, 0, 13), 1.0, "weather_data", t(2014, 1, 1, 0, 16)),
        (4, "00000001", "Hs", t(2014, 1, 1, 0, 0), 7.0, "weather_data", t(2014, 1, 1, 0, 20)),
        (1, "00000001", "HS", t(2014, 1, 1, 0, 0), 10.0, "weather_data", t(2014, 1, 1, 0, 5)),
        (5, "00000001", "HS", t(2014, 1, 1, 0, 0), 11.5, "weather_data", t(2014, 3, 1, 0, 0)),
        (6, "00000002", "LT", t(2011, 5, 1, 12, 0), -2.0, "weather_data_before_2012", t(2014, 3, 2, 0, 0)),
        (7, "00000002", "LT", t(2011, 5, 1, 12, 0, 30), -3.0, "weather_data_before_2012", t(2014, 3, 3, 0, 0)),
        (8, "00000002", "LT", t(2011, 5, 1, 12, 10), None, "weather_data_before_2012", t(2014, 3, 4, 0, 0)),
    ]


def _stations(spark):
    return spark.createDataFrame([("00000001", " Allgaeu ", 1), ("00000002", None, 2)],
                                 "station_id string, region string, station_rank int")


def test_merge_rules(spark):
    m = merge_readings(spark.createDataFrame(_records(), SCHEMA), _stations(spark))
    got = {(r.station_id, r.metric, r.ts): r for r in m.collect()}
    assert len(got) == 5
    first = got[("00000001", "HS", dt.datetime(2014, 1, 1, 0, 0))]
    assert first.value == 11.5 and first.reading_id == 5 and first.region == "allgaeu"
    assert got[("00000001", "HS", dt.datetime(2014, 1, 1, 0, 10))].value is None
    assert ("00000001", "Hs", dt.datetime(2014, 1, 1, 0, 0)) in got
    assert got[("00000002", "LT", dt.datetime(2011, 5, 1, 12, 0))].region is None


def test_upsert_in_batches_equals_one_merge(spark, small):
    records = T.measurements(spark, small)
    stations = T.stations(spark, small)
    cut = records.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    path = tempfile.mkdtemp(prefix="firnline-upsert-") + "/readings"
    upsert_readings(spark, records.where(F.col("loaded_at") <= cut), stations, path)
    upsert_readings(spark, records.where(F.col("loaded_at") > cut), stations, path)
    stored = read_readings(spark, path)
    once = merge_readings(records, stations)
    assert stored.exceptAll(once).count() == 0 and once.exceptAll(stored).count() == 0


def test_stream_restart_gives_the_merge(spark):
    root = tempfile.mkdtemp(prefix="firnline-stream-")
    landing, readings, daily, ckpt = (f"{root}/landing", f"{root}/readings", f"{root}/daily",
                                      f"{root}/checkpoint")
    rows = _records()
    stations = _stations(spark)
    schema = spark.createDataFrame([], SCHEMA).schema
    for part in (rows[:3], rows[3:5]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    R.ingest(spark, landing, schema, stations, readings, ckpt, daily)
    # the job stops here; later deliveries arrive and the job restarts from its checkpoint
    for part in (rows[5:7], rows[7:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    R.ingest(spark, landing, schema, stations, readings, ckpt, daily)
    stored = read_readings(spark, readings)
    once = merge_readings(spark.createDataFrame(rows, SCHEMA), stations)
    assert stored.exceptAll(once).count() == 0 and once.exceptAll(stored).count() == 0
    days = {(r.station_id, r.metric, r.day): r for r in R.read_daily(spark, daily).collect()}
    hs = days[("00000001", "HS", dt.date(2014, 1, 1))]
    assert (hs.n_slots, hs.n_values, hs.mean) == (2, 1, 11.5)
    assert hs.last_loaded_at == dt.datetime(2014, 3, 1)
    assert days[("00000002", "LT", dt.date(2011, 5, 1))].n_values == 1


def test_many_small_files_are_merged_at_once(spark):
    root = tempfile.mkdtemp(prefix="firnline-small-files-")
    rows, stations = _records(), _stations(spark)
    records = spark.createDataFrame(rows, SCHEMA)
    records.repartition(len(rows), "reading_id", "ts").write.option("maxRecordsPerFile", 1).parquet(f"{root}/landing")
    R.ingest(spark, f"{root}/landing", records.schema, stations, f"{root}/readings", f"{root}/checkpoint")
    assert len(glob.glob(f"{root}/landing/*.parquet")) >= len(rows)
    assert [os.path.basename(p) for p in glob.glob(f"{root}/checkpoint/commits/*")] == ["0"]
    assert sorted(map(str, read_readings(spark, f"{root}/readings").collect())) == sorted(
        map(str, merge_readings(records, stations).collect()))
