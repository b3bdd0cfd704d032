"""Cases that real deliveries bring: corrections across deliveries, odd markup, values on edges."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from firnline.operators import align, models, profile, ratings, resample, select
from firnline.operators.diagnose import variance_inflation
from firnline.operators.readings import merge_readings, read_readings, upsert_readings
from firnline.plans import common, grid_jobs
from firnline.sources import bulletins, sensor_files, store

RECORDS = ("reading_id bigint, station_id string, metric string, ts timestamp_ntz, value double, "
           "delivery string, loaded_at timestamp_ntz")


def reading(i, value, delivery, loaded, month=9):
    return (i, "00000001", "HS", dt.datetime(2012, month, 1), value, delivery, dt.datetime(2013, 1, loaded))


def test_a_correction_from_another_delivery_replaces_the_reading(spark):
    stations = spark.createDataFrame([("00000001", "Allgaeu", 1)], "station_id string, region string, station_rank int")
    rows = [reading(1, 10.0, "old", 1), reading(2, 11.0, "new", 2), reading(3, 5.0, "old", 3, month=10)]
    path = tempfile.mkdtemp() + "/readings"
    for row in rows:
        upsert_readings(spark, spark.createDataFrame([row], RECORDS), stations, path)
    once = merge_readings(spark.createDataFrame(rows, RECORDS), stations)
    assert sorted(read_readings(spark, path).collect()) == sorted(once.collect())
    assert once.count() == 2
    only = read_readings(spark, path, ["2012-10"])
    assert all("ts_month=2012-10" in f for f in only.inputFiles()) and only.count() == 1


def test_an_upsert_that_stops_before_its_log_changes_nothing(spark, monkeypatch):
    path = tempfile.mkdtemp() + "/t"
    rows = lambda *r: spark.createDataFrame(r, "k int, v int, month string")
    newest = lambda df: df.groupBy("k", "month").agg(F.max("v").alias("v"))
    store.upsert(spark, rows((1, 1, "a"), (2, 1, "b")), path, "month", (), newest)
    later = rows((1, 5, "a"))
    with monkeypatch.context() as stopped:
        stopped.setattr(spark, "createDataFrame", lambda *a: 1 / 0)  # the log is made last
        with pytest.raises(ZeroDivisionError):
            store.upsert(spark, later, path, "month", (), newest)
    read = lambda: {(r.k, r.v) for r in store.read_slices(spark, path, "month").collect()}
    assert read() == {(1, 1), (2, 1)}
    store.upsert(spark, later, path, "month", (), newest)
    assert read() == {(1, 5), (2, 1)}


def test_metrics_that_differ_by_case_keep_their_names(spark):
    rows = [("s", m, dt.datetime(2012, 1, 1, h), float(h)) for h, m in enumerate(["LT", "Lt", "lt", "HS"])]
    readings = spark.createDataFrame(rows, "station_id string, metric string, ts timestamp_ntz, value double")
    table, metrics = align.station_align(readings, "s")
    assert table.columns == ["station_id", "ts", "HS", "LT", "Lt~2", "lt~3"]
    long = align.melt_metrics(table, metrics).where("value is not null").collect()
    assert {(r.metric, r.value) for r in long} == {(m, v) for _, m, _, v in rows}


def test_images_keep_their_places(spark):
    html = """<div class='panel-body x'><img data-src="a/99999.png" src="z/11000.png"><img alt="none">
      <img src=z/33000.png><img data-class="panel-body" src='z/44000.png'></div><img src="z/55000.png">"""
    page = spark.createDataFrame([(html,)], "html string")
    assert page.select(bulletins.panel_images(F.col("html"))).first()[0] == [
        "z/11000.png", "", "z/33000.png", "z/44000.png"]


def test_links_of_every_fetch_count(spark):
    root, link = bulletins.ARCHIVE_ROOT, lambda *names: "".join(f'<a class="list-group-item" href="{n}">' for n in names)
    t = lambda d: dt.datetime(2019, 1, d)
    pages = spark.createDataFrame(
        [(1, root, 200, t(1), link("x", "y", "s1")), (2, root + "s1", 200, t(1), link("gone", "d1")),
         (3, root + "s1", 200, t(2), link("d1", "d2")), (4, root + "s1", 503, t(3), link("error"))],
        "page_id long, url string, status int, fetched_at timestamp_ntz, html string")
    got = {(r.hop, r.position, r.target_url.removeprefix(root)) for r in bulletins.archive_links(pages).collect()}
    assert got == {(1, 3, "s1"), (2, 1, "d1"), (2, 2, "d2"), (2, 3, "gone")}


def test_fetches_of_a_url_are_not_gathered(spark, capsys):
    schema = "page_id long, url string, status int, fetched_at timestamp_ntz, html string"
    bulletins.archive_links(spark.createDataFrame([], schema)).explain()
    assert "collect_list" not in capsys.readouterr().out


def test_only_numbers_are_values(spark):
    texts = {"1,5": 1.5, "-0.25": -0.25, "7": 7.0, "1e2": 100.0, "NaN": None, "Infinity": None, "1.5f": None,
             "2d": None, "---": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.v for r in rows.withColumn("v", sensor_files.parse_decimal_comma(F.col("t"))).collect()} == texts


def test_histogram_bins_hold_what_their_edges_say(spark):
    values = [round(x * 0.1 - 7, 1) for x in range(240)]
    rows = spark.createDataFrame([("g", v) for v in values], "g string, value double")
    for b in profile.histogram_of(rows, ["g"], "value", 20).collect():
        inside = [v for v in values if b.lower <= v and (v < b.upper or b.bin == 20)]
        assert b.n == len(inside), b


def test_grid_reads_the_records_twice_at_most(spark, small):
    plan = common.grid(spark, small).values._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation" in line and "metric#" in line]
    assert 1 <= len(scans) <= 2


def test_a_label_with_one_row_is_refused(spark):
    rows = [("a", dt.date(2016, 1, d), "train", 1 + (d == 9), float(d)) for d in range(1, 10)]
    design = spark.createDataFrame(rows, "region string, day date, split string, label int, x double")
    with pytest.raises(ValueError, match=r"\[2\]"):
        resample.smote_nc(design, ["x"])


def test_rankings_stay_within_regions(spark):
    rows = [(r, dt.date(2016, 1, 1 + d), 1 + (d % 2 if r == "a" else 0), float(d % 2), float(d % 3), 1.0)
            for r in "ab" for d in range(24)]
    train = spark.createDataFrame(rows, "region string, day date, label int, x double, y double, z double")
    ranks = select.rfe_ranking(train, ["x", "y", "z"], top_n=1)
    assert {r.region for r in ranks.select("region").collect()} == {"a"}  # b has a single label
    other = ranks.withColumn("region", F.lit("c")).withColumn("rank", 4 - F.col("rank"))
    top = {r.region: (r.feature, r.position) for r in select.consensus_ranking(ranks.union(other), 1).collect()}
    assert top["a"] == ("x", 1) and top["c"] != top["a"]


def test_log_loss_of_held_out_rows(spark):
    rows = [("a", dt.date(2016, 1, 1 + d), "train", 1 + d % 2, float(d % 2)) for d in range(20)]
    design = spark.createDataFrame(rows, "region string, day date, split string, label int, x double")
    fits = models.fit_per_region(design, ["x"], models.decision_tree(3))
    assert [(r.n, round(r.loss, 6)) for r in models.log_loss(design, ["x"], fits).collect()] == [(20, 0.0)]


def test_a_second_merge_updates_the_same_table(spark, small):
    path = tempfile.mkdtemp() + "/merged"
    first = grid_jobs.readings_merge(spark, small, path).count()
    assert grid_jobs.readings_merge(spark, small, path).count() == first


def test_reconcile_names_every_kind_of_difference(spark):
    day = dt.date(2015, 1, 5)
    pages = spark.createDataFrame(
        [(1, day, "north", 1, 3), (2, day, "north", 1, 2), (1, day, "north", 2, None), (1, day, "south", 1, 4),
         (3, None, "south", 2, 4)], "page_id long, day date, region string, band int, level int")
    sheet = spark.createDataFrame(
        [(day, "north", 1, 3), (day, "north", 2, 2), (day, "south", 2, 1)],
        "day date, region string, band int, level int")
    got = {(r.page_id, r.region, r.band): (r.page_level, r.sheet_level, r.status)
           for r in ratings.reconcile(pages, sheet).collect()}
    assert got == {(1, "north", 1): (3, 3, "equal"), (2, "north", 1): (2, 3, "different"),
                   (1, "north", 2): (None, 2, "unreadable"), (1, "south", 1): (4, None, "page only"),
                   (None, "south", 2): (None, 1, "sheet only")}


def test_stored_tables_keep_types_and_may_be_empty(spark):
    stations = spark.createDataFrame([("1", "r", 1)], "station_id string, region string, station_rank int")
    rows = spark.createDataFrame([reading(1, 2.0, "08", 1), reading(2, 3.0, "2012", 1, month=10)], RECORDS)
    path = f"{tempfile.mkdtemp(prefix='firnline-types-')}/readings"
    upsert_readings(spark, rows.where("false"), stations, path)
    assert read_readings(spark, path).count() == 0
    upsert_readings(spark, rows, stations, path)
    got = read_readings(spark, path)
    assert dict(got.dtypes)["delivery"] == "string"
    assert {r.delivery for r in got.collect()} == {"08", "2012"}
    table = rows.select("delivery", "value")
    store.write_table(table, f"{path}-plain", ["delivery"])
    assert {r.delivery for r in store.read_stored(spark, f"{path}-plain", table.schema).collect()} == {"08", "2012"}


def test_variance_inflation_of_dependent_features(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(90, 3)) + 50
    rows = [("r", *map(float, v), float(v[0] + v[1]), 7.0) for v in x]
    table = spark.createDataFrame(rows, "region string, a double, b double, c double, d double, e double").repartition(5)
    got = {r.feature: r.vif for r in variance_inflation(table, list("abcde")).collect()}
    assert [got[name] for name in ("a", "b", "d", "e", "const")] == [None] * 5
    others = np.column_stack([x[:, :2], np.ones(90)])
    left = x[:, 2] - others @ np.linalg.lstsq(others, x[:, 2], rcond=None)[0]
    assert got["c"] == pytest.approx(x[:, 2].var() / left.var(), rel=1e-6)
    assert variance_inflation(table.where("false"), ["a"]).count() == 0
