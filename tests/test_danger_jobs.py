"""Danger forecasts: the design against plain loops, and the laws of the jobs on a small made-up archive."""

import datetime as dt
import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from firnline.functions.grid import CUTOFF
from firnline.operators import daily, evaluate, neighbours
from firnline.operators.profile import MODELLED_METRICS
from firnline.plans import common as C
from firnline.plans import danger_jobs as J

START, DAYS = dt.date(2016, 11, 20), 420
REGIONS = ("allgaeu", "ammergau", "chiemgau")
METRICS = sorted({*MODELLED_METRICS, *J.POOLED_METRICS, "lt"})
DAY = dt.timedelta(days=1)


def readings():
    """Made-up readings with gaps, repeats and corrections. Snow depth tells the next day's level;
    chiemgau has no LF after the cutoff."""
    rng, rows = random.Random(1), []
    for r, region in enumerate(REGIONS):
        for i in range(DAYS):
            day = START + i * DAY
            for m, metric in enumerate(METRICS):
                if rng.random() < .04 or (region, metric) == ("chiemgau", "LF") and day >= CUTOFF:
                    continue
                for hour in (6, 18):
                    value = level(r, i + 1) + rng.gauss(0, .3) if metric == "HS" else rng.gauss(m, 1)
                    row = (len(rows), region, f"0000{r}", metric, dt.datetime(day.year, day.month, day.day, hour),
                           None if rng.random() < .03 else round(value, 3), "weather_data", dt.datetime(2019, 1, 1))
                    rows.append(row)
                    if rng.random() < .02:
                        rows += [row, (len(rows) + 10 ** 6, *row[1:5], 7.0, row[6], dt.datetime(2019, 2, 1)),
                                 (len(rows) + 2 * 10 ** 6, *row[1:4], row[4] + dt.timedelta(seconds=9), 99.0, *row[6:])]
    return rows


def level(region, i):
    return 1 + (i // 7 + region) % 3 + (i % 29 == 0)


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="firnline-danger-")
    spark.createDataFrame(readings(), "reading_id long, region string, station_id string, metric string, "
                          "ts timestamp_ntz, value double, delivery string, loaded_at timestamp_ntz"
                          ).write.parquet(f"{path}/core_readings.parquet")
    sheet = [(i, (START + i * DAY).strftime("%d.%m.%Y"), *[f"{level(r, i)}1000" if i % 50 else None for r in range(3)],
              None, None, None) for i in range(DAYS + 5)]
    spark.createDataFrame(sheet, "row_id long, date_text string, " + ", ".join(f"zone_{k} string" for k in range(1, 7))
                          ).write.parquet(f"{path}/rating_sheet.parquet")
    spark.createDataFrame([(k + 1, name, 1.0) for k, name in enumerate(REGIONS)],
                          "zone int, region string, area_km2 double").write.parquet(f"{path}/zones.parquet")
    return path


def brute_design(rows, metrics, lags, agg):
    """The design by plain loops over single days."""
    winner = {}
    for reading_id, region, station, metric, ts, value, _, loaded in rows:
        if ts.minute % 10 == 0 and ts.second == 0:
            key = region, metric, ts
            winner[key] = max(winner.get(key, (dt.datetime.min, 0, None)), (loaded, reading_id, value),
                              key=lambda w: w[:2])
    out = {}
    for r, region in enumerate(REGIONS):
        of_day = {}
        for (owner, metric, ts), (_, _, value) in winner.items():
            if owner == region and value is not None:
                of_day.setdefault((ts.date(), metric), []).append(value)
        for split in ("train", "test"):
            days = [START + i * DAY for i in range(DAYS) if (START + i * DAY < CUTOFF) == (split == "train")]
            cells = [[of_day.get((day, m)) for m in metrics] for day in days]
            x = [[agg(c) if c else None for c in row] for row in cells]
            full = [row[:] for row in x]
            for i, row in enumerate(x):
                for m in range(len(metrics)):
                    if row[m] is None:
                        donors = []
                        for j, other in enumerate(x):
                            both = [(a, b) for a, b in zip(row, other) if a is not None and b is not None]
                            if other[m] is not None and both:
                                away = len(metrics) / len(both) * sum((a - b) ** 2 for a, b in both)
                                donors.append((away, j))
                        best = sorted(donors)[:10]
                        full[i][m] = np.mean([x[j][m] for _, j in best]) if best else None
            if any(all(row[m] is None for row in x) for m in range(len(metrics))):
                out = {key: value for key, value in out.items() if key[0] != region}
                break
            z = np.array(full, float)
            z = (z - z.mean(axis=0)) / z.std(axis=0)
            known = {day: level(r, (day - START).days) if (day - START).days % 50 else None for day in days}
            for i, day in enumerate(days):
                if i >= max(lags) and known[day] and all(known[day - k * DAY] for k in lags):
                    features = [v for k in lags for v in [*z[i - k], known[day - k * DAY]]]
                    out[region, day] = (split, known[day], features)
    return out


@pytest.mark.parametrize("agg,function,metrics,lags", [
    ("mean", np.mean, MODELLED_METRICS, (1, 2)), ("median", np.median, ("HS", "lt", "LT"), (3, 1))])
def test_design_equals_plain_loops(spark, folder, agg, function, metrics, lags):
    got = J.autoregressive_features(spark, folder, agg=agg, metrics=metrics, lags=lags).collect()
    want = brute_design(readings(), metrics, sorted(lags), function)
    assert {(r.region, r.day) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        split, label, features = want[r.region, r.day]
        assert (r.split, r.label) == (split, label) and np.allclose(r.features, features, atol=1e-9)


def test_refused_regions_are_named(spark, folder, caplog):
    rows = J.autoregressive_features(spark, folder)
    assert {r.region for r in rows.select("region").distinct().collect()} == {"allgaeu", "ammergau"}
    assert "region chiemgau is left out: no value of LF in test" in caplog.text
    few = {tuple(r) for r in J.refused_regions(spark, folder, oversample=True, regions=["allgaeu", "chiemgau"]).collect()}
    assert ("chiemgau", "no value of LF in test") in few and len(few) == 2  # allgaeu has few days of level 4
    assert J.autoregressive_features(spark, folder, regions=[]).count() == 0
    with pytest.raises(ValueError):
        J.autoregressive_features(spark, folder, lags=(0, 1))
    assert J.autoregressive_features(spark, folder, agg="sum", lagged_level=False).count() > rows.count()


def test_danger_calendar_has_every_day(spark, folder):
    rows = J.danger_calendar(spark, folder).collect()
    got = {(r.region, r.day): r for r in rows}
    assert set(got) == {(region, START + i * DAY) for region in REGIONS for i in range(2, DAYS + 1)}
    assert len(rows) == len(got)
    rated = [r for r in rows if r.level is not None]
    assert all(r.level == level(REGIONS.index(r.region), (r.day - START).days) for r in rated)
    assert np.mean([r.level == r.prediction for r in rated]) > 0.7
    assert {tuple(r) for r in J.danger_calendar(spark, folder).collect()} == {tuple(r) for r in rows}


def three_levels(rows):
    """Rows without the rare level 4, so that every level can be oversampled."""
    return rows.where("label < 4")


def test_leaderboard_scores_no_made_up_row(spark, folder):
    rows = J.cut_lineage(three_levels(J.autoregressive_features(spark, folder, metrics=("HS", "LT"), lags=(1,))))
    train = {(r.region, r.day) for r in rows.where("split = 'train'").collect()}
    parts = J.folds_as_regions(rows, oversample=True).collect()
    scored = [(r.region.split("/")[0], r.day) for r in parts if r.split == "test"]
    assert sorted(scored) == sorted(train)
    sizes = {}
    for r in parts:
        if r.split == "train":
            sizes.setdefault(r.region, {}).setdefault(r.label, []).append(r.day)
    assert all(len({len(days) for days in by_label.values()}) == 1 for by_label in sizes.values())
    assert any(day is None for by_label in sizes.values() for days in by_label.values() for day in days)

    rows = rows.where("region = 'allgaeu'")
    board = J.leaderboard(rows).collect()
    wide = rows.where("split = 'train'").select("region", "day", "label", *[
        F.get("features", F.lit(i)).alias(f"x{i}") for i in range(3)])
    plain = {(r.region, r.fold): r.score for r in evaluate.cross_validate_nb(wide, ["x0", "x1", "x2"]).collect()}
    for region in ("allgaeu",):
        of_region = sorted((r for r in board if r.region == region), key=lambda r: r.position)
        assert [r.position for r in of_region] == list(range(1, 7))
        assert [(-r.score, r.model) for r in of_region] == sorted((-r.score, r.model) for r in of_region)
        bayes = next(r for r in of_region if r.model == "gaussian_nb")
        assert [bayes[f"score_{k}"] for k in range(1, 6)] == [plain[region, k] for k in range(1, 6)]
        assert bayes.score == plain[region, None] and bayes.n == sum(r == region for r, _ in train)


def test_pooled_forest_predicts_every_test_row(spark, folder):
    rows = J.cut_lineage(J.autoregressive_features(spark, folder, metrics=("HS", "LT", "N"), lags=(1,)))
    path = tempfile.mkdtemp(prefix="firnline-model-")
    got = J.fit_pooled(rows, path).collect()
    test = {(r.region, r.day, r.label) for r in rows.where("split = 'test'").collect()}
    assert {tuple(r)[:3] for r in got} == test and len(got) == len(test)
    assert np.mean([r.label == r.prediction for r in got]) > 0.7
    assert spark.read.json(f"{path}/all/metadata").count() == 1
    assert J.fit_pooled(rows.where("false"), path).count() == 0


def test_setups_share_their_rows(spark, folder):
    tables = J.core_daily(spark, folder)
    labels = three_levels(C.labels(spark, folder))
    got = {(r.region, r.setup): r for r in J.compare_setups(tables, labels).collect()}
    # chiemgau lacks a modelled metric, but setups of all its metrics do without
    assert set(got) == {(r, s) for r in REGIONS[:2] for s in range(1, 7)} | {("chiemgau", 1), ("chiemgau", 2)}
    for (region, setup), r in got.items():
        assert r.n_fit == r.n_train if setup < 4 else r.n_fit > r.n_train
        assert r.model == ("forest" if setup == 6 else "logistic") and r.f1_level4 == 0
        assert 0.4 < r.test_accuracy <= 1 and 0.4 < r.train_accuracy <= 1
    assert got["allgaeu", 1].n_train == got["allgaeu", 2].n_train + 1 > got["allgaeu", 5].n_train


def test_backtest_knows_only_the_past(spark, folder):
    tables, labels = J.core_daily(spark, folder), C.labels(spark, folder)
    got = {(r.region, r.winter): r for r in J.backtest(tables, labels).collect()}
    assert set(got) == {("allgaeu", 2017), ("ammergau", 2017)}  # chiemgau lacks LF from then on
    rows = J.autoregressive_features(spark, folder).collect()
    for (region, _), r in got.items():
        test = [x for x in rows if x.region == region and x.split == "test"]
        assert (r.n_test, r.n_train) == (len(test), sum(x.region == region for x in rows) - len(test))
        assert r.repeat_accuracy == pytest.approx(np.mean([x.label == x.features[10] for x in test]))
        assert r.accuracy > 0.5
    known = J.D.before(tables, dt.date(2017, 9, 1)).collect()
    assert max(r.day for r in known) == {r["last"] for r in known}.pop() == dt.date(2017, 8, 31)


def test_transfer_and_contribution(spark, folder):
    rows = J.cut_lineage(J.autoregressive_features(spark, folder, metrics=("HS", "LT"), lags=(1, 2)))
    held = rows.collect()
    test = {name: [r for r in held if (r.region, r.split) == (name, "test")] for name in REGIONS}
    moved = {(r.model_region, r.test_region): r for r in J.transfer(rows).collect()}
    assert set(moved) == {(a, b) for a in REGIONS for b in REGIONS}
    for (model, other), r in moved.items():
        train = [x.label for x in held if (x.region, x.split) == (model, "train")]
        common = max(sorted(set(train)), key=train.count)
        assert r.n_test == len(test[other]) and r.accuracy > 0.6
        assert r.baseline_accuracy == pytest.approx(np.mean([x.label == common for x in test[other]]))

    lost = J.contribution(rows.where("region <> 'chiemgau'"), ("HS", "LT")).collect()
    for region in REGIONS[:2]:
        found = sorted((r for r in lost if r.region == region), key=lambda r: r.position)
        assert [r.position for r in found] == [1, 2, 3] and {r.metric for r in found} == {"HS", "LT", "lagged level"}
        assert found[0].metric == "HS" and found[0].loss > 0.05  # snow depth tells the next day's level
        assert {r.accuracy_all for r in found} == {moved[region, region].accuracy}
        assert all(r.loss == pytest.approx(r.accuracy_all - r.accuracy_without) for r in found)


@pytest.mark.parametrize("block_rows", [8192, 13])
def test_neighbours_in_blocks_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(6)
    rows = [(int(rng.integers(3)), f"r{rng.integers(3)}", START + i * DAY, rng.normal(size=4).tolist(), 0.5)
            for i in range(150)] + [(9, "r0", START, [0.0] * 4, 0.0)]
    table = spark.createDataFrame(rows, "label int, region string, day date, features array<double>, penalty double")
    numbered = J.cut_lineage(neighbours.number_rows(table, "label", ["region", "day"]))
    held = {(r.label, r.number): r for r in numbered.collect()}
    assert sorted(held) == [(k, i) for k in (0, 1, 2, 9) for i in range(sum(r[0] == k for r in rows))]
    want = set()
    for (label, number), r in held.items():
        away = sorted((math.dist(r.features, o.features) + (r.region != o.region) * .5, n)
                      for (k, n), o in held.items() if k == label and n != number)
        want |= {(label, number, rank, n) for rank, (_, n) in enumerate(away[:5], 1)}
    found = neighbours.nearest_in_class(numbered, numbered, 5).collect()
    assert {(r.label, r.number, r["rank"], r.other) for r in found} == want and len(found) == len(want)
    assert all(r.features == held[r.label, r.other].features for r in found)


def test_folds_of_a_small_table_lie_in_one_task(spark):
    rows = spark.range(40).repartition(24).select(
        F.lit("allgaeu").alias("region"), F.date_add(F.lit(dt.date(2012, 1, 1)), F.col("id").cast("int")).alias("day"),
        F.lit("train").alias("split"), (F.col("id") % 2).cast("int").alias("label"),
        F.array(F.col("id").cast("double")).alias("features"))
    with_many = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = J.folds_as_regions(rows, oversample=False)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_many)
    assert parts.rdd.getNumPartitions() == 1 and parts.count() == 40 * evaluate.FOLDS
