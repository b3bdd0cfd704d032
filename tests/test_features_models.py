"""Design table, imputation, resampling, models and diagnostics against independent
NumPy computations and the laws each job promises."""

import datetime as dt
import math
import tempfile
from statistics import NormalDist
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from firnline.operators import diagnose as D
from firnline.operators import evaluate as E
from firnline.operators import features as X
from firnline.operators import models as M
from firnline.operators import resample as S
from firnline.operators import select as R
from firnline.operators import sparse_logistic
from firnline.operators import svm as V
from firnline.plans import grid_jobs as GJ
from firnline.plans import model_jobs as MJ


@pytest.fixture(scope="module")
def design(spark, small):
    return MJ.design(spark, small)


def test_lags_stay_within_a_region_and_drop_gaps(spark):
    depths = {"north": [10.0, 12.5, None, 14.0, 15.0, 20.0], "south": [99.0, 98.0, 97.0]}
    rows = [(region, dt.date(2016, 1, 1 + i), v) for region, values in depths.items() for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "region string, day date, HS double")
    got = {(r.region, r.day.day - 1): (r["HS-1"], r["HS-2"])
           for r in X.lag_columns(table, ["HS"], 1, 2, ["region"], "day").collect()}
    assert got == {(region, i): (values[i - 1], values[i - 2]) for region, values in depths.items()
                   for i in range(2, len(values)) if None not in values[i - 2:i]}


def _brute_knn(x, k):
    n, p = x.shape
    out = x.copy()
    for j in range(p):
        col_mean = np.nanmean(x[:, j]) if (~np.isnan(x[:, j])).any() else np.nan
        for i in range(n):
            if not np.isnan(x[i, j]):
                continue
            cands = []
            for d in range(n):
                if d == i or np.isnan(x[d, j]):
                    continue
                shared = [m for m in range(p) if not np.isnan(x[i, m]) and not np.isnan(x[d, m])]
                if not shared:
                    continue
                dist = p / len(shared) * sum((x[i, m] - x[d, m]) ** 2 for m in shared)
                cands.append((dist, d))
            cands.sort()
            near = cands[:k]
            out[i, j] = np.mean([x[d, j] for _, d in near]) if near else col_mean
    return out


def test_knn_impute_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 4)).round(1)
    x[rng.random(size=x.shape) < 0.35] = np.nan
    x[5, :] = np.nan            # a day with nothing observed
    x[7, 1] = x[8, 1] = x[9, 1] = 0.5  # repeated values, tied distances
    days = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [("r", "train", days[i], f"m{j}", None if np.isnan(x[i, j]) else float(x[i, j]))
            for i in range(40) for j in range(4)]
    df = spark.createDataFrame(rows, "region string, split string, day date, metric string, value double")
    got = {(r.day, r.metric): (r.value, r.imputed) for r in X.knn_impute(df, k=3).collect()}
    expected = _brute_knn(x, 3)
    for i in range(40):
        for j in range(4):
            value, imputed = got[(days[i], f"m{j}")]
            assert imputed == bool(np.isnan(x[i, j]))
            assert value == pytest.approx(expected[i, j], rel=1e-9, abs=1e-12)


def test_standardize_laws(spark, small):
    z = MJ.standardize(spark, small).where(F.col("z").isNotNull())
    stats = z.groupBy("region", "split", "metric").agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s"))
    for r in stats.collect():
        assert abs(r.m) < 1e-9
        assert r.s == pytest.approx(1.0, abs=1e-9) or r.s == pytest.approx(0.0, abs=1e-9)


def test_design_shape(design):
    names = X.design_features(design)
    assert len(names) == 30 and names[0] == "N.MengeParsivel-1" and names[-1] == "LF-3"
    assert design.select("region", "day").distinct().count() == design.count()
    assert design.where(F.col("label").isNull()).count() == 0


def test_gaussian_nb_matches_numpy(design):
    names = X.design_features(design)
    train = design.where(F.col("split") == "train")
    params = M.gaussian_nb_fit(train, names)
    got = {(r.region, r.day): r.prediction for r in
           M.gaussian_nb_predict(design.where(F.col("split") == "test"), params, names).collect()}
    rows = design.collect()
    checked = 0
    for region in {r.region for r in rows}:
        tr = [r for r in rows if r.region == region and r.split == "train"]
        te = [r for r in rows if r.region == region and r.split == "test"]
        x = np.array([[r[n] for n in names] for r in tr])
        y = np.array([r.label for r in tr])
        eps = 1e-9 * x.var(axis=0).max()
        labels = sorted(set(y))
        stats = {c: (math.log((y == c).mean()), x[y == c].mean(axis=0), x[y == c].var(axis=0) + eps)
                 for c in labels}
        # a region whose smoothed variances are at rounding-noise level has no stable answer
        if min(v[2].min() for v in stats.values()) < 1e-12:
            continue
        checked += 1
        for r in te:
            v = np.array([r[n] for n in names])
            scores = [(lp - 0.5 * np.log(2 * np.pi * var).sum() - ((v - mu) ** 2 / (2 * var)).sum(), -c)
                      for c, (lp, mu, var) in stats.items()]
            best = -max(scores)[1]
            assert got[(region, r.day)] == best
    assert checked > 0


def test_class_balance_and_smote_laws(design):
    names = X.design_features(design)
    first = S.smote(design, names)
    counts = first.groupBy("region", "label").count().collect()
    per_region = {}
    for r in counts:
        per_region.setdefault(r.region, set()).add(r["count"])
    assert all(len(v) == 1 for v in per_region.values())
    originals = first.where(~F.col("is_synthetic")).count()
    assert originals == design.where(F.col("split") == "train").join(
        first.select("region").distinct(), "region").count()
    again = S.smote(design, names)
    assert sorted(map(tuple, first.select("region", "label", "features").collect())) == \
        sorted(map(tuple, again.select("region", "label", "features").collect()))
    synth = first.where(F.col("is_synthetic")).select("region", "label", "features", "day").collect()
    assert all(r.day is None for r in synth)
    # synthetic points lie within the box spanned by their class
    bounds = {}
    for r in first.where(~F.col("is_synthetic")).collect():
        lo, hi = bounds.get((r.region, r.label), (None, None))
        f = np.array(r.features)
        bounds[(r.region, r.label)] = (f if lo is None else np.minimum(lo, f),
                                       f if hi is None else np.maximum(hi, f))
    for r in synth:
        lo, hi = bounds[(r.region, r.label)]
        f = np.array(r.features)
        assert np.all(f >= lo - 1e-9) and np.all(f <= hi + 1e-9)


def test_smote_nc_label_counts_equal(design):
    out = S.smote_nc(design, X.design_features(design))
    assert len({r["count"] for r in out.groupBy("label").count().collect()}) == 1


def _check_prediction_laws(preds, design):
    test = design.where(F.col("split") == "test").select("region", "day")
    assert preds.select("region", "day").exceptAll(test).count() == 0
    assert test.exceptAll(preds.select("region", "day")).count() == 0
    train = design.where(F.col("split") == "train").groupBy("region", "label").count().collect()
    labels, majority = {}, {}
    for r in train:
        labels.setdefault(r.region, set()).add(r.label)
        if r.region not in majority or (r["count"], -r.label) > majority[r.region]:
            majority[r.region] = (r["count"], -r.label)
    rows = preds.collect()
    for r in rows:
        assert r.prediction in labels[r.region]
    for region in labels:
        mine = [r for r in rows if r.region == region]
        if len(mine) >= 30:
            acc = np.mean([r.prediction == r.label for r in mine])
            base = np.mean([r.label == -majority[region][1] for r in mine])
            assert acc >= base - 0.05, (region, acc, base)


@pytest.mark.parametrize("job", ["fit_logistic", "fit_decision_tree", "fit_random_forest",
                                 "fit_linear_svc"])
def test_model_laws(spark, small, design, job):
    _check_prediction_laws(getattr(MJ, job)(spark, small), design)


def test_linear_svm_separable_case(spark):
    rows = [("r", 1 if x > 0 else 2, [float(x), float(x) * 0.5]) for x in np.linspace(-3, 3, 41) if x != 0]
    df = spark.createDataFrame(rows, "region string, label int, features array<double>")
    params = V.fit_linear_svm(df, F.col("features"), 1.0)
    out = V.predict_linear_svm(df, params, F.col("features")).collect()
    assert all(r.prediction == r.label for r in out)


def test_confusion_and_report(spark, small):
    preds = MJ.predict_residuals(spark, small).where(F.col("split") == "test")
    cm = E.confusion_matrix(preds).collect()
    total = preds.count()
    assert sum(r.n for r in cm) == total
    report = {(r.region, r["class"]): r for r in E.classification_report(preds).collect()}
    rows = preds.collect()
    for region in {r.region for r in rows}:
        mine = [r for r in rows if r.region == region]
        acc = np.mean([r.label == r.prediction for r in mine])
        assert report[(region, "accuracy")].f1 == pytest.approx(acc)
        for c in {r.label for r in mine} | {r.prediction for r in mine}:
            tp = sum(r.label == c and r.prediction == c for r in mine)
            pp = sum(r.prediction == c for r in mine)
            ap = sum(r.label == c for r in mine)
            p = tp / pp if pp else 0.0
            rc = tp / ap if ap else 0.0
            assert report[(region, str(c))].precision == pytest.approx(p)
            assert report[(region, str(c))].recall == pytest.approx(rc)
            assert report[(region, str(c))].support == ap


def test_stratified_fold_sizes(spark):
    rows = [("r", 1 + (i % 3 == 0), dt.date(2010, 1, 1) + dt.timedelta(days=i)) for i in range(23)]
    df = spark.createDataFrame(rows, "region string, label int, day date")
    folds = E.stratified_folds(df).collect()
    for label in (1, 2):
        mine = sorted((r.day, r.fold) for r in folds if r.label == label)
        n = len(mine)
        sizes = [sum(1 for _, f in mine if f == k) for k in range(5)]
        assert sizes == [n // 5 + (1 if k < n % 5 else 0) for k in range(5)]
        assert [f for _, f in mine] == sorted(f for _, f in mine)


def _acf(e, k):
    m = e.mean()
    return ((e[k:] - m) * (e[:len(e) - k] - m)).sum() / ((e - m) ** 2).sum()


def test_acf_pacf_qq_on_ar1_series(spark):
    rng = np.random.default_rng(1)
    e = np.zeros(400)
    for t in range(1, 400):
        e[t] = 0.7 * e[t - 1] + rng.normal()
    e = np.round(e).astype(int)
    rows = [("r", dt.date(2010, 1, 1) + dt.timedelta(days=t), int(v)) for t, v in enumerate(e)]
    df = spark.createDataFrame(rows, "region string, day date, residual int")
    acf = D.residual_acf(df, 5)
    got = {r.lag: r.acf for r in acf.collect()}
    ef = e.astype(float)
    for k in range(6):
        assert got[k] == pytest.approx(_acf(ef, k), rel=1e-9)
    r = np.array([_acf(ef, k) for k in range(6)])
    pacf = {row.lag: row.pacf for row in D.residual_pacf(acf).collect()}
    for k in range(1, 6):
        t = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        assert pacf[k] == pytest.approx(np.linalg.solve(t, r[1:k + 1])[-1], rel=1e-9)
    assert pacf[1] > 0.5 and abs(pacf[3]) < 0.2
    qq = sorted(D.residual_qq(df).collect(), key=lambda x: x.i)
    n = len(e)
    mn = 0.5 ** (1 / n)
    m = [1 - mn] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [mn]
    q = np.array([NormalDist().inv_cdf(v) for v in m])
    slope, intercept = np.polyfit(q, np.sort(e), 1)
    assert [x.residual for x in qq] == sorted(e.tolist())
    assert qq[0].slope == pytest.approx(slope) and qq[0].intercept == pytest.approx(intercept)


def test_variance_inflation_matches_numpy(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=200)
    b = a * 0.8 + rng.normal(size=200) * 0.6
    c = rng.normal(size=200) + 3.0
    rows = [("r", float(x), float(y), float(z)) for x, y, z in zip(a, b, c)]
    df = spark.createDataFrame(rows, "region string, `f.a-1` double, `f.b-1` double, `f.c-1` double")
    got = {r.feature: r.vif for r in D.variance_inflation(df, ["f.a-1", "f.b-1", "f.c-1"]).collect()}
    x = np.column_stack([a, b, c])
    inv = np.linalg.inv(np.corrcoef(x, rowvar=False))
    for j, name in enumerate(["f.a-1", "f.b-1", "f.c-1"]):
        assert got[name] == pytest.approx(inv[j, j], rel=1e-6)
    mu, cov = x.mean(axis=0), np.cov(x, rowvar=False, bias=True)
    assert got["const"] == pytest.approx(1 + mu @ np.linalg.solve(cov, mu), rel=1e-6)


def test_rfe_and_consensus_laws(spark):
    rng = np.random.default_rng(5)
    n, p = 160, 12
    x = rng.normal(size=(n, p))
    label = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(int) + 1
    names = [f"v{j}-1" for j in range(p)]
    rows = [("r", int(label[i]), *map(float, x[i])) for i in range(n)]
    schema = "region string, label int, " + ", ".join(f"`{c}` double" for c in names)
    df = spark.createDataFrame(rows, schema)
    ranks = R.rfe_ranking(df, names, top_n=10)
    for model in ("forest", "logistic"):
        mine = sorted(r["rank"] for r in ranks.where(F.col("model") == model).collect())
        assert mine == [1] * 10 + [2, 3]
    top = R.consensus_ranking(ranks, 10).orderBy("position").collect()
    assert [r.position for r in top] == list(range(1, 11))
    assert all(top[i].avg_rank <= top[i + 1].avg_rank for i in range(9))
    assert "v0-1" in {r.feature for r in top}


def test_region_datasets_leave_refused_regions_out(spark, small, caplog):
    every = MJ.region_dataset_build(spark, small, oversample=False, metrics=("HS", "LT"), max_lag=2)
    assert not every.where("is_synthetic OR size(features) <> 4").count()
    balance = S.class_balance(MJ.design(spark, small, ("HS", "LT"), 1, 2)).collect()
    refused = {r.region for r in balance if not r.enough}
    kept = MJ.region_dataset_build(spark, small, metrics=("HS", "LT"), max_lag=2)
    for region, splits in kept.groupBy("region").agg(F.count_distinct("split")).collect():
        assert region not in refused and splits == 2
    assert all(f"region {name} is left out: too few training days" in caplog.text for name in refused)
    strict = MJ.region_dataset_build(spark, small, oversample=False, strict=True)
    named = {r.region for r in GJ.empty_metric_check(spark, small).select("region").distinct().collect()}
    assert not named & {r.region for r in strict.select("region").distinct().collect()}


def test_network_trains_on_from_its_last_weights(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 2))
    rows = [("r", dt.date(2015, 1, 1) + dt.timedelta(days=i), "train", 1 + int(a > 0) + int(b > 0), float(a), float(b))
            for i, (a, b) in enumerate(x)]
    rows.append(("single", dt.date(2015, 1, 1), "train", 2, 0.0, 0.0))
    table = spark.createDataFrame(rows, "region string, day date, split string, label int, a double, b double")
    held = F.dayofmonth("day") % 5 == 0
    fits, losses, held_out = M.fit_mlp_in_stages(table.where(~held), table.where(held), ["a", "b"],
                                                 tempfile.mkdtemp(), stages=3, iterations=15)
    by_stage = {k: [r.loss for r in losses.where(F.col("stage") == k).orderBy("iteration").collect()] for k in (1, 2, 3)}
    for k in (2, 3):  # a stage begins where the one before it ended
        assert by_stage[k][0] == pytest.approx(by_stage[k - 1][-1], rel=1e-6) and by_stage[k][-1] <= by_stage[k][0]
    assert [(r.stage, r.n) for r in held_out.orderBy("stage").collect()] == [(k, table.where(held).count()) for k in (1, 2, 3)]
    assert [(f.region, f.model is None) for f in fits] == [("r", False), ("single", True)]


def test_elimination_refits_a_small_table_in_one_task(spark, monkeypatch):
    names = [f"x{i}" for i in range(5)]
    rows = spark.range(60).repartition(24).select(
        F.lit("allgaeu").alias("region"), (F.col("id") % 2).cast("int").alias("label"),
        *[(F.col("id") * i % 7).cast("double").alias(name) for i, name in enumerate(names)])
    tasks = []

    class FirstIsWeakest:
        def fit(self, data):
            tasks.append(data.rdd.getNumPartitions())
            return SimpleNamespace(featureImportances=np.arange(len(data.first()["features"])).view(Importances))

    class Importances(np.ndarray):
        toArray = np.ndarray.copy

    monkeypatch.setattr(M, "random_forest", lambda *_: lambda n, k: FirstIsWeakest())
    ranks = {r.feature: r["rank"] for r in R.rfe_ranking(rows, names, 2, ["forest"]).collect()}
    assert ranks == {"x0": 4, "x1": 3, "x2": 2, "x3": 1, "x4": 1}
    assert tasks == [1, 1, 1]


def test_sparse_logistic_weights_equal_those_of_mllib(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 6)) * [1, 2, 0.5, 1, 1, 0] + 1
    label = (x[:, 0] + rng.normal(size=400) > 1).astype(int) + (x[:, 1] + rng.normal(size=400) > 3)
    rows = spark.createDataFrame([(float(k), Vectors.dense(row)) for k, row in zip(label, x)],
                                 ["label_idx", "features"])
    expected = M.logistic(0.2)(400, 3).setTol(1e-12).fit(rows).coefficientMatrix.toArray()
    got = sparse_logistic.fit(x, label, 3, 1 / (0.2 * 400))
    assert got == pytest.approx(expected, abs=1e-4)
    assert (got[:, 5] == 0).all() and np.abs(got).max() > 0.5


def test_logistic_elimination_needs_few_jobs(spark):
    rng = np.random.default_rng(4)
    names = [f"x{i}" for i in range(8)]
    x, weights = rng.normal(size=(900, 8)), 1.5 ** np.arange(8)
    rows = spark.createDataFrame([(r, int(v @ weights > 0), *map(float, v)) for r in "ab" for v in x],
                                 "region string, label int, " + ", ".join(f"{name} double" for name in names))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = max(jobs(), default=-1)
    ranks = {(r.region, r.feature): r["rank"] for r in R.rfe_ranking(rows, names, 2, ["logistic"]).collect()}
    assert max(jobs()) - before < 20
    assert ranks == {(r, name): max(7 - i, 1) for r in "ab" for i, name in enumerate(names)}


def test_forest_trees_are_wrapped_only_when_asked_for(spark):
    rows = spark.createDataFrame([(float(i % 2), Vectors.dense([i % 2, i % 3])) for i in range(40)],
                                 ["label_idx", "features"])
    model = M.random_forest(5, 2)(40, 2).fit(rows)
    assert "trees" not in vars(model)
    assert len(model.trees) == 5
