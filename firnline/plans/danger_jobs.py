"""Danger-level forecasts from the daily weather and the danger levels of the days before.

The weather of a region is that of its core station, which reports on nearly every day. Every job
works out the daily values once, stores them, and derives its designs from them.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.functions.grid import CUTOFF
from firnline.operators import daily as D
from firnline.operators import evaluate as E
from firnline.operators import models as M
from firnline.operators import resample as S
from firnline.operators import svm as V
from firnline.operators.profile import MODELLED_METRICS
from firnline.plans import common as C
from firnline.session import cut_lineage, scratch_path
from firnline.sources.tables import read_table

log = logging.getLogger(__name__)

LAGS = (1, 2)
FEATURES = "features"
DESIGN_COLUMNS = ("region", "day", "split", "label", "features")

# Metrics of the model of all regions together.
POOLED_METRICS = ("N", "GS", "LT", "HS", "TS.100", "WG.Boe", "TS.080", "LF", "TS.000", "WR")


def core_daily(spark: SparkSession, folder: str, agg: str = "mean", regions: Sequence[str] | None = None) -> DataFrame:
    """Stored daily values of every metric of every region (or of some)."""
    records = read_table(spark, folder, "core_readings")
    if regions is not None:
        records = records.where(F.col("region").isin(list(regions)))
    return cut_lineage(D.daily_values(D.clean_core_readings(records), agg))


def design(daily: DataFrame, labels: DataFrame, metrics: Sequence[str] = MODELLED_METRICS, lags: Iterable[int] = LAGS,
           cutoff: dt.date | Column = CUTOFF, lagged_level: bool = True, empty: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Rated days with the features of the days before them, and ``(region, reason)`` for the regions
    that are left out because they lack a metric on one side of the cutoff."""
    refused = D.missing_metrics(daily, metrics, cutoff)
    tables = D.day_tables(daily.join(refused, "region", "left_anti"), metrics, cutoff, empty)
    return D.day_features(tables, labels, lags, lagged_level).where("label IS NOT NULL"), refused


def oversampled(rows: DataFrame, k_neighbors: int = S.K_NEIGHBOURS, seed: int = S.SEED) -> tuple[DataFrame, DataFrame]:
    """Design rows with the training rows of each region oversampled, and ``(region, reason)`` for the
    regions that are left out because a level has too few training days. Made-up rows have no day."""
    few = (S.class_balance(rows, k_neighbors).where(~F.col("enough")).groupBy("region")
           .agg(F.array_join(F.sort_array(F.collect_list(F.format_string(
               "only %d training days of level %d", "n", "label"))), ", ").alias("reason")))
    train = S.smote(rows, FEATURES, k_neighbors, seed).withColumn("split", F.lit("train"))
    test = rows.where("split = 'test'").join(few, "region", "left_anti")
    return train.select(*DESIGN_COLUMNS).unionByName(test.select(*DESIGN_COLUMNS)), few


def _named(refused: DataFrame) -> None:
    """Log why regions are left out."""
    for region, reason in sorted(tuple(row) for row in refused.select("region", "reason").collect()):
        log.warning("region %s is left out: %s", region, reason)


def _built(spark: SparkSession, folder: str, regions: Sequence[str] | None = None,
           metrics: Sequence[str] = MODELLED_METRICS, agg: str = "mean", lags: Iterable[int] = LAGS,
           cutoff: dt.date = CUTOFF, lagged_level: bool = True, oversample: bool = False
           ) -> tuple[DataFrame, DataFrame]:
    rows, refused = design(core_daily(spark, folder, agg, regions), C.labels(spark, folder), metrics, lags, cutoff,
                           lagged_level, empty=0.0 if agg == "sum" else None)
    if oversample:
        rows, few = oversampled(cut_lineage(rows))
        refused = refused.unionByName(few)
    return rows, refused


def autoregressive_features(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """``(region, day, split, label, features)``: every rated day with the weather and the danger levels
    of the days before it.

    Parameters: ``regions`` (all), ``metrics`` (the ten modelled ones), ``agg`` ('mean'), ``lags``
    (1 and 2), ``cutoff`` between training and test days, ``lagged_level`` (True), ``oversample``
    (False; True adds made-up training rows without a day until all levels are equally frequent).
    A region that lacks a metric, or days to oversample, is left out and named in the log;
    :func:`refused_regions` returns the reasons.
    """
    rows, refused = _built(spark, folder, **parameters)
    _named(refused)
    return rows


def refused_regions(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """``(region, reason)`` of the regions that :func:`autoregressive_features` leaves out."""
    return _built(spark, folder, **parameters)[1]


def danger_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """``(region, day, level, prediction)`` for every day from the region's third to the day after its
    last reading: the published level, if there is one, and that of a forest fitted on all rated days."""
    daily = core_daily(spark, folder)
    refused = D.missing_metrics(daily, MODELLED_METRICS, None)
    _named(refused)
    tables = D.day_tables(daily.join(refused, "region", "left_anti"), MODELLED_METRICS, None, ahead=1)
    days = D.day_features(tables, C.labels(spark, folder), LAGS, lagged_level=False)
    days = cut_lineage(days.withColumn("split", F.when(F.col("label").isNotNull(), "train").otherwise("open")))
    fits = M.fit_per_region(days, FEATURES, M.random_forest(), scratch_path(spark, "models-calendar"), in_order=True)
    return M.predict_per_region(days, FEATURES, fits, split=None).select(
        "region", "day", F.col("label").alias("level"), "prediction")


# --- comparisons ----------------------------------------------------------------------------------
# A fold or a setup of a region is modelled like a region of its own, named ``<region>/<part>``.

def _part(part: Column) -> Column:
    return F.concat_ws("/", "region", part.cast("string"))


def _region_and_part(scores: DataFrame, part: str) -> DataFrame:
    at = F.length("region") - F.length(F.substring_index("region", "/", -1))
    return (scores.withColumn(part, F.substring_index("region", "/", -1).cast("int"))
            .withColumn("region", F.substring("region", F.lit(1), at - 1)))


def _mllib(build) -> object:
    def predict(rows: DataFrame) -> DataFrame:
        fits = M.fit_per_region(rows, FEATURES, build, in_order=True)
        return M.predict_per_region(rows, FEATURES, fits, split=None)
    return predict


def _naive_bayes(rows: DataFrame) -> DataFrame:
    n = rows.agg(F.max(F.size("features"))).first()[0] or 0
    names = [f"x{i}" for i in range(n)]
    wide = rows.select("region", "day", "split", "label", *[F.get("features", F.lit(i)).alias(x) for i, x in enumerate(names)])
    return M.gaussian_nb_predict(wide, M.gaussian_nb_fit(wide.where("split = 'train'"), names), names)


def _linear_svc(rows: DataFrame) -> DataFrame:
    x = F.col(FEATURES)
    return V.predict_linear_svm(rows, V.fit_linear_svm(rows.where("split = 'train'"), x), x)


def classifiers(n_features: int) -> dict[str, object]:
    """Functions that fit a kind of model on the training rows of every region and predict all rows."""
    return {"gaussian_nb": _naive_bayes, "linear_svc": _linear_svc, "logistic": _mllib(M.logistic()),
            "random_forest": _mllib(M.random_forest()), "mlp": _mllib(M.mlp((5, 10), n_features)),
            "gradient_boosting": _mllib(M.gradient_boosting())}


def _accuracy() -> Column:
    return F.avg((F.col("label") == F.col("prediction")).cast("double"))


def folds_as_regions(rows: DataFrame, oversample: bool, folds: int = E.FOLDS) -> DataFrame:
    """The training rows of a design once per fold: as test rows where they are in that fold, else as
    training rows. With ``oversample`` only the training rows are oversampled."""
    train = E.stratified_folds(rows.where("split = 'train'"), folds)
    parts = cut_lineage(train.select("*", F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("held_out")).select(
        _part(F.col("held_out")).alias("region"), "day", "label", "features",
        F.when(F.col("fold") + 1 == F.col("held_out"), "test").otherwise("train").alias("split")))
    if not oversample:
        return M.packed(parts)
    more, few = oversampled(parts)
    _named(few)
    return M.packed(cut_lineage(more))


def leaderboard(rows: DataFrame, oversample: bool = False, folds: int = E.FOLDS) -> DataFrame:
    """``(region, model, n, score_1 …, score, position)``: cross-validated accuracy of every kind of
    model on the training rows of a design, ranked in each region.

    With ``oversample`` the fitted folds are oversampled, never the one that is scored.
    """
    parts = folds_as_regions(rows, oversample, folds)
    n_features = parts.agg(F.max(F.size("features"))).first()[0] or 0
    scored = [predict(parts).where("split = 'test'").groupBy("region").agg(F.bround(_accuracy(), 3).alias("score"))
              .withColumn("model", F.lit(name)) for name, predict in classifiers(n_features).items()]
    by_fold = _region_and_part(reduce(DataFrame.unionByName, scored), "fold")
    scores = [F.max(F.when(F.col("fold") == i, F.col("score"))).alias(f"score_{i}") for i in range(1, folds + 1)]
    mean = F.bround(reduce(Column.__add__, [F.col(f"score_{i}") for i in range(1, folds + 1)]) / folds, 3)
    better = D.Window.partitionBy("region").orderBy(F.desc("score"), "model")
    sizes = rows.where("split = 'train'").groupBy("region").agg(F.count("*").alias("n"))
    return (by_fold.groupBy("region", "model").agg(*scores).withColumn("score", mean).join(sizes, "region")
            .select("region", "model", "n", *[f"score_{i}" for i in range(1, folds + 1)], "score",
                    F.row_number().over(better).alias("position")))


def model_leaderboard(spark: SparkSession, folder: str, oversample: bool = False) -> DataFrame:
    """Every kind of classifier cross-validated on the same training days, ranked in each region."""
    return leaderboard(cut_lineage(autoregressive_features(spark, folder)), oversample)


# Setup, model, all metrics of the region or only the modelled ones, lags, lagged level, oversampled.
SETUPS = (
    (1, "logistic", "all", (1,), False, False),
    (2, "logistic", "all", (1, 2), False, False),
    (3, "logistic", "modelled", (1, 2), False, False),
    (4, "logistic", "modelled", (1, 2), False, True),
    (5, "logistic", "modelled", (1, 2), True, True),
    (6, "forest", "modelled", (1, 2), True, True),
)


def compare_setups(daily: DataFrame, labels: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """``(region, setup, model, n_train, n_fit, n_test, train_accuracy, test_accuracy, f1_level4)``.

    Both kinds of tables come from the stored daily values, and every setup from one of the tables.
    """
    refused = D.missing_metrics(daily, MODELLED_METRICS, cutoff)
    _named(refused)
    common = daily.join(D.common_to_splits(daily, cutoff), ["region", "metric"], "left_semi")
    tables = {"all": cut_lineage(D.day_tables(common, None, cutoff)),
              "modelled": cut_lineage(D.day_tables(daily.join(refused, "region", "left_anti"), MODELLED_METRICS, cutoff))}
    designs = {setup: D.day_features(tables[kind], labels, lags, lagged).where("label IS NOT NULL")
               .withColumn("region", _part(F.lit(setup))) for setup, _, kind, lags, lagged, _ in SETUPS}
    stacked = lambda wanted: reduce(DataFrame.unionByName, [designs[s[0]] for s in SETUPS if s[-1] == wanted])
    plain, sparse = cut_lineage(stacked(False)), cut_lineage(stacked(True))
    more, few = oversampled(sparse)
    _named(few)
    rows = cut_lineage(plain.unionByName(more))

    setup = F.substring_index("region", "/", -1).cast("int")
    scored = []
    for model, build in (("logistic", M.logistic()), ("forest", M.random_forest())):
        some = rows.where(setup.isin([s[0] for s in SETUPS if s[1] == model]))
        scored.append(_mllib(build)(some).withColumn("model", F.lit(model)))
    right = (F.col("label") == F.col("prediction")).cast("double")
    train, test = F.col("split") == "train", F.col("split") == "test"
    either, both = ((F.col("label") == 4).cast("int") + (F.col("prediction") == 4).cast("int"),
                    ((F.col("label") == 4) & (F.col("prediction") == 4)).cast("int"))
    scores = reduce(DataFrame.unionByName, scored).groupBy("region", "model").agg(
        F.count_if(train).alias("n_fit"), F.count_if(test).alias("n_test"),
        F.avg(F.when(train, right)).alias("train_accuracy"), F.avg(F.when(test, right)).alias("test_accuracy"),
        F.coalesce(F.try_divide(2 * F.sum(F.when(test, both)), F.sum(F.when(test, either))), F.lit(0.0))
        .alias("f1_level4"))
    sizes = plain.unionByName(sparse).where(train).groupBy("region").agg(F.count("*").alias("n_train"))
    return _region_and_part(scores.join(sizes, "region"), "setup").select(
        "region", "setup", "model", "n_train", "n_fit", "n_test", "train_accuracy", "test_accuracy", "f1_level4")


def model_setup_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Six setups compared in each region: more lags, fewer metrics, oversampling, lagged danger levels,
    and a forest in place of logistic regression. A region has no row where its design is refused."""
    return compare_setups(core_daily(spark, folder), C.labels(spark, folder))


# --- what the forecasts are worth -----------------------------------------------------------------

def backtest(daily: DataFrame, labels: DataFrame) -> DataFrame:
    """``(region, winter, n_train, n_test, accuracy, repeat_accuracy)``.

    Winter ``w`` runs from August of that year to July of the next. Its forest knows only what was
    read and rated before it began; nothing after it is looked at.
    """
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    years = F.sequence(F.lit(first.year), F.lit(last.year)) if first else F.array().cast("array<int>")

    def per_winter(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.explode(years).alias("winter")).withColumn("region", _part(F.col("winter")))

    august = lambda year: F.make_date(year, F.lit(8), F.lit(1))
    known = D.before(per_winter(daily), august(F.col("winter") + 1)).drop("winter")
    rows, _ = design(known, per_winter(labels), cutoff=august(F.substring_index("region", "/", -1).cast("int")))
    both = F.count_distinct("split").alias("splits")
    rows = cut_lineage(rows.join(rows.groupBy("region").agg(both).where("splits = 2"), "region", "left_semi"))
    test = F.col("split") == "test"
    # the level of the day before follows the metrics of that day
    yesterday = F.get("features", F.lit(len(MODELLED_METRICS)))
    repeats = rows.groupBy("region").agg(
        F.count_if(~test).alias("n_train"), F.count_if(test).alias("n_test"),
        F.avg(F.when(test, (F.col("label") == yesterday).cast("double"))).alias("repeat_accuracy"))
    right = _mllib(M.random_forest())(rows).where(test).groupBy("region").agg(_accuracy().alias("accuracy"))
    return _region_and_part(right.join(repeats, "region"), "winter").select(
        "region", "winter", "n_train", "n_test", "accuracy", "repeat_accuracy")


def season_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every past winter forecast from earlier winters only, beside repeating yesterday's level."""
    return backtest(core_daily(spark, folder), C.labels(spark, folder))


def transfer(rows: DataFrame) -> DataFrame:
    """``(model_region, test_region, n_test, accuracy, baseline_accuracy)``: the forest of every region on
    the test rows of every region. The baseline is the commonest training level of the model's region."""
    fits = M.fit_per_region(rows, FEATURES, M.random_forest(), in_order=True)
    test = M.vectors(rows.where("split = 'test'"), FEATURES)
    scored = [M.predict_rows(test, fit).select(F.lit(fit.region).alias("model_region"), F.col("region").alias("test_region"),
                                               "label", "prediction") for fit in fits]
    empty = test.where("false").select(F.col("region").alias("model_region"), F.col("region").alias("test_region"),
                                       "label", F.col("label").alias("prediction"))
    counts = rows.where("split = 'train'").groupBy("region", "label").agg(F.count("*").alias("n"))
    common = counts.groupBy(F.col("region").alias("model_region")).agg(
        (-F.max(F.struct("n", (-F.col("label")).alias("level")))["level"]).alias("common"))
    return (reduce(DataFrame.unionByName, scored, empty).join(common, "model_region")
            .groupBy("model_region", "test_region").agg(
                F.count("*").alias("n_test"), _accuracy().alias("accuracy"),
                F.avg((F.col("label") == F.col("common")).cast("double")).alias("baseline_accuracy")))


def region_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the model of one region also works in the others."""
    return transfer(cut_lineage(autoregressive_features(spark, folder)))


def contribution(rows: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """``(region, metric, n_test, accuracy_all, accuracy_without, loss, position)``: test accuracy that a
    region's forest loses without one metric at any lag. Lagged danger levels count as a metric."""
    names = [*metrics, "lagged level"]
    both = rows.groupBy("region").agg(F.count_distinct("split").alias("splits")).where("splits = 2")
    parts = rows.join(both, "region", "left_semi").select(
        "region", "day", "split", "label", "features", F.explode(F.sequence(F.lit(0), F.lit(len(names)))).alias("left_out"))
    parts = cut_lineage(parts.select(
        _part(F.col("left_out")).alias("region"), "day", "split", "label",
        # no feature has the number len(names), so that part keeps them all
        F.filter("features", lambda _, i: i % len(names) != F.col("left_out")).alias("features")))
    right = _mllib(M.random_forest())(parts).where("split = 'test'").groupBy("region").agg(
        F.count("*").alias("n_test"), _accuracy().alias("accuracy"))
    scores = _region_and_part(right, "left_out")
    full = scores.where(F.col("left_out") == len(names)).select("region", F.col("accuracy").alias("accuracy_all"))
    most = D.Window.partitionBy("region").orderBy(F.desc("loss"), "metric")
    return (scores.where(F.col("left_out") < len(names)).join(full, "region")
            .select("region", F.get(F.lit(names), F.col("left_out")).alias("metric"), "n_test", "accuracy_all",
                    F.col("accuracy").alias("accuracy_without"), (F.col("accuracy_all") - F.col("accuracy")).alias("loss"))
            .withColumn("position", F.row_number().over(most)))


def metric_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Which weather variables the forecast of each region really needs."""
    return contribution(cut_lineage(autoregressive_features(spark, folder)), MODELLED_METRICS)


# --- one model of all regions ---------------------------------------------------------------------

def fit_pooled(rows: DataFrame, model_dir: str) -> DataFrame:
    """``(region, day, label, prediction)`` of the test rows of a design by one forest, fitted on the
    training rows of all regions and saved in ``model_dir``.

    Levels are made equally frequent over all regions, and the features get an indicator for every
    region but the first.
    """
    regions = sorted(r["region"] for r in rows.where("split = 'train'").select("region").distinct().collect())
    indicators = F.array(*[(F.col("region") == name).cast("double") for name in regions[1:]]).cast("array<double>")
    with_region = lambda some: some.withColumn("features", F.concat("features", indicators))
    train = with_region(S.smote_nc(rows, FEATURES)).withColumn("region", F.lit("all")).withColumn("split", F.lit("train"))
    fits = M.fit_per_region(cut_lineage(train), FEATURES, M.random_forest(), model_dir, in_order=True)
    test = M.vectors(with_region(rows.where("split = 'test'")), FEATURES)
    if not fits:
        return test.where("false").select("region", "day", "label", F.lit(0).alias("prediction"))
    return M.predict_rows(test, fits[0]).select("region", "day", "label", "prediction")


def pooled_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Danger levels of the test days by one forest for all regions together."""
    rows = autoregressive_features(spark, folder, metrics=POOLED_METRICS, lags=(1, 2, 3))
    return fit_pooled(cut_lineage(rows), scratch_path(spark, "model-pooled"))
