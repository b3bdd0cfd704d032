"""Jobs from daily weather and ratings to danger-level models, their evaluation and diagnosis.

The shared input is the design table (``lag_features``): z-scored daily means of the ten
modelled metrics, imputed per region and split from the most similar days, lagged 1-3 days,
joined to the first band-1 rating of the day. Model jobs fit one model per region on the
training days (before 2017-08-01) and score the test days.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firnline.functions.grid import CUTOFF
from firnline.operators import diagnose as D
from firnline.operators import evaluate as E
from firnline.operators import features as X
from firnline.operators import models as M
from firnline.operators import resample as S
from firnline.operators import svm as V
from firnline.operators.profile import MODELLED_METRICS, daily_aggregate, empty_metric_check
from firnline.operators.select import consensus_ranking, rfe_ranking as rfe
from firnline.plans import common as C
from firnline.session import cut_lineage, scratch_path
from firnline.sources import store
from firnline.sources import tables as T

log = logging.getLogger(__name__)

MIN_LAG, MAX_LAG = 1, 3
PREDICTION_COLUMNS = ("region", "day", "label", "prediction")


# --- design -------------------------------------------------------------------------------------

def imputed_means(spark: SparkSession, folder: str, metrics: Sequence[str] = MODELLED_METRICS) -> DataFrame:
    return X.knn_impute(X.daily_means(C.grid(spark, folder), metrics))


_DESIGNS: dict[tuple, DataFrame] = {}


def _files(spark: SparkSession, folder: str) -> frozenset:
    """Path, size and time of change of every file that a design is made from."""
    parts = ("file_path", "file_size", "file_modification_time")
    return frozenset(tuple(row) for name in ("measurements", "stations", "rating_sheet", "zones")
                     for row in T.read_table(spark, folder, name)
                     .select(*[f"_metadata.{part}" for part in parts]).distinct().collect())


def design(spark: SparkSession, folder: str, metrics: Sequence[str] = MODELLED_METRICS,
           min_lag: int = MIN_LAG, max_lag: int = MAX_LAG, include_label_lags: bool = False,
           fit_on: str = "split", materialize: bool = True) -> DataFrame:
    """The lag_features design; materialised in the shared checkpoint folder by default, since
    model jobs read it many times. Within one application the materialised design of the same
    files and parameters is built once and reused by every later job."""
    key = (spark.sparkContext.applicationId, _files(spark, folder), tuple(metrics), min_lag, max_lag,
           include_label_lags, fit_on)
    if materialize and key in _DESIGNS:
        return _DESIGNS[key]
    means = X.daily_means(C.grid(spark, folder), metrics)
    scaled = X.standardize(X.knn_impute(means), fit_on)
    days = means.select("region", "split", "day").distinct()
    table = X.design_table(scaled, days, C.labels(spark, folder), metrics, min_lag, max_lag,
                           include_label_lags)
    if not materialize:
        return table
    _DESIGNS[key] = cut_lineage(table)
    return _DESIGNS[key]


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Design rows: ``(region, day, split, label, <metric>-<lag> …)``."""
    return design(spark, folder, materialize=False)


def knn_impute(spark: SparkSession, folder: str) -> DataFrame:
    return imputed_means(spark, folder)


def standardize(spark: SparkSession, folder: str, fit_on: str = "split") -> DataFrame:
    """z-scores of every metric's daily mean per region, split and metric."""
    means = daily_aggregate(C.grid(spark, folder)).select(
        "region", F.when(F.col("day") < F.lit(CUTOFF), "train").otherwise("test").alias("split"),
        "metric", "day", F.col("mean").alias("value"))
    return X.standardize(means, fit_on).select("region", "split", "metric", "day", "value", "z")


STANDARDIZE_SQL = "WITH " + C.GRID_CTE + """,
daily AS (
  SELECT region, metric, CAST(ts AS DATE) AS day, avg(value) AS value FROM grid
  GROUP BY region, metric, CAST(ts AS DATE)
),
tagged AS (
  SELECT *, CASE WHEN day < DATE '2017-08-01' THEN 'train' ELSE 'test' END AS split FROM daily
),
stats AS (
  SELECT region, split, metric, avg(value) AS mu, stddev_pop(value) AS sigma FROM tagged
  GROUP BY ALL
)
SELECT t.region, t.split, t.metric, t.day, t.value,
       CASE WHEN t.value IS NULL THEN NULL WHEN s.sigma = 0 THEN 0.0
            ELSE (t.value - s.mu) / s.sigma END AS z
FROM tagged t JOIN stats s USING (region, split, metric)"""


def label_join(spark: SparkSession, folder: str) -> DataFrame:
    return X.label_join(design(spark, folder, materialize=False))


def pool_regions(spark: SparkSession, folder: str, regions: Sequence[str] | None = None) -> DataFrame:
    """Design rows of the chosen regions (default all), kept as they are."""
    rows = design(spark, folder, materialize=False)
    if regions is not None:
        rows = rows.where(F.col("region").isin(list(regions)))
    return rows.select("region", "day", "split", "label")


def region_vocabulary(pooled: DataFrame) -> list[str]:
    """Distinct regions of the training rows in code-point order (a short list)."""
    return sorted(r["region"] for r in pooled.where(F.col("split") == "train")
                  .select("region").distinct().collect())


def one_hot(pooled: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """One row per design row and indicator region (the vocabulary without its first entry)."""
    kept = list(vocabulary)[1:]
    if not kept:
        return pooled.sparkSession.createDataFrame(
            [], "region string, day date, indicator string, value int")
    return pooled.select("region", "day", F.explode(F.array(*[F.lit(v) for v in kept])).alias("indicator")) \
        .select("region", "day", "indicator", (F.col("region") == F.col("indicator")).cast("int").alias("value"))


def one_hot_region(spark: SparkSession, folder: str) -> DataFrame:
    pooled = pool_regions(spark, folder)
    return one_hot(pooled, region_vocabulary(pooled))


def class_balance(spark: SparkSession, folder: str, k_neighbors: int = S.K_NEIGHBOURS) -> DataFrame:
    return S.class_balance(design(spark, folder, materialize=False), k_neighbors)


def smote(spark: SparkSession, folder: str, k_neighbors: int = S.K_NEIGHBOURS, seed: int = S.SEED) -> DataFrame:
    rows = design(spark, folder)
    return S.smote(rows, X.design_features(rows), k_neighbors, seed)


def smote_nc(spark: SparkSession, folder: str, k_neighbors: int = S.K_NEIGHBOURS, seed: int = S.SEED) -> DataFrame:
    rows = design(spark, folder)
    return S.smote_nc(rows, X.design_features(rows), k_neighbors, seed)


def region_dataset_build(spark: SparkSession, folder: str, regions: Sequence[str] | None = None,
                         metrics: Sequence[str] = MODELLED_METRICS, min_lag: int = MIN_LAG, max_lag: int = MAX_LAG,
                         include_label_lags: bool = False, oversample: bool = True, strict: bool = False) -> DataFrame:
    """Training and test tables of every region (or of some):
    ``(region, split, day, label, is_synthetic, features)``.

    With ``oversample`` the training rows are oversampled with SMOTE, and a region with too few days
    of a level for it is left out, test rows included. With ``strict`` a region is left out if a
    metric has no value in its training or test period; by default such a metric enters the design
    as its split mean (z = 0). The log names the regions that are left out.
    """
    rows = design(spark, folder, metrics, min_lag, max_lag, include_label_lags)
    names = X.design_features(rows)
    if regions is not None:
        rows = rows.where(F.col("region").isin(list(regions)))
    if strict:
        empty = empty_metric_check(C.grid(spark, folder), metrics).select("region").distinct()
        rows = _without(rows, empty, "a metric has no value in its training or test period")
    if oversample:
        few = rows.select("region").distinct().join(
            S.class_balance(rows).groupBy("region").agg(F.every("enough").alias("enough")).where("enough"),
            "region", "left_anti")
        rows = _without(rows, few, "too few training days of a level to oversample")
    plain = rows.select("region", "day", "label", F.lit(False).alias("is_synthetic"),
                        X.features_array(names).alias("features"), "split")
    if oversample:
        train = S.smote(rows, names).withColumn("split", F.lit("train"))
        plain = train.unionByName(plain.where("split = 'test'"))
    return plain.select("region", "split", "day", "label", "is_synthetic", "features")


def _without(rows: DataFrame, refused: DataFrame, reason: str) -> DataFrame:
    """``rows`` without the refused regions (a few), which the log names with the reason."""
    names = sorted(r["region"] for r in refused.collect())
    for name in names:
        log.warning("region %s is left out: %s", name, reason)
    return rows.where(~F.col("region").isin(names))


def multi_region_dataset_build(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled design of all regions: training rows oversampled with SMOTE-NC (region as a
    category), test rows as they are, region indicators appended to the features."""
    rows = design(spark, folder)
    names = X.design_features(rows)
    vocab = region_vocabulary(rows)
    train = S.smote_nc(rows, names).withColumn("split", F.lit("train"))
    test = rows.where(F.col("split") == "test").select(
        "region", "day", "label", F.lit(False).alias("is_synthetic"),
        X.features_array(names).alias("features"), "split")
    indicators = F.array(*[(F.col("region") == F.lit(v)).cast("double") for v in vocab[1:]])
    return (train.unionByName(test)
            .select("region", "split", "day", "label", "is_synthetic",
                    F.concat("features", indicators).alias("features")))


# --- the baseline and its evaluation -------------------------------------------------------

def _nb_scored(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    rows = design(spark, folder)
    names = X.design_features(rows)
    params = M.gaussian_nb_fit(rows.where(F.col("split") == "train"), names)
    return M.gaussian_nb_predict(rows, params, names), names


def fit_gaussian_nb(spark: SparkSession, folder: str) -> DataFrame:
    scored, _ = _nb_scored(spark, folder)
    return scored.where(F.col("split") == "test").select(*PREDICTION_COLUMNS)


def _residual_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    scored, names = _nb_scored(spark, folder)
    return scored.withColumn("residual", (F.col("prediction") - F.col("label")).cast("int")), names


def predict_residuals(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _residual_rows(spark, folder)
    return rows.select("region", "day", "split", "label", "prediction", "residual")


def _test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return predict_residuals(spark, folder).where(F.col("split") == "test")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return E.classification_report(_test_predictions(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return E.confusion_matrix(_test_predictions(spark, folder))


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    rows = design(spark, folder)
    return E.cross_validate_nb(rows.where(F.col("split") == "train"), X.design_features(rows))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return E.regression_metrics(predict_residuals(spark, folder))


def _train_residuals(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    rows, names = _residual_rows(spark, folder)
    return rows.where(F.col("split") == "train"), names


def residual_acf(spark: SparkSession, folder: str, max_lag: int = D.MAX_LAG) -> DataFrame:
    rows, _ = _train_residuals(spark, folder)
    return D.residual_acf(rows, max_lag)


def residual_pacf(spark: SparkSession, folder: str, max_lag: int = D.MAX_LAG) -> DataFrame:
    rows, _ = _train_residuals(spark, folder)
    return D.residual_pacf(D.residual_acf(rows, max_lag))


def residual_qq(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _train_residuals(spark, folder)
    return D.residual_qq(rows)


def residual_feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    rows, names = _train_residuals(spark, folder)
    return D.residual_feature_correlation(rows, names)


def residual_spread(spark: SparkSession, folder: str) -> DataFrame:
    rows, names = _train_residuals(spark, folder)
    return D.residual_long(rows, names)


def variance_inflation(spark: SparkSession, folder: str) -> DataFrame:
    rows = design(spark, folder)
    return D.variance_inflation(rows.where(F.col("split") == "train"), X.design_features(rows))


# --- MLlib models -----------------------------------------------------------------------------

def _fit_and_predict(spark: SparkSession, folder: str, build, name: str, prepare=None,
                     rows: DataFrame | None = None) -> tuple[DataFrame, list[M.RegionFit], list[str]]:
    rows = rows if rows is not None else design(spark, folder)
    names = X.design_features(rows)
    model_dir = scratch_path(spark, f"models-{name}")
    fits = M.fit_per_region(rows, names, build, model_dir, prepare)
    preds = M.predict_per_region(rows, names, fits, "test", prepare)
    return preds.select(*PREDICTION_COLUMNS), fits, names


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_and_predict(spark, folder, M.logistic(1.0), "logistic")[0]


def fit_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_and_predict(spark, folder, M.decision_tree(3), "tree")[0]


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_and_predict(spark, folder, M.random_forest(100, 4), "forest")[0]


def danger_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """The production job: a 100-tree depth-4 forest per region, saved, and the test-day
    predictions written as a table."""
    preds = _fit_and_predict(spark, folder, M.random_forest(100, 4), "danger-forest")[0]
    path = scratch_path(spark, "danger-predictions")
    store.write_table(preds, path, ["region"])
    return store.read_stored(spark, path, preds.schema).select(*PREDICTION_COLUMNS)


def _svm_predictions(rows: DataFrame, features, c: float, name: str, spark: SparkSession) -> DataFrame:
    """Squared-hinge linear SVM per region (one class against the rest), saved and scored."""
    train = rows.where(F.col("split") == "train")
    params = V.fit_linear_svm(train, features, c)
    path = scratch_path(spark, f"models-{name}")
    store.write_table(params, path)
    scored = V.predict_linear_svm(rows.where(F.col("split") == "test"), store.read_stored(spark, path),
                                  features)
    return scored.select(*PREDICTION_COLUMNS)


def fit_linear_svc(spark: SparkSession, folder: str, c: float = 1.0) -> DataFrame:
    rows = design(spark, folder)
    return _svm_predictions(rows, X.features_array(X.design_features(rows)), c, "linear-svc", spark)


def fit_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _fit_and_predict(spark, folder, M.gradient_boosting(), "boosting")[0]


def fit_rbf_svc(spark: SparkSession, folder: str, c: float = 1.0) -> DataFrame:
    """RBF-kernel SVM approximated by seeded random Fourier features and the linear SVM, with
    gamma = 1 / (features * variance of all training feature values)."""
    rows = design(spark, folder)
    names = X.design_features(rows)
    raw = X.features_array(names)
    gamma = V.rbf_gamma(rows.where(F.col("split") == "train"), raw, len(names))
    return _svm_predictions(rows, V.fourier_map(raw, len(names), gamma), c, "rbf-svc", spark)


def fit_voting(spark: SparkSession, folder: str) -> DataFrame:
    """Majority vote of L1 logistic regression, the forest and a linear SVM (C = 0.5); a
    three-way tie goes to the lowest level."""
    rows = design(spark, folder)
    names = X.design_features(rows)
    logit = _fit_and_predict(spark, folder, M.logistic(1.0), "vote-logistic", rows=rows)[0]
    forest = _fit_and_predict(spark, folder, M.random_forest(100, 4), "vote-forest", rows=rows)[0]
    svm = _svm_predictions(rows, X.features_array(names), 0.5, "vote-svc", spark)
    votes = (logit.withColumnRenamed("prediction", "p0")
             .join(forest.select("region", "day", F.col("prediction").alias("p1")), ["region", "day"])
             .join(svm.select("region", "day", F.col("prediction").alias("p2")), ["region", "day"]))
    ballots = F.array("p0", "p1", "p2")
    tally = F.transform(ballots, lambda v: F.struct(
        F.size(F.filter(ballots, lambda u: u == v)).alias("votes"), (-v).alias("neg")))
    winner = -F.array_max(tally)["neg"]
    return votes.select("region", "day", "label", winner.cast("int").alias("prediction"))


def fit_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """Network with hidden layers of 5 and 10 units per region, trained in stages. A fifth of the
    training days (chosen by a hash of the day) is held out; the training loss of every iteration
    and the held-out loss of every stage are written beside the saved models."""
    rows = design(spark, folder)
    names = X.design_features(rows)
    train = rows.where(F.col("split") == "train")
    held = (F.abs(F.xxhash64("region", "day")) % 5) == 0
    fits, losses, held_out = M.fit_mlp_in_stages(train.where(~held), train.where(held), names,
                                                 scratch_path(spark, "models-mlp"))
    store.write_table(losses, scratch_path(spark, "mlp-loss"))
    store.write_table(held_out, scratch_path(spark, "mlp-held-out-loss"))
    return M.predict_per_region(rows, names, fits, "test").select(*PREDICTION_COLUMNS)


def model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Weight per region, class and feature of the L1 logistic models, plus intercepts."""
    _, fits, names = _fit_and_predict(spark, folder, M.logistic(1.0), "coef-logistic")
    out = []
    for f in fits:
        if f.model is None:
            for name in names + ["intercept"]:
                out.append((f.region, f.labels[0], name, 0.0))
            continue
        w = f.model.coefficientMatrix.toArray()
        b = f.model.interceptVector.toArray()
        for ci, level in enumerate(f.labels):
            for j, name in enumerate(names):
                out.append((f.region, level, name, float(w[ci, j])))
            out.append((f.region, level, "intercept", float(b[ci])))
    return spark.createDataFrame(out, "region string, class int, feature string, weight double")


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each feature in each region's forest (sums to 1 per region)."""
    _, fits, names = _fit_and_predict(spark, folder, M.random_forest(100, 4), "importance-forest")
    out = []
    for f in fits:
        imp = f.model.featureImportances.toArray() if f.model is not None else [0.0] * len(names)
        out.extend((f.region, name, float(imp[j])) for j, name in enumerate(names))
    return spark.createDataFrame(out, "region string, feature string, importance double")


def rfe_ranking(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    rows = design(spark, folder)
    return rfe(rows.where(F.col("split") == "train"), X.design_features(rows), top_n)


def consensus_top_features(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    return consensus_ranking(rfe_ranking(spark, folder, top_n), top_n)

