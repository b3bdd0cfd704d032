"""Per-region danger-level classifiers.

Gaussian naive Bayes, the baseline, is written as DataFrame aggregations: class priors, means
and variances come from one grouped aggregate over the training rows, and scoring is one
column expression per row. Every other model is an MLlib estimator fitted on one region's
training rows at a time (regions are fitted concurrently from a small thread pool); labels are
indexed to 0..k-1 for MLlib and mapped back, so predictions are always training labels.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Model
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       OneVsRest, RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.operators.features import col, features_array

SEED = 10
VAR_SMOOTHING = 1e-9
REGION_THREADS = 8
TASK_ROWS = 20_000


# --- Gaussian naive Bayes ---------------------------------------------------------------------

def gaussian_nb_fit(train: DataFrame, feature_cols: Sequence[str], keys: Sequence[str] = ("region",),
                    var_smoothing: float = VAR_SMOOTHING) -> DataFrame:
    """Class parameters per ``keys`` group: ``(keys…, label, log_prior, means, variances)``.

    Variances are population variances, each increased by ``var_smoothing`` times the largest
    feature variance of the group's training rows.
    """
    keys = list(keys)
    feats = [col(c).cast("double") for c in feature_cols]
    per_class = train.groupBy(*keys, "label").agg(
        F.count("*").alias("n"),
        F.array(*[F.avg(f) for f in feats]).alias("means"),
        F.array(*[F.var_pop(f) for f in feats]).alias("vars"))
    overall = train.groupBy(*keys).agg(
        F.count("*").alias("total"),
        F.array_max(F.array(*[F.var_pop(f) for f in feats])).alias("max_var"))
    eps = F.lit(var_smoothing) * F.coalesce(F.col("max_var"), F.lit(0.0))
    return (per_class.join(overall, keys)
            .select(*keys, "label", F.log(F.col("n") / F.col("total")).alias("log_prior"), "means",
                    F.transform("vars", lambda v: v + eps).alias("vars")))


def _best_label(classes: Column, x: Column) -> Column:
    """Label with the highest Gaussian log score (ties to the smallest label)."""
    def score(c: Column) -> Column:
        terms = F.zip_with(F.zip_with(c["means"], c["vars"], lambda m, v: F.struct(m.alias("m"), v.alias("v"))),
                           x, lambda mv, xi: -0.5 * F.log(2 * math.pi * mv["v"])
                           - (xi - mv["m"]) * (xi - mv["m"]) / (2 * mv["v"]))
        total = F.aggregate(terms, F.lit(0.0), lambda a, t: a + t)
        return F.struct((c["log_prior"] + total).alias("score"), (-c["label"]).alias("neg_label"))

    best = F.array_max(F.transform(classes, score))
    return (-best["neg_label"]).cast("int")


def gaussian_nb_predict(rows: DataFrame, params: DataFrame, feature_cols: Sequence[str],
                        keys: Sequence[str] = ("region",)) -> DataFrame:
    """``rows`` with a ``prediction`` column. The class parameters of a group (a handful of
    small arrays) are gathered into one row per group and joined to the rows; scoring is a
    column expression, no per-row Python."""
    keys = list(keys)
    classes = params.groupBy(*keys).agg(F.collect_list(
        F.struct("label", "log_prior", "means", "vars")).alias("classes"))
    x = features_array(feature_cols)
    return (rows.join(classes, keys)
            .withColumn("prediction", _best_label(F.col("classes"), x)).drop("classes"))


# --- MLlib fits per region --------------------------------------------------------------------

def packed(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` in as few tasks as their number asks for, however many they were written by.

    Every fit and every prediction reads the table again, one region at a time, so many nearly empty
    partitions would cost far more than the rows in them."""
    return rows.coalesce(max(1, -(-rows.count() // TASK_ROWS)))


@dataclass
class RegionFit:
    region: str
    labels: list[int]
    model: Model | None  # None when the region has a single training label


def vectors(design: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Keys, label and an MLlib ``features`` vector built positionally from the feature columns
    (their names contain dots, which MLlib would read as struct fields)."""
    return design.select("region", "day", "split", "label",
                         array_to_vector(features_array(feature_cols)).alias("features"))


def _indexed(df: DataFrame, labels: list[int]) -> DataFrame:
    idx = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col("label")) - 1
    return df.withColumn("label_idx", idx.cast("double"))


def fit_per_region(design: DataFrame, feature_cols: Sequence[str],
                   build: Callable[[int, int], object], model_dir: str | None = None,
                   prepare: Callable[[DataFrame], DataFrame] | None = None,
                   in_order: bool = False) -> list[RegionFit]:
    """Fit ``build(n_rows, n_classes)`` on each region's training rows; save each model under
    ``model_dir/<region>`` when given.

    With ``in_order`` each region's rows are dealt to tasks of about ``TASK_ROWS`` and sorted there, so
    that random forests draw the same rows however the design was partitioned.
    """
    data = vectors(design, feature_cols)
    if prepare is not None:
        data = prepare(data)
    train = data.where(F.col("split") == "train")
    vocab = (train.groupBy("region").agg(F.sort_array(F.collect_set("label")).alias("labels"),
                                         F.count("*").alias("n"))).collect()

    def fit_one(row) -> RegionFit:
        labels = [int(v) for v in row["labels"]]
        if len(labels) < 2:
            return RegionFit(row["region"], labels, None)
        rows = _indexed(train.where(F.col("region") == row["region"]), labels)
        if in_order:
            values = vector_to_array("features")
            rows = rows.repartition(-(-row["n"] // TASK_ROWS), F.xxhash64(values)).sortWithinPartitions("day", values)
        model = build(int(row["n"]), len(labels)).fit(rows)
        if model_dir:
            model.write().overwrite().save(f"{model_dir}/{row['region']}")
        return RegionFit(row["region"], labels, model)

    with ThreadPoolExecutor(max_workers=REGION_THREADS) as pool:
        return list(pool.map(fit_one, sorted(vocab, key=lambda r: r["region"])))


def predict_rows(rows: DataFrame, fit: RegionFit, out: str = "prediction") -> DataFrame:
    """``rows`` with an MLlib vector ``features``, scored by one model; its class index is mapped back
    to the level."""
    if fit.model is None:
        return rows.withColumn(out, F.lit(fit.labels[0]).cast("int"))
    level = F.element_at(F.array(*[F.lit(v) for v in fit.labels]), F.col("prediction").cast("int") + 1)
    return fit.model.transform(rows).withColumn(out, level.cast("int"))


def predict_per_region(design: DataFrame, feature_cols: Sequence[str], fits: Sequence[RegionFit],
                       split: str | None = "test",
                       prepare: Callable[[DataFrame], DataFrame] | None = None,
                       out: str = "prediction") -> DataFrame:
    """``(region, day, split, label, <out>)`` for the chosen split, each region scored by its own
    model."""
    data = vectors(design, feature_cols)
    if prepare is not None:
        data = prepare(data)
    if split is not None:
        data = data.where(F.col("split") == split)
    parts = [predict_rows(data.where(F.col("region") == fit.region), fit, out)
             .select("region", "day", "split", "label", out) for fit in fits]
    if not parts:
        return design.sparkSession.createDataFrame(
            [], f"region string, day date, split string, label int, {out} int")
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def log_loss(design: DataFrame, feature_cols: Sequence[str], fits: Sequence[RegionFit]) -> DataFrame:
    """``(region, n, loss)``: mean negative log-probability that each region's model gives to the
    true label of the rows. Rows whose label the model was never shown are left out."""
    data = vectors(design, feature_cols)
    parts = [data.sparkSession.createDataFrame([], "region string, p double")]
    for fit in fits:
        if fit.model is not None:
            rows = _indexed(data.where(F.col("region") == fit.region), fit.labels).where(F.col("label_idx") >= 0)
            chance = F.get(vector_to_array("probability"), F.col("label_idx").cast("int"))
            parts.append(fit.model.transform(rows).select("region", chance.alias("p")))
    return reduce(DataFrame.unionByName, parts).groupBy("region").agg(
        F.count("*").alias("n"), F.avg(-F.log(F.greatest("p", F.lit(1e-15)))).alias("loss"))


# --- estimators -------------------------------------------------------------------------------

def logistic(c: float = 1.0) -> Callable[[int, int], object]:
    """Multinomial logistic regression with a pure L1 penalty of inverse strength ``c``."""
    return lambda n, k: LogisticRegression(
        featuresCol="features", labelCol="label_idx", family="multinomial", elasticNetParam=1.0,
        regParam=1.0 / (c * max(n, 1)), standardization=False, maxIter=200)


def decision_tree(depth: int = 3) -> Callable[[int, int], object]:
    return lambda n, k: DecisionTreeClassifier(featuresCol="features", labelCol="label_idx",
                                               maxDepth=depth, seed=SEED)


class ForestModel(RandomForestClassificationModel):
    """A forest whose single trees are looked up only when asked for. Otherwise PySpark wraps each of
    them after every fit, which takes longer than to fit a small table."""

    trees = property(RandomForestClassificationModel.trees.func)


class Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)


def random_forest(trees: int = 100, depth: int = 4) -> Callable[[int, int], object]:
    return lambda n, k: Forest(
        featuresCol="features", labelCol="label_idx", numTrees=trees, maxDepth=depth,
        featureSubsetStrategy="sqrt", seed=SEED)


def gradient_boosting(rounds: int = 20, depth: int = 3) -> Callable[[int, int], object]:
    """Boosted trees, one booster per level against the rest."""
    return lambda n, k: OneVsRest(
        featuresCol="features", labelCol="label_idx", parallelism=k,
        classifier=GBTClassifier(maxIter=rounds, maxDepth=depth, seed=SEED))


def mlp(hidden: Sequence[int] = (5, 10), n_features: int = 0, max_iter: int = 200, start: Vector | None = None
        ) -> Callable[[int, int], object]:
    """Feed-forward network: hidden layers of 5 then 10 units, softmax over the levels. Training goes on
    from the weights ``start``, if given."""
    return lambda n, k: MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="label_idx", layers=[n_features, *hidden, k],
        seed=SEED, maxIter=max_iter, **({} if start is None else {"initialWeights": start}))


def fit_mlp_in_stages(train: DataFrame, held_out: DataFrame, feature_cols: Sequence[str], model_dir: str,
                      stages: int = 4, iterations: int = 50) -> tuple[list[RegionFit], DataFrame, DataFrame]:
    """A network per region, trained on from its last weights in every stage.

    Returns the fits of the last stage, the training losses ``(region, stage, iteration, loss)`` and the
    losses on the held-out rows ``(region, stage, n, loss)``. Regions train side by side.
    """
    spark = train.sparkSession
    regions = sorted(r["region"] for r in train.select("region").distinct().collect())

    def run(region: str) -> tuple[list[RegionFit], list[tuple], list[DataFrame]]:
        rows = train.where(F.col("region") == region)
        weights, losses, held = None, [], []
        for stage in range(1, stages + 1):
            fits = fit_per_region(rows, feature_cols, mlp((5, 10), len(feature_cols), iterations, weights), model_dir,
                                  in_order=True)
            if fits[0].model is None:
                break
            weights = fits[0].model.weights
            losses += [(region, stage, i, float(loss))
                       for i, loss in enumerate(fits[0].model.summary().objectiveHistory, 1)]
            held.append(log_loss(held_out, feature_cols, fits).withColumn("stage", F.lit(stage)))
        return fits, losses, held

    with ThreadPoolExecutor(max_workers=REGION_THREADS) as pool:
        done = list(pool.map(run, regions))
    losses = spark.createDataFrame([row for _, rows, _ in done for row in rows],
                                   "region string, stage int, iteration int, loss double")
    none = spark.createDataFrame([], "region string, stage int, n long, loss double")
    held = reduce(DataFrame.unionByName, [part for *_, parts in done for part in parts], none)
    return [fit for fits, *_ in done for fit in fits], losses, held
