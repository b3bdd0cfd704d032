"""Scoring of predicted danger levels: classification report, confusion matrix, cross-validation
and regression-style errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnline.operators.models import gaussian_nb_fit, gaussian_nb_predict

FOLDS = 5


def _classes(preds: DataFrame) -> DataFrame:
    return (preds.select("region", F.col("label").alias("cls"))
            .unionByName(preds.select("region", F.col("prediction").alias("cls"))).distinct())


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """``(region, actual, predicted, n)`` over the region's classes x classes, zeros included."""
    counts = preds.groupBy("region", F.col("label").alias("actual"),
                           F.col("prediction").alias("predicted")).agg(F.count("*").alias("n"))
    classes = _classes(preds)
    cells = (classes.withColumnRenamed("cls", "actual")
             .join(classes.withColumnRenamed("cls", "predicted"), "region"))
    return (cells.join(counts, ["region", "actual", "predicted"], "left")
            .select("region", F.col("actual").cast("int"), F.col("predicted").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def classification_report(preds: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages;
    any 0/0 gives 0."""
    classes = _classes(preds)
    actual = preds.groupBy("region", F.col("label").alias("cls")).agg(F.count("*").alias("support"))
    predicted = preds.groupBy("region", F.col("prediction").alias("cls")).agg(F.count("*").alias("n_pred"))
    correct = (preds.where(F.col("label") == F.col("prediction"))
               .groupBy("region", F.col("label").alias("cls")).agg(F.count("*").alias("tp")))
    per = (classes.join(actual, ["region", "cls"], "left").join(predicted, ["region", "cls"], "left")
           .join(correct, ["region", "cls"], "left").fillna(0, ["support", "n_pred", "tp"]))
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("n_pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.withColumn("precision", p).withColumn("recall", r).withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")), F.lit(0.0)))
    totals = preds.groupBy("region").agg(
        F.count("*").alias("total"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    rows = per.select("region", F.col("cls").cast("string").alias("class"), "precision", "recall",
                      "f1", F.col("support").cast("long").alias("support"))
    averages = per.groupBy("region").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf")).join(totals, "region")
    acc = averages.select("region", F.lit("accuracy").alias("class"),
                          F.lit(None).cast("double").alias("precision"),
                          F.lit(None).cast("double").alias("recall"),
                          F.col("accuracy").alias("f1"), F.col("total").alias("support"))
    macro = averages.select("region", F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                            F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                            F.col("total").alias("support"))
    weighted = averages.select("region", F.lit("weighted avg").alias("class"),
                               F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                               F.col("wf").alias("f1"), F.col("total").alias("support"))
    return rows.unionByName(acc).unionByName(macro).unionByName(weighted)


def regression_metrics(residuals: DataFrame) -> DataFrame:
    """Mean squared error and R-squared of predicted levels per region and split (3 decimals,
    half-even); R-squared is null when the labels do not vary."""
    agg = residuals.groupBy("region", "split").agg(
        F.count("*").alias("n"), F.avg(F.col("residual") * F.col("residual")).alias("mse"),
        F.var_pop("label").alias("v"))
    r2 = F.when(F.col("v") > 0, 1 - F.col("mse") / F.col("v"))
    return agg.select("region", "split", "n", F.bround("mse", 3).alias("mse"), F.bround(r2, 3).alias("r2"))


def stratified_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` (0-based): within each region and label, rows in day order are cut into
    ``folds`` contiguous runs, the first ``n mod folds`` runs one row longer."""
    w = Window.partitionBy("region", "label").orderBy("day")
    n = F.count("*").over(Window.partitionBy("region", "label"))
    i = F.row_number().over(w) - 1
    q, r = F.floor(n / folds), n % folds
    big = r * (q + 1)
    fold = F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / q))
    return rows.withColumn("fold", fold.cast("int"))


def cross_validate_nb(rows: DataFrame, feature_cols: Sequence[str], folds: int = FOLDS) -> DataFrame:
    """Accuracy of the naive Bayes baseline on each held-out fold (model fitted on the other
    folds), rounded half-even to 3 decimals, and the mean of the rounded scores (fold null).

    All folds are fitted in one aggregation: every row is replicated to the folds it trains.
    """
    tagged = stratified_folds(rows, folds)
    train_sets = tagged.select("*", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("held_out")) \
        .where(F.col("fold") != F.col("held_out"))
    params = gaussian_nb_fit(train_sets, feature_cols, keys=("region", "held_out"))
    scored = gaussian_nb_predict(tagged.withColumn("held_out", F.col("fold")), params, feature_cols,
                                 keys=("region", "held_out"))
    per_fold = scored.groupBy("region", "fold").agg(
        F.bround(F.avg((F.col("label") == F.col("prediction")).cast("double")), 3).alias("score"))
    mean = per_fold.groupBy("region").agg(F.bround(F.avg("score"), 3).alias("score")) \
        .withColumn("fold", F.lit(None).cast("int"))
    return (per_fold.select("region", (F.col("fold") + 1).cast("int").alias("fold"), "score")
            .unionByName(mean.select("region", "fold", "score")))
