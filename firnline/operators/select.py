"""Feature selection: recursive elimination with a forest and an L1 logistic model, and the
consensus of both rankings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnline.operators import models as M
from firnline.operators import sparse_logistic
from firnline.operators.features import features_array
from firnline.session import cut_lineage

ELIMINATORS = ("forest", "logistic")
# Regions whose forests are fitted side by side: each fit is a dozen small jobs, and more of them at
# once fill the memory of the driver.
RFE_THREADS = 2
RANKS = "region string, model string, feature string, rank int"


def _eliminate(names: Sequence[str], top_n: int, scores: Callable[[list[int]], np.ndarray]) -> list[tuple[str, int]]:
    """Ranks of the features when the one with the smallest of ``scores(remaining)`` (the first of
    several) is dropped again and again until ``top_n`` are left."""
    remaining = list(range(len(names)))
    dropped: list[str] = []
    while len(remaining) > top_n:
        dropped.append(names[remaining.pop(int(np.argmin(scores(remaining))))])
    ranks = [(names[i], 1) for i in remaining]
    return ranks + [(name, len(dropped) - i + 1) for i, name in enumerate(dropped)]


def _forest_ranks(train: DataFrame, names: list[str], labels: list[int], n_rows: int,
                  top_n: int) -> list[tuple[str, int]]:
    """Elimination by the importances of MLlib forests."""
    idx = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col("label")) - 1
    # with its classes listed, MLlib need not look for them in every refit
    classes = {"ml_attr": {"type": "nominal", "vals": [str(v) for v in labels]}}
    # one region's training days (bounded by the calendar) are refitted once per eliminated
    # feature, so they are kept in executor memory for the loop instead of re-read each time. A
    # refit runs several jobs, so the rows lie in as few tasks as their number asks for,
    # however many the table was built in, and without the plan that built them.
    base = cut_lineage(
        train.select(idx.cast("double").alias("label_idx"), array_to_vector(features_array(names)).alias("every"))
        .coalesce(-(-n_rows // M.TASK_ROWS))).persist(StorageLevel.MEMORY_AND_DISK)
    build = M.random_forest(100, 4)(n_rows, len(labels))

    def importances(remaining: list[int]) -> np.ndarray:
        # slicing a ready vector keeps the plan the same, so that Spark compiles it only once
        data = VectorSlicer(inputCol="every", outputCol="features", indices=remaining).transform(base)
        rows = data.select(F.col("label_idx").alias("label_idx", metadata=classes), "features")
        return build.fit(rows).featureImportances.toArray()

    try:
        return _eliminate(names, top_n, importances)
    finally:
        base.unpersist()


def _logistic_ranks(train: DataFrame, names: list[str], top_n: int) -> DataFrame:
    """Elimination by the largest absolute coefficient over the classes of L1 logistic models (C = 1).

    A refit needs dozens of steps over one region's training days, so each region is a group whose
    refits all run in one task.
    """
    def rank(rows: pd.DataFrame) -> pd.DataFrame:
        x, (levels, label) = np.vstack(rows["x"]), np.unique(rows["label"], return_inverse=True)
        ranks = _eliminate(names, top_n, lambda remaining: np.abs(
            sparse_logistic.fit(x[:, remaining], label, len(levels), 1 / len(x))).max(axis=0))
        return pd.DataFrame(ranks, columns=["feature", "rank"]).assign(region=rows["region"].iloc[0], model="logistic")

    return train.select("region", "label", features_array(names).alias("x")).groupBy("region").applyInPandas(rank, RANKS)


def rfe_ranking(train: DataFrame, feature_cols: Sequence[str], top_n: int = 10,
                eliminators: Sequence[str] = ELIMINATORS) -> DataFrame:
    """``(region, model, feature, rank)``: survivors rank 1, the last feature dropped ranks 2.

    A region whose training rows all have one label gives nothing to rank by and is left out.

    Logistic models are refitted within one task per region. Each forest is a distributed MLlib job
    over one region's training rows; the regions' sequences run side by side from a small thread pool.
    """
    names = list(feature_cols)
    vocab = train.groupBy("region").agg(F.sort_array(F.collect_set("label")).alias("labels"),
                                        F.count("*").alias("n")).collect()
    regions = {r["region"]: ([int(v) for v in r["labels"]], r["n"]) for r in vocab if len(r["labels"]) > 1}

    def forest(region: str) -> list[tuple]:
        ranks = _forest_ranks(train.where(F.col("region") == region), names, *regions[region], top_n)
        return [(region, "forest", name, rank) for name, rank in ranks]

    results = []
    if "forest" in eliminators:
        with ThreadPoolExecutor(max_workers=RFE_THREADS) as pool:
            results += [row for part in pool.map(forest, sorted(regions)) for row in part]
    if "logistic" in eliminators:
        rows = train.where(F.col("region").isin(list(regions)))
        results += map(tuple, _logistic_ranks(rows, names, top_n).collect())
    return train.sparkSession.createDataFrame(results, RANKS)


def consensus_ranking(ranks: DataFrame, top_n: int = 10) -> DataFrame:
    """Average rank of each region's features over both elimination models, the ``top_n``
    smallest kept, ties broken by feature name."""
    avg = ranks.groupBy("region", "feature").agg(F.avg("rank").alias("avg_rank"))
    w = Window.partitionBy("region").orderBy("avg_rank", "feature")
    return avg.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= top_n)
