"""Class rebalancing of training rows: SMOTE within a region, SMOTE-NC across pooled regions.

Each class of a region is one group: its rows are bounded by the calendar. Inside the group the
nearest-neighbour search and interpolation run vectorised in numpy. Random draws come from a
generator seeded by (seed, region, class), so the same inputs and seed give the same rows on any
partitioning. Pooled rows of all regions are searched block by block instead.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.operators.features import features_array
from firnline.operators.neighbours import nearest_in_class, number_rows
from firnline.session import cut_lineage

K_NEIGHBOURS = 5
SEED = 10

OVERSAMPLED_SCHEMA = ("region string, day date, label int, is_synthetic boolean, "
                      "features array<double>")


def _rng(seed: int, *parts) -> np.random.Generator:
    key = "|".join([str(seed)] + [str(p) for p in parts]).encode()
    return np.random.default_rng(zlib.crc32(key))


def _neighbours(x: np.ndarray, k: int, chunk: int = 512) -> np.ndarray:
    """Indices of the ``k`` nearest other rows of ``x`` (ties to the earlier row). Distances are
    formed one chunk of rows at a time, never as a full n x n matrix."""
    n = x.shape[0]
    out = np.empty((n, min(k, n - 1)), dtype=np.int64)
    sq = (x * x).sum(axis=1)
    for s in range(0, n, chunk):
        e = min(n, s + chunk)
        d2 = np.maximum(sq[s:e, None] + sq[None, :] - 2.0 * x[s:e] @ x.T, 0.0)
        d = np.sqrt(d2)
        d[np.arange(e - s), np.arange(s, e)] = np.inf
        out[s:e] = np.argsort(d, axis=1, kind="stable")[:, :out.shape[1]]
    return out


def _interpolate(x: np.ndarray, neighbours: np.ndarray, need: int, rng: np.random.Generator):
    base = rng.integers(0, x.shape[0], size=need)
    pick = neighbours[base, rng.integers(0, neighbours.shape[1], size=need)]
    u = rng.random(size=(need, 1))
    return base, pick, x[base] + u * (x[pick] - x[base])


def class_balance(design: DataFrame, k_neighbors: int = K_NEIGHBOURS) -> DataFrame:
    """Training rows per region and label, deficit to the region's largest class, and whether
    the class has more than ``k_neighbors`` rows (enough to oversample)."""
    counts = design.where(F.col("split") == "train").groupBy("region", "label").agg(
        F.count("*").alias("n"))
    largest = counts.groupBy("region").agg(F.max("n").alias("largest"))
    return (counts.join(largest, "region")
            .select("region", "label", "n", (F.col("largest") - F.col("n")).alias("deficit"),
                    (F.col("n") > k_neighbors).alias("enough")))


def smote(design: DataFrame, feature_cols: Sequence[str] | str, k_neighbors: int = K_NEIGHBOURS,
          seed: int = SEED) -> DataFrame:
    """Oversample each region's training rows until every label has its largest class's size.

    Regions whose smallest class has ``k_neighbors`` rows or fewer are refused (left out).
    Test rows are not touched and not returned.
    """
    train = design.where(F.col("split") == "train").select(
        "region", "day", "label", features_array(feature_cols).alias("features"))
    balance = class_balance(design, k_neighbors)
    refused = balance.where(~F.col("enough")).select("region").distinct()
    train = (train.join(refused, "region", "left_anti")
             .join(balance.select("region", "label", "deficit"), ["region", "label"]))

    def oversample(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day", kind="stable").reset_index(drop=True)
        region, label = pdf["region"].iloc[0], int(pdf["label"].iloc[0])
        need = int(pdf["deficit"].iloc[0])
        originals = pd.DataFrame({"region": region, "day": pdf["day"], "label": label,
                                  "is_synthetic": False, "features": pdf["features"]})
        if need == 0:
            return originals
        x = np.vstack(pdf["features"].to_numpy()).astype(float)
        _, _, synth = _interpolate(x, _neighbours(x, k_neighbors), need, _rng(seed, region, label))
        extra = pd.DataFrame({"region": region, "day": None, "label": label, "is_synthetic": True,
                              "features": list(synth)})
        return pd.concat([originals, extra], ignore_index=True)

    return train.groupBy("region", "label").applyInPandas(oversample, OVERSAMPLED_SCHEMA)


def _chance(seed: int, what: str) -> Column:
    """A number in [0, 1) for each draw, by a hash."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(what), "label", "draw"), F.lit(2 ** 52)) / 2 ** 52


def smote_nc(pooled: DataFrame, feature_cols: Sequence[str] | str, k_neighbors: int = K_NEIGHBOURS,
             seed: int = SEED) -> DataFrame:
    """Oversample pooled training rows of all regions per label to the largest label's count,
    with the region as a categorical attribute.

    Distance = Euclidean over the features plus, when the regions differ, the median of the
    class's per-feature (population) standard deviations. A synthetic row interpolates toward
    one of the ``k_neighbors`` nearest same-label rows and takes the region most common among
    those neighbours (ties to the first in code-point order). A label with a single row has no
    neighbours and is refused with an error that names it.

    Draws come from hashes, so the same inputs and seed give the same rows. Only drawn rows look for
    neighbours, and no task holds all rows of a label.
    """
    train = pooled.where(F.col("split") == "train").select(
        "region", "day", "label", features_array(feature_cols).alias("features"))
    # one count per danger level
    sizes = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count("*").alias("n")).collect()}
    largest = max(sizes.values(), default=0)
    single = sorted(label for label, n in sizes.items() if n == 1 and largest > 1)
    if single:
        raise ValueError(f"labels with a single training row cannot be oversampled: {single}")
    originals = train.withColumn("is_synthetic", F.lit(False))
    columns = ["region", "day", "label", "is_synthetic", "features"]
    if min(sizes.values(), default=0) == largest:
        return originals.select(columns)

    # rounded, as the order in which Spark adds up may change the last digits
    spread = (train.select("label", F.posexplode("features").alias("place", "x")).groupBy("label", "place")
              .agg(F.stddev_pop("x").alias("deviation")).groupBy("label")
              .agg(F.round(F.median("deviation"), 12).alias("penalty")))
    numbered = cut_lineage(number_rows(train, "label", ["region", "day", "features"]).join(spread, "label", "left")
                           .fillna(0.0, "penalty"))
    short = [(label, n, largest - n) for label, n in sizes.items() if n < largest]
    draws = (train.sparkSession.createDataFrame(short, "label int, n long, need long")
             .select("label", "n", F.explode(F.sequence(F.lit(1), "need")).alias("draw"))
             .select("label", F.floor(_chance(seed, "row") * F.col("n")).alias("number"),
                     (1 + F.floor(_chance(seed, "neighbour") * F.least(F.col("n") - 1, F.lit(k_neighbors)))).alias("rank"),
                     _chance(seed, "step").alias("step")))
    near = nearest_in_class(numbered, draws, k_neighbors)
    towards = near.groupBy("label", "number").agg(
        F.sort_array(F.collect_list(F.struct("rank", "region", "features"))).alias("near"))
    regions = F.transform("near", lambda row: row["region"])
    votes = F.transform(F.sort_array(F.array_distinct(regions)), lambda region, place: F.struct(
        F.size(F.filter(regions, lambda other: other == region)).alias("n"), (-place).alias("first"),
        region.alias("region")))
    other = F.get("near", F.col("rank").cast("int") - 1)["features"]
    made = (draws.join(numbered.select("label", "number", "features"), ["label", "number"])
            .join(towards, ["label", "number"])
            .select(F.array_max(votes)["region"].alias("region"), F.lit(None).cast("date").alias("day"), "label",
                    F.lit(True).alias("is_synthetic"),
                    F.zip_with("features", other, lambda x, y: x + F.col("step") * (y - x)).alias("features")))
    return originals.select(columns).unionByName(made)
