"""Nearest rows of the same class, found block by block.

The rows of a class are numbered and dealt into blocks. Each pair of blocks is compared in a task of
its own, which keeps the best few neighbours; these are then merged. No task holds a whole class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192

# Rows of a block that are compared with another block at a time.
CHUNK_ROWS = 256


def number_rows(rows: DataFrame, by: str, order: list[str]) -> DataFrame:
    """``rows`` with ``block`` and ``number``, which counts the rows of each ``by`` from 0 without gaps."""
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    earlier = Window.partitionBy(by).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(by, "block").agg(F.count("*").alias("n")).select(
        by, "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(by, "block").orderBy(*order)
    return (dealt.join(before, [by, "block"])
            .withColumn("number", F.col("before") + F.row_number().over(within) - 1).drop("before"))


FOUND = "label int, number long, other long, distance double, region string, features array<double>"


def nearest_in_class(rows: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """``(label, number, other, distance, region, features, rank)``: the ``k`` nearest other rows of the
    same label for each ``(label, number)`` of ``wanted``, with their region and features.

    ``rows`` are numbered rows with ``penalty``, which is added to the Euclidean distance of rows of
    different regions. Ties go to the smaller number.
    """
    def compare(left: pd.DataFrame, right: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if left.empty or right.empty:
            return
        right = right.sort_values("number")
        y, regions, others = np.stack(right["features"]), right["region"].to_numpy(), right["number"].to_numpy()
        for start in range(0, len(left), CHUNK_ROWS):
            some = left.iloc[start:start + CHUNK_ROWS]
            x, numbers = np.stack(some["features"]), some["number"].to_numpy()
            squares = (x ** 2).sum(axis=1)[:, None] + (y ** 2).sum(axis=1) - 2 * x @ y.T
            away = np.sqrt(np.maximum(squares, 0))
            away += np.where(some["region"].to_numpy()[:, None] != regions, some["penalty"].iloc[0], 0)
            away[numbers[:, None] == others] = np.inf
            best = away.argsort(axis=1, kind="stable")[:, :k]
            row = np.repeat(np.arange(len(some)), best.shape[1])
            at, distance = best.ravel(), away[row, best.ravel()]
            found = pd.DataFrame({"label": some["label"].iloc[0], "number": numbers[row], "other": others[at],
                                  "distance": distance, "region": regions[at], "features": list(y[at])})
            yield found[distance < np.inf]

    def compare_blocks(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = list(compare(left, right))
        return pd.concat(found) if found else pd.DataFrame(
            columns=["label", "number", "other", "distance", "region", "features"])

    blocks = rows.select("label", "block").distinct()
    left = (rows.join(wanted.select("label", "number").distinct(), ["label", "number"], "left_semi")
            .join(blocks.withColumnRenamed("block", "against"), "label"))
    right = rows.withColumnRenamed("block", "against").join(blocks, "label")
    right = right.toDF(*right.columns)  # columns of its own, since both sides stem from the same rows
    keys = ["label", "block", "against"]
    best = Window.partitionBy("label", "number").orderBy("distance", "other")
    return (left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare_blocks, FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
