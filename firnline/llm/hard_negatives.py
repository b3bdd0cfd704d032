"""Hard negatives: rows of another label that score a little lower than an anchor's positives.

Scores are inner products of whole numbers. Every row is stored with its angles to a few reference
directions. By the triangle inequality for angles, the angles of an anchor and of a slice of rows to
the same direction enclose the angle between them; its cosine, multiplied by the lengths of the
vectors, encloses the scores. Only slices whose interval meets a window that an anchor still looks
for are scored.

Rows lie sorted by nearest direction and angle, so that the intervals of a slice are narrow where
the vectors form clusters. Where they don't, every slice is scored, and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnline.llm.scratch import stored
from firnline.llm.vectors import all_finite, blocks, lists, matrix, width

# Rows that serve as reference directions, taken by a hash of their key.
DIRECTIONS = 8

# Rows of a slice and anchors that are scored against it at a time.
SLICE_ROWS = 1024
ANCHOR_ROWS = 2048

# Longest vector of whole numbers; beyond it scores might not fit a long.
LONGEST = 2.0 ** 29

# Below every score.
NONE = -(2 ** 62)

RESULT_NAMES = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _angles(x: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of every row to every direction; a right angle for rows without a length."""
    lengths = np.linalg.norm(x, axis=1)[:, None] * np.linalg.norm(directions, axis=1)
    return np.arccos(np.clip(x @ directions.T / np.where(lengths > 0, lengths, 1), -1, 1))


def _with_angles(rows: DataFrame, scale: float) -> DataFrame:
    """``(id, label, anchor, vector, angles)`` with vectors of whole numbers, sorted by angle."""
    columns = width(rows, "vector")
    some = rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("id"), "id").limit(DIRECTIONS)
    found = some.select("vector").toArrow().combine_chunks()
    directions = matrix(found["vector"].chunk(0), columns) if found.num_rows else np.ones((1, columns))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.floor(matrix(batch["vector"], columns) * scale)
            fits = np.linalg.norm(x, axis=1) < LONGEST
            x, kept = x[fits], batch.filter(pa.array(fits))
            angles = _angles(x, directions)
            yield pa.RecordBatch.from_arrays(
                [kept["id"], kept["label"], kept["anchor"], lists(x.astype(np.int32)), lists(angles),
                 pa.array(angles.argmin(axis=1)), pa.array(angles.min(axis=1))],
                ["id", "label", "anchor", "vector", "angles", "cell", "angle"])

    measured = rows.select("id", "label", "anchor", "vector").mapInArrow(
        measure, "id long, label long, anchor boolean, vector array<int>, angles array<double>, cell long, "
                 "angle double")
    # the id parts equal vectors, however many there are
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    return stored(measured.repartitionByRange(tasks, "cell", "angle", "id"), "angles")


@dataclass
class Search:
    """Anchors and what they look for: the ``keep`` best rows of their own or of other labels
    whose scores lie in a window; ``low`` and ``high`` have a row per anchor, a column per window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    own_label: bool
    low: np.ndarray
    high: np.ndarray
    keep: int

    def score_bounds(self, angles: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of each anchor with any row of such angles and lengths."""
        low, high = angles.min(axis=0), angles.max(axis=0)
        least = np.maximum(self.angles - high, low - self.angles).max(axis=1).clip(0, np.pi)
        most = np.minimum(self.angles + high, 2 * np.pi - self.angles - low).min(axis=1).clip(0, np.pi)
        own = np.linalg.norm(self.vectors, axis=1)
        short, long = own * lengths.min(), own * lengths.max()
        slack = 1 + 1e-6 * long  # more than the rounding of angles, cosines and lengths
        return (np.minimum(np.cos(most) * short, np.cos(most) * long) - slack,
                np.maximum(np.cos(least) * short, np.cos(least) * long) + slack)

    def scores(self, anchors: np.ndarray, x: np.ndarray) -> np.ndarray:
        own = self.vectors[anchors]
        if np.linalg.norm(own, axis=1).max() * np.linalg.norm(x, axis=1).max() < 2.0 ** 53:
            return (own @ x.T).astype(np.int64)  # doubles hold every partial sum exactly
        return own.astype(np.int64) @ x.astype(np.int64).T


class Best:
    """The best rows found so far for every anchor and window."""

    def __init__(self, search: Search):
        self.scores = np.full((*search.low.shape, search.keep), NONE)
        self.ids = np.zeros_like(self.scores)

    def add(self, anchors: np.ndarray, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of some anchors (rows) with some ids (columns, ascending)."""
        hit = scores.max(axis=1) > NONE
        if hit.any():
            anchors, keep = anchors[hit], self.scores.shape[2]
            at = _greatest(scores[hit], keep)
            scores = np.hstack([self.scores[anchors, window], np.take_along_axis(scores[hit], at, axis=1)])
            ids = np.hstack([self.ids[anchors, window], ids[at]])
            order = np.lexsort((ids, -scores), axis=1)[:, :keep]
            self.scores[anchors, window] = np.take_along_axis(scores, order, axis=1)
            self.ids[anchors, window] = np.take_along_axis(ids, order, axis=1)

    def rows(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores > NONE)
        at = anchor, window, place
        return pa.RecordBatch.from_arrays([pa.array(a) for a in (anchor, window, self.scores[at], self.ids[at])],
                                          ["anchor", "window", "score", "id"])


def _greatest(scores: np.ndarray, keep: int) -> np.ndarray:
    """Columns of the ``keep`` greatest scores of each row, ties to the first ones."""
    keep = min(keep, scores.shape[1])
    last = np.partition(scores, -keep, axis=1)[:, -keep, None]
    above, level = scores > last, scores == last
    room = keep - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | level & (level.cumsum(axis=1) <= room))[1].reshape(-1, keep)


def _find(rows: DataFrame, search: Search) -> DataFrame:
    """``(anchor, window, score, id, rank)``: the best rows of all for every anchor and window."""
    columns, directions = search.vectors.shape[1], search.angles.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(search)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS).sort_by("id")
                ids, labels, x = part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], columns)
                least, most = search.score_bounds(matrix(part["angles"], directions), np.linalg.norm(x, axis=1))
                low = np.maximum(search.low, best.scores[:, :, -1])
                meets = ((most[:, None] >= low) & (least[:, None] <= search.high)).any(axis=1)
                anchors = np.nonzero(meets)[0]
                for first in range(0, len(anchors), ANCHOR_ROWS):
                    some = anchors[first:first + ANCHOR_ROWS]
                    scores = search.scores(some, x)
                    fits = ((labels == search.labels[some, None]) == search.own_label) & (ids != search.ids[some, None])
                    for window in range(low.shape[1]):
                        inside = (scores >= low[some, window, None]) & (scores <= search.high[some, window, None])
                        best.add(some, window, np.where(fits & inside, scores, NONE), ids)
        yield best.rows()

    best_first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return (rows.select("id", "label", "vector", "angles")
            .mapInArrow(run, "anchor long, window long, score long, id long")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= search.keep))


def mine(rows: DataFrame, anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
         scale: float = 256, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components become ``floor(scale * x)``, and the score of two rows is their inner product. The
    positives of an anchor are its ``positives`` best other rows of the same label. For each of them,
    the ``negatives`` best rows of other labels are returned whose scores are within ``band`` percent
    of the positive's. Ties go to the smaller key.

    Rows without a key or label and rows whose vector is null or holds nulls, NaN or infinities take
    no part, nor do vectors of length ``LONGEST`` or more after scaling. Shorter vectors are filled up
    with zeros. Rows that repeat a key count one by one, but never for an anchor of that key; of
    anchors that share a key the one with the least label and vector counts. Without anchors, or
    without rows in the band, there are no rows.
    """
    given = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & all_finite(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector).cast("array<double>").alias("vector"))
    measured = _with_angles(given, scale)
    columns = width(measured, "vector")
    results = []
    for block in blocks(measured.where("anchor").select("id", "label", "vector", "angles"), "id"):
        ids = block["id"].to_numpy()
        about = dict(ids=ids, labels=block["label"].to_numpy(), vectors=matrix(block["vector"], columns),
                     angles=matrix(block["angles"], len(block["angles"][0])))
        every = np.full((len(ids), 1), NONE)
        found = _find(measured, Search(**about, own_label=True, low=every + 1, high=-every, keep=positives)).toArrow()
        at = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
        score, positive = np.full((len(ids), positives), NONE), np.zeros((len(ids), positives), np.int64)
        score[at], positive[at] = found["score"].to_numpy(), found["id"].to_numpy()
        low, high = -(-band[0] * score // 100), band[1] * score // 100
        low[score == NONE] = -NONE  # an empty window
        hard = _find(measured, Search(**about, own_label=False, low=low, high=high, keep=negatives))
        results.append(stored(_named(hard, ids, positive, score), "negatives"))
    return reduce(DataFrame.union, results) if results else rows.sparkSession.createDataFrame([], RESULT)


def _named(hard: DataFrame, ids: np.ndarray, positive: np.ndarray, score: np.ndarray) -> DataFrame:
    """The found rows with the keys and scores that belong to the numbers of anchor and window."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["anchor"].to_numpy(), batch["window"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at[0]]), pa.array(positive[at]), batch["rank"], batch["id"], pa.array(score[at]),
                 batch["score"]], RESULT_NAMES)

    return hard.mapInArrow(name, RESULT)
