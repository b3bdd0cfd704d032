"""Nearest neighbours by vantage-point trees.

Each task parts its rows into shards of bounded size and builds a tree over each. A node of the tree
holds a vantage point and parts its rows into a near and a far half by their distance to it. By the
triangle inequality, a query whose distance to the vantage point lies some gap outside the distances
of a half is at least that gap away from all its rows. A half is left out once this gap, multiplied
by a factor, exceeds the distance of the worst neighbour that the query has found. With a factor of
one the search is exact; a greater factor leaves out more and may miss neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firnline.llm.scratch import stored
from firnline.llm.vectors import all_finite, blocks, matrix, width

SHARD_ROWS = 32_768
LEAF_ROWS = 512

# Queries compared with a leaf at a time.
LEAF_QUERIES = 256

RESULT = "query_id long, rank int, id long, distance double"


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``x`` to the same row of ``y``, or to the vector ``y``."""
    return np.sqrt(((x - y) ** 2).sum(axis=1))


def build(x: np.ndarray, rows: np.ndarray):
    """A leaf, which is an array of rows, or a vantage point with the halves of ``rows``: for each
    its least and greatest distance to the point, and its tree."""
    if len(rows) <= LEAF_ROWS:
        return rows
    point = x[rows[distances(x[rows], x[rows[0]]).argmax()]]  # points at the edge tell rows apart best
    away = distances(x[rows], point)
    order = away.argsort(kind="stable")
    return point, [(away[half[0]], away[half[-1]], build(x, rows[half])) for half in np.array_split(order, 2)]


class Search:
    """Queries and the ``keep`` nearest rows that each has found."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int, factor: float):
        self.query_ids, self.queries, self.keep, self.factor = ids, vectors, keep, factor
        self.distance = np.full((len(ids), keep), np.inf)
        self.ids = np.zeros((len(ids), keep), np.int64)

    def add_shard(self, ids: np.ndarray, x: np.ndarray) -> None:
        order = ids.argsort(kind="stable")
        copies: Counter[bytes] = Counter()
        some = []
        for row in order:  # of equal vectors only the first ones by id can be among the nearest
            vector = x[row].tobytes()
            copies[vector] += 1
            if copies[vector] <= self.keep + 1:
                some.append(row)
        self.x, self.row_ids = x[some], ids[some]
        self.squares = (self.x ** 2).sum(axis=1)
        self._visit(build(self.x, np.arange(len(some))), np.arange(len(self.queries)))

    def _visit(self, node, queries: np.ndarray) -> None:
        if isinstance(node, np.ndarray):
            for start in range(0, len(queries), LEAF_QUERIES):
                self._compare(node, queries[start:start + LEAF_QUERIES])
            return
        point, halves = node
        away = distances(self.queries[queries], point)
        nearer = away < halves[1][0]
        for first in (True, False):  # the half in which the query lies, then the other one
            for (low, high, tree), inside in zip(halves, (nearer, ~nearer)):
                gap = np.maximum(low - away, away - high) - 1e-12 * (away + high)  # less than rounding adds
                some = (inside == first) & (gap * self.factor <= self.distance[queries, -1])
                if some.any():
                    self._visit(tree, queries[some])

    def _compare(self, rows: np.ndarray, queries: np.ndarray) -> None:
        """Take in the rows of a leaf. A matrix product finds the few that can be near enough;
        only their distances are worked out in full."""
        q, x, squares = self.queries[queries], self.x[rows], self.squares[rows]
        lengths = (q ** 2).sum(axis=1)[:, None]
        rough = lengths + squares - 2 * q @ x.T
        error = 1e-12 * (lengths + squares.max())
        # one more than is kept, as the query itself may be among the rows
        enough = np.partition(rough, min(self.keep, len(rows) - 1), axis=1)[:, min(self.keep, len(rows) - 1), None]
        reach = np.minimum(enough + error, self.distance[queries, -1:] ** 2)
        query, row = np.nonzero((rough <= reach + error) & (self.row_ids[rows] != self.query_ids[queries, None]))
        changed, place = np.unique(query, return_inverse=True)
        old = queries[changed]
        found = np.concatenate([np.repeat(np.arange(len(changed)), self.keep), place])
        distance = np.concatenate([self.distance[old].ravel(), distances(q[query], x[row])])
        ids = np.concatenate([self.ids[old].ravel(), self.row_ids[rows[row]]])
        order = np.lexsort((ids, distance, found))
        starts = np.searchsorted(found[order], np.arange(len(changed)))
        best = order[starts[:, None] + np.arange(self.keep)]
        self.distance[old], self.ids[old] = distance[best], ids[best]

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.distance < np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.query_ids[query]), pa.array(self.ids[query, place]), pa.array(self.distance[query, place])],
            ["query_id", "id", "distance"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= SHARD_ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def nearest(rows: DataFrame, query: Column, keep: int = 10, factor: float = 1.0, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, distance)``: the ``keep`` nearest other rows of every row marked by
    ``query``, by Euclidean distance, ties to the smaller key; all other rows if there are fewer.

    ``factor`` relaxes the pruning: 1 is exact, more is faster and may miss neighbours.

    Rows without a key and rows whose vector is null, all zero, or holds nulls, NaN or infinities take
    no part. Shorter vectors are filled up with zeros. Rows that repeat a key count one by one, but
    never for a query of that key; of queries that share a key the one with the least vector counts.
    """
    given = rows.where(F.col(key).isNotNull() & all_finite(F.col(vector)) & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(query, F.lit(False)).alias("query"))
    columns = width(given, "vector")
    nearest_first = Window.partitionBy("query_id").orderBy("distance", "id")
    results = []
    for block in blocks(given.where("query").select("id", "vector"), "id"):
        query_ids, queries = block["id"].to_numpy(), matrix(block["vector"], columns)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = Search(query_ids, queries, keep, factor)
            for shard in _shards(batches):
                shard = shard.combine_chunks()
                found.add_shard(shard["id"].to_numpy(), matrix(shard["vector"].chunk(0), columns))
            yield found.rows()

        near = (given.select("id", "vector").mapInArrow(search, "query_id long, id long, distance double")
                .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= keep))
        results.append(stored(near.select("query_id", "rank", "id", "distance"), "neighbours"))
    return reduce(DataFrame.union, results) if results else rows.sparkSession.createDataFrame([], RESULT)
