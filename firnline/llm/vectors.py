"""Vector columns as NumPy matrices, and query vectors in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Query vectors, roughly, that are searched for at a time: each task holds one block of them.
BLOCK_ROWS = 16_384


def all_finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor NaN nor infinities."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite


def width(rows: DataFrame, vector: str) -> int:
    """Length of the longest vector."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(vectors: pa.Array, columns: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), columns))
    out[np.arange(columns) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def lists(x: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as vectors."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))


def blocks(queries: DataFrame, key: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``queries`` in blocks of about ``BLOCK_ROWS``, one at a time on the driver.

    Of rows that share a key only the least counts.
    """
    others = [c for c in queries.columns if c != key]
    single = queries.groupBy(key).agg(F.min(F.struct(*others)).alias("least")).select(key, "least.*")
    n = -(-single.count() // BLOCK_ROWS)
    for block in range(n):
        table = single.where(F.pmod(F.xxhash64(key), F.lit(n)) == block).toArrow()
        if table.num_rows:
            yield table.combine_chunks().to_batches()[0]
