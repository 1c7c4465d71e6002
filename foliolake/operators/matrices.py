"""Helpers for working with a DataFrame's ``embedding`` column as NumPy matrices."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def compute_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` with a fixed summation order, so equal rows always give bit-identical results."""
    return np.einsum("nd,kd->nk", left, right)


def with_intercept(matrix: np.ndarray) -> np.ndarray:
    """Prepend a column of ones, so products with the matrix also yield counts and sums."""
    return np.column_stack([np.ones(len(matrix)), matrix])


def sum_over_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum fixed-shape batch results over all rows, first within each partition and then with a Spark aggregation."""
    size = math.prod(shape)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (aggregate_batch(batch) for batch in batches), np.zeros(shape)
        )
        yield pa.record_batch(
            {"position": np.arange(size), "value": partial_sum.ravel()}
        )

    partial_sums_df = df.mapInArrow(
        aggregate_partition, "position bigint, value double"
    )
    sums = (
        partial_sums_df.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(size)
    total[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return total.reshape(shape)


def sample_seed_vectors(
    df: DataFrame, keys: Sequence[str], sample_size: int, row_count: int
) -> np.ndarray:
    """Sample up to ``sample_size`` vectors from ``row_count`` rows by key hash, for model initialization.

    The sample is independent of row order and partitioning. Filtering on a hash threshold first keeps
    each task from returning its own ``sample_size`` candidates.
    """
    uniform_draw = F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53
    sampled_df = (
        df.filter(uniform_draw < (2 * sample_size + 100) / max(row_count, 1))
        .orderBy(uniform_draw, *keys)
        .limit(sample_size)
    )
    return to_matrix(sampled_df.select("embedding").toArrow()["embedding"])
