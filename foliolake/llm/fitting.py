"""Shared classifier training utilities: bounded sampling of training rows and an optimizer."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def sample_by_priority(df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the smallest ``priority`` values, deduplicated by priority.

    The threshold is computed from that column alone, so only the texts of selected rows are shuffled.
    """
    threshold = (
        df.select("priority")
        .orderBy("priority")
        .limit(limit)
        .agg(F.max("priority"))
        .first()[0]
    )
    sampled = df.filter(F.col("priority") <= F.lit(threshold))
    return (
        sampled.groupBy("priority")
        .agg(F.min(F.struct(*df.columns)).alias("row"))
        .select("row.*")
    )


def maximize_rprop(
    gradient: Callable[[np.ndarray], np.ndarray], n_weights: int, n_iterations: int
) -> np.ndarray:
    """Maximize a smooth function of ``n_weights`` weights using resilient propagation (Igel and Hüsken, 2000).

    Each weight has its own step size, which grows while its gradient keeps the same sign and shrinks when it flips.
    """
    weights = np.zeros(n_weights)
    step_sizes = np.full(n_weights, 0.05)
    prev_direction = np.zeros(n_weights)
    for _ in range(n_iterations):
        direction = np.sign(gradient(weights).round(9))
        sign_product = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.25, 0.5], 1.0),
            1.0,
        )
        prev_direction = np.where(sign_product < 0, 0.0, direction)
        weights += step_sizes * prev_direction
    return weights
