"""Single-pass principal component analysis (PCA) of a table of vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.functions.vectors import DIMENSION
from foliolake.operators.matrices import (
    from_matrix,
    compute_dot_products,
    sum_over_batches,
    to_matrix,
    with_intercept,
)


@dataclass(frozen=True)
class Projection:
    """A PCA model: orthonormal ``directions`` centred on ``mean``, sorted by descending ``variances``."""

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    SCHEMA = "component int NOT NULL, direction array<double>, variance double, mean array<double>"

    def project(self, df: DataFrame) -> DataFrame:
        """Add each row's ``reduced`` coordinates and the norm of its reconstruction error as ``residual``."""

        @F.arrow_udf("struct<reduced: array<double>, residual: double>")
        def reduce_dimensions(embeddings: pa.Array) -> pa.Array:
            centred = to_matrix(embeddings) - self.mean
            reduced = compute_dot_products(centred, self.directions)
            residual = np.linalg.norm(
                centred - compute_dot_products(reduced, self.directions.T), axis=1
            )
            return pa.StructArray.from_arrays(
                [from_matrix(reduced), residual], ["reduced", "residual"]
            )

        return df.withColumn("_shrunk", reduce_dimensions("embedding")).select(
            *df.columns, "_shrunk.*"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per component, repeating the mean in each row."""
        columns = {
            "component": np.arange(len(self.directions)),
            "direction": from_matrix(self.directions),
            "variance": self.variances,
            "mean": from_matrix(np.broadcast_to(self.mean, self.directions.shape)),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Projection":
        """Load a model from a DataFrame produced by `to_frame`."""
        table = df.toArrow().sort_by("component")
        return cls(
            to_matrix(table["mean"])[0],
            to_matrix(table["direction"]),
            table["variance"].to_numpy(),
        )


def fit_projection(
    df: DataFrame, num_components: int, dimension: int = DIMENSION
) -> Projection:
    """Fit a PCA model. Spark sums the moments, so the driver only decomposes the small covariance matrix."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        vectors = with_intercept(to_matrix(batch["embedding"]))
        return vectors.T @ vectors

    moment_sums = sum_over_batches(
        df.select("embedding"), compute_moments, (dimension + 1, dimension + 1)
    )
    moments = moment_sums / max(moment_sums[0, 0], 1)
    mean = moments[0, 1:]
    variances, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    directions = eigenvectors.T[::-1][:num_components]
    # Eigenvector signs are arbitrary; normalize them so corpus projections do not flip between runs.
    signs = np.sign(
        np.take_along_axis(
            directions, np.abs(directions).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return Projection(mean, directions * signs, variances[::-1][:num_components].copy())
