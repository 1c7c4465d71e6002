"""K-means clustering over a table of vectors.

Centroids are initialized from a weighted summary of all rows, as in k-means|| (Bahmani et al., 2012). Lloyd's
iterations then run as Spark aggregations. Unlike MLlib's KMeans, the result does not depend on input partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.operators.matrices import (
    from_matrix,
    compute_dot_products,
    sample_seed_vectors,
    sum_over_batches,
    to_matrix,
    with_intercept,
)

# Number of candidate vectors sampled in each of the two initialization passes.
CANDIDATES = 200
RESTARTS = 6
MAX_ITERATIONS = 100
# Iteration stops once at most this fraction of rows changes cluster.
TOLERANCE = 0.005

# Vectors closer than this are treated as identical.
_DISTANCE_EPSILON = 1e-6
_MAX_PAIRS_PER_BLOCK = 2**20


def compute_proximity_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each vector-centroid pair. For a given vector, a higher score means a closer centroid."""
    return compute_dot_products(vectors, centroids) - 0.5 * (centroids**2).sum(axis=1)


def split_into_blocks(vectors: np.ndarray, centroids: np.ndarray) -> list[np.ndarray]:
    """Split the vectors into blocks to bound the memory used by `compute_proximity_scores`."""
    return np.array_split(
        vectors, len(vectors) * len(centroids) // _MAX_PAIRS_PER_BLOCK + 1
    )


def find_nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    return np.concatenate(
        [
            compute_proximity_scores(block, centroids).argmax(axis=1)
            for block in split_into_blocks(vectors, centroids)
        ]
    )


def sum_by_cluster(values: np.ndarray, labels: np.ndarray, count: int) -> np.ndarray:
    """Sum the rows of ``values`` by cluster label."""
    return np.column_stack([np.bincount(labels, column, count) for column in values.T])


def refine_centroids(
    vectors: np.ndarray,
    centroids: np.ndarray,
    max_iterations: int,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Run Lloyd's algorithm on in-memory vectors. Centroids of empty clusters are dropped."""
    weighted_vectors = (with_intercept(vectors).T * weights).T
    for _ in range(max_iterations):
        sums = sum_by_cluster(
            weighted_vectors, find_nearest_centroid(vectors, centroids), len(centroids)
        )
        previous_centroids = centroids
        centroids = _compute_means(sums)
        if np.array_equal(previous_centroids, centroids):
            break
    return centroids


def compute_cluster_stats(
    df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one Lloyd iteration over all rows and return the mean and size of each non-empty cluster."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["embedding"])
        return sum_by_cluster(
            with_intercept(vectors),
            find_nearest_centroid(vectors, centroids),
            len(centroids),
        )

    sums = sum_over_batches(
        df.select("embedding"), sum_batch, (len(centroids), centroids.shape[1] + 1)
    )
    return _compute_means(sums), sums[sums[:, 0] > 0, 0]


def _compute_means(sums: np.ndarray) -> np.ndarray:
    nonempty_sums = sums[sums[:, 0] > 0]
    return nonempty_sums[:, 1:] / nonempty_sums[:, :1]


@dataclass(frozen=True)
class Clusters:
    """K-means model. Vectors are assigned to the nearest of ``anchors``; ``centres`` are the exact cluster means."""

    anchors: np.ndarray
    centres: np.ndarray

    SCHEMA = "cluster int NOT NULL, anchor array<double>, centre array<double>"

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cluster`` and its ``distance`` to that cluster's centroid."""

        @F.arrow_udf("struct<cluster: int, distance: double>")
        def assign_batch(embeddings: pa.Array) -> pa.Array:
            vectors = to_matrix(embeddings)
            labels = find_nearest_centroid(vectors, self.anchors).astype(np.int32)
            distances = np.linalg.norm(vectors - self.centres[labels], axis=1)
            return pa.StructArray.from_arrays(
                [labels, distances], ["cluster", "distance"]
            )

        return df.withColumn("_placed", assign_batch("embedding")).select(
            *df.columns, "_placed.*"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per cluster."""
        columns = [
            np.arange(len(self.centres)),
            from_matrix(self.anchors),
            from_matrix(self.centres),
        ]
        return spark.createDataFrame(
            pa.table(columns, ["cluster", "anchor", "centre"])
        ).coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Clusters":
        """Load a model from a DataFrame produced by `to_frame`."""
        table = df.toArrow().sort_by("cluster")
        return cls(to_matrix(table["anchor"]), to_matrix(table["centre"]))


def fit_clusters(
    df: DataFrame, keys: Sequence[str], count: int, seeds: int = CANDIDATES
) -> Clusters:
    """Fit ``count`` clusters, or one per distinct vector if there are fewer. ``df`` is scanned once per iteration.

    Raises RuntimeError if the clusters have not converged after `MAX_ITERATIONS`.
    """
    row_count = df.count()
    if not row_count:
        return Clusters(np.zeros((0, 0)), np.zeros((0, 0)))
    anchors = _init_centroids(
        *compute_cluster_stats(df, _sample_candidates(df, keys, seeds, row_count)),
        count,
    )
    model = Clusters(anchors, anchors)
    for iteration in range(MAX_ITERATIONS):
        anchors = (
            _add_farthest_centroid(df, keys, model.centres)
            if len(model.centres) < count
            else model.centres
        )
        sums, reassigned_count = _reassign(df, model.anchors, anchors)
        is_cluster_count_stable = (
            len(anchors) == len(model.centres) and sums[:, 0].all()
        )
        if (
            is_cluster_count_stable
            and iteration
            and reassigned_count <= TOLERANCE * row_count
        ):
            return model
        model = Clusters(anchors[sums[:, 0] > 0], _compute_means(sums))
        if is_cluster_count_stable and np.allclose(
            model.anchors, model.centres, rtol=0, atol=1e-12
        ):
            return model
    raise RuntimeError(
        f"The clusters have not settled after {MAX_ITERATIONS} iterations"
    )


def _sample_candidates(
    df: DataFrame, keys: Sequence[str], count: int, rows: int
) -> np.ndarray:
    """Sample up to ``count`` vectors uniformly, then up to ``count`` more weighted by squared distance from those."""
    uniform_sample = sample_seed_vectors(df, keys, count, rows)
    exponential_draw = -F.log1p(
        -F.shiftrightunsigned(F.xxhash64(F.lit(1), *keys), 11) / 2.0**53
    )
    remaining_df = (
        Clusters(uniform_sample, uniform_sample)
        .assign(df)
        .filter(F.col("distance") > _DISTANCE_EPSILON)
    )
    sampled_df = remaining_df.orderBy(
        exponential_draw / F.col("distance") ** 2, *keys
    ).limit(count)
    return np.vstack(
        [uniform_sample, *(row["embedding"] for row in sampled_df.collect())]
    )


def _init_centroids(vectors: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Return the centroids from the best of several k-means++ runs on a weighted summary of all rows."""
    rng = np.random.default_rng(0)

    def run_kmeans() -> np.ndarray:
        centroids = [vectors[rng.choice(len(vectors), p=weights / weights.sum())]]
        sq_distances = ((vectors - centroids[0]) ** 2).sum(axis=1)
        while len(centroids) < count and sq_distances.max() > _DISTANCE_EPSILON**2:
            centroids.append(
                vectors[
                    rng.choice(
                        len(vectors),
                        p=weights * sq_distances / (weights @ sq_distances),
                    )
                ]
            )
            sq_distances = np.minimum(
                sq_distances, ((vectors - centroids[-1]) ** 2).sum(axis=1)
            )
        return refine_centroids(vectors, np.array(centroids), MAX_ITERATIONS, weights)

    runs = [run_kmeans() for _ in range(RESTARTS)]
    return max(
        runs,
        key=lambda centroids: round(
            weights
            @ compute_proximity_scores(vectors, centroids).max(axis=1)
            / weights.sum(),
            9,
        ),
    )


def _add_farthest_centroid(
    df: DataFrame, keys: Sequence[str], centroids: np.ndarray
) -> np.ndarray:
    """Append the vector farthest from the existing centroids, unless every vector is already a centroid."""
    farthest = (
        Clusters(centroids, centroids)
        .assign(df)
        .orderBy(F.desc("distance"), *keys)
        .first()
    )
    return (
        np.vstack([centroids, farthest["embedding"]])
        if farthest["distance"] > _DISTANCE_EPSILON
        else centroids
    )


def _reassign(
    df: DataFrame, previous_anchors: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the size and vector sum of each anchor's cluster, and the number of rows that changed cluster."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["embedding"])
        labels = find_nearest_centroid(vectors, anchors)
        is_reassigned = labels != find_nearest_centroid(vectors, previous_anchors)
        return sum_by_cluster(
            np.column_stack([with_intercept(vectors), is_reassigned]),
            labels,
            len(anchors),
        )

    totals = sum_over_batches(
        df.select("embedding"), sum_batch, (len(anchors), anchors.shape[1] + 2)
    )
    return totals[:, :-1], totals[:, -1].sum()
