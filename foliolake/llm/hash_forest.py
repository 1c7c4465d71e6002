"""Approximate nearest neighbour search with an LSH forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree hashes every vector to a bit string, one bit per random hyperplane, and stores the hashes in a sorted
array, so hashes with a common prefix form a contiguous range. A query descends each tree to its longest
matching prefix. The prefix is then shortened in all trees together, one bit at a time, until a vector as close
as the current k-th neighbour would have been found with the target probability.

Spark hash-partitions the vectors by id into shards of bounded size, each with its own forest, and replicates
blocks of queries to every shard. Duplicate vectors are therefore spread across all shards. The first pass checks
only the longest prefix matches in each shard. Its merged results give the second pass a distance bound for each
query, so a shard that contains none of the query's neighbours does not widen the search for its local top k.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from foliolake.llm.arrays import distinct, flatten_lists, concat_ranges
from foliolake.scratch import materialize

# Bits per hash. A key is the tree index followed by the hash, so one sorted array holds all trees.
HASH_BITS = 48
MATMUL_BATCH_SIZE = 2**10

NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSettings:
    """Search settings. ``recall`` is the minimum probability of finding each true neighbour; 1 is effectively exact."""

    trees: int = 64
    recall: float = 0.95
    vectors_per_shard: int = 2**15
    queries_per_block: int = 2**14
    seed: int = 0


class LshForest:
    """An in-memory index of sorted vector hashes. The hyperplanes pass through the mean of the vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._centre = vectors.mean(axis=0)
        radii = np.linalg.norm(vectors - self._centre, axis=1)
        self._shell = radii.min(), radii.max()
        shape = vectors.shape[1], settings.trees * HASH_BITS
        self._planes = np.random.default_rng(settings.seed).standard_normal(shape)
        keys = self.keys(vectors).T
        self._rows = np.argsort(keys, axis=1).astype(np.int32).ravel()
        self._keys = np.sort(keys, axis=1).ravel()

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the hash key of each vector in each tree."""
        key_bytes = np.zeros((len(vectors), self._settings.trees, 8), np.uint8)
        for start in range(0, len(vectors), MATMUL_BATCH_SIZE):
            sign_bits = (
                vectors[start : start + MATMUL_BATCH_SIZE] - self._centre
            ) @ self._planes > 0
            hashes = np.packbits(sign_bits, axis=1).reshape(
                len(sign_bits), -1, HASH_BITS // 8
            )
            key_bytes[start : start + len(sign_bits), :, : HASH_BITS // 8] = hashes
        return (
            key_bytes.view("<i8")[:, :, 0]
            | np.arange(self._settings.trees) << HASH_BITS
        )

    def search(
        self,
        query: np.ndarray,
        keys: np.ndarray,
        k: int,
        exclude_id: int | None,
        max_distance: float = math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for ``k`` neighbours within ``max_distance`` and return the ids and distances of all candidates.

        The vector with id ``exclude_id`` is skipped.
        """
        # Descent: in each tree, the longest prefix match is one of the two keys adjacent to the query's key.
        positions = np.searchsorted(self._keys, keys)
        diff_bits = np.minimum(
            *(
                self._keys.take(positions - offset, mode="clip") ^ keys
                for offset in (0, 1)
            )
        )
        low, high = positions, positions
        is_unvisited = self._ids != exclude_id
        radius = float(np.linalg.norm(query - self._centre))
        rows = np.zeros(0, np.int32)
        distances = np.zeros(0)
        for suffix_bits in range(int(diff_bits.min()).bit_length(), HASH_BITS + 1):
            prefixes = keys >> suffix_bits
            new_low, new_high = (
                np.searchsorted(self._keys, (prefixes + offset) << suffix_bits)
                for offset in (0, 1)
            )
            candidates = self._rows[
                concat_ranges(
                    np.append(new_low, high), np.append(low - new_low, new_high - high)
                )
            ]
            low = new_low
            high = new_high
            new_rows = distinct(candidates[is_unvisited[candidates]])
            is_unvisited[new_rows] = False
            rows = np.append(rows, new_rows)
            distances = np.append(
                distances,
                np.sqrt(np.square(self._vectors[new_rows] - query).sum(axis=1)),
            )
            if len(rows) >= k:
                max_distance = min(max_distance, np.partition(distances, k - 1)[k - 1])
            miss_prob = (
                1
                - self._least_agreement(radius, max_distance)
                ** (HASH_BITS - suffix_bits)
            ) ** len(keys)
            if max_distance < math.inf and 1 - miss_prob >= self._settings.recall:
                break
        return self._ids[rows], distances

    def _least_agreement(self, radius: float, distance: float) -> float:
        """Return the minimum per-bit collision probability between the query and a vector within ``distance``."""
        if distance == 0:
            return 1.0
        max_angle_radius = min(
            max(math.sqrt(max(radius**2 - distance**2, 0)), self._shell[0]),
            self._shell[1],
        )
        if not 0 < radius * max_angle_radius < math.inf:
            return 0.0
        cosine = (radius**2 + max_angle_radius**2 - distance**2) / (
            2 * radius * max_angle_radius
        )
        return 1 - math.acos(min(max(cosine, -1), 1)) / math.pi


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query as query_id, rank (1-based), vec_id and score.

    The score is the Euclidean distance in double precision, with ties broken by the smaller id. Both inputs must
    have the columns ``id_col`` and ``vector_col``. A row is ignored if its id is null, or if its vector is null,
    zero or has a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Only vectors of the query's dimension are candidates; if there are fewer than ``k``, all are returned.
    """
    index_df = _filter_valid_vectors(vectors, id_col, vector_col)
    query_df = _filter_valid_vectors(queries, id_col, vector_col)
    n_shards = max(math.ceil(vectors.count() / settings.vectors_per_shard), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(queries.count() / settings.queries_per_block), 1)

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        bucketed_df = df.withColumns(
            {
                bucket_col: F.pmod(F.hash("id"), F.lit(n_buckets)),
                "length": F.size("vector"),
            }
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        tile_cols = [F.col(name) for name in ("length", "shard", "block")]
        return replicated_df.repartition(
            max(n_shards * n_blocks, parallelism), *tile_cols
        ).groupBy(*tile_cols)

    def search_shards(probe_df: DataFrame, pass_settings: ForestSettings) -> DataFrame:
        shards = group_by_tile(index_df, "shard", n_shards, "block", n_blocks)
        blocks = group_by_tile(probe_df, "block", n_blocks, "shard", n_shards)
        return shards.cogroup(blocks).applyInArrow(
            lambda shard, block: _search_tile(
                shard, block, k, skip_own_id, pass_settings
            ),
            NEIGHBOURS_SCHEMA,
        )

    first_pass_df = materialize(
        _best(
            search_shards(
                query_df.withColumn("reach", F.lit(math.inf)),
                replace(settings, recall=0),
            ),
            k,
        )
    )
    bounds_df = first_pass_df.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id"), F.col("score").alias("reach")
    )
    second_pass_df = search_shards(
        query_df.join(bounds_df, "id", "left").fillna({"reach": math.inf}), settings
    )
    return _best(second_pass_df.union(first_pass_df.drop("rank")).distinct(), k)


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact_df`` that appear in ``approx_df``, or 1 if ``exact_df`` is empty."""
    joined_df = exact_df.join(
        approx_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined_df.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _search_tile(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    skip_own_id: bool,
    settings: ForestSettings,
) -> pa.Table:
    """Return one shard's top ``k`` neighbours for each query in a block, within that query's distance bound."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(block):
        forest, (query_ids, queries) = LshForest(
            *_to_deduplicated_matrix(shard), settings
        ), _to_deduplicated_matrix(block)
        max_distances = dict(zip(block["id"].to_pylist(), block["reach"].to_pylist()))
        for query_id, query, keys in zip(query_ids, queries, forest.keys(queries)):
            ids, distances = forest.search(
                query,
                keys,
                k,
                query_id if skip_own_id else None,
                max_distances[query_id],
            )
            top_k = _top_k_indices(distances, ids, k)
            top_k = top_k[distances[top_k] <= max_distances[query_id]]
            results.append(
                (np.full(len(top_k), query_id), ids[top_k], distances[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _best(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    return df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _to_deduplicated_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each id."""
    ids = table["id"].to_numpy()
    vectors = flatten_lists(table["vector"])[0].reshape(len(table), -1)
    unique_ids, selected_rows, counts = np.unique(
        ids, return_index=True, return_counts=True
    )
    duplicate_rows = np.flatnonzero(np.isin(ids, unique_ids[counts > 1]))
    duplicate_rows = duplicate_rows[np.lexsort(vectors[duplicate_rows].T[::-1])]
    selected_rows[counts > 1] = duplicate_rows[
        np.unique(ids[duplicate_rows], return_index=True)[1]
    ]
    return unique_ids, vectors[selected_rows].astype(np.float64)


def _top_k_indices(distances: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    candidates = (
        np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
        if len(ids) > k
        else np.arange(len(ids))
    )
    return candidates[np.lexsort((ids[candidates], distances[candidates]))[:k]]
