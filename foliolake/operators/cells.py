"""Approximate nearest neighbour search with a two-level inverted file (IVF) index.

A query is routed to the *regions* with the nearest centroids and scored only against their nearest *cells*.
Regions are trained with Spark aggregations over all vectors. Each is then clustered into cells of about
`CELL_SIZE` items by one task, or by several if it is large. Both levels grow with the square root of the
number of vectors, so cell size stays constant as the dataset grows.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from foliolake.operators.kmeans import (
    compute_proximity_scores,
    sum_by_cluster,
    refine_centroids,
    split_into_blocks,
    find_nearest_centroid,
    compute_cluster_stats,
)
from foliolake.operators.matrices import from_matrix, sample_seed_vectors, to_matrix
from foliolake.operators.neighbours import Ranking, build_hit_schema
from foliolake.scratch import materialize

CELL_SIZE = 32
# Approximate number of vector components (32 MB) per task, applied separately to a region's items and queries.
VALUES_PER_PART = 2**22

_TRAINING_ITERATIONS = 4
_TRIAL_QUERIES = 512
_CELL_KEY_COLUMNS = ["region", "part", "cell"]


@dataclass(frozen=True)
class Cells:
    """Index layout: region centroids and sizes. A query searches ``probes`` regions, ``cell_probes`` cells each."""

    centres: np.ndarray
    sizes: np.ndarray
    probes: int = 0
    cell_probes: int = 0

    SCHEMA = "region int NOT NULL, centre array<double>, size bigint, probes int, cell_probes int"

    def search(
        self, queries: DataFrame, items: DataFrame, ranking: Ranking
    ) -> DataFrame:
        """Approximate `knn_join` over items from `partition_into_cells`. Only probed regions are read."""
        schema = build_hit_schema(queries, items.drop(*_CELL_KEY_COLUMNS))
        if not len(self.centres):
            return ranking.merge(queries.sparkSession.createDataFrame([], schema))

        @F.arrow_udf("array<int>")
        def select_regions(embeddings: pa.Array) -> pa.Array:
            query_ids, region_ids = _select_probes(
                to_matrix(embeddings), self.centres, self.sizes, self.probes, ranking.k
            )
            offsets = np.searchsorted(query_ids, np.arange(len(embeddings) + 1))
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), region_ids.astype(np.int32)
            )

        def search_partition(query_block: pa.Table, partition: pa.Table) -> pa.Table:
            hits = [
                ranking.hits(
                    query_block[:0],
                    partition.drop_columns([*_CELL_KEY_COLUMNS, "block"])[:0],
                )
            ]
            if len(query_block) and len(partition):
                cells, centroids, sizes = _split_by_cell(
                    partition.drop_columns("block")
                )
                query_ids, cell_ids = _select_probes(
                    to_matrix(query_block["embedding"]),
                    centroids,
                    sizes,
                    self.cell_probes,
                    ranking.k,
                )
                queries_by_cell = np.split(
                    query_ids[np.argsort(cell_ids)], np.cumsum(np.bincount(cell_ids))
                )
                hits += [
                    ranking.hits(query_block.take(rows), cell)
                    for rows, cell in zip(queries_by_cell, cells)
                    if len(rows)
                ]
            return ranking.best_of(pa.concat_tables(hits))

        routed_queries = materialize(
            queries.withColumn("regions", select_regions("embedding"))
        )
        region_probes = routed_queries.select(
            "query_id", "embedding", F.explode("regions").alias("region")
        )
        query_counts = _region_sizes(region_probes, len(self.centres))
        probed_items = items.filter(
            f"region IN ({', '.join(map(str, np.flatnonzero(query_counts))) or 'NULL'})"
        )
        query_blocks = region_probes.withColumn(
            "block", F.pmod(F.hash("query_id"), self.parts(query_counts))
        )
        groups = _replicate_and_group(
            query_blocks, "part", self.parts(self.sizes)
        ), _replicate_and_group(probed_items, "block", self.parts(query_counts))
        return ranking.merge(
            GroupedData.cogroup(*groups).applyInArrow(search_partition, schema)
        )

    def parts(self, sizes: np.ndarray) -> Column:
        """Return the number of partitions for each row's region, given the row count of every region."""
        partition_counts = np.maximum(
            np.ceil(sizes * self.centres.shape[1] / VALUES_PER_PART), 1
        ).astype(int)
        return F.expr(f"array({', '.join(map(str, partition_counts))})")[
            F.col("region")
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the layout to a DataFrame with one row per region."""
        columns = [np.arange(len(self.sizes)), from_matrix(self.centres), self.sizes]
        regions = spark.createDataFrame(pa.table(columns, ["region", "centre", "size"]))
        return regions.withColumns(
            {"probes": F.lit(self.probes), "cell_probes": F.lit(self.cell_probes)}
        ).coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Cells":
        """Load a layout from a DataFrame produced by `to_frame`."""
        rows = df.toArrow().sort_by("region")
        probes = (
            max(rows[name].to_pylist(), default=0) for name in ("probes", "cell_probes")
        )
        return cls(to_matrix(rows["centre"]), rows["size"].to_numpy(), *probes)


def partition_into_cells(
    items: DataFrame, ranking: Ranking, recall: float, query_noise: float = 0.0
) -> tuple[Cells, DataFrame]:
    """Build an index and return its layout and the items with ``region``, ``part`` and ``cell`` added.

    Probe counts are tuned to the smallest values that reach ``recall`` on trial queries, using exact search
    over all items as ground truth. Trial queries are items perturbed by ``query_noise`` (1 equals the vector's
    norm). Use noise when real queries lie farther from the items than the items do from each other.
    """
    # Deduplicate so that heavily repeated vectors do not dominate the layout and the trial queries.
    distinct_embeddings = materialize(items.select("embedding").distinct())
    num_vectors = distinct_embeddings.count()
    if not num_vectors:
        return Cells(np.zeros((0, 0)), np.zeros(0, np.int64)), items.withColumns(
            dict.fromkeys(_CELL_KEY_COLUMNS, F.lit(0))
        )
    num_regions = math.ceil(math.sqrt(num_vectors / CELL_SIZE))
    # Seed with random items rather than far-apart ones so dense areas get a proportional share of regions.
    samples = sample_seed_vectors(
        distinct_embeddings, ["embedding"], num_regions + _TRIAL_QUERIES, num_vectors
    )
    centroids = samples[:num_regions]
    for _ in range(_TRAINING_ITERATIONS):
        centroids, _ = compute_cluster_stats(distinct_embeddings, centroids)

    @F.arrow_udf("int")
    def assign_region(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            find_nearest_centroid(to_matrix(embeddings), centroids), pa.int32()
        )

    def assign_cells(partition: pa.Table) -> pa.Table:
        vectors = to_matrix(partition["embedding"])
        distinct = np.random.default_rng(0).permutation(np.unique(vectors, axis=0))
        cell_centroids = refine_centroids(
            distinct,
            distinct[: math.ceil(len(distinct) / CELL_SIZE)],
            _TRAINING_ITERATIONS,
        )
        return partition.append_column(
            "cell", pa.array(find_nearest_centroid(vectors, cell_centroids), pa.int32())
        )

    items_with_region = materialize(
        items.withColumn("region", assign_region("embedding"))
    )
    layout = Cells(centroids, _region_sizes(items_with_region, len(centroids)))
    partitioned_items = items_with_region.withColumn(
        "part", F.pmod(F.hash(*ranking.keys), layout.parts(layout.sizes))
    )
    schema = partitioned_items.withColumn("cell", F.lit(0)).schema.toNullable()
    indexed_items = materialize(
        partitioned_items.groupBy("region", "part").applyInArrow(assign_cells, schema)
    )
    return (
        _tune_probe_counts(
            layout,
            indexed_items,
            _perturb_vectors(samples[-_TRIAL_QUERIES:], query_noise),
            ranking,
            recall,
        ),
        indexed_items,
    )


def _region_sizes(df: DataFrame, num_regions: int) -> np.ndarray:
    sizes = np.zeros(num_regions, np.int64)
    for region, size in df.groupBy("region").count().collect():
        sizes[region] = size
    return sizes


def _replicate_and_group(df: DataFrame, column: str, count: Column) -> GroupedData:
    return df.withColumn(column, F.explode(F.sequence(F.lit(0), count - 1))).groupBy(
        "region", "part", "block"
    )


def _split_by_cell(
    partition: pa.Table,
) -> tuple[list[pa.Table], np.ndarray, np.ndarray]:
    """Return the items, centroid and size of each cell in a partition."""
    partition = partition.sort_by("cell")
    _, starts, cell_ids, sizes = np.unique(
        partition["cell"].to_numpy(), True, True, True
    )
    centroids = (
        sum_by_cluster(to_matrix(partition["embedding"]), cell_ids, len(sizes))
        / sizes[:, None]
    )
    items = partition.drop_columns(_CELL_KEY_COLUMNS)
    return (
        [items.slice(start, size) for start, size in zip(starts, sizes)],
        centroids,
        sizes,
    )


def _rank_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(
        -compute_proximity_scores(vectors, centroids), axis=1, kind="stable"
    )


def _select_probes(
    vectors: np.ndarray,
    centroids: np.ndarray,
    sizes: np.ndarray,
    probes: int,
    min_items: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (vector, centroid) indices for the ``probes`` nearest centroids, or more to cover ``min_items``."""
    counts, selected = [], []
    for block in split_into_blocks(vectors, centroids):
        order = _rank_centroids(block, centroids)
        probe_mask = (np.cumsum(sizes[order], axis=1) - sizes[order]) < min_items
        probe_mask[:, :probes] = True
        counts.append(probe_mask.sum(axis=1))
        selected.append(order[probe_mask])
    return np.repeat(np.arange(len(vectors)), np.concatenate(counts)), np.concatenate(
        selected
    )


def _perturb_vectors(vectors: np.ndarray, noise: float) -> np.ndarray:
    perturbed = vectors + np.random.default_rng(0).normal(
        0, noise / math.sqrt(vectors.shape[1]), vectors.shape
    )
    return perturbed / np.linalg.norm(perturbed, axis=1, keepdims=True)


def _tune_probe_counts(
    layout: Cells,
    indexed_items: DataFrame,
    trial_vectors: np.ndarray,
    ranking: Ranking,
    recall: float,
) -> Cells:
    """Return the layout with probe counts that reach ``recall`` on the trials. Each level gets half the miss budget."""
    queries = pa.table(
        {
            "query_id": np.arange(len(trial_vectors)),
            "embedding": from_matrix(trial_vectors),
        }
    )

    def get_centroid_ranks(
        query_ids: np.ndarray, centroids: np.ndarray, centroid_ids: np.ndarray
    ) -> np.ndarray:
        return np.argsort(_rank_centroids(trial_vectors, centroids), axis=1)[
            query_ids, centroid_ids
        ]

    def find_exact_hits(partition: pa.Table) -> pa.Table:
        hits = ranking.hits(queries, partition)
        cell_ids = np.searchsorted(np.unique(partition["cell"]), hits["cell"])
        return hits.append_column(
            "place",
            pa.array(
                get_centroid_ranks(
                    hits["query_id"].to_numpy(), _split_by_cell(partition)[1], cell_ids
                )
            ),
        )

    schema = build_hit_schema(
        indexed_items.select(F.lit(0).cast("bigint").alias("query_id")), indexed_items
    ).add("place", "long")
    hits = ranking.merge(
        indexed_items.groupBy("region", "part").applyInArrow(find_exact_hits, schema)
    ).toArrow()
    ranks_by_level = (
        get_centroid_ranks(
            hits["query_id"].to_numpy(), layout.centres, hits["region"].to_numpy()
        ),
        hits["place"].to_numpy(),
    )
    probes, cell_probes = (
        int(np.quantile(ranks, (1 + recall) / 2, method="higher")) + 1
        for ranks in ranks_by_level
    )
    return replace(layout, probes=probes, cell_probes=cell_probes)


def find_related_items(
    items: DataFrame, key: str, k: int, recall: float = 0.95
) -> DataFrame:
    """Find the approximate ``k`` nearest other items per (key, embedding) row: query_id, key, score, hit_rank."""
    ranking = Ranking(k + 1, [key])
    # Only the first k + 1 duplicates of a vector can be hits, so drop the rest to avoid skewed cells.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("embedding")).orderBy(key)
    )
    candidates = (
        items.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= ranking.k)
        .drop("copy")
    )
    layout, indexed_items = partition_into_cells(
        materialize(candidates), ranking, recall
    )

    hits = layout.search(
        items.withColumnRenamed(key, "query_id"), indexed_items, ranking
    )
    non_self_hits = hits.filter(F.col(key) != F.col("query_id"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    )
    return non_self_hits.withColumn("hit_rank", rank).filter(F.col("hit_rank") <= k)
