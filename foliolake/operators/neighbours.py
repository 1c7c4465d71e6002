"""Exact k-nearest-neighbour search by cosine similarity.

Queries are (query_id, embedding) rows and items are rows with an ``embedding``. All embeddings must be unit
vectors. Tasks multiply blocks of both and emit only their top hits, so the cross join is never materialized.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliolake.operators.matrices import to_matrix
from foliolake.scratch import materialize

MAX_BROADCAST_QUERIES = 2_000
ROWS_PER_BLOCK = 20_000

# Round scores to this many decimals for ranking, so floating-point summation order cannot break a tie.
_DECIMALS = 9
# A block of scores should fit in the CPU cache.
_MAX_SCORES_PER_BATCH = 2**17
_TILE_KEY = ["query_block", "item_block"]


@dataclass(frozen=True)
class Ranking:
    """Select the top ``k`` hits per query. Ties are broken by ascending ``keys``, which identify an item.

    If ``one_per`` is set, only the best item for each value of that column is kept.
    """

    k: int
    keys: Sequence[str]
    one_per: str | None = None

    def hits(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        """Return each query's top-k items as query_id, the item's columns, score and ranking_score."""
        items = self._in_order(items)
        query_indices, item_indices = self._best(to_matrix(queries["embedding"]), items)
        hit_queries = queries.take(query_indices)
        hit_items = items.take(item_indices)
        scores = np.einsum(
            "nd,nd->n",
            to_matrix(hit_queries["embedding"]),
            to_matrix(hit_items["embedding"]),
        )
        return (
            hit_items.drop_columns("embedding")
            .add_column(0, "query_id", hit_queries["query_id"])
            .append_column("score", pa.array(scores))
            .append_column("ranking_score", pa.array(scores.round(_DECIMALS)))
        )

    def finalists(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        """Return the items that rank in the top k for at least one query."""
        items = self._in_order(items)
        return items.take(
            np.unique(self._best(to_matrix(queries["embedding"]), items)[1])
        )

    def best_of(self, hits: pa.Table) -> pa.Table:
        """Reduce concatenated `hits` tables to the top k per query within a task."""
        order = [
            ("query_id", "ascending"),
            ("ranking_score", "descending"),
            *((key, "ascending") for key in self.keys),
        ]
        hits = hits.sort_by(order)
        return hits.filter(
            np.arange(len(hits))
            + 1
            - pc.rank(hits["query_id"], tiebreaker="min").to_numpy()
            < self.k
        )

    def merge(self, hits: DataFrame) -> DataFrame:
        """Merge the `hits` of all tasks into the global top k per query, with a 1-based hit_rank."""

        def keep_top_n(df: DataFrame, n: int, *group_cols: str) -> DataFrame:
            window = Window.partitionBy("query_id", *group_cols).orderBy(
                F.desc("ranking_score"), *self.keys
            )
            return df.withColumn("hit_rank", F.row_number().over(window)).filter(
                F.col("hit_rank") <= n
            )

        return keep_top_n(
            keep_top_n(hits, 1, self.one_per) if self.one_per else hits, self.k
        ).drop("ranking_score")

    def _in_order(self, items: pa.Table) -> pa.Table:
        return items.sort_by([(key, "ascending") for key in self.keys])

    def _best(
        self, queries: np.ndarray, items: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hit's query and item index. Items must be sorted by key, as argmax picks the first on ties."""
        top_indices = np.full((len(queries), min(self.k, len(items))), -1)
        if top_indices.size:
            scaled_vectors = (
                np.ascontiguousarray(to_matrix(items["embedding"]).T) * 10**_DECIMALS
            )
            group_ids = (
                pc.rank(items[self.one_per], tiebreaker="dense").to_numpy()
                if self.one_per
                else None
            )
            buffer = np.empty(
                (max(16, _MAX_SCORES_PER_BATCH // len(items)), len(items))
            )
            for start in range(0, len(queries), len(buffer)):
                block = queries[start : start + len(buffer)]
                scores = buffer[: len(block)]
                rows = np.arange(len(block))
                np.rint(np.matmul(block, scaled_vectors, out=scores), out=scores)
                for rank in range(top_indices.shape[1]):
                    max_indices = scores.argmax(axis=1)
                    top_indices[start + rows, rank] = np.where(
                        np.isfinite(scores[rows, max_indices]), max_indices, -1
                    )
                    scores[
                        (
                            (rows, max_indices)
                            if group_ids is None
                            else group_ids == group_ids[max_indices, None]
                        )
                    ] = -np.inf
        hit_mask = top_indices >= 0
        return np.nonzero(hit_mask)[0], top_indices[hit_mask]


def build_hit_schema(queries: DataFrame, items: DataFrame) -> StructType:
    """Build the output schema of `Ranking.hits`."""
    fields = [queries.schema["query_id"], *items.drop("embedding").schema]
    return (
        StructType(fields)
        .add("score", "double")
        .add("ranking_score", "double")
        .toNullable()
    )


def knn_join(
    queries: DataFrame,
    items: DataFrame,
    ranking: Ranking,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return each query's top-k items as query_id, the item's columns except embedding, score and hit_rank.

    Up to ``max_broadcast`` queries are broadcast, which avoids shuffling the items. Larger query sets
    use a block nested-loop join.
    """
    collected_queries = queries.limit(max_broadcast + 1).toArrow()
    if len(collected_queries) <= max_broadcast:
        return broadcast_knn_join(collected_queries, items, ranking)
    return block_knn_join(materialize(queries), materialize(items), ranking)


def broadcast_knn_join(
    queries: pa.Table, items: DataFrame, ranking: Ranking
) -> DataFrame:
    """Compute `knn_join` by broadcasting a small query table to every task. Query ids must be bigint."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_tables = []
        for batch in batches:
            candidate_tables = [
                ranking.finalists(
                    queries, pa.concat_tables([*candidate_tables, pa.table(batch)])
                )
            ]
        for candidates in candidate_tables:
            yield from ranking.hits(queries, candidates).to_batches()

    schema = build_hit_schema(
        items.select(F.lit(0).cast("bigint").alias("query_id")), items
    )
    return ranking.merge(items.mapInArrow(score_partition, schema))


def block_knn_join(
    queries: DataFrame,
    items: DataFrame,
    ranking: Ranking,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Compute `knn_join` for materialized tables of any size by hashing both into blocks and scoring each block pair."""
    block_counts = {
        name: max(1, math.ceil(df.count() / rows_per_block))
        for name, df in zip(_TILE_KEY, (queries, items))
    }

    def group_by_tile(
        df: DataFrame, keys: Sequence[str], block_col: str, other_block_col: str
    ) -> GroupedData:
        bucketed = df.withColumn(
            block_col, F.pmod(F.hash(*keys), F.lit(block_counts[block_col]))
        )
        return bucketed.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))),
        ).groupBy(*_TILE_KEY)

    def score_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        return ranking.hits(tile_queries, tile_items.drop_columns(_TILE_KEY))

    tiles = group_by_tile(queries, ["query_id"], *_TILE_KEY).cogroup(
        group_by_tile(items, ranking.keys, *reversed(_TILE_KEY))
    )
    return ranking.merge(
        tiles.applyInArrow(score_tile, build_hit_schema(queries, items))
    )
