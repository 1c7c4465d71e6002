import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from foliolake.llm import queries
from foliolake.llm.hash_forest import (
    LshForest,
    ForestSettings,
    compute_recall,
    find_nearest_neighbours,
)
from tests.llm.builders import create_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_rows, k=10):
    """Return (query_id, rank, vec_id, distance) for the exact k nearest neighbours of each query."""
    neighbours = []
    for query_id, query in query_rows:
        candidates = [
            (math.dist(query, v), n)
            for n, v in rows
            if n != query_id and len(v) == len(query)
        ]
        neighbours += [
            (query_id, rank, n, d)
            for rank, (d, n) in enumerate(sorted(candidates)[:k], start=1)
        ]
    return neighbours


def recall(approx, exact):
    return len(
        {(row[0], row[2]) for row in approx} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


@pytest.mark.parametrize("shape", ["sphere", "clusters", "lengths"])
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6_000, 32))
    if shape == "sphere":
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    elif shape == "clusters":
        points += (
            1_000 + 10 * rng.normal(size=(30, 32))[rng.integers(30, size=len(points))]
        )
    else:
        points *= rng.lognormal(sigma=2, size=(len(points), 1))
    rows = list(enumerate(points.tolist()))
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    exact = brute_force_knn(rows, rows[::100])
    settings = ForestSettings(vectors_per_shard=2_500, queries_per_block=25)
    approx = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), settings=settings
    ).collect()
    assert recall(approx, exact) >= 0.95
    assert [row.score for row in approx] == pytest.approx(
        [math.dist(points[r[0]], points[r[2]]) for r in approx], rel=1e-12
    )
    result_dfs = (
        spark.createDataFrame(
            data, "query_id long, rank int, vec_id long, score double"
        )
        for data in (approx, exact)
    )
    assert compute_recall(*result_dfs) == recall(approx, exact)


def test_search_stops_early_when_neighbours_are_close():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5_000, 32)) + np.repeat(
        10 * rng.normal(size=(100, 32)), 50, axis=0
    )
    forest = LshForest(np.arange(len(points)), points, ForestSettings())
    candidates, distances = forest.search(points[0], forest.keys(points[:1])[0], 10, 0)
    assert 10 <= len(candidates) < 100

    far_shard = LshForest(np.arange(50, len(points)), points[50:], ForestSettings())
    keys = far_shard.keys(points[:1])[0]
    radius = np.sort(distances)[9]
    n_bounded, n_unbounded = (
        len(far_shard.search(points[0], keys, 10, 0, bound)[0])
        for bound in (radius, math.inf)
    )
    assert 20 * n_bounded < n_unbounded


def test_handles_invalid_rows_ties_and_too_few_candidates(spark):
    valid_rows = [
        *((n, [1.0, 2.0]) for n in range(30, 0, -1)),
        (40, [1.0, 3.0]),
        (50, [1.0, 2.0, 3.0]),
        (51, [0.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, start=60),
        (None, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (40, [9.0, 0.0]),
        (70, [5.0]),
    ]
    vectors_df = create_df(spark, rows, VECTORS_SCHEMA)
    actual = find_nearest_neighbours(
        vectors_df, vectors_df, settings=ForestSettings(vectors_per_shard=15)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force_knn(valid_rows, valid_rows))


def test_empty_inputs_return_no_rows(spark):
    vectors_df = create_df(spark, [(1, [1.0]), (2, [2.0])], VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []


def test_neighbours_query_meets_recall_target(spark, given_dir):
    table = pq.read_table(given_dir / "sf0.1" / "embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    exact = brute_force_knn(rows, [row for row in rows if row[0] % 100 == 0])
    approx = queries.neighbours(spark, str(given_dir / "sf0.1")).collect()
    assert len(approx) == len(exact) and recall(approx, exact) >= 0.93
