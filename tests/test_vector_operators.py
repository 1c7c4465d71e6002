"""Tests for vector search, clustering and classification on synthetic embeddings."""

import numpy as np
import pyarrow as pa
import pytest

from foliolake.jobs import vectors as jobs
from foliolake.operators import cells as index
from foliolake.operators import kmeans
from foliolake.operators.cells import partition_into_cells, find_related_items
from foliolake.operators.classifier import cross_fit
from foliolake.operators.feeds import parse_recorded_feeds
from foliolake.operators.kmeans import fit_clusters
from foliolake.operators.neighbours import Ranking, knn_join, block_knn_join
from foliolake.operators.vectors import get_chunk_vectors
from foliolake.scratch import materialize
from foliolake.sources.lake import Snapshot
from tests.support.compare import assert_same_rows, rows


def clustered(count, num_clusters=8, noise=0.1, seed=0):
    """Return unit vectors sampled around fixed centroids, along with their cluster labels."""
    centroids = np.random.default_rng(99).normal(0, 32**-0.5, (num_clusters, 32))
    rng = np.random.default_rng(seed)
    labels = rng.integers(num_clusters, size=count)
    points = centroids[labels] + rng.normal(0, noise, (count, 32))
    return points / np.linalg.norm(points, axis=1, keepdims=True), labels


def create_vector_df(spark, points, id_col="id", **extra_columns):
    table = pa.table(
        {id_col: range(len(points)), **extra_columns, "embedding": points.tolist()}
    )
    return materialize(spark.createDataFrame(table).repartition(3))


def brute_force_top_k(queries, items, k, groups=None):
    """Score all pairs and return the top k hits per query as (query, rank, item, score) tuples."""
    hits = []
    for query_id, scores in enumerate(queries @ items.T):
        order = np.argsort(-scores.round(9), kind="stable")
        if groups is not None:
            order = order[np.sort(np.unique(groups[order], return_index=True)[1])]
        hits += [
            (query_id, rank, int(item_id), float(scores[item_id]))
            for rank, item_id in enumerate(order[:k], 1)
        ]
    return hits


def precision_at_k(hits, queries, items, k, skip=0):
    score_thresholds = np.sort(queries @ items.T, axis=1)[:, -k - skip]
    assert len(hits) == k * len(queries)
    return np.mean(
        [score >= score_thresholds[query_id] - 1e-6 for query_id, score in hits]
    )


@pytest.mark.parametrize("max_broadcast", [100, 2])
@pytest.mark.parametrize("one_per", [None, "group"])
def test_knn_join_matches_brute_force_with_many_ties(
    spark, tiny_batches, max_broadcast, one_per
):
    items, groups = clustered(90)
    items[::3] = items[0]
    queries = np.vstack([items[0], clustered(5, seed=1)[0]])
    ranking = Ranking(10, ["id"], one_per)
    hits_df = knn_join(
        create_vector_df(spark, queries, "query_id"),
        create_vector_df(spark, items, group=groups),
        ranking,
        max_broadcast,
    )
    expected = brute_force_top_k(queries, items, 10, groups if one_per else None)
    assert_same_rows(rows(hits_df, "query_id", "hit_rank", "id", "score"), expected)


def test_block_knn_join_matches_brute_force(spark):
    items = clustered(120)[0]
    queries = clustered(30, seed=1)[0]
    input_dfs = (
        create_vector_df(spark, queries, "query_id"),
        create_vector_df(spark, items),
    )
    hits_df = block_knn_join(*input_dfs, Ranking(4, ["id"]), rows_per_block=2)
    assert_same_rows(
        rows(hits_df, "query_id", "hit_rank", "id", "score"),
        brute_force_top_k(queries, items, 4),
    )


@pytest.mark.parametrize(
    "noise, most_probed", [(0.1, 0.4), (10.0, 1.0)], ids=["clustered", "uniform"]
)
def test_index_tunes_probe_count_to_data_distribution(spark, noise, most_probed):
    items = clustered(20_000, 20, noise)[0]
    queries = clustered(100, 20, noise, seed=1)[0]
    ranking = Ranking(10, ["id"])
    cells, indexed_df = partition_into_cells(
        create_vector_df(spark, items), ranking, recall=0.95, query_noise=1.0
    )
    hits = rows(
        cells.search(create_vector_df(spark, queries, "query_id"), indexed_df, ranking),
        "query_id",
        "score",
    )
    assert precision_at_k(hits, queries, items, 10) >= 0.9
    assert cells.probes < most_probed * len(cells.centres)


def test_cell_size_is_stable_when_vector_count_grows_tenfold(spark, monkeypatch):
    monkeypatch.setattr(index, "VALUES_PER_PART", 32 * 700)
    ranking = Ranking(10, ["id"])
    queries = clustered(100, 20, 0.2, seed=1)[0]
    median_cell_sizes = []
    for count in (3_000, 30_000):
        items = clustered(count, 20, 0.2)[0]
        cells, indexed_df = partition_into_cells(
            create_vector_df(spark, items), ranking, recall=0.95, query_noise=1.0
        )
        hits = rows(
            cells.search(
                create_vector_df(spark, queries, "query_id"), indexed_df, ranking
            ),
            "query_id",
            "score",
        )
        assert precision_at_k(hits, queries, items, 10) >= 0.9
        median_cell_sizes.append(
            np.median(
                rows(indexed_df.groupBy("region", "part", "cell").count(), "count")
            )
        )
    assert max(rows(indexed_df, "part")) > (0,)
    assert median_cell_sizes == pytest.approx([index.CELL_SIZE] * 2, rel=0.25)


def test_regions_are_fitted_on_all_rows(spark, monkeypatch):
    monkeypatch.setattr(index, "CELL_SIZE", 5_000)
    items = clustered(5_000)[0]
    cells, _ = partition_into_cells(
        create_vector_df(spark, items), Ranking(1, ["id"]), recall=0.9
    )
    assert cells.centres == pytest.approx(items.mean(axis=0, keepdims=True), abs=1e-12)


def test_classifier_predicts_rarest_of_many_subjects(spark):
    points = np.vstack(
        [
            np.repeat(np.eye(32)[:1], 4_500, axis=0),
            np.repeat(np.eye(32)[1:2], 3, axis=0),
        ]
    )
    subjects = [f"s{row_id // 3}" for row_id in range(4_500)] + [
        "unusual",
        "unusual",
        None,
    ]
    model, predictions_df = cross_fit(
        create_vector_df(spark, points, subject=subjects), "id"
    )
    assert len(model.subjects) == 1_501 and rows(
        predictions_df.filter("subject IS NULL"), "predicted"
    ) == [("unusual",)]


def test_kmeans_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        fit_clusters(create_vector_df(spark, clustered(500, noise=5)[0]), ["id"], 8)


def test_index_maintains_precision_with_many_duplicates(spark):
    items = clustered(30_000, 20, 0.2)[0]
    queries = clustered(100, 20, 0.2, seed=1)[0]
    items[1_000:] = items[0]
    ranking = Ranking(10, ["id"])
    cells, indexed_df = partition_into_cells(
        create_vector_df(spark, items), ranking, recall=0.95, query_noise=1.0
    )
    hits = rows(
        cells.search(create_vector_df(spark, queries, "query_id"), indexed_df, ranking),
        "query_id",
        "score",
    )
    assert precision_at_k(hits, queries, items, 10) >= 0.9


def test_find_related_items_handles_duplicate_vectors(spark):
    items = clustered(3_000)[0]
    items[::3] = items[0]
    hits = rows(
        find_related_items(create_vector_df(spark, items), "id", 5),
        "query_id",
        "id",
        "score",
    )
    assert all(query_id != item_id for query_id, item_id, _ in hits) and len(
        {hit[:2] for hit in hits}
    ) == len(hits)
    assert (
        precision_at_k(
            [(query_id, score) for query_id, _, score in hits], items, items, 5, skip=1
        )
        >= 0.85
    )


@pytest.mark.parametrize("count", [1, 4])
def test_find_related_items_returns_all_pairs_with_fewer_than_k_items(spark, count):
    hits = rows(
        find_related_items(create_vector_df(spark, clustered(count)[0]), "id", 5),
        "query_id",
        "id",
    )
    assert sorted(hits) == [
        (a, b) for a in range(count) for b in range(count) if a != b
    ]


def test_clusters_are_refined_on_all_rows_and_independent_of_partitioning(spark):
    points = clustered(3_000, noise=0.2)[0]
    df = create_vector_df(spark, points)
    model, coalesced_model = (
        fit_clusters(input_df, ["id"], 8, seeds=300)
        for input_df in (df, df.coalesce(1))
    )
    assert model.centres == pytest.approx(coalesced_model.centres, abs=1e-12)

    labels = np.array(
        [cluster for _, cluster in sorted(rows(model.assign(df), "id", "cluster"))]
    )
    assert model.centres == pytest.approx(
        np.array([points[labels == n].mean(axis=0) for n in range(8)])
    )
    assert (
        np.linalg.norm(points[:, None] - model.centres, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98


@pytest.mark.parametrize("different, used", [(3, 3), (9, 8)])
def test_rare_vectors_form_clusters_when_absent_from_seed_sample(
    spark, different, used
):
    points = np.repeat(clustered(different)[0], [2_000] + [1] * (different - 1), axis=0)
    df = create_vector_df(spark, points)
    assert set(rows(fit_clusters(df, ["id"], 8, seeds=5).assign(df), "cluster")) == {
        (n,) for n in range(used)
    }


def test_cross_fit_has_no_label_leakage(spark):
    points, labels = clustered(120, 3)

    def fit_predict(subjects):
        return dict(
            rows(
                cross_fit(create_vector_df(spark, points, subject=subjects), "id")[1],
                "id",
                "predicted",
            )
        )

    subjects = [
        f"s{label}" if row_id < 80 else None for row_id, label in enumerate(labels)
    ]
    predictions = fit_predict(subjects)
    assert (
        np.mean(
            [predictions[row_id] == f"s{label}" for row_id, label in enumerate(labels)]
        )
        > 0.9
    )
    unique_label_predictions = fit_predict([f"only{row_id}" for row_id in range(120)])
    assert all(
        predicted != f"only{row_id}"
        for row_id, predicted in unique_label_predictions.items()
    )


def test_reloaded_models_reproduce_training_outputs(spark, given_dir):
    snapshot = Snapshot(spark, str(given_dir / "sf0.01"))
    lake = snapshot.branch()
    chunks_df = materialize(get_chunk_vectors(lake.gold.read()))
    assert_same_rows(
        rows(jobs.train_topic_model(lake)),
        rows(jobs.load_topic_model(lake).assign(chunks_df).drop("embedding")),
    )
    assert_same_rows(
        rows(jobs.train_projection(lake)),
        rows(jobs.load_projection(lake).project(chunks_df).drop("embedding")),
    )

    jobs.write_paper_vectors(lake)
    training_results = rows(
        jobs.train_subject_classifier(
            lake, parse_recorded_feeds(snapshot.read("feed_replies"))
        )
    )
    predictions = dict(
        rows(
            jobs.load_subject_classifier(lake).predict(
                jobs.read_paper_embeddings(lake)
            ),
            "paper_id",
            "predicted",
        )
    )
    assert all(
        predictions[paper_id] == predicted
        for paper_id, subject, predicted in training_results
        if subject is None
    )
    is_correct = [
        subject == predicted
        for _, subject, predicted in training_results
        if subject is not None
    ]
    overall_accuracy_df = (
        lake.table(jobs.ACCURACY_PATH, jobs.ACCURACY_SCHEMA)
        .read()
        .filter("subject IS NULL")
    )
    assert_same_rows(
        rows(overall_accuracy_df), [(None, len(is_correct), float(np.mean(is_correct)))]
    )


def test_search_raises_without_index(spark, lake, awkward_dir):
    with pytest.raises(ValueError, match="no index"):
        jobs.search_index(lake, Snapshot(spark, awkward_dir).read("questions"))
