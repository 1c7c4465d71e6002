"""Validate approximate search and trained models against brute-force results and held-out accuracy."""

from collections import Counter

import numpy as np
import pytest

from foliolake.plans import sql, vectors
from tests.support import brute_force as slow
from tests.support.compare import assert_same_rows, collect_records, rows, run_sql


def get_paper_embeddings(data_dir):
    return {
        paper_id: np.array(vector)
        for paper_id, _, _, vector in slow.paper_vectors(data_dir)
        if vector
    }


def recall(hits, exact_scores, k):
    """Validate (query, rank, item, score) hits against ``exact_scores[query][item]`` and return recall@k."""
    hits_by_query = slow.group_by(sorted(hits), lambda hit: hit[0])
    num_correct = 0
    assert hits_by_query.keys() == {
        query for query in exact_scores if exact_scores[query]
    }
    for query, query_hits in hits_by_query.items():
        top_scores = sorted(exact_scores[query].values(), reverse=True)[:k]
        _, ranks, items, hit_scores = zip(*query_hits)
        assert ranks == tuple(range(1, len(top_scores) + 1)) and len(set(items)) == len(
            top_scores
        )
        assert hit_scores == pytest.approx(
            [exact_scores[query][item] for item in items], abs=1e-9
        )
        assert (np.diff(hit_scores) <= 1e-9).all()
        num_correct += sum(score >= top_scores[-1] - 1e-6 for score in hit_scores)
    return num_correct / len(hits)


def best_kmeans_cost(points, num_clusters=8, num_runs=10):
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < num_clusters:
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        labels, prev_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(
            axis=1
        ), None
        while not np.array_equal(labels, prev_labels):
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
            labels, prev_labels = ((points[:, None] - centroids) ** 2).sum(
                axis=2
            ).argmin(axis=1), labels
        costs.append(((points - centroids[labels]) ** 2).sum())
    return min(costs)


def test_paper_vectors(spark, data_dir):
    assert_same_rows(
        rows(vectors.paper_vectors(spark, data_dir)), slow.paper_vectors(data_dir)
    )


def test_indexed_search_meets_recall_target(spark, data_dir):
    scored_chunks = slow.group_by(
        run_sql(sql.load_sql("question_scores"), data_dir).to_pylist(), "question_id"
    )
    exact_scores = {
        question_id: {
            (row["paper_id"], row["chunk_index"]): row["score"] for row in chunks
        }
        for question_id, chunks in scored_chunks.items()
    }
    result = rows(vectors.chunk_search_indexed(spark, data_dir))
    hits = [
        (question_id, rank, (paper_id, index), score)
        for question_id, rank, paper_id, index, score in result
    ]
    assert recall(hits, exact_scores, 10) >= 0.9


def test_related_papers_meet_recall_target(spark, data_dir):
    embeddings = get_paper_embeddings(data_dir)
    exact_scores = {
        a: {b: float(embeddings[a] @ embeddings[b]) for b in embeddings if b != a}
        for a in embeddings
    }
    assert (
        recall(rows(vectors.related_papers_approx(spark, data_dir)), exact_scores, 5)
        >= 0.85
    )


def test_topic_clustering_converges_near_baseline_cost(spark, data_dir):
    chunks = slow.get_chunk_vectors(data_dir)
    result = rows(vectors.chunk_topics(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(chunks)
    points = np.array([chunks[row[:2]] for row in result])
    topics = np.array([row[2] for row in result])
    assert set(topics) == set(range(8))

    centroids = np.array([points[topics == topic].mean(axis=0) for topic in range(8)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), topics]
    assert [row[3] for row in result] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 1.2 * best_kmeans_cost(points)


def test_vector_reduction_preserves_principal_component_variance(spark, data_dir):
    chunks = slow.get_chunk_vectors(data_dir)
    result = rows(vectors.vector_reduction(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(chunks)
    points = np.array([chunks[row[:2]] for row in result])
    centred = points - points.mean(axis=0)
    reduced = np.array([row[2] for row in result])
    residual = np.array([row[3] for row in result])

    components = np.linalg.lstsq(centred, reduced, rcond=1e-9)[0]
    assert components.T @ components == pytest.approx(np.eye(8), abs=1e-6)
    assert reduced.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert (reduced**2).sum(axis=0) == pytest.approx(
        np.linalg.svd(centred, compute_uv=False)[:8] ** 2
    )
    assert (reduced**2).sum(axis=1) + residual**2 == pytest.approx(
        (centred**2).sum(axis=1)
    )


def test_subject_classifier_labels_by_majority_vote_and_meets_accuracy_target(
    spark, data_dir
):
    result = collect_records(vectors.subject_classifier(spark, data_dir))
    assert sorted(row["paper_id"] for row in result) == sorted(
        get_paper_embeddings(data_dir)
    )
    paper_entries = slow.group_by(
        [row for row in slow.entries(data_dir) if row.get("subject") is not None],
        "paper_id",
    )
    for row in result:
        votes = Counter(entry["subject"] for entry in paper_entries[row["paper_id"]])
        assert row["subject"] == min(
            votes, key=lambda subject: (-votes[subject], subject), default=None
        )

    labelled = [row for row in result if row["subject"] is not None]
    if len(labelled) >= 10:
        assert {row["predicted"] for row in result} <= {
            row["subject"] for row in labelled
        }
    if len(labelled) >= 200:
        assert np.mean([row["predicted"] == row["subject"] for row in labelled]) >= 0.75


def test_subject_accuracy_on_largest_snapshot(spark, given_dir):
    result = collect_records(
        vectors.subject_classifier(spark, str(given_dir / "sf0.1"))
    )
    is_correct = [
        row["predicted"] == row["subject"]
        for row in result
        if row["subject"] is not None
    ]
    assert len(is_correct) >= 200 and np.mean(is_correct) >= 0.75
