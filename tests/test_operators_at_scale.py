"""Force the code paths for large or skewed inputs on small datasets and compare with brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from foliolake import schemas
from foliolake.functions.chunks import Chunking
from foliolake.operators.chunking import (
    pack_requests,
    reconstruct_texts,
    sliding_chunks,
)
from foliolake.operators.components import connected_components
from foliolake.operators.embedding import embed_chunks
from foliolake.operators.extraction import extract_texts
from foliolake.operators.latest import current_vectors
from foliolake.operators.overlap import (
    count_shared_items,
    build_similarity_edges,
    with_owner_count,
)
from foliolake.operators.retry import RetryPolicy
from foliolake.operators.skew import salted_join, deduplicate_within_batches, with_salt
from foliolake.operators.span_trees import resolve_ancestry
from foliolake.reports.ingestion import daily_paper_sketches, estimate_distinct_papers
from foliolake.reports.lineage import text_history
from foliolake.scratch import materialize
from foliolake.sources.lake import Snapshot
from foliolake.sources.pdf import plain_pages
from foliolake.sources.raw import PackedFiles
from foliolake.sources.tables import conform_to_schema
from tests.support import brute_force as slow
from tests.support.builders import pdf, raw_key, words
from tests.support.compare import assert_same_rows, rows


def max_partition_fraction(df):
    partition_sizes = Counter(
        row[-1] for row in rows(df.select("*", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_splits_hot_key_and_matches_plain_join(spark, tiny_batches, how):
    keys = ["hot"] * 800 + [None] * 100 + [f"k{i}" for i in range(100)]
    skewed_df = materialize(
        spark.createDataFrame([(key, 1) for key in keys], "key string, n int")
    )
    lookup_df = skewed_df.filter(F.col("key") != "k0").groupBy("key").count()
    salted_df = salted_join(skewed_df, lookup_df, ["key"], how, rows_per_slice=20)

    assert_same_rows(rows(salted_df), rows(skewed_df.join(lookup_df, "key", how)))
    assert (
        max_partition_fraction(skewed_df.join(lookup_df, "key", how))
        > 0.8
        > 0.5
        > max_partition_fraction(salted_df)
    )


def test_salting_splits_every_hot_key(spark):
    salted_df = with_salt(
        materialize(spark.range(150 * 60).selectExpr("id div 60 AS key")),
        ["key"],
        rows_per_slice=20,
    )
    bucket_sizes = Counter(rows(salted_df))
    assert len(bucket_sizes) == 150 * 3 and max(bucket_sizes.values()) <= 21


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_extraction_spreads_hot_storage_path_across_partitions(spark, broadcast_bytes):
    events_df = materialize(
        spark.range(9_000).selectExpr(
            "'p' AS paper_id", "IF(id < 2, string(id), 'hot') AS storage_path"
        )
    )
    files_df = materialize(
        spark.createDataFrame(
            [("hot", pdf("hot")), ("0", pdf("cold"))], schemas.RAW_FILES
        )
    )
    texts_df = extract_texts(
        events_df, PackedFiles(files_df, broadcast_bytes), plain_pages
    )
    assert Counter(rows(texts_df, "full_text", "reason")) == {
        ("hot", None): 8_998,
        ("cold", None): 1,
        (None, "missing_file"): 1,
    }
    assert max_partition_fraction(texts_df) < 0.7


@pytest.mark.parametrize(
    "name, operator", [("paper_embeddings", current_vectors), ("papers", text_history)]
)
def test_tie_breaking_is_independent_of_partitioning(
    spark, awkward_dir, name, operator
):
    df = Snapshot(spark, awkward_dir).read(name)
    assert_same_rows(rows(operator(materialize(df.repartition(8)))), rows(operator(df)))


def test_listing_parallelizes_large_date_partition_and_finds_unknown_files(spark, lake):
    keys = [raw_key(f"2501.{i}") for i in range(300)] + [
        raw_key("old/1"),
        raw_key("a", "2026-01-01"),
    ]
    for key in keys:
        lake.raw.put(key, [b""])
    known_df = spark.createDataFrame(
        [(key,) for key in [*keys[:250], *keys[:9], None, raw_key("gone")]],
        ["storage_path"],
    )
    listed_df = lake.raw.keys(known_df, keys_per_range=10)
    assert sorted(rows(listed_df)) == sorted((key,) for key in keys)
    assert max_partition_fraction(listed_df) < 0.6


def test_deduplicates_within_batches_before_shuffle(spark):
    duplicates_df = spark.createDataFrame(
        [(None, 1), ("a", 1), ("a", 2)] * 50, "key string, n int"
    ).coalesce(1)
    assert_same_rows(
        rows(deduplicate_within_batches(duplicates_df, ["key", "n"])),
        [(None, 1), ("a", 1), ("a", 2)],
    )


def test_resolves_ancestry_across_batches(spark, tiny_batches):
    rng = random.Random(2)
    parents = {("deep", f"s{i}"): f"s{i - 1}" if i else None for i in range(900)}
    parents |= {("cut", f"s{i}"): f"s{i - 1}" for i in range(300)}
    parents |= {("ring", f"s{i}"): f"s{(i + 1) % 256}" for i in range(400)}
    parents |= {("star", f"s{i}"): "s0" if i else None for i in range(300)}
    parents |= {
        ("mixed", f"s{i}"): rng.choice([None, *(f"s{j}" for j in range(45))])
        for i in range(40)
    }

    def walk_to_root(trace_id, span_id):
        for depth in range(len(parents)):
            parent_id = parents[trace_id, span_id]
            if (trace_id, parent_id) not in parents:
                return "rooted" if parent_id is None else "orphaned", span_id, depth
            span_id = parent_id
        return "cyclic", None, None

    # Reverse the IDs so adjacent spans sort far apart and few parent-child edges fall within one block.
    parents = {
        (trace_id, span_id[::-1]): parent_id and parent_id[::-1]
        for (trace_id, span_id), parent_id in parents.items()
    }
    spans = [(*key, parent_id) for key, parent_id in parents.items()]
    resolved_df = resolve_ancestry(
        spark.createDataFrame(
            spans, "trace_id string, span_id string, parent_span_id string"
        )
    )
    assert_same_rows(
        rows(resolved_df), [(*key, *walk_to_root(*key)) for key in parents]
    )


def test_finds_connected_components_across_batches(spark, tiny_batches):
    rng = random.Random(3)
    nodes = [f"n{i}" for i in rng.sample(range(1000), 150)]
    edges = list(zip(nodes[:50], nodes[1:50])) + [
        (nodes[50], node) for node in nodes[50:90]
    ]
    edges += [tuple(rng.sample(nodes[90:], 2)) for _ in range(35)]
    result_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    components = slow.components(nodes, edges)
    assert_same_rows(
        rows(result_df),
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def generate_random_sets(seed):
    """Generate sets over a few frequent and many rare items.

    Includes groups of sets that differ only in their unique items, some meeting the similarity threshold and some not.
    """
    rng = random.Random(seed)
    items = [f"i{i}" for i in range(200)]
    weights = [(i + 2) ** -0.8 for i in range(200)]
    sets = {
        f"o{i}": set(rng.choices(items, weights, k=rng.randint(1, 14)))
        for i in range(110)
    }
    for i in range(40):
        base_items = sorted(rng.choice(list(sets.values())))
        sets[f"near{i}"] = set(rng.sample(base_items, len(base_items) // 2 + 1)) | set(
            rng.sample(items, 3)
        )
    for i in range(4):
        sets[f"twin{i}"] = {"t1", "t2", f"own{i}"}
        sets[f"apart{i}"] = {"a1", "a2", *(f"a{i}.{j}" for j in range(3))}
        sets[f"bridged{i}"] = {"b1", "b2", *(f"b{i}.{j}" for j in range(3))}
    return sets | {"bridge": {"b1", "b2"}}


def create_membership_df(spark, sets):
    memberships = [(owner, item) for owner, items in sets.items() for item in items]
    return materialize(spark.createDataFrame(memberships, "owner string, item string"))


def test_overlap_counts_are_exact_when_frequent_items_are_tiled(spark):
    sets = generate_random_sets(0)
    result_df = count_shared_items(
        with_owner_count(create_membership_df(spark, sets)), owners_per_tile=4
    )
    overlaps = [
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    ]
    assert_same_rows(rows(result_df), [overlap for overlap in overlaps if overlap[2]])


@pytest.mark.parametrize("seed", [1, 2])
def test_pruned_edges_preserve_similarity_components(spark, seed):
    sets = generate_random_sets(seed)
    expected = slow.find_similarity_components(sets)
    assert (
        slow.components(
            sets, rows(build_similarity_edges(create_membership_df(spark, sets)))
        )
        == expected
    )
    assert [len(expected[owner]) for owner in ("twin0", "apart0", "bridged0")] == [
        4,
        1,
        5,
    ]


def test_item_shared_by_all_sets_does_not_merge_components(spark):
    sets = {f"o{i}": {"everywhere", f"pair{i // 2}"} for i in range(600)}
    sets |= {f"copy{i}": {"everywhere", "x", "y"} for i in range(300)}
    edges = rows(build_similarity_edges(create_membership_df(spark, sets)))
    assert len(edges) <= len(sets)
    assert Counter(map(len, slow.components(sets, edges).values())) == {
        2: 600,
        300: 300,
    }


def test_edge_count_is_linear_in_clique_size(spark):
    shared_items = {f"core{i}" for i in range(12)}
    sets = {f"o{i}": shared_items | {f"ring{i}", f"ring{i + 1}"} for i in range(2_000)}
    edges = rows(build_similarity_edges(create_membership_df(spark, sets)))
    assert len(edges) <= 2 * len(sets)
    assert (
        len(
            rows(
                connected_components(spark.createDataFrame(edges)).filter("root = 'o0'")
            )
        )
        == len(sets) - 1
    )


def test_request_packing_is_independent_of_row_order_and_partitioning(spark):
    chunk_counts = [(f"p{i}", i % 7 * 9) for i in range(200)]
    forward_df, reversed_df = (
        spark.createDataFrame(records, "paper_id string, chunks int")
        for records in (chunk_counts, chunk_counts[::-1])
    )
    assert_same_rows(
        rows(pack_requests(forward_df.coalesce(1))),
        rows(pack_requests(reversed_df.repartition(5))),
    )


@pytest.mark.parametrize("chunking", [Chunking(3, 1), Chunking(2, 0)], ids=str)
def test_reconstructs_texts_with_many_chunks(spark, chunking):
    texts_df = spark.createDataFrame(
        [("whole", words(5001)), ("torn", words(5001))], ["paper_id", "full_text"]
    )
    chunks_df = sliding_chunks(texts_df, chunking).filter(
        "paper_id = 'whole' OR chunk_index <> 1024"
    )
    reconstructed_df = reconstruct_texts(chunks_df, chunking)
    assert dict(rows(reconstructed_df, "paper_id", "restored_text")) == {
        "whole": words(5001),
        "torn": None,
    }


def test_sketch_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    day_index = F.col("id") % 3
    events_df = spark.range(150_000).select(
        F.lit("evt").alias("event_id"),
        (F.floor(F.col("id") / 3) + 25_000 * day_index).alias("paper_id"),
        F.lit("").alias("storage_path"),
        F.lit("INGESTED").alias("status"),
        F.timestamp_seconds(day_index * 4 * 86_400).alias("timestamp"),
    )
    audit_df = conform_to_schema(events_df, schemas.AUDIT)
    estimates, estimates_with_duplicates = (
        sorted(rows(estimate_distinct_papers(daily_paper_sketches(df)).drop("events")))
        for df in (audit_df.coalesce(1), audit_df.union(audit_df).repartition(7))
    )
    assert estimates == estimates_with_duplicates
    exact_counts = np.array([[50, 50, 50], [50, 75, 75], [50, 75, 100]]) * 1000
    assert np.array([row[1:] for row in estimates]) == pytest.approx(
        exact_counts, rel=0.05
    )
