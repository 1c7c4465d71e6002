"""Tests for the structure of Spark physical plans."""

import re

import pytest

from foliolake.jobs.gold import embed_all
from foliolake.operators.extraction import (
    extract_texts,
    is_in_date_folder,
    filter_ingested_on_date,
)
from foliolake.operators.latest import CHUNK_KEY, current_vectors
from foliolake.operators.neighbours import Ranking, knn_join
from foliolake.operators.vectors import get_chunk_vectors, get_question_vectors
from foliolake.plans import LAST_DAY, bronze, gold, reports, spans
from foliolake.plans.gold import TEST_EMBEDDER
from foliolake.scratch import materialize
from foliolake.sources.lake import Snapshot
from foliolake.sources.pdf import plain_pages
from foliolake.sources.raw import PackedFiles
from foliolake.sources.tables import Table


@pytest.fixture
def plan(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, awkward_dir):
    return Snapshot(spark, awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        gold.sliding_chunks,
        gold.chunk_batches,
        reports.chunk_setting_costs,
        reports.gold_completeness,
    ],
)
def test_texts_are_tokenized_once_without_python_udfs(spark, awkward_dir, plan, query):
    plan_text = plan(query(spark, awkward_dir))
    assert plan_text.count("IsWhite_Space") == 1
    assert not re.search("Python|Arrow", plan_text)


@pytest.fixture
def written_plan(plan, monkeypatch):
    """Return a helper that runs a job and captures the plan of the DataFrame it would append."""

    def capture_plan(job):
        monkeypatch.setattr(Table, "append_run", lambda table, df, **options: plan(df))
        return job()

    return capture_plan


def get_exchange_columns(df):
    """Return the names of all columns that pass through a shuffle or broadcast exchange."""

    def collect_columns(node):
        node_columns = (
            re.findall(r"(\w+)#", node.output().toString())
            if "Exchange" in node.nodeName()
            else []
        )
        return set(node_columns).union(
            *(
                collect_columns(node.children().apply(i))
                for i in range(node.children().size())
            )
        )

    return collect_columns(df._jdf.queryExecution().executedPlan().initialPlan())


def test_embedding_table_with_duplicate_ids_does_not_shuffle(data, written_plan):
    plan_text = written_plan(lambda: embed_all(data.branch(), TEST_EMBEDDER))
    assert "Exchange" not in plan_text
    assert plan_text.count("ArrowEvalPython") == plan_text.count("IsWhite_Space") == 1


@pytest.mark.parametrize(
    "query",
    [
        bronze.feed_search,
        bronze.feed_entries,
        bronze.document_fetch,
        reports.run_counts,
    ],
)
def test_feeds_are_parsed_once(spark, awkward_dir, plan, query):
    assert plan(query(spark, awkward_dir)).count("ArrowEvalPython") == 1


def test_date_filter_is_pushed_down_to_packed_file_scan(data, plan):
    events_df = filter_ingested_on_date(data.read("processing_events"), LAST_DAY)
    plan_text = plan(
        extract_texts(
            events_df,
            PackedFiles(data.read("bronze_files")),
            plain_pages,
            is_in_date_folder(LAST_DAY),
        )
    )
    scans = [line for line in plan_text.splitlines() if "bronze_files" in line]
    assert sum("content" in scan for scan in scans) == 1
    assert all(
        "StringContains(storage_path,ingestion_date=2026-02-28)" in scan
        for scan in scans
    )


@pytest.mark.parametrize("packed", [True, False])
def test_extraction_does_not_shuffle_or_broadcast_content_or_text(
    data, lake, tiny_batches, packed
):
    raw_source = PackedFiles(data.read("bronze_files")) if packed else lake.raw
    exchange_columns = get_exchange_columns(
        extract_texts(
            filter_ingested_on_date(data.read("processing_events"), None),
            raw_source,
            plain_pages,
        )
    )
    assert "storage_path" in exchange_columns and not exchange_columns & {
        "content",
        "value",
        "pages",
        "full_text",
    }


def test_file_reads_by_key_are_repartitioned(data, lake, plan):
    events_df = filter_ingested_on_date(data.read("processing_events"), LAST_DAY)
    assert "REPARTITION_BY_NUM" in plan(extract_texts(events_df, lake.raw, plain_pages))


@pytest.mark.parametrize(
    "query",
    [reports.paper_lineage, reports.missed_by_silver, spans.subscription_backlog],
)
def test_metadata_reports_prune_large_columns(spark, awkward_dir, plan, query):
    assert not re.search(
        "full_text|chunk_text|vector_string|payload", plan(query(spark, awkward_dir))
    )


def test_knn_plan_has_no_join_and_limits_before_single_shuffle(data, plan):
    chunks_df = materialize(get_chunk_vectors(data.read("paper_embeddings")))
    plan_text = plan(
        knn_join(
            get_question_vectors(data.read("questions")),
            chunks_df,
            Ranking(10, CHUNK_KEY),
        )
    )
    assert (
        not re.search("Join|Cartesian", plan_text) and plan_text.count("Exchange") == 1
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_text)


def test_current_vectors_prunes_text_unless_needed_for_tie_breaking(data, plan):
    deduplicated_df = data.read("paper_embeddings").dropDuplicates(
        [*CHUNK_KEY, "created_at", "chunk_id"]
    )
    current_df = current_vectors(
        materialize(deduplicated_df.union(deduplicated_df).repartition(8))
    )
    current_df.collect()
    assert "chunk_text" not in plan(current_df).partition("== Initial Plan ==")[0]
