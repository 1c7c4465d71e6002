"""Test that streaming jobs match single-batch results across micro-batches, restarts and batch replays."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foliolake import schemas
from foliolake.jobs import gold, silver
from foliolake.operators.messages import ROUTES, dead_letter
from foliolake.operators.retry import RetryPolicy
from foliolake.plans import sql, streams
from foliolake.plans.gold import TEST_EMBEDDER
from foliolake.sources.lake import Snapshot
from foliolake.sources.pdf import plain_pages
from foliolake.sources.raw import PackedFiles
from foliolake.streaming import papers, spans
from foliolake.streaming.sinks import StreamConfig
from tests.support.builders import at, words
from tests.support.compare import assert_same_rows, rows, run_sql

JOBS = {
    "span_landing_stream": (
        "span_deliveries",
        spans.land_messages,
        spans.landed_messages,
    ),
    "span_dead_letter_stream": (
        "span_deliveries",
        spans.route_deliveries,
        lambda lake: spans.get_routed_messages_table(lake).read(*ROUTES),
    ),
    "span_traffic_stream": (
        "span_deliveries",
        spans.track_traffic,
        lambda lake: spans.get_hourly_traffic_table(lake).read(),
    ),
    "trace_summary_stream": (
        "span_deliveries",
        spans.track_traces,
        lambda lake: spans.get_trace_summaries_table(lake).read(),
    ),
    "paper_status_stream": (
        "processing_events",
        papers.track_statuses,
        lambda lake: papers.get_paper_status_table(lake).read(),
    ),
    "ingest_failure_rate_stream": (
        "processing_events",
        papers.track_failure_rate,
        lambda lake: papers.failure_rates(lake).read(),
    ),
    "gold_from_silver_stream": (
        "papers",
        lambda *args: papers.start_embedding_stream(*args, TEST_EMBEDDER),
        lambda lake: lake.gold.read(),
    ),
}


@pytest.fixture
def schedule(tmp_path):
    return StreamConfig(str(tmp_path / "checkpoint"))


def delete_last_commit(stream_config):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(stream_config.checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_in_batches_with_replay(
    start_stream, table_name, source_dir, lake, stream_config, input_dir
):
    """Run the job on each third of the source table, replaying the second batch."""
    source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir()
    for part in range(3):
        pq.write_table(
            source_table.take(list(range(part, len(source_table), 3))),
            table_dir / f"{part}.parquet",
        )
        start_stream(
            Snapshot(lake.spark, str(input_dir)).stream(table_name), lake, stream_config
        ).awaitTermination()
        if part == 1:
            delete_last_commit(stream_config)
    start_stream(
        Snapshot(lake.spark, str(input_dir)).stream(table_name), lake, stream_config
    ).awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_restarts_and_replay(
    name, awkward_dir, lake, schedule, tmp_path
):
    table_name, start_stream, read_output = JOBS[name]
    run_in_batches_with_replay(
        start_stream, table_name, awkward_dir, lake, schedule, tmp_path
    )
    expected = run_sql(sql.load_sql(name), awkward_dir)
    assert_same_rows(
        rows(read_output(lake), *expected.column_names),
        zip(*expected.to_pydict().values()),
    )


def test_each_file_is_extracted_or_rejected_once(
    spark, awkward_dir, lake, schedule, tmp_path
):
    files = PackedFiles(Snapshot(spark, awkward_dir).read("bronze_files"))

    def start_stream(*args):
        return papers.start_extraction_stream(*args, plain_pages, files)

    run_in_batches_with_replay(
        start_stream, "processing_events", awkward_dir, lake, schedule, tmp_path
    )
    single_batch_df = streams.silver_from_audit_stream(spark, awkward_dir)
    assert_same_rows(
        rows(papers.get_silver_table_with_paths(lake).read(), *single_batch_df.columns),
        rows(single_batch_df),
    )
    rejects = rows(lake.silver.rejects(), "paper_id", "storage_path", "reason")
    assert len(rejects) == len(set(rejects))
    assert {reason for _, _, reason in rejects} == {
        "missing_file",
        "unreadable",
        "empty_text",
    }


def test_late_ack_removes_message_from_dead_letter_output(spark, lake, schedule):
    input_table = lake.table("inbox", schemas.SPAN_DELIVERIES)
    routed_table = spans.get_routed_messages_table(lake)

    def process_deliveries(*deliveries):
        records = [
            (message_id, attempt, "svc", at(1), at(1), acked_at, "x")
            for message_id, attempt, acked_at in deliveries
        ]
        input_table.append(spark.createDataFrame(records, schemas.SPAN_DELIVERIES))
        spans.route_deliveries(input_table.stream(), lake, schedule).awaitTermination()
        return {
            route: sorted(rows(routed_table.read(route), "message_id", "attempts"))
            for route in ROUTES
        }

    assert process_deliveries((1, 5, None), (2, 4, None)) == {
        "main": [],
        "dead_letter": [(1, 5)],
        "pending": [(2, 4)],
    }
    assert process_deliveries((1, 3, at(1)), (2, 5, None)) == {
        "main": [(1, 3)],
        "dead_letter": [(2, 5)],
        "pending": [],
    }

    for file in Path(routed_table.table.path.removeprefix("file:")).glob(
        "*/output=main/*.parquet"
    ):
        # Corrupt the main partition to verify that reading dead letters does not scan it.
        file.write_bytes(b"not parquet")
    assert rows(routed_table.read("dead_letter"), "message_id") == [(2,)]


def test_message_is_dead_lettered_after_five_failed_attempts(spark):
    calls = []

    def flaky_handler(num_failures):
        calls.append(num_failures)
        if calls.count(num_failures) <= int(num_failures):
            raise RuntimeError("not yet")

    routed_df = dead_letter(
        spark.createDataFrame([("0",), ("4",), ("5",)], "payload string"), flaky_handler
    )
    assert sorted(rows(routed_df, "payload", "route", "attempts")) == [
        ("0", "main", 1),
        ("4", "main", 5),
        ("5", "dead_letter", 5),
    ]


def test_watermark_drops_late_messages_and_deduplicates_recent_ones(
    spark, lake, tmp_path
):
    input_table = lake.table("inbox", schemas.SPAN_DELIVERIES)
    stream_config = StreamConfig(str(tmp_path / "checkpoint"))
    for batch in (
        [(1, at(1)), (2, at(20))],
        [(1, at(1)), (2, at(20)), (3, at(2)), (4, at(14))],
    ):
        deliveries = [
            (message_id, 1, "svc", published_at, published_at, None, "x")
            for message_id, published_at in batch
        ]
        input_table.append(spark.createDataFrame(deliveries, schemas.SPAN_DELIVERIES))
        spans.land_messages(
            input_table.stream(), lake, stream_config, horizon="7 days"
        ).awaitTermination()
    assert sorted(rows(spans.landed_messages(lake), "message_id")) == [(1,), (2,), (4,)]


def test_file_count_stays_bounded_across_streaming_upserts(
    spark, lake, schedule, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batch_index in range(100):
        pq.write_table(
            pa.table({"key": [batch_index % 5], "value": [1]}),
            input_dir / f"{batch_index}.parquet",
        )
    table = lake.keyed_table("t", "key bigint, value bigint", ["key"])
    file_counts = []

    def upsert_batch(batch_df, _):
        table.upsert(batch_df)
        file_counts.append(
            sum(1 for _ in Path(lake.root.removeprefix("file:")).rglob("*"))
        )

    stream_df = (
        spark.readStream.schema("key bigint, value bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    schedule.each_batch(stream_df, upsert_batch).awaitTermination()
    assert len(file_counts) == 100 and file_counts[-1] == file_counts[30]
    assert sorted(rows(spark.read.parquet(table.table.path), "key")) == [
        (key,) for key in range(5)
    ]

    files_before = set(table.read().inputFiles())
    table.upsert(spark.createDataFrame([(0, 2)], "key bigint, value bigint"))
    assert len(files_before - set(table.read().inputFiles())) == 1 < len(files_before)


def test_starting_stream_preserves_session_config(spark, awkward_dir):
    original_conf = spark.conf.getAll
    streams.paper_status_stream(spark, awkward_dir)
    assert spark.conf.getAll == original_conf
