"""Queries that run a streaming job to completion over a snapshot table and return the final result."""

import json

from pyspark.sql import DataFrame, SparkSession

from foliolake.operators.latest import CHUNK_KEY
from foliolake.operators.messages import Handler
from foliolake.plans.gold import TEST_EMBEDDER
from foliolake.sources.lake import Lake, Snapshot
from foliolake.sources.pdf import plain_pages
from foliolake.sources.raw import PackedFiles
from foliolake.streaming import papers, spans
from foliolake.streaming.sinks import StreamConfig


def _set_up_stream(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, Lake, StreamConfig]:
    lake = Lake.temporary(spark)
    return (
        Snapshot(spark, data_dir).stream(table),
        lake,
        StreamConfig(f"{lake.root}/checkpoint"),
    )


def span_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the span messages and return them deduplicated."""
    deliveries, lake, config = _set_up_stream(spark, data_dir, "span_deliveries")
    spans.land_messages(deliveries, lake, config).awaitTermination()
    return spans.landed_messages(lake)


def span_dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's route: main, dead letter or pending."""
    deliveries, lake, config = _set_up_stream(spark, data_dir, "span_deliveries")
    spans.route_deliveries(deliveries, lake, config).awaitTermination()
    return spans.get_routed_messages_table(lake).read().drop("error")


def dead_letter(
    spark: SparkSession, data_dir: str, handler: Handler = json.loads
) -> DataFrame:
    """Consume messages with ``handler`` and return their routes. The default handler accepts any JSON."""
    deliveries, lake, config = _set_up_stream(spark, data_dir, "span_deliveries")
    spans.consume_messages(deliveries, lake, config, handler).awaitTermination()
    return spans.get_routed_messages_table(lake).read().drop("error")


def span_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, redeliveries and missed deadlines per publisher and hour."""
    deliveries, lake, config = _set_up_stream(spark, data_dir, "span_deliveries")
    spans.track_traffic(deliveries, lake, config).awaitTermination()
    return spans.get_hourly_traffic_table(lake).read()


def trace_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per trace."""
    deliveries, lake, config = _set_up_stream(spark, data_dir, "span_deliveries")
    spans.track_traces(deliveries, lake, config).awaitTermination()
    return spans.get_trace_summaries_table(lake).read()


def silver_from_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each landed file once and return the silver rows."""
    audit, lake, config = _set_up_stream(spark, data_dir, "processing_events")
    files = PackedFiles(Snapshot(spark, data_dir).read("bronze_files"))
    papers.start_extraction_stream(
        audit, lake, config, plain_pages, files
    ).awaitTermination()
    return (
        papers.get_silver_table_with_paths(lake)
        .read()
        .select("paper_id", "storage_path", "title", "abstract", "full_text")
    )


def gold_from_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks and vectors for each paper's current text."""
    silver, lake, config = _set_up_stream(spark, data_dir, "papers")
    papers.start_embedding_stream(
        silver, lake, config, TEST_EMBEDDER
    ).awaitTermination()
    return lake.gold.read().select(*CHUNK_KEY, "title", "chunk_text", "vector_string")


def paper_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's latest status and last successfully ingested file."""
    audit, lake, config = _set_up_stream(spark, data_dir, "processing_events")
    papers.track_statuses(audit, lake, config).awaitTermination()
    return papers.get_paper_status_table(lake).read()


def ingest_failure_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the download failure rate over six-hour sliding windows."""
    audit, lake, config = _set_up_stream(spark, data_dir, "processing_events")
    papers.track_failure_rate(audit, lake, config).awaitTermination()
    return papers.failure_rates(lake).read()
