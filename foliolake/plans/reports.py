"""Read-only reporting queries over a lake."""

from pyspark.sql import DataFrame, SparkSession

from foliolake.operators.feeds import parse_recorded_feeds
from foliolake.plans.bronze import load_search_feeds
from foliolake.reports import costs, ingestion, keywords, lineage, storage
from foliolake.sources.lake import Snapshot


def _read_layers(data: Snapshot) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        data.read("processing_events"),
        data.read("papers"),
        data.read("paper_embeddings"),
    )


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the papers discovered, selected and read, and the chunks and vectors per paper."""
    data = Snapshot(spark, data_dir)
    return lineage.compute_run_metrics(load_search_feeds(data), *_read_layers(data))


def paper_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pipeline stage each paper has reached and whether its lineage is broken."""
    return lineage.paper_lineage(*_read_layers(Snapshot(spark, data_dir)))


def stage_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly latency quantiles between the bronze, silver and gold stages."""
    return lineage.compute_stage_latencies(paper_lineage(spark, data_dir))


def chunk_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored vector to its source silver row and raw file."""
    return lineage.trace_chunk_provenance(*_read_layers(Snapshot(spark, data_dir)))


def missed_by_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads that no silver run processed on their ingestion date."""
    data = Snapshot(spark, data_dir)
    return lineage.find_silver_gaps(data.read("processing_events"), data.read("papers"))


def gold_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and stored chunks for each paper."""
    data = Snapshot(spark, data_dir)
    return lineage.compute_gold_completeness(
        data.read("papers"), data.read("paper_embeddings")
    )


def ingest_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily successes, failures and new papers, with the rolling seven-day failure rate."""
    return ingestion.compute_daily_health(
        Snapshot(spark, data_dir).read("processing_events")
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize download failures by cause, including how many affected papers recovered."""
    return ingestion.summarize_failure_causes(
        Snapshot(spark, data_dir).read("processing_events")
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive download failures for each paper."""
    return ingestion.find_failure_streaks(
        Snapshot(spark, data_dir).read("processing_events")
    )


def paper_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the correct IDs for stored paper IDs that were truncated at the first 'v'."""
    data = Snapshot(spark, data_dir)
    return ingestion.find_truncated_ids(
        parse_recorded_feeds(data.read("feed_replies")), data.read("processing_events")
    )


def rerun_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily work wasted on re-embedding chunks that were already stored."""
    return costs.compute_rerun_waste(Snapshot(spark, data_dir).read("paper_embeddings"))


def embedding_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count embedding requests, errors and billed tokens per day."""
    return costs.compute_embedding_usage(
        Snapshot(spark, data_dir).read("embedding_replies")
    )


def chunk_setting_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of embedding the corpus for several chunk sizes and overlaps."""
    return costs.estimate_chunking_costs(Snapshot(spark, data_dir).read("papers"))


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily storage growth for each lake zone."""
    return storage.compute_storage_growth(
        Snapshot(spark, data_dir).read("lake_objects")
    )


def bucket_audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the audit log with the object store."""
    data = Snapshot(spark, data_dir)
    return storage.reconcile_audit_with_storage(
        data.read("processing_events"), data.read("lake_objects")
    )


def raw_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify repeat downloads of a paper by whether the file content changed."""
    return storage.classify_raw_revisions(
        Snapshot(spark, data_dir).read("bronze_files")
    )


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keywords still yield new papers."""
    data = Snapshot(spark, data_dir)
    return keywords.compute_keyword_yield(
        load_search_feeds(data), data.read("processing_events")
    )


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of keywords that download the same papers."""
    return keywords.compute_keyword_overlap(
        load_search_feeds(Snapshot(spark, data_dir))
    )


def keyword_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keywords that fetch largely the same papers."""
    return keywords.group_similar_keywords(load_search_feeds(Snapshot(spark, data_dir)))
