"""Queries that repair the fact tables and maintain derived tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.jobs import upkeep
from foliolake.operators.feeds import parse_recorded_feeds
from foliolake.operators.merges import UPDATED
from foliolake.plans import SNAPSHOT_TIME
from foliolake.plans.bronze import load_search_feeds
from foliolake.reports.ingestion import estimate_distinct_papers
from foliolake.sources.atom import FEED_DESCRIPTIONS
from foliolake.sources.lake import Lake, Snapshot


def status_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the status table with each paper's latest title and status, and read it back."""
    return upkeep.overwrite_status(Snapshot(spark, data_dir).branch()).read()


def audit_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the audit events and assign them unique IDs."""
    return upkeep.rekey_audit(Snapshot(spark, data_dir).branch()).read()


def title_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill titles from the feeds and count the updated silver and gold rows per paper."""
    snapshot = Snapshot(spark, data_dir)
    results_by_layer = upkeep.backfill_titles(
        snapshot.branch(), load_search_feeds(snapshot)
    )
    updates = (
        result.read()
        .filter(F.col("action") == UPDATED)
        .select(F.lit(layer).alias("layer"), "paper_id", "title")
        for layer, result in results_by_layer.items()
    )
    grouped_updates = reduce(DataFrame.union, updates).groupBy(
        "layer", "paper_id", "title"
    )
    return grouped_updates.agg(F.count("*").alias("updated_rows"))


def paper_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discovered paper with the abstract, authors and categories of its latest version."""
    feeds = parse_recorded_feeds(
        Snapshot(spark, data_dir).read("feed_replies"), FEED_DESCRIPTIONS
    )
    return upkeep.write_catalog(Lake.temporary(spark), feeds).read()


def paper_text_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's text versions with their validity periods (SCD Type 2)."""
    return upkeep.write_text_history(Snapshot(spark, data_dir).branch()).read()


def distinct_papers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct paper counts from stored daily sketches."""
    return estimate_distinct_papers(
        upkeep.write_daily_sketches(Snapshot(spark, data_dir).branch()).read()
    )


def landing_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Identify objects past the span landing folder's seven-day retention period."""
    return upkeep.write_expiration_manifest(
        Lake.temporary(spark), Snapshot(spark, data_dir).read("lake_objects"), as_of
    )
