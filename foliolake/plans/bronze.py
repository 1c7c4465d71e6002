"""Queries that search for, download and ingest papers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.jobs import bronze
from foliolake.operators import downloads, feeds
from foliolake.plans import SNAPSHOT_TIME
from foliolake.sources.lake import Lake, Snapshot
from foliolake.sources.services import (
    CHECKSUM,
    Catalog,
    build_recorded_download_service,
    build_recorded_search_service,
)


def build_recorded_catalog(data: Snapshot) -> Catalog:
    """Build a catalog whose search and download services replay the snapshot's recorded responses."""
    return Catalog(
        build_recorded_search_service(data.read("feed_replies")),
        build_recorded_download_service(data.read("pdf_replies")),
    )


def load_search_feeds(data: Snapshot) -> DataFrame:
    """Load the snapshot's searches with their recorded feed entries."""
    return feeds.fetch_feeds(
        data.read("searches"),
        Catalog(search=build_recorded_search_service(data.read("feed_replies"))),
    )


def feed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's URL and feed, fetched with up to four attempts."""
    data = Snapshot(spark, data_dir)
    return feeds.fetch_feed_text(
        data.read("searches"),
        Catalog(search=build_recorded_search_service(data.read("feed_replies"))),
    )


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed entry, with its paper ID, cleaned title and download URL."""
    entries = feeds.explode_feed_entries(
        feeds.parse_recorded_feeds(Snapshot(spark, data_dir).read("feed_replies"))
    )
    return entries.select(
        "search_id", "entry_index", "paper_id", "title", "download_url", "error"
    )


def document_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download each distinct discovered URL and return the outcomes."""
    data = Snapshot(spark, data_dir)
    discovered_papers = feeds.get_discovered_papers(
        feeds.parse_recorded_feeds(data.read("feed_replies"))
    )
    requests = discovered_papers.select(F.col("download_url").alias("url")).distinct()
    responses = downloads.fetch_documents(
        requests,
        build_recorded_download_service(data.read("pdf_replies")),
        decoder=CHECKSUM,
    )
    return responses.select(
        F.col("url").alias("download_url"),
        "attempts",
        "status_code",
        "content.*",
        "error",
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all searches, ingest every discovered paper and return the audit events."""
    data = Snapshot(spark, data_dir)
    events = bronze.ingest(
        Lake.temporary(spark), data.read("searches"), build_recorded_catalog(data)
    ).read()
    return events.select(
        "search_id",
        "entry_index",
        "event_id",
        "paper_id",
        "storage_path",
        "status",
        "timestamp",
    )


def bronze_ingest_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only papers that have never been ingested and return the audit events."""
    data = Snapshot(spark, data_dir)
    events = bronze.ingest_new_papers(
        data.branch(), data.read("searches"), build_recorded_catalog(data)
    ).read()
    return events.select(
        "paper_id", "search_id", "storage_path", "status", "timestamp", "entries"
    )


def bronze_retry_failed(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Retry papers whose previous downloads all failed and return the outcomes."""
    data = Snapshot(spark, data_dir)
    catalog = Catalog(
        downloads=build_recorded_download_service(data.read("pdf_replies"))
    )
    events = bronze.retry_failed(data.branch(), catalog, run_at).read()
    return events.select(
        "paper_id", "earlier_failures", "attempts", "storage_path", "status"
    )


def raw_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import raw files into dated directories and return each file's date, paper and checksum."""
    lake = Lake.temporary(spark)
    bronze.import_files(lake, Snapshot(spark, data_dir).read("bronze_files"))
    return bronze.scan_files(lake)
