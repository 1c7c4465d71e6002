"""Bronze layer: discover papers, land their raw files and log every outcome.

Audit events are derived from the file write results, so success is never logged before the file exists.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.identifiers import is_canonical_path, is_landing_key
from foliolake.functions.times import run_timestamp, utc_date
from foliolake.jobs.installments import in_installments
from foliolake.operators.downloads import (
    audit_events,
    get_ingested_ids,
    get_never_ingested_papers,
    land_raw_files,
)
from foliolake.operators.feeds import (
    NO_ENTRIES,
    explode_feed_outcomes,
    fetch_feeds,
    get_discovered_papers,
)
from foliolake.operators.skew import salted_join
from foliolake.reports.storage import compute_file_checksums
from foliolake.scratch import materialize
from foliolake.sources.lake import Lake
from foliolake.sources.services import Catalog
from foliolake.sources.tables import Written

IMPORTS_PATH = "metadata/raw_imports"
IMPORTS_SCHEMA = "storage_path string NOT NULL"


def ingest(
    lake: Lake, searches: DataFrame, catalog: Catalog, run_id: str | None = None
) -> Written:
    """Run the searches, land each paper in its search date's partition, and log one event per feed entry.

    Searches with no response and entries missing an id or title go to the audit table's rejects.
    Events for a given ``run_id`` are written at most once.
    """
    feed_outcomes = materialize(
        explode_feed_outcomes(fetch_feeds(searches, catalog), catalog)
        .filter(~F.col("error").eqNullSafe(NO_ENTRIES))
        .select(
            "search_id",
            "entry_index",
            "paper_id",
            F.col("requested_at").alias("timestamp"),
            utc_date(F.col("requested_at")).alias("ingestion_date"),
            F.col("error").alias("reason"),
        )
    )
    entries_by_paper = feed_outcomes.filter(F.col("reason").isNull()).groupBy(
        "paper_id"
    )
    landing_results = land_raw_files(
        entries_by_paper.agg(F.collect_set("ingestion_date").alias("days")),
        catalog,
        lake.raw,
    )
    outcomes = salted_join(
        feed_outcomes, landing_results, ["paper_id", "ingestion_date"]
    )
    events = audit_events(outcomes.withColumn("error", F.coalesce("reason", "error")))
    return lake.audit.append_run(
        events, notes=["search_id", "entry_index"], label=run_id, work=feed_outcomes
    )


def ingest_new_papers(
    lake: Lake, searches: DataFrame, catalog: Catalog, installments: int = 1
) -> Written:
    """Run the searches and land only papers not yet ingested, deduplicated to each paper's earliest search."""
    earliest_search = F.min(
        F.struct(F.col("requested_at").alias("timestamp"), "search_id")
    )
    papers = (
        get_discovered_papers(fetch_feeds(searches, catalog), catalog)
        .groupBy("paper_id")
        .agg(earliest_search.alias("search"), F.count("*").alias("entries"))
        .select("paper_id", "search.*", "entries")
    )
    new_papers = papers.join(
        get_ingested_ids(lake.audit.read()), "paper_id", "left_anti"
    )
    return _ingest_and_audit(
        lake, new_papers, catalog, ["search_id", "entries"], installments
    )


def retry_failed(
    lake: Lake, catalog: Catalog, run_at: datetime | None = None, installments: int = 1
) -> Written:
    """Retry failed downloads of papers that have never been ingested, and log the new outcomes."""
    papers = get_never_ingested_papers(lake.audit.read()).withColumn(
        "timestamp", run_timestamp(run_at)
    )
    return _ingest_and_audit(
        lake, papers, catalog, ["earlier_failures", "attempts"], installments
    )


def _ingest_and_audit(
    lake: Lake,
    papers: DataFrame,
    catalog: Catalog,
    note_columns: list[str],
    installments: int,
) -> Written:
    def ingest_batch(batch: DataFrame) -> Written:
        landing_results = land_raw_files(
            batch.withColumn("days", F.array(utc_date(F.col("timestamp")))),
            catalog,
            lake.raw,
        )
        return lake.audit.append_run(
            audit_events(landing_results), notes=note_columns, work=batch
        )

    return in_installments(materialize(papers), installments, ingest_batch)


def import_files(lake: Lake, files: DataFrame) -> Written:
    """Write (storage_path, content) rows as raw files and record them in the imports table.

    Rows whose path is not a valid landing key are skipped and recorded in that table's rejects.
    """
    key = F.col("storage_path")
    validated_files = files.withColumn(
        "is_valid", is_landing_key(key) & is_canonical_path(key)
    )
    landing_results = lake.raw.land(
        validated_files.withColumn(
            "content", F.when(F.col("is_valid"), F.col("content"))
        )
    )
    reject_reason = F.when(F.col("is_valid"), F.col("landing_error")).otherwise(
        "invalid_path"
    )
    return lake.table(IMPORTS_PATH, IMPORTS_SCHEMA).append_run(
        landing_results.withColumn("reason", reject_reason)
    )


def scan_files(lake: Lake, inventory: DataFrame | None = None) -> DataFrame:
    """Return the partition date, paper id and checksum of every raw file. Unreadable files have no checksum.

    Lists directories unless ``inventory``, such as an object store inventory, provides the storage_path values.
    """
    known_paths = (
        lake.table(IMPORTS_PATH, IMPORTS_SCHEMA)
        .read()
        .union(lake.audit.read().select("storage_path"))
    )
    keys = (
        lake.raw.keys(known_paths)
        if inventory is None
        else inventory.select("storage_path").distinct()
    )
    return compute_file_checksums(
        lake.raw.read(keys).filter("content IS NOT NULL OR error IS NOT NULL")
    )
