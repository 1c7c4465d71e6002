"""Streaming jobs that read the audit log and the silver table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foliolake import schemas
from foliolake.functions.audit import failure_rate, is_ingested, outcome_counts
from foliolake.functions.chunks import Chunking
from foliolake.functions.times import run_timestamp
from foliolake.operators.embedding import Embedder, embed_texts, select_papers_to_embed
from foliolake.operators.extraction import (
    extract_texts,
    get_ingested_files,
    build_silver_papers,
)
from foliolake.operators.latest import SILVER_RECENCY, get_current_papers
from foliolake.operators.skew import deduplicate_within_batches
from foliolake.scratch import materialized
from foliolake.sources.keyed import KeyedTable
from foliolake.sources.lake import GOLD_PATH, SILVER_PATH, Lake
from foliolake.sources.pdf import Extractor
from foliolake.sources.raw import RawFiles
from foliolake.sources.tables import Table
from foliolake.streaming.sinks import StreamConfig


def get_silver_table_with_paths(lake: Lake) -> Table:
    """Return the silver table, including the extra storage_path column written during extraction."""
    return lake.table(SILVER_PATH, f"{schemas.SILVER}, storage_path string")


def start_extraction_stream(
    audit: DataFrame,
    lake: Lake,
    schedule: StreamConfig,
    extractor: Extractor,
    raw_files: RawFiles | None = None,
) -> StreamingQuery:
    """Append a silver row for each ingested file when its first audit event arrives, regardless of event date."""
    files = get_ingested_files(audit)
    new_files = deduplicate_within_batches(files, files.columns).dropDuplicates()

    def extract_batch(batch_df: DataFrame, label: str) -> None:
        with materialized(batch_df) as batch_files:
            silver_df = build_silver_papers(
                extract_texts(batch_files, raw_files or lake.raw, extractor),
                run_timestamp(),
            )
            lake.silver.append_run(
                silver_df,
                notes=["storage_path", "detail"],
                label=label,
                work=batch_files,
            )

    return schedule.each_batch(new_files, extract_batch)


def start_embedding_stream(
    silver: DataFrame,
    lake: Lake,
    schedule: StreamConfig,
    embedder: Embedder,
    chunking: Chunking = Chunking(),
) -> StreamingQuery:
    """Replace all of a paper's rows in the gold table whenever a newer silver row arrives for it.

    The stream is stateless. A tracking table stores the silver row each paper was last embedded from, so
    stale and duplicate rows do not trigger model calls. If the model fails, the stream stops without
    changing any table and retries the batch on restart.
    """
    gold_table = KeyedTable(lake.gold, ["paper_id"], lake.buckets)
    sources_table = lake.keyed_table(
        f"{GOLD_PATH}_sources", schemas.SILVER, ["paper_id"]
    )
    recency = F.struct(*SILVER_RECENCY)

    def embed_batch(batch_df: DataFrame, _: str) -> None:
        stored_versions = sources_table.rows_of(batch_df).select(
            "paper_id", recency.alias("stored")
        )
        joined = get_current_papers(batch_df).join(stored_versions, "paper_id", "left")
        updates = joined.filter(
            F.col("stored").isNull() | (recency > F.col("stored"))
        ).drop("stored")
        with materialized(updates) as changed_papers:
            chunks = embed_texts(
                select_papers_to_embed(changed_papers),
                embedder.stopping(),
                chunking,
                run_timestamp(),
            )
            gold_table.upsert(chunks, cleared=changed_papers)
            sources_table.upsert(changed_papers)

    return schedule.each_batch(silver, embed_batch)


def get_paper_status_table(lake: Lake) -> KeyedTable:
    """Return the output table of `track_statuses`."""
    schema = "paper_id string NOT NULL, status string, status_at timestamp, last_good_path string, events bigint"
    return lake.keyed_table("metadata/paper_status", schema, ["paper_id"])


def track_statuses(
    audit: DataFrame, lake: Lake, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain each paper's latest status, last successfully ingested file and event count."""
    last_event = F.max(F.struct("timestamp", "status"))
    last_success = F.max(F.when(is_ingested(), F.struct("timestamp", "storage_path")))
    statuses = (
        audit.filter(F.col("paper_id").isNotNull())
        .groupBy("paper_id")
        .agg(
            last_event["status"].alias("status"),
            last_event["timestamp"].alias("status_at"),
            last_success["storage_path"].alias("last_good_path"),
            F.count("*").alias("events"),
        )
    )
    return schedule.keep_current(statuses, get_paper_status_table(lake))


def failure_rates(lake: Lake) -> KeyedTable:
    """Return the output table of `track_failure_rate`."""
    schema = "window_start timestamp NOT NULL, events bigint, ingested bigint, failed bigint, failure_rate double"
    return lake.keyed_table("metadata/failure_rates", schema, ["window_start"])


def track_failure_rate(
    audit: DataFrame,
    lake: Lake,
    schedule: StreamConfig,
    length: str = "6 hours",
    slide: str = "1 hour",
) -> StreamingQuery:
    """Maintain outcome counts and the failure rate over sliding event-time windows."""
    window_counts = audit.groupBy(F.window("timestamp", length, slide)).agg(
        *outcome_counts()
    )
    rates = window_counts.withColumns(
        {
            "window_start": F.col("window.start"),
            "failure_rate": failure_rate(F.col("ingested"), F.col("failed")),
        }
    )
    return schedule.keep_current(rates, failure_rates(lake))
