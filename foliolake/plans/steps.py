"""Queries that run a single bronze, silver or gold step on a full table, for inspection or benchmarking."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake import schemas, scratch
from foliolake.functions import identifiers, text, vectors
from foliolake.functions.times import run_timestamp, utc_date
from foliolake.operators import downloads, embedding, extraction, feeds, preview, retry
from foliolake.operators.chunking import with_chunks
from foliolake.operators.latest import CHUNK_KEY, get_current_papers
from foliolake.plans import LAST_DAY, SNAPSHOT_TIME
from foliolake.plans.gold import TEST_EMBEDDER
from foliolake.sources import tables
from foliolake.sources.lake import Lake, Snapshot
from foliolake.sources.pdf import plain_pages
from foliolake.sources.raw import PackedFiles
from foliolake.sources.services import Catalog, build_recorded_download_service


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Snapshot(spark, data_dir).read(name)


def _read_discovered_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.get_discovered_papers(
        feeds.parse_recorded_feeds(_read_table(spark, data_dir, "feed_replies"))
    )


def search_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each search."""
    url = identifiers.build_search_url(F.col("keyword"), F.col("max_results"))
    return _read_table(spark, data_dir, "searches").select(
        "search_id", url.alias("url")
    )


def normalize_paper_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed entry's stored paper ID and its full ID with only the version removed."""
    return _read_discovered_papers(spark, data_dir).select(
        "search_id", "entry_index", "paper_id", "full_id"
    )


def clean_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's distinct feed titles, normalized to a single line."""
    return (
        _read_discovered_papers(spark, data_dir).select("paper_id", "title").distinct()
    )


def download_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the PDF URL for each paper in the audit log."""
    papers = (
        _read_table(spark, data_dir, "processing_events")
        .select("paper_id")
        .dropna()
        .distinct()
    )
    return papers.withColumn(
        "download_url", identifiers.download_url(F.col("paper_id"))
    )


def landing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit event's logged path and the landing key derived from its paper ID and UTC date."""
    key = identifiers.landing_key(F.col("paper_id"), utc_date(F.col("timestamp")))
    return _read_table(spark, data_dir, "processing_events").select(
        "event_id", "storage_path", key.alias("landing_key")
    )


def event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit event's logged ID and the ID derived from its timestamp."""
    derived_id = identifiers.event_id(F.col("timestamp")).alias("derived_id")
    return _read_table(spark, data_dir, "processing_events").select(
        "event_id", "timestamp", derived_id
    )


def raw_landing(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Land each discovered paper once in the run date's partition and return the outcomes."""
    papers = _read_discovered_papers(spark, data_dir).select(
        "paper_id", F.array(utc_date(run_timestamp(run_at))).alias("days")
    )
    catalog = Catalog(
        downloads=build_recorded_download_service(
            _read_table(spark, data_dir, "pdf_replies")
        )
    )
    return downloads.land_raw_files(
        papers.distinct(), catalog, Lake.temporary(spark).raw
    )


def audit_events(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build audit rows from the outcomes of `raw_landing`."""
    outcomes = raw_landing(spark, data_dir, run_at).withColumn(
        "timestamp", run_timestamp(run_at)
    )
    return tables.conform_to_schema(downloads.audit_events(outcomes), schemas.AUDIT)


def ingested_on_date(
    spark: SparkSession, data_dir: str, run_date: date = LAST_DAY
) -> DataFrame:
    """Return the ingested files to process in the silver run for ``run_date``."""
    return extraction.filter_ingested_on_date(
        _read_table(spark, data_dir, "processing_events"), run_date
    )


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each logged raw file by key and return its size, or null if the file is missing."""
    logged_paths = extraction.filter_ingested_on_date(
        _read_table(spark, data_dir, "processing_events"), None
    ).select("storage_path")
    files = PackedFiles(_read_table(spark, data_dir, "bronze_files")).read(
        logged_paths.distinct()
    )
    return files.select(
        "storage_path", F.octet_length("content").cast("bigint").alias("size_bytes")
    )


def retry_isolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw file with retries and return the attempt count with its page count or last error."""
    files = _read_table(spark, data_dir, "bronze_files")
    retry_policy = retry.RetryPolicy(retry.STORAGE_RETRY.tries)
    results = retry.map_rows_with_retry(
        files,
        lambda pdf: len(plain_pages(pdf)),
        ["content"],
        "int",
        retry_policy,
        drop=["content"],
    )
    return results.withColumnRenamed("value", "pages")


def nonempty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows whose text contains at least one word."""
    return extraction.filter_nonempty_text(_read_table(spark, data_dir, "papers"))


def abstract_snippet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the abstract snippet from each silver text."""
    abstract = text.abstract_snippet(F.col("full_text")).alias("abstract")
    return _read_table(spark, data_dir, "papers").select(
        "paper_id", "processed_timestamp", abstract
    )


def silver_papers(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build silver rows from the extracted pages."""
    texts = extraction.filter_nonempty_text(
        extraction.concat_pages(_read_table(spark, data_dir, "paper_pages"))
    )
    return tables.conform_to_schema(
        extraction.build_silver_papers(texts, run_timestamp(run_at)), schemas.SILVER
    )


def embedding_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current text of each paper that has no gold row yet."""
    snapshot = Snapshot(spark, data_dir)
    return embedding.select_papers_to_embed(
        snapshot.read("papers"), done=snapshot.read("paper_embeddings")
    )


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each silver text into words."""
    words = text.word_tokens(F.col("full_text")).alias("words")
    return _read_table(spark, data_dir, "papers").select(
        "paper_id", "processed_timestamp", words
    )


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's current chunks and their test-model embeddings as two arrays."""
    papers = embedding.select_papers_to_embed(
        get_current_papers(_read_table(spark, data_dir, "papers"))
    )
    return embedding.embed_chunks(with_chunks(papers), TEST_EMBEDDER)


def gold_records(
    spark: SparkSession, data_dir: str, run_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build gold rows by zipping the chunk and vector arrays from `embed_chunks`."""
    records = embedding.build_gold_records(
        embed_chunks(spark, data_dir), run_timestamp(run_at)
    )
    return tables.conform_to_schema(records, schemas.GOLD)


def chunk_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold row's stored ID and the deterministic ID derived from its content."""
    content_id = identifiers.chunk_id(*map(F.col, (*CHUNK_KEY, "chunk_text"))).alias(
        "content_id"
    )
    return _read_table(spark, data_dir, "paper_embeddings").select(
        "chunk_id", *CHUNK_KEY, content_id
    )


def vector_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid gold vector and serialize it back to a string."""
    parsed = embedding.with_parsed_vectors(
        _read_table(spark, data_dir, "paper_embeddings")
    )
    serialized = vectors.vector_string(F.col("embedding")).alias("vector_string")
    return parsed.filter(F.col("problem").isNull()).select(
        "chunk_id", *CHUNK_KEY, serialized
    )


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform audit rows to a schema that also requires paper_id and timestamp, with a reason for invalid rows."""
    strict_schema = "event_id string NOT NULL, paper_id string NOT NULL, status string, timestamp timestamp NOT NULL"
    validated = _read_table(spark, data_dir, "processing_events").withColumn(
        "reason", tables.missing_required_reason(strict_schema)
    )
    return tables.conform_to_schema(validated, strict_schema, also=["reason"])


def table_scan(spark: SparkSession, data_dir: str, format: str = "orc") -> DataFrame:
    """Read a silver table written directly in the given format, as an external tool would write it."""
    lake = Lake(spark, scratch.create_temp_folder(spark).uri, format=format)
    _read_table(spark, data_dir, "papers").write.save(lake.silver.path, format)
    return lake.silver.read()


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the snapshot's audit log to an empty lake and return the audit table."""
    audit = Lake.temporary(spark).audit
    audit.append(_read_table(spark, data_dir, "processing_events"))
    return audit.read()


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the audit table with its own deduplicated rows and return the result."""
    audit = Lake.temporary(spark).audit
    audit.append(_read_table(spark, data_dir, "processing_events"))
    audit.replace(audit.read().distinct())
    return audit.read()


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent audit events."""
    return preview.preview_audit(_read_table(spark, data_dir, "processing_events"))
