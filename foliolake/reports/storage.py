"""Reports on object store usage, retention and integrity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliolake.functions.audit import is_ingested
from foliolake.functions.identifiers import (
    is_landing_key,
    extract_partition_date,
    extract_paper_id_from_key,
)
from foliolake.functions.times import add_seconds, utc_date

SMALL_OBJECT_BYTES = 2**20

# Landing prefix and retention period for span messages.
LANDING_PREFIX = "spans/landing/"
LANDING_MAX_AGE = timedelta(days=7)


def compute_storage_growth(objects: DataFrame) -> DataFrame:
    """Compute daily object counts, bytes added and cumulative bytes per zone (the first two folders of a key)."""
    key = F.col("object_key")
    zone = F.regexp_extract(key, r"\A([^/]*/[^/]*)/", 1)
    daily_totals = objects.groupBy(
        zone.alias("zone"), utc_date(F.col("created_at")).alias("created_date")
    ).agg(
        F.count("*").alias("objects"),
        F.count_if(F.col("size_bytes") < SMALL_OBJECT_BYTES).alias("small_objects"),
        F.sum("size_bytes").alias("bytes_added"),
    )
    cumulative_window = Window.partitionBy("zone").orderBy("created_date")
    return daily_totals.withColumn(
        "bytes_to_date", F.sum("bytes_added").over(cumulative_window)
    )


def with_expiry(
    objects: DataFrame,
    as_of: datetime,
    prefix: str = LANDING_PREFIX,
    max_age: timedelta = LANDING_MAX_AGE,
) -> DataFrame:
    """Return each object with ``expires_at`` (null outside the prefix) and an ``expired`` flag at ``as_of``."""
    deadline = add_seconds(F.col("created_at"), max_age // timedelta(seconds=1))
    expires_at = F.when(F.col("object_key").startswith(prefix), deadline)
    expired = F.coalesce(expires_at <= F.lit(as_of), F.lit(False))
    return objects.select(
        "object_key",
        "size_bytes",
        expires_at.alias("expires_at"),
        expired.alias("expired"),
    )


def reconcile_audit_with_storage(audit: DataFrame, objects: DataFrame) -> DataFrame:
    """Classify each raw key in the audit log or object store as 'missing', 'unlogged', 'empty' or 'ok'."""
    event_counts = (
        audit.filter(is_ingested() & (F.col("storage_path") != ""))
        .groupBy(F.col("storage_path").alias("object_key"))
        .agg(F.count("*").alias("events"))
    )
    bronze_objects = objects.filter(F.col("object_key").startswith("bronze/"))
    state = (
        F.when(F.col("size_bytes").isNull(), "missing")
        .when(F.col("events").isNull(), "unlogged")
        .when(F.col("size_bytes") == 0, "empty")
        .otherwise("ok")
    )
    return event_counts.join(bronze_objects, "object_key", "full").select(
        "object_key",
        F.coalesce("events", F.lit(0)).alias("events"),
        "size_bytes",
        state.alias("state"),
    )


def compute_file_checksums(files: DataFrame) -> DataFrame:
    """Return the ingestion date, paper ID and SHA-256 of each file (storage_path, content) with a landing key."""
    key = F.col("storage_path")
    return files.filter(is_landing_key(key)).select(
        key,
        extract_partition_date(key).alias("ingestion_date"),
        extract_paper_id_from_key(key).alias("paper_id"),
        F.sha2("content", 256).alias("content_sha256"),
    )


def classify_raw_revisions(files: DataFrame) -> DataFrame:
    """Classify each file as 'first', 'same' or 'changed' relative to the paper's previous file.

    first_seen is the paper's earliest ingestion date with the same checksum. A paper has one file per day,
    so window partitions stay small.
    """
    checksum = F.col("content_sha256")
    previous_checksum = F.lag(checksum).over(
        Window.partitionBy("paper_id").orderBy("ingestion_date")
    )
    return compute_file_checksums(files).select(
        "paper_id",
        "ingestion_date",
        F.when(previous_checksum.isNull(), "first")
        .when(previous_checksum == checksum, "same")
        .otherwise("changed")
        .alias("change"),
        F.min("ingestion_date")
        .over(Window.partitionBy("paper_id", checksum))
        .alias("first_seen"),
    )
