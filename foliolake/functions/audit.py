"""Audit log status values and related column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A status is exactly INGESTED, or FAILURE_PREFIX plus a message. Other values are neither success nor failure.
INGESTED = "INGESTED"
FAILED = "FAILED"
FAILURE_PREFIX = f"{FAILED}: "


def is_ingested() -> Column:
    """Return whether an audit row records a successful ingestion."""
    return F.col("status") == INGESTED


def is_failed() -> Column:
    """Return whether an audit row records a failure."""
    return F.col("status").startswith(FAILED)


def status_from_error(error: Column) -> Column:
    """Build the audit status from an error message; a null error means success."""
    return F.coalesce(F.concat(F.lit(FAILURE_PREFIX), error), F.lit(INGESTED))


def download_error(url: Column, status_code: Column) -> Column:
    """Format the error message for a download with an unsuccessful HTTP status."""
    return F.format_string(
        "Failed to download PDF from %s, status code: %s", url, status_code
    )


def failure_cause(status: Column) -> Column:
    """Return 'http_<code>' if the failure message ends in a status code, otherwise its first line."""
    message = F.substr(status, F.lit(len(FAILURE_PREFIX) + 1))
    code = F.regexp_extract(message, r"status code: ([0-9]+)\z", 1)
    return F.when(code != "", F.concat(F.lit("http_"), code)).otherwise(
        F.substring_index(message, "\n", 1)
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count total, ingested and failed audit events."""
    return [
        F.count("*").alias("events"),
        F.count_if(is_ingested()).alias("ingested"),
        F.count_if(is_failed()).alias("failed"),
    ]


def failure_rate(ingested_count: Column, failed_count: Column) -> Column:
    """Return the fraction of outcomes that failed, or null if both counts are zero."""
    return F.try_divide(failed_count, ingested_count + failed_count)
