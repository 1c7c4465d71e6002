"""Download papers, write them to the landing zone and build audit events for the outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.audit import (
    download_error,
    is_failed,
    is_ingested,
    status_from_error,
)
from foliolake.functions.identifiers import download_url, event_id, landing_key
from foliolake.operators.retry import DOWNLOAD_RETRY, RetryPolicy
from foliolake.sources.raw import RawFolder
from foliolake.sources.services import Catalog, Decoder, Service


def fetch_documents(
    requests: DataFrame,
    service: Service,
    retry_policy: RetryPolicy = DOWNLOAD_RETRY,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Download the distinct ``url`` of each row, adding attempts, status_code, and content or error."""
    responses = service.get(requests, retry_policy, decoder).withColumnRenamed(
        "body", "content"
    )
    error_message = download_error(F.col("url"), F.col("status_code"))
    return responses.withColumn(
        "error", F.when(F.col("content").isNull(), error_message)
    )


def land_raw_files(
    papers: DataFrame, catalog: Catalog, raw_folder: RawFolder
) -> DataFrame:
    """Download each distinct paper_id once and write it to the landing folder for each of its ``days``.

    Returns one row per paper and ingestion_date, with attempts, storage_path and error. Each file is written
    by the task that downloads it.
    """
    url = download_url(F.col("paper_id"), catalog.download_endpoint)
    landing_keys = F.transform("days", lambda day: landing_key(F.col("paper_id"), day))
    landed = catalog.downloads.land(
        papers.withColumns({"url": url, "keys": landing_keys}),
        catalog.download_retry,
        raw_folder,
    )
    error_message = download_error(F.col("url"), F.col("status_code"))
    return landed.select(
        *papers.drop("days").columns,
        "attempts",
        F.when(F.col("is_answered"), F.col("landing_error"))
        .otherwise(error_message)
        .alias("error"),
        F.element_at(
            "days", F.array_position("keys", F.col("storage_path")).cast("int")
        ).alias("ingestion_date"),
        "storage_path",
    )


def audit_events(outcomes: DataFrame) -> DataFrame:
    """Convert outcomes (paper_id, storage_path, error, timestamp) to audit rows. Failures get an empty path."""
    return outcomes.withColumns(
        {
            "event_id": event_id(F.col("timestamp")),
            "storage_path": F.when(
                F.col("error").isNull(), F.col("storage_path")
            ).otherwise(""),
            "status": status_from_error(F.col("error")),
        }
    ).drop("error")


def get_ingested_ids(audit_log: DataFrame) -> DataFrame:
    """Return the distinct paper_id values that have been ingested at least once."""
    return audit_log.filter(is_ingested()).select("paper_id").distinct()


def get_never_ingested_papers(audit_log: DataFrame) -> DataFrame:
    """Return papers that have failed and never been ingested, with their ``earlier_failures`` count."""
    status_counts = (
        audit_log.filter(F.col("paper_id").isNotNull())
        .groupBy("paper_id")
        .agg(
            F.count_if(is_failed()).alias("earlier_failures"),
            F.count_if(is_ingested()).alias("ingested"),
        )
    )
    return status_counts.filter(
        (F.col("earlier_failures") > 0) & (F.col("ingested") == 0)
    ).drop("ingested")
