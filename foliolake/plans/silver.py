"""Queries that extract and maintain paper texts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foliolake.jobs import silver
from foliolake.operators import extraction
from foliolake.plans import LAST_DAY
from foliolake.sources.lake import Lake, Snapshot
from foliolake.sources.pdf import Extractor, get_extractor, plain_pages
from foliolake.sources.raw import PackedFiles
from foliolake.sources.tables import REJECTS, Written

_SILVER_COLUMNS = ("paper_id", "title", "abstract", "full_text", "processed_timestamp")


def _load_lake_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, PackedFiles]:
    data = Snapshot(spark, data_dir)
    return data.branch(), PackedFiles(data.read("bronze_files"))


def _extract_day(
    spark: SparkSession, data_dir: str, run_date: date | None, extractor: Extractor
) -> Written:
    lake, files = _load_lake_and_files(spark, data_dir)
    return silver.extract_day(lake, run_date, extractor, files)


def pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of every page of every raw file. An unreadable file produces one error row."""
    return extraction.extract_page_rows(
        Snapshot(spark, data_dir).read("bronze_files"), plain_pages
    )


def page_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each paper's pages into its full text."""
    return extraction.concat_pages(Snapshot(spark, data_dir).read("paper_pages"))


def silver_extract_day(
    spark: SparkSession, data_dir: str, run_date: date = LAST_DAY
) -> DataFrame:
    """Extract the papers ingested on ``run_date`` and return their silver rows."""
    return (
        _extract_day(spark, data_dir, run_date, plain_pages)
        .read()
        .select(*_SILVER_COLUMNS)
    )


def silver_rejects(
    spark: SparkSession, data_dir: str, run_date: date = LAST_DAY
) -> DataFrame:
    """Return the records rejected by the silver run for ``run_date``, with the rejection reason."""
    rejects = _extract_day(spark, data_dir, run_date, plain_pages).read(REJECTS)
    return rejects.select("event_id", "paper_id", "storage_path", "reason")


def typeset_pdf_extraction(
    spark: SparkSession, data_dir: str, extractor: str = "plain"
) -> DataFrame:
    """Extract silver rows for all dates using the named extractor.

    Real papers need the 'typeset' extractor, which requires ``pypdf``. The default handles a snapshot's simple files.
    """
    write_result = _extract_day(spark, data_dir, None, get_extractor(extractor))
    return write_result.read().select(*_SILVER_COLUMNS, "storage_path")


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one row for each ingested paper missing from silver and return the new rows."""
    lake, files = _load_lake_and_files(spark, data_dir)
    backfilled_df = silver.backfill(lake, plain_pages, files).read()
    return backfilled_df.select(
        "paper_id",
        "storage_path",
        "title",
        "abstract",
        "full_text",
        "processed_timestamp",
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly extracted pages into silver and return the table with each paper's merge action."""
    data = Snapshot(spark, data_dir)
    return (
        silver.upsert_pages(data.branch(), data.read("paper_pages"))
        .read()
        .drop("processed_timestamp")
    )


def silver_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver to the current row per paper, with the number of rows each one replaced."""
    return silver.compact(Snapshot(spark, data_dir).branch()).read()
