"""Silver layer jobs: extract text from raw files. Inputs that yield no text go to the table's rejects with a reason."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.text import strip
from foliolake.functions.times import run_timestamp
from foliolake.jobs.installments import in_installments
from foliolake.operators.extraction import (
    select_best_files,
    extract_texts,
    is_in_date_folder,
    filter_ingested_on_date,
    get_ingested_files,
    filter_nonempty_text,
    concat_pages,
    build_silver_papers,
)
from foliolake.operators.latest import get_current_papers
from foliolake.operators.merges import merge_texts
from foliolake.scratch import materialize
from foliolake.sources.lake import Lake
from foliolake.sources.pdf import Extractor
from foliolake.sources.raw import RawFiles
from foliolake.sources.tables import Written


def extract_day(
    lake: Lake,
    run_date: date | None,
    extractor: Extractor,
    raw_store: RawFiles | None = None,
    run_at: datetime | None = None,
    run_id: str | None = None,
) -> Written:
    """Append a silver row for each successful audit event on ``run_date``, or on all dates if it is None.

    Files are read from ``raw_store``, which defaults to the lake's raw folder. With a ``run_id``, only
    that run's events are processed, and its rows are written at most once.
    """
    events = filter_ingested_on_date(
        lake.audit.read_run(run_id) if run_id else lake.audit.read(), run_date
    )
    rows = build_silver_papers(
        extract_texts(
            events, raw_store or lake.raw, extractor, is_in_date_folder(run_date)
        ),
        run_timestamp(run_at),
    )
    return lake.silver.append_run(
        rows, notes=["event_id", "storage_path", "detail"], label=run_id, work=events
    )


def backfill(
    lake: Lake,
    extractor: Extractor,
    raw_store: RawFiles | None = None,
    run_at: datetime | None = None,
    installments: int = 1,
) -> Written:
    """Append one row for each ingested paper missing from silver, using its latest file that contains text."""
    processed_at = run_timestamp(run_at)
    store = raw_store or lake.raw

    def process_installment(files: DataFrame) -> Written:
        texts = extract_texts(
            materialize(select_best_files(files, store, extractor)), store, extractor
        )
        return lake.silver.append_run(
            build_silver_papers(texts, processed_at),
            notes=["storage_path", "detail"],
            work=files,
        )

    existing_ids = lake.silver.read().select("paper_id").distinct()
    pending_files = (
        get_ingested_files(lake.audit.read())
        .distinct()
        .join(existing_ids, "paper_id", "left_anti")
    )
    return in_installments(
        materialize(pending_files), installments, process_installment
    )


def upsert_pages(
    lake: Lake, pages: DataFrame, run_at: datetime | None = None
) -> Written:
    """Upsert the text of newly extracted pages into the current silver rows and overwrite the table."""
    texts = filter_nonempty_text(concat_pages(pages))
    merged = merge_texts(
        get_current_papers(lake.silver.read()), texts, run_timestamp(run_at)
    )
    return lake.silver.replace(merged, notes=["action"])


def load_corpus(
    lake: Lake, documents: DataFrame, run_at: datetime | None = None
) -> Written:
    """Append an existing corpus (doc_id, text) to silver, skipping blank documents."""
    texts = filter_nonempty_text(documents, "text").select(
        F.col("doc_id").cast("string").alias("paper_id"),
        strip(F.col("text")).alias("full_text"),
    )
    return lake.silver.append_run(
        build_silver_papers(texts, run_timestamp(run_at)), work=documents
    )


def compact(lake: Lake) -> Written:
    """Deduplicate silver, keeping the current row for each paper."""
    return lake.silver.replace(get_current_papers(lake.silver.read()), notes=["copies"])
