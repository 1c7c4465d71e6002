"""Build silver rows from audit events and raw files."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.functions.audit import is_ingested
from foliolake.functions.binding import with_non_inlined_column
from foliolake.functions.identifiers import DATE_PARTITION_PREFIX
from foliolake.functions.text import abstract_snippet, has_words, join_pages
from foliolake.operators.retry import STORAGE_RETRY, RetryPolicy, map_rows_with_retry
from foliolake.operators.skew import SALT_COLUMN, TEXTS_PER_SALT, with_salt
from foliolake.scratch import materialize
from foliolake.sources.pdf import Extractor
from foliolake.sources.raw import RawFiles

# Default paper title, used until a feed supplies the real one.
PLACEHOLDER_TITLE = "Dynamic Processed Paper"

UNREADABLE = "unreadable"
EMPTY_TEXT = "empty_text"


def is_in_date_folder(run_date: date | None) -> Column:
    """Check whether storage_path is in the partition folder for ``run_date``, or in any date folder if None."""
    return F.col("storage_path").contains(
        DATE_PARTITION_PREFIX + (f"{run_date:%Y-%m-%d}" if run_date else "")
    )


def filter_ingested_on_date(audit_df: DataFrame, run_date: date | None) -> DataFrame:
    """Return successful events that match `is_in_date_folder`, regardless of timestamp. Duplicates are kept."""
    return audit_df.filter(is_ingested() & is_in_date_folder(run_date)).select(
        "event_id", "paper_id", "storage_path"
    )


def get_ingested_files(audit_df: DataFrame) -> DataFrame:
    """Return paper_id and storage_path for successful events with a non-null paper_id. Duplicates are kept."""
    return audit_df.filter(is_ingested() & F.col("paper_id").isNotNull()).select(
        "paper_id", "storage_path"
    )


def extract_pages(files_df: DataFrame, extractor: Extractor) -> DataFrame:
    """Replace each file's content with its ``pages``, or with an ``error`` if every extraction attempt raises."""

    def parse_content(content: bytes | None) -> list[bytes] | None:
        if content is None:
            return None
        # Broken fonts can yield lone surrogates, which a string column cannot store.
        return [(page or "").encode(errors="replace") for page in extractor(content)]

    immediate_retry = RetryPolicy(STORAGE_RETRY.tries)
    extracted_df = map_rows_with_retry(
        files_df,
        parse_content,
        ["content"],
        "array<string>",
        immediate_retry,
        drop=["content"],
        rows_in_flight=256,
    )
    return extracted_df.drop("attempts").withColumnRenamed("value", "pages")


def extract_page_rows(files_df: DataFrame, extractor: Extractor) -> DataFrame:
    """Return one row per page. An unreadable file produces one row with page_index -1 and an error."""
    pages_df = extract_pages(
        files_df.select("storage_path", "content"), extractor
    ).select(
        "storage_path",
        F.posexplode_outer("pages").alias("page_index", "page_text"),
        F.when(F.col("error").isNotNull(), UNREADABLE).alias("error"),
    )
    return pages_df.filter(
        F.col("page_index").isNotNull() | F.col("error").isNotNull()
    ).fillna({"page_index": -1})


def concat_pages(pages_df: DataFrame) -> DataFrame:
    """Concatenate each paper's page rows into full_text, and count its total and non-empty pages.

    Rows are deduplicated before the shuffle, so a task collects only one copy of each paper's text.
    """
    sorted_pages = F.sort_array(F.collect_set(F.struct("page_index", "page_text")))
    papers_df = pages_df.groupBy("paper_id").agg(
        sorted_pages["page_text"].alias("texts")
    )
    return papers_df.select(
        "paper_id",
        F.array_size("texts").alias("pages"),
        F.array_size(F.filter("texts", lambda text: text != "")).alias("text_pages"),
        join_pages(F.col("texts")).alias("full_text"),
    )


def filter_nonempty_text(df: DataFrame, text_col: str = "full_text") -> DataFrame:
    """Keep rows whose text contains at least one word."""
    return df.filter(has_words(F.col(text_col)))


def extract_texts(
    work_df: DataFrame,
    raw_files: RawFiles,
    extractor: Extractor,
    scope: Column | None = None,
) -> DataFrame:
    """Add full_text to each work item (paper_id, storage_path), or a failure ``reason``.

    The reason is the first match among 'no_paper_id', 'unreadable', 'missing_file' and 'empty_text';
    ``detail`` holds the underlying error for 'unreadable'. Items are grouped by file into bounded
    batches, so a file is parsed once for all its items and neither bytes nor texts are shuffled.
    ``work_df`` must be a plain scan (see `with_salt`); for ``scope``, see `RawFiles.read`.
    """
    items = F.collect_list(F.struct(*work_df.drop("storage_path").columns)).alias(
        "items"
    )
    grouped_df = (
        with_salt(work_df, ["storage_path"], TEXTS_PER_SALT)
        .groupBy("storage_path", SALT_COLUMN)
        .agg(items)
    )
    files_df = extract_pages(
        raw_files.read(grouped_df, scope).withColumnRenamed("error", "read_error"),
        extractor,
    )
    texts_df = with_non_inlined_column(
        files_df, "full_text", join_pages(F.col("pages"))
    ).select(
        "storage_path",
        F.inline("items"),
        "full_text",
        F.coalesce("read_error", "error").alias("detail"),
    )
    reason = (
        F.when(F.col("paper_id").isNull(), "no_paper_id")
        .when(F.col("detail").isNotNull(), UNREADABLE)
        .when(F.col("full_text").isNull(), "missing_file")
        .when(F.col("full_text") == "", EMPTY_TEXT)
    )
    return texts_df.withColumn("reason", reason)


def select_best_files(
    files_df: DataFrame, raw_files: RawFiles, extractor: Extractor
) -> DataFrame:
    """Select each paper's latest file (paper_id, storage_path) that has text, falling back to its latest file.

    Files are parsed only for papers that have more than one, and the extracted text is not shuffled.
    """
    papers_df = files_df.groupBy("paper_id").agg(
        F.max("storage_path").alias("latest"), F.count("*").alias("files")
    )
    candidates_df = materialize(
        files_df.join(papers_df.filter("files > 1"), "paper_id", "left_semi")
    )
    valid_df = extract_texts(candidates_df, raw_files, extractor).filter(
        F.col("reason").isNull()
    )
    best_df = valid_df.groupBy("paper_id").agg(F.max("storage_path").alias("best"))
    return papers_df.join(best_df, "paper_id", "left").select(
        "paper_id", F.coalesce("best", "latest").alias("storage_path")
    )


def build_silver_papers(texts_df: DataFrame, processed_at: Column) -> DataFrame:
    """Add the remaining silver columns to rows that have paper_id and full_text."""
    return texts_df.withColumns(
        {
            "title": F.lit(PLACEHOLDER_TITLE),
            "abstract": abstract_snippet(F.col("full_text")),
            "processed_timestamp": processed_at,
        }
    )
