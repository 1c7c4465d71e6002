"""Preview the latest rows of a table as a sanity check at the end of a run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolake.functions.text import truncate_text


def preview_table(
    df: DataFrame,
    columns: Sequence[str],
    order_col: str,
    rows: int = 20,
    width: int | None = None,
) -> DataFrame:
    """Return the latest rows with a row_no, breaking ties by ``columns`` and truncating strings to ``width`` if set."""
    order = [F.desc_nulls_last(order_col), *map(F.asc_nulls_last, columns)]
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}

    def format_column(name: str) -> Column:
        return (
            truncate_text(F.col(name), width).alias(name)
            if width and name in string_cols
            else F.col(name)
        )

    row_no = F.row_number().over(Window.orderBy(*order)).alias("row_no")
    return df.orderBy(*order).limit(rows).select(row_no, *map(format_column, columns))


def preview_audit(audit: DataFrame) -> DataFrame:
    """Return the 20 latest audit events without truncation."""
    return preview_table(
        audit,
        ["event_id", "paper_id", "storage_path", "status", "timestamp"],
        "timestamp",
    )


def preview_silver(silver: DataFrame) -> DataFrame:
    """Return the paper id and timestamp of the 20 latest silver rows without truncation."""
    return preview_table(
        silver, ["paper_id", "processed_timestamp"], "processed_timestamp"
    )


def gold_preview(gold: DataFrame) -> DataFrame:
    """Return the 3 latest gold rows, with strings truncated to 25 characters."""
    columns = ["chunk_id", "paper_id", "chunk_index", "vector_string"]
    return preview_table(gold, columns, "created_at", rows=3, width=25)
