"""Deduplicate append-only tables to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.functions.binding import with_non_inlined_column
from foliolake.operators.skew import broadcast_if_small
from foliolake.scratch import materialize

# Columns that determine the current row, in priority order. The highest value wins and nulls sort lowest.
SILVER_RECENCY = ("processed_timestamp", "full_text", "title", "abstract")
GOLD_RECENCY = ("created_at", "chunk_id", "chunk_text", "vector_string", "title")

CHUNK_KEY = ("paper_id", "chunk_index")


def latest(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Return the ``order_cols`` of each key's top-ranked row, with the key's row count as ``copies``.

    Uses an aggregation rather than a window, so every task reduces a hot key to one row before the shuffle.
    """
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("row"), F.count("*").alias("copies")
    )
    return latest_df.select(*keys, "row.*", "copies")


def get_latest_value(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    tiebreak_col: str,
    value: Column,
) -> DataFrame:
    """Return the ``value`` of each key's top row, ranked by ``order_cols``, then ``tiebreak_col``, then the value.

    The large tiebreak column is shuffled only for keys whose rows tie on ``order_cols`` but differ in value.
    If there are no such keys, it is not read for tiebreaking at all. Keys must not be null.
    """
    digest = F.xxhash64("value")
    candidates_df = materialize(
        with_non_inlined_column(df, "value", value)
        .groupBy(*keys)
        .agg(
            F.max(F.struct(*order_cols, digest.alias("digest"), "value")).alias("high"),
            F.max(
                F.struct(*order_cols, F.bitwise_not(digest), digest.alias("digest"))
            ).alias("low"),
        )
    )
    is_tied = F.col("high.digest") != F.col("low.digest")
    tied_df = df.join(
        broadcast_if_small(candidates_df.filter(is_tied).select(*keys)),
        list(keys),
        "left_semi",
    )
    resolved_df = latest(
        tied_df.withColumn("value", value), keys, [*order_cols, tiebreak_col, "value"]
    )
    latest_value = (
        F.when(is_tied, F.col("value")).otherwise(F.col("high.value")).alias("value")
    )
    return candidates_df.join(resolved_df, list(keys), "left").select(
        *keys, latest_value
    )


def get_current_papers(silver: DataFrame) -> DataFrame:
    """Return each paper's current silver row, even if its text is null or blank."""
    return latest(silver, ["paper_id"], SILVER_RECENCY)


def get_current_texts(silver: DataFrame) -> DataFrame:
    """Return the paper_id and full_text of `get_current_papers` without reading the other text columns."""
    return latest(silver, ["paper_id"], ["processed_timestamp", "full_text"]).select(
        "paper_id", "full_text"
    )


def get_current_chunks(gold: DataFrame, up_to: str = GOLD_RECENCY[-1]) -> DataFrame:
    """Return the latest gold row per chunk key. Columns after ``up_to`` in `GOLD_RECENCY` are not read."""
    return latest(gold, CHUNK_KEY, GOLD_RECENCY[: GOLD_RECENCY.index(up_to) + 1])


def current_vectors(gold: DataFrame) -> DataFrame:
    """Return the chunk key and vector_string of `get_current_chunks`, usually without reading chunk_text."""
    vectors_df = get_latest_value(
        gold,
        CHUNK_KEY,
        ["created_at", "chunk_id"],
        "chunk_text",
        F.col("vector_string"),
    )
    return vectors_df.withColumnRenamed("value", "vector_string")
