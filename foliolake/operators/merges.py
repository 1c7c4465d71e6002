"""Merge incoming rows into the current silver and gold rows, tagging each result with an ``action``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.functions.binding import with_non_inlined_column
from foliolake.functions.identifiers import chunk_id
from foliolake.functions.text import abstract_snippet
from foliolake.functions.vectors import parse_vector, vector_string
from foliolake.operators.embedding import Embedder, embed_rows
from foliolake.operators.extraction import PLACEHOLDER_TITLE
from foliolake.operators.latest import CHUNK_KEY, get_current_chunks
from foliolake.operators.skew import broadcast_if_small, salted_join

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
DELETED = "deleted"


def _update_unless_kept(**updates: Column) -> dict[str, Column]:
    is_unchanged = F.col("action") == KEPT
    return {
        name: F.when(is_unchanged, F.col(name)).otherwise(value)
        for name, value in updates.items()
    }


def merge_texts(
    current_df: DataFrame, texts_df: DataFrame, processed_at: Column
) -> DataFrame:
    """Upsert one text per paper into the output of `get_current_papers`. Only new or changed text modifies a row."""
    new_text = F.col("fresh_text")
    action = (
        F.when(F.col("copies").isNull(), INSERTED)
        .when(new_text.isNull() | (new_text == F.col("full_text")), KEPT)
        .otherwise(UPDATED)
    )
    joined_df = current_df.join(
        texts_df.select("paper_id", F.col("full_text").alias("fresh_text")),
        "paper_id",
        "full",
    )
    updates = _update_unless_kept(
        title=F.when(F.col("action") == INSERTED, PLACEHOLDER_TITLE).otherwise(
            F.col("title")
        ),
        abstract=abstract_snippet(new_text),
        full_text=new_text,
        processed_timestamp=processed_at,
    )
    return (
        joined_df.withColumn("action", action)
        .withColumns(updates)
        .drop("fresh_text", "copies")
    )


def merge_chunks(
    current_df: DataFrame, chunks_df: DataFrame, embedder: Embedder, created_at: Column
) -> DataFrame:
    """Merge source chunks into the output of `get_current_chunks`, embedding only new and changed ones.

    An existing chunk is kept if its text matches the source and its vector is valid. A chunk key missing
    from the source is marked deleted, with null text and vector.
    """
    new_text = F.col("fresh_text")
    action = F.col("action")
    source_df = chunks_df.select(
        *CHUNK_KEY,
        F.col("title").alias("fresh_title"),
        F.col("chunk_text").alias("fresh_text")
    )
    has_valid_vector = parse_vector(F.col("vector_string"), embedder.model.dimension)[
        "problem"
    ].isNull()
    action_expr = (
        F.when(F.col("copies").isNull(), INSERTED)
        .when(new_text.isNull(), DELETED)
        .when((new_text == F.col("chunk_text")) & has_valid_vector, KEPT)
        .otherwise(UPDATED)
    )
    joined_df = with_non_inlined_column(
        current_df.join(source_df, list(CHUNK_KEY), "full"), "action", action_expr
    )
    updates = _update_unless_kept(
        chunk_id=chunk_id(F.col("paper_id"), F.col("chunk_index"), new_text),
        title=F.col("fresh_title"),
        chunk_text=new_text,
        vector_string=vector_string(F.col("embedding")),
        created_at=created_at,
    )
    embedded_df = embed_rows(joined_df, F.when(action != KEPT, new_text), embedder)
    return embedded_df.withColumns(updates).drop(
        "fresh_title", "fresh_text", "copies", "embedding"
    )


def roll_back_partial_papers(merged_df: DataFrame, gold: DataFrame) -> DataFrame:
    """Revert papers with any failed chunk to their current gold rows, given the stored output of `merge_chunks`."""
    failed_ids_df = broadcast_if_small(
        merged_df.filter(F.col("reason").isNotNull()).select("paper_id").distinct()
    )
    restored_df = get_current_chunks(
        gold.join(failed_ids_df, "paper_id", "left_semi")
    ).withColumn("action", F.lit(KEPT))
    return (
        merged_df.join(failed_ids_df, "paper_id", "left_anti")
        .drop("reason", "detail")
        .unionByName(restored_df.drop("copies"))
    )


def merge_titles(df: DataFrame, titles_df: DataFrame) -> DataFrame:
    """Backfill null or placeholder titles in silver or gold rows with the paper's real title."""
    joined_df = salted_join(
        df, titles_df.withColumnRenamed("title", "real_title"), ["paper_id"]
    )
    needs_title = F.col("title").isNull() | (F.col("title") == PLACEHOLDER_TITLE)
    action = F.when(needs_title & F.col("real_title").isNotNull(), UPDATED).otherwise(
        KEPT
    )
    updated_df = joined_df.withColumn("action", action).withColumns(
        _update_unless_kept(title=F.col("real_title"))
    )
    return updated_df.drop("real_title")
