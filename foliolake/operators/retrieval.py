"""Retrieve chunks and passages for questions by vector search over the gold table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.chunks import Chunking
from foliolake.functions.text import word_tokens
from foliolake.functions.vectors import DIMENSION
from foliolake.operators.latest import CHUNK_KEY, get_current_chunks
from foliolake.operators.neighbours import Ranking, knn_join
from foliolake.operators.skew import salted_join
from foliolake.operators.vectors import get_chunk_vectors, get_question_vectors
from foliolake.scratch import materialize


def _find_top_chunks(
    gold: DataFrame, questions: DataFrame, ranking: Ranking, dimension: int
) -> DataFrame:
    hits = knn_join(
        get_question_vectors(questions, dimension),
        get_chunk_vectors(gold, dimension),
        ranking,
    )
    return hits.select(
        F.col("query_id").alias("question_id"), "hit_rank", *CHUNK_KEY, "score"
    )


def _with_chunk_text(df: DataFrame, gold: DataFrame) -> DataFrame:
    """Add the current chunk_text for each chunk key. If ``df`` is small, Spark filters out other chunks at the scan."""
    materialized = materialize(df)
    texts = get_current_chunks(gold, up_to="chunk_text").join(
        materialized, list(CHUNK_KEY), "left_semi"
    )
    return salted_join(materialized, texts.select(*CHUNK_KEY, "chunk_text"), CHUNK_KEY)


def search_chunks(
    gold: DataFrame, questions: DataFrame, k: int = 10, dimension: int = DIMENSION
) -> DataFrame:
    """Return the exact top ``k`` chunks for each question by cosine similarity."""
    hits = _with_chunk_text(
        _find_top_chunks(gold, questions, Ranking(k, CHUNK_KEY), dimension), gold
    )
    return hits.select("question_id", "hit_rank", *CHUNK_KEY, "chunk_text", "score")


def search_passages(
    gold: DataFrame,
    questions: DataFrame,
    k: int = 5,
    chunking: Chunking = Chunking(),
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return the top ``k`` papers for each question, each with its best chunk and the surrounding ``passage``."""
    hits = _find_top_chunks(
        gold, questions, Ranking(k, CHUNK_KEY, one_per="paper_id"), dimension
    )
    return with_passages(hits, gold, chunking)


def with_passages(
    hits: DataFrame, gold: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Add a ``passage`` that concatenates each hit's chunk with its two adjacent chunks, deduplicating the overlap."""
    offsets = [-1, 0, 1]
    exploded = hits.select(
        F.struct("*").alias("hit"), *CHUNK_KEY, F.explode(F.lit(offsets)).alias("shift")
    )
    context_chunks = _with_chunk_text(
        exploded.withColumn("chunk_index", F.try_add("chunk_index", "shift")), gold
    )
    tokenized = context_chunks.withColumn("words", word_tokens(F.col("chunk_text")))
    prev_words, hit_words, next_words = (
        F.max(F.when(F.col("shift") == offset, F.col("words"))) for offset in offsets
    )
    trimmed_chunks = [
        F.when(previous.isNull(), current).otherwise(chunking.after_overlap(current))
        for previous, current in ((prev_words, hit_words), (hit_words, next_words))
    ]
    passage = F.concat_ws(" ", prev_words, *trimmed_chunks).alias("passage")
    return tokenized.groupBy("hit").agg(passage).select("hit.*", "passage")
