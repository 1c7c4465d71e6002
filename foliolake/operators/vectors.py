"""Prepare vectors for search and machine learning. All are L2-normalized, so dot product equals cosine similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.vectors import (
    DIMENSION,
    divide_vector,
    is_finite_nonzero_vector,
    unit_vector,
    l2_norm,
)
from foliolake.operators.embedding import with_parsed_vectors
from foliolake.operators.latest import CHUNK_KEY, current_vectors

# If the norm of a paper's mean chunk vector is below this threshold, its direction is undefined.
MIN_COHESION = 1e-9


def get_chunk_vectors(gold: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return normalized vectors for current chunks. Invalid vectors are dropped, with no fallback to older rows."""
    valid_df = with_parsed_vectors(current_vectors(gold), dimension).filter(
        F.col("problem").isNull()
    )
    return valid_df.select(
        *CHUNK_KEY, unit_vector(F.col("embedding")).alias("embedding")
    )


def get_question_vectors(questions: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return query_id and normalized embedding for each question with a finite, nonzero vector."""
    embedding = F.col("embedding")
    valid_df = questions.filter(is_finite_nonzero_vector(embedding, dimension))
    return valid_df.select(
        F.col("question_id").alias("query_id"),
        unit_vector(embedding).alias("embedding"),
    )


def pool_by_paper(chunks: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Mean-pool each paper's chunk vectors and normalize the result.

    ``cohesion`` is the norm of the mean, and is 1 if all vectors are identical. Each component uses a plain
    sum, which allows partial aggregation before the shuffle.
    """
    mean = F.expr(
        f"array({', '.join(f'sum(embedding[{i}]) / count(*)' for i in range(dimension))})"
    )
    papers = chunks.groupBy("paper_id").agg(
        F.count("*").cast("int").alias("chunks"), mean.alias("mean")
    )
    norm = F.col("length")
    return papers.withColumn("length", l2_norm(F.col("mean"))).select(
        "paper_id",
        "chunks",
        F.least(norm, F.lit(1.0)).alias("cohesion"),
        F.when(norm >= MIN_COHESION, divide_vector(F.col("mean"), norm)).alias(
            "embedding"
        ),
    )
