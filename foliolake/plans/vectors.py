"""Queries for search and model training on the gold vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.jobs import vectors, words
from foliolake.operators.cells import find_related_items
from foliolake.operators.feeds import parse_recorded_feeds
from foliolake.operators.retrieval import search_chunks, search_passages
from foliolake.sources.lake import Snapshot


def chunk_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest stored chunks for each question."""
    snapshot = Snapshot(spark, data_dir)
    return search_chunks(snapshot.read("paper_embeddings"), snapshot.read("questions"))


def passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five papers per question, each with the passage around its best-matching chunk."""
    snapshot = Snapshot(spark, data_dir)
    return search_passages(
        snapshot.read("paper_embeddings"), snapshot.read("questions")
    )


def chunk_search_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten chunks per question by approximate nearest neighbor search on a stored index."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.branch()
    vectors.build_index(lake)
    return vectors.search_index(lake, snapshot.read("questions"))


def chunk_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten chunks per question by full-text search on a stored word index."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.branch()
    words.build_word_index(lake)
    return words.search_word_index(lake, snapshot.read("questions"))


def paper_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one pooled vector per paper."""
    return vectors.write_paper_vectors(Snapshot(spark, data_dir).branch()).read()


def related_papers_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` approximate nearest neighbors of each embedded paper."""
    lake = Snapshot(spark, data_dir).branch()
    vectors.write_paper_vectors(lake)
    hits = find_related_items(vectors.read_paper_embeddings(lake), "paper_id", k)
    return hits.select(
        F.col("query_id").alias("paper_id"),
        "hit_rank",
        F.col("paper_id").alias("related_id"),
        "score",
    )


def chunk_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each chunk to one of eight topics learned from the vectors."""
    return vectors.train_topic_model(Snapshot(spark, data_dir).branch())


def vector_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each chunk's vector to eight dimensions."""
    return vectors.train_projection(Snapshot(spark, data_dir).branch())


def subject_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's subject label from the feeds and the subject predicted from its vectors alone."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.branch()
    vectors.write_paper_vectors(lake)
    return vectors.train_subject_classifier(
        lake, parse_recorded_feeds(snapshot.read("feed_replies"))
    )
