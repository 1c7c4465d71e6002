"""Queries that chunk and embed texts and maintain the gold table."""

from functools import reduce

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake import schemas
from foliolake.functions.chunks import Chunking
from foliolake.jobs import gold, silver
from foliolake.jobs.end_to_end import run_pipeline
from foliolake.operators import chunking, preview
from foliolake.operators.embedding import EMBEDDING_FAILED_MESSAGE, Embedder
from foliolake.operators.latest import CHUNK_KEY, get_current_chunks, get_current_texts
from foliolake.operators.merges import DELETED
from foliolake.operators.retry import EMBEDDING_RETRY, RetryPolicy
from foliolake.plans.bronze import build_recorded_catalog
from foliolake.sources.lake import GOLD_PATH, Lake, Snapshot
from foliolake.sources.models import DigestModel, FailingModel, HostedModel, Model
from foliolake.sources.pdf import plain_pages
from foliolake.sources.tables import REJECTS, ROWS

TEST_EMBEDDER = Embedder(DigestModel())


def _read_current_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_texts(Snapshot(spark, data_dir).read("papers"))


def _parse_embedding() -> Column:
    return F.split("vector_string", ",").cast("array<double>").alias("embedding")


def sliding_chunks(
    spark: SparkSession, data_dir: str, size: int = 200, overlap: int = 40
) -> DataFrame:
    """Split each paper's current text into overlapping chunks with their word offsets."""
    return chunking.sliding_chunks(
        _read_current_texts(spark, data_dir), Chunking(size, overlap)
    )


def chunk_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each paper's chunks into ordered batches for the embedding service."""
    return chunking.chunk_batches(
        chunking.with_chunks(_read_current_texts(spark, data_dir))
    )


def packed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each chunk a request and slot, packing chunks from multiple papers into shared requests."""
    return chunking.pack_requests(
        chunking.with_chunk_counts(_read_current_texts(spark, data_dir))
    )


def gold_embed_all(
    spark: SparkSession, data_dir: str, model: Model = TEST_EMBEDDER.model
) -> DataFrame:
    """Embed every silver row and return the resulting gold rows."""
    return (
        gold.embed_all(Snapshot(spark, data_dir).branch(), Embedder(model))
        .read()
        .drop("detail")
    )


def hosted_model_embedding(
    spark: SparkSession, data_dir: str, model: HostedModel | None = None
) -> DataFrame:
    """Run `gold_embed_all` with a hosted model, configured from the environment by default."""
    return gold_embed_all(spark, data_dir, model or HostedModel.from_environment())


def gold_embed_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed only papers that are missing from gold and return the new rows."""
    return (
        gold.embed_new_papers(Snapshot(spark, data_dir).branch(), TEST_EMBEDDER)
        .read()
        .drop("detail")
    )


def gold_merge_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge silver changes into gold and return the merge action for each chunk key."""
    merged_df = gold.merge_changed(
        Snapshot(spark, data_dir).branch(), TEST_EMBEDDER
    ).read(ROWS, DELETED)
    return merged_df.select(*CHUNK_KEY, "action", "chunk_text", "vector_string")


def gold_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embedding service's recorded responses and return the stored chunks and vectors."""
    data = Snapshot(spark, data_dir)
    gold_rows = gold.load_recorded_embeddings(
        data.branch(), data.read("embedding_replies")
    ).read()
    return gold_rows.select(*CHUNK_KEY, "chunk_text", "attempt", _parse_embedding())


def gold_retry_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retry outcomes for all previously rejected papers: a row per new chunk, or one status row if none."""
    data = Snapshot(spark, data_dir)
    papers, write_result = gold.retry_rejected(
        data.branch(), gold.recorded_vector_source(data.read("embedding_replies"))
    )
    outcome = (
        F.when(F.col("resolved"), "resolved")
        .when(F.col("chunk_index").isNotNull(), "embedded")
        .when(F.col("reason").isNotNull(), "rejected")
        .otherwise("no_text")
    )
    return papers.join(write_result.read(ROWS, REJECTS), "paper_id", "left").select(
        "paper_id",
        F.coalesce("chunk_index", F.lit(-1)).alias("chunk_index"),
        outcome.alias("outcome"),
        "rejections",
        "chunk_text",
        _parse_embedding(),
    )


def gold_outage_recovery(
    spark: SparkSession, data_dir: str, installments: int = 2
) -> DataFrame:
    """Simulate a model outage and count gold rows per paper before the run, after it fails and after the restart."""
    lake = Snapshot(spark, data_dir).branch()
    gold_by_phase = {"rows_before": lake.gold.read()}
    aborted = False
    failing_embedder = Embedder(
        FailingModel(), retry=RetryPolicy(EMBEDDING_RETRY.tries), on_error="raise"
    )
    try:
        gold.embed_new_papers(lake, failing_embedder, installments=installments)
    except SparkRuntimeException as exc:
        if EMBEDDING_FAILED_MESSAGE not in str(exc):
            raise
        aborted = True
    gold_by_phase["rows_between"] = lake.gold.read()
    gold.embed_new_papers(lake, TEST_EMBEDDER.stopping(), installments=installments)
    gold_by_phase["rows_after"] = lake.gold.read()
    phase_dfs = (
        df.select("paper_id", F.lit(phase).alias("moment"))
        for phase, df in gold_by_phase.items()
    )
    counts = (
        F.count_if(F.col("moment") == phase).alias(phase) for phase in gold_by_phase
    )
    return (
        reduce(DataFrame.union, phase_dfs)
        .groupBy("paper_id")
        .agg(F.lit(aborted).alias("stopped"), *counts)
    )


def embedding_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paper was embedded within four attempts and, if not, which batch failed."""
    data = Snapshot(spark, data_dir)
    return (
        gold.record_outcomes(data.branch(), data.read("embedding_replies"))
        .read(ROWS, REJECTS)
        .drop("reason")
    )


def corpus_to_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a plain text corpus into silver, embed it into gold and return the chunks and vectors."""
    lake = Lake.temporary(spark)
    silver.load_corpus(lake, Snapshot(spark, data_dir).read("documents"))
    gold_rows = gold.embed_all(lake, TEST_EMBEDDER, notes=["abstract"]).read()
    return gold_rows.select(*CHUNK_KEY, "chunk_text", "vector_string", "abstract")


def search_to_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze, silver and gold stages on an empty lake and return the gold table."""
    data = Snapshot(spark, data_dir)
    lake = Lake.temporary(spark)
    run_pipeline(
        lake,
        "first",
        data.read("searches"),
        build_recorded_catalog(data),
        plain_pages,
        TEST_EMBEDDER,
    )
    return lake.gold.read()


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest gold rows, with long values truncated."""
    return preview.gold_preview(Snapshot(spark, data_dir).read("paper_embeddings"))


def gold_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact gold to the latest row per chunk key, with the number of rows each one replaced."""
    return gold.compact(Snapshot(spark, data_dir).branch()).read()


def gold_vector_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate gold vectors to arrays and return each row's array or quarantine reason."""
    migrated_df = gold.migrate_vectors(Snapshot(spark, data_dir).branch()).read(
        ROWS, REJECTS
    )
    return migrated_df.select(
        "chunk_id", *CHUNK_KEY, "embedding", F.col("reason").alias("problem")
    )


def gold_reembed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed the stored chunk texts with a different model and return the new gold table."""
    lake = Snapshot(spark, data_dir).branch()
    target = lake.table(f"{GOLD_PATH}_digest", schemas.GOLD_WITH_ARRAYS)
    gold.reembed(lake, target, TEST_EMBEDDER)
    return target.read().select("chunk_id", *CHUNK_KEY, "embedding")


def text_from_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each paper's text from its overlapping gold chunks, provided they are consistent."""
    gold_rows = Snapshot(spark, data_dir).read("paper_embeddings")
    return chunking.reconstruct_texts(get_current_chunks(gold_rows, up_to="chunk_text"))
