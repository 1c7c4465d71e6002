"""Gold layer jobs: chunk and embed silver texts. Papers that fail embedding are written to the table's rejects."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake import schemas
from foliolake.functions.chunks import Chunking
from foliolake.functions.times import run_timestamp
from foliolake.functions.vectors import DIMENSION, vector_string
from foliolake.jobs.installments import in_installments
from foliolake.operators.chunking import batch_sizes, with_chunk_counts, sliding_chunks
from foliolake.operators.embedding import (
    Embedder,
    embed_rows,
    embed_texts,
    select_papers_to_embed,
    build_gold_records,
    with_parsed_vectors,
)
from foliolake.operators.latest import (
    CHUNK_KEY,
    get_current_chunks,
    get_current_papers,
    get_current_texts,
)
from foliolake.operators.merges import DELETED, merge_chunks, roll_back_partial_papers
from foliolake.operators.replies import (
    EMBEDDED,
    match_batches_to_responses,
    parse_responses,
    resolve_paper_outcomes,
)
from foliolake.operators.skew import broadcast_if_small
from foliolake.scratch import materialize
from foliolake.sources.lake import GOLD_PATH, Lake
from foliolake.sources.tables import ROWS, Table, Written

ARRAY_GOLD_PATH = f"{GOLD_PATH}_arrays"
OUTCOMES_PATH = "gold/embedding_outcomes"
OUTCOMES_SCHEMA = "paper_id string NOT NULL, batches int, attempts int, outcome string, failed_offset int"

# Maps papers (paper_id, title, full_text) and the run timestamp to rows in the `build_gold_records` format.
VectorSource = Callable[[DataFrame, Column], DataFrame]


def embed_all(
    lake: Lake,
    embedder: Embedder,
    chunking: Chunking = Chunking(),
    run_at: datetime | None = None,
    run_id: str | None = None,
    notes: Sequence[str] = (),
    installments: int = 1,
) -> Written:
    """Embed every silver row and append all of its chunks or none, regardless of existing gold rows.

    Texts are scanned, chunked, embedded and written without a shuffle. With a ``run_id``, only that run's silver
    rows are processed and each installment is written at most once, so restarting with the same ``installments``
    reprocesses only the unfinished ones. ``notes`` lists silver columns to store with each chunk.
    """
    silver = lake.silver.read_run(run_id) if run_id else lake.silver.read()
    created_at = run_timestamp(run_at)
    # The last installment uses the run ID as its label, so committing it marks the whole run as complete.
    labels = iter(
        [
            run_id and f"{run_id}-{number}-of-{installments}"
            for number in range(1, installments)
        ]
        + [run_id]
    )

    def process_installment(papers: DataFrame) -> Written:
        rows = embed_texts(papers, embedder, chunking, created_at)
        return lake.gold.append_run(
            rows, notes=[*notes, "detail"], label=next(labels), work=silver
        )

    return in_installments(
        silver.select("paper_id", "title", "full_text", *notes),
        installments,
        process_installment,
    )


def embed_new_papers(
    lake: Lake,
    embedder: Embedder,
    chunking: Chunking = Chunking(),
    run_at: datetime | None = None,
    installments: int = 1,
) -> Written:
    """Embed the current text of each paper missing from gold and append its chunks."""
    silver = lake.silver.read()
    created_at = run_timestamp(run_at)

    def process_installment(papers: DataFrame) -> Written:
        return lake.gold.append_run(
            embed_texts(papers, embedder, chunking, created_at),
            notes=["detail"],
            work=silver,
        )

    return in_installments(
        select_papers_to_embed(silver, done=lake.gold.read()),
        installments,
        process_installment,
    )


def merge_changed(
    lake: Lake,
    embedder: Embedder,
    chunking: Chunking = Chunking(),
    run_at: datetime | None = None,
) -> Written:
    """Overwrite gold with the chunks of the current silver texts, embedding only new or changed chunks.

    Deleted chunk positions are listed in the write's 'deleted' section. If the model rejects any chunk of a
    paper, the paper keeps its existing rows, is added to the rejects and is retried on the next merge.
    """
    existing = lake.gold.read()
    chunks = sliding_chunks(
        select_papers_to_embed(get_current_papers(lake.silver.read())), chunking
    )
    merged = materialize(
        merge_chunks(
            get_current_chunks(existing), chunks, embedder, run_timestamp(run_at)
        )
    )
    rejected = merged.filter(F.col("reason").isNotNull())
    lake.gold.append_run(rejected, notes=["detail"], work=rejected)
    section = F.when(F.col("action") == DELETED, DELETED).otherwise(ROWS)
    return lake.gold.replace(
        roll_back_partial_papers(merged, existing), notes=["action"], section=section
    )


def load_recorded_embeddings(
    lake: Lake,
    responses: DataFrame,
    chunking: Chunking = Chunking(),
    dimension: int = DIMENSION,
    run_at: datetime | None = None,
) -> Written:
    """Append gold rows from recorded embedding service responses, for the papers they fully cover."""
    papers = select_papers_to_embed(get_current_papers(lake.silver.read()))
    rows = recorded_vector_source(responses, chunking, dimension)(
        papers, run_timestamp(run_at)
    )
    return lake.gold.append_run(
        rows, notes=["attempt", "detail"], work=lake.silver.read()
    )


def model_vector_source(
    embedder: Embedder, chunking: Chunking = Chunking()
) -> VectorSource:
    """Return a vector source that calls an embedding model."""
    return lambda papers, created_at: embed_texts(
        papers, embedder, chunking, created_at
    )


def recorded_vector_source(
    responses: DataFrame, chunking: Chunking = Chunking(), dimension: int = DIMENSION
) -> VectorSource:
    """Return a vector source backed by recorded embedding service responses."""

    def embed(papers: DataFrame, created_at: Column) -> DataFrame:
        return build_gold_records(
            match_batches_to_responses(papers, responses, chunking, dimension),
            created_at,
            F.col("batch_offset"),
        )

    return embed


def retry_rejected(
    lake: Lake, vector_source: VectorSource, run_at: datetime | None = None
) -> tuple[DataFrame, Written]:
    """Retry embedding the current text of each paper that has not been stored since its last rejection.

    ``vector_source`` comes from `model_vector_source` or `recorded_vector_source`. Papers that fail again keep
    their gold rows and get a new reject record, so the next run retries exactly those. Returns (papers, write
    result), where papers lists every paper ever rejected, with its ``rejections`` count and whether a later
    run had already ``resolved`` it.
    """
    rejected = lake.embedding_rejects().groupBy("paper_id")
    rejected = rejected.agg(
        F.count("*").alias("rejections"), F.max("rejected_at").alias("rejected_at")
    )
    last_stored = (
        lake.gold.read().groupBy("paper_id").agg(F.max("created_at").alias("stored_at"))
    )
    resolved = F.coalesce(
        F.col("stored_at") > F.col("rejected_at"), F.lit(False)
    ).alias("resolved")
    papers = materialize(
        rejected.join(last_stored, "paper_id", "left").select(
            "paper_id", "rejections", resolved
        )
    )
    retry_ids = papers.filter(~F.col("resolved")).select("paper_id")
    texts = get_current_papers(
        lake.silver.read().join(broadcast_if_small(retry_ids), "paper_id", "left_semi")
    )
    rows = vector_source(select_papers_to_embed(texts), run_timestamp(run_at))
    return papers, lake.gold.append_run(rows, notes=["detail"], work=retry_ids)


def record_outcomes(
    lake: Lake,
    responses: DataFrame,
    chunking: Chunking = Chunking(),
    dimension: int = DIMENSION,
) -> Written:
    """Write the embedding outcome of each paper. Failed papers go to the table's rejects."""
    batches = batch_sizes(
        with_chunk_counts(get_current_texts(lake.silver.read()), chunking)
    )
    outcomes = resolve_paper_outcomes(
        batches, parse_responses(responses, dimension=dimension)
    )
    failure_reason = F.nullif(F.col("outcome"), F.lit(EMBEDDED))
    return lake.table(OUTCOMES_PATH, OUTCOMES_SCHEMA).replace(
        outcomes.withColumn("reason", failure_reason)
    )


def reembed(
    lake: Lake,
    target: Table,
    embedder: Embedder,
    run_at: datetime | None = None,
    installments: int = 1,
) -> Written:
    """Re-embed the current gold chunks into ``target`` with another model, skipping chunks already there."""
    gold = lake.gold.read()
    created_at = run_timestamp(run_at)

    def process_installment(chunks: DataFrame) -> Written:
        embedded = embed_rows(chunks, F.col("chunk_text"), embedder)
        rows = embedded.withColumns(
            {
                "vector_string": vector_string(F.col("embedding")),
                "created_at": created_at,
            }
        )
        return target.append_run(rows, notes=["detail"], work=gold)

    current = get_current_chunks(gold).select(
        "chunk_id", *CHUNK_KEY, "title", "chunk_text"
    )
    pending_chunks = current.filter(F.col("chunk_text") != "").join(
        target.read(), list(CHUNK_KEY), "left_anti"
    )
    return in_installments(pending_chunks, installments, process_installment)


def migrate_vectors(lake: Lake, dimension: int = DIMENSION) -> Written:
    """Copy gold to a table that also stores vectors as arrays. Rows with invalid vectors go to its rejects."""
    parsed = with_parsed_vectors(lake.gold.read(), dimension).withColumnRenamed(
        "problem", "reason"
    )
    return lake.table(ARRAY_GOLD_PATH, schemas.GOLD_WITH_ARRAYS).replace(parsed)


def compact(lake: Lake) -> Written:
    """Deduplicate gold, keeping the latest row for each chunk position."""
    return lake.gold.replace(get_current_chunks(lake.gold.read()), notes=["copies"])
