"""A persisted inverted index over the gold chunks, for keyword search without an embedding model."""

from pyspark.sql import DataFrame

from foliolake.jobs.builds import get_latest_build_path, new_build
from foliolake.operators import text_search
from foliolake.operators.latest import CHUNK_KEY, get_current_chunks
from foliolake.operators.skew import broadcast_if_small
from foliolake.scratch import materialize
from foliolake.sources.lake import Lake
from foliolake.sources.tables import Table

WORD_INDEX_PATH = "index/words"
WORD_INDEX_SCHEMAS = {
    "chunks": "paper_id string NOT NULL, chunk_index int NOT NULL, chunk_text string",
    "postings": "shard int, term string, paper_id string, chunk_index int, occurrences int, length int",
    "frequencies": "shard int, term string, chunks bigint",
    "totals": "chunks bigint, terms bigint",
}


def _get_index_tables(lake: Lake, build_path: str) -> list[Table]:
    return [
        lake.table(f"{build_path}/{name}", schema)
        for name, schema in WORD_INDEX_SCHEMAS.items()
    ]


def build_word_index(lake: Lake) -> None:
    """Build an inverted index over the current text of every chunk position.

    Postings are partitioned by chunk and sorted by shard and term within each file. This enables data skipping
    within files, lets a single task sum a chunk's score, and spreads even the most common term across all files.
    """
    with new_build(lake, WORD_INDEX_PATH) as build_path:
        chunks, postings, frequencies, totals = _get_index_tables(lake, build_path)
        chunks.append(get_current_chunks(lake.gold.read(), up_to="chunk_text"))
        postings.append(
            text_search.postings(chunks.read()).sortWithinPartitions("shard", "term")
        )
        frequencies.append(
            text_search.compute_document_frequencies(
                postings.read()
            ).sortWithinPartitions("shard")
        )
        totals.append(text_search.totals(chunks.read(), postings.read()))


def search_word_index(lake: Lake, questions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` chunks for each question by BM25 score, reading only the stored index."""
    build_path = get_latest_build_path(lake, WORD_INDEX_PATH)
    chunks, postings, frequencies, totals = (
        table.read() for table in _get_index_tables(lake, build_path)
    )
    n_chunks, n_terms = totals.first()
    hits = materialize(
        text_search.rank_chunks_bm25(
            questions, postings, frequencies, n_chunks, n_terms or 0, k
        )
    )
    hits_with_text = chunks.join(broadcast_if_small(hits), list(CHUNK_KEY))
    return hits_with_text.select(
        "question_id", "hit_rank", *CHUNK_KEY, "chunk_text", "score"
    )
