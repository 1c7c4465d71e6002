"""Embed chunks with a model and build gold rows from the resulting vectors."""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.functions.binding import with_non_inlined_column
from foliolake.functions.chunks import Chunking
from foliolake.functions.identifiers import chunk_id
from foliolake.functions.vectors import DIMENSION, parse_vector, vector_string
from foliolake.operators.chunking import BATCH_SIZE, with_chunks
from foliolake.operators.latest import get_current_papers
from foliolake.operators.matrices import from_matrix
from foliolake.operators.retry import (
    EMBEDDING_RETRY,
    RetryPolicy,
    call_with_retries,
    format_error,
)
from foliolake.scratch import materialize
from foliolake.sources.models import Model

EMBEDDING_FAILED = "embedding_failed"
EMBEDDING_FAILED_MESSAGE = "Could not embed paper"
ON_ERROR_MODES = ("raise", "reject")

# A task buffers about this many vector components (32 MB) before flushing, and caches the same number.
_MAX_VALUES_IN_FLIGHT = 2**22
# Flush earlier if the buffered texts reach this many characters.
_MAX_CHARACTERS_IN_FLIGHT = 2**22
_DIGEST_WORDS = 4


class EmbeddingCache:
    """LRU cache mapping text digests to vector bytes, backed by fixed-size arrays."""

    def __init__(self, capacity: int, dimension: int) -> None:
        self._digests = np.zeros((capacity, _DIGEST_WORDS), np.uint64)
        self._vectors = np.zeros((capacity, dimension))
        self._last_use = np.zeros(capacity, np.int64)
        self._clock = count(1)

    def recall(self, digests: Sequence[bytes]) -> dict[bytes, bytes]:
        """Return the cached vectors whose digest prefix matches one of ``digests``, keyed by full digest."""
        cached_digests = self._digests[: np.count_nonzero(self._last_use)]
        prefixes = np.frombuffer(b"".join(digests), np.uint64)[::_DIGEST_WORDS]
        slots = np.flatnonzero(np.isin(cached_digests[:, 0], prefixes))
        self._last_use[slots] = next(self._clock)
        return {
            self._digests[slot].tobytes(): self._vectors[slot].tobytes()
            for slot in slots
        }

    def remember(self, entries: dict[bytes, bytes]) -> None:
        """Cache new vectors, evicting the least recently used entries."""
        slot_limit = np.count_nonzero(self._last_use) + len(entries)
        slots = np.argsort(self._last_use[:slot_limit], kind="stable")[: len(entries)]
        for table, values in (
            (self._digests, entries.keys()),
            (self._vectors, entries.values()),
        ):
            table[slots] = np.frombuffer(b"".join(values), table.dtype).reshape(
                -1, table.shape[1]
            )[: len(slots)]
        self._last_use[slots] = next(self._clock)


@dataclass(frozen=True)
class Embedder:
    """Embeds lists of texts with a model. Each list, such as a paper's chunks, succeeds or fails as a unit.

    The first attempt batches adjacent lists into full requests, since most papers fill only a fraction of
    one. Each list affected by a failed request is then retried individually, so a text that the model
    rejects does not fail other papers. Each task caches its most recently used vectors by text digest
    to avoid resending those texts.

    ``connections`` limits concurrent requests for rate-limited services. ``on_error`` sets what happens when
    a paper exhausts its retries: 'reject' the paper and continue, or 'raise' and write nothing for the run.
    """

    model: Model
    batch_size: int = BATCH_SIZE
    retry: RetryPolicy = EMBEDDING_RETRY
    connections: int | None = None
    on_error: str = "reject"

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(
                f"A request must hold at least one text, got batch size {self.batch_size}"
            )
        if self.on_error not in ON_ERROR_MODES:
            raise ValueError(
                f"on_error must be one of {', '.join(ON_ERROR_MODES)}, got {self.on_error!r}"
            )

    def stopping(self) -> "Embedder":
        """Return a copy of this embedder that fails the job when a paper exhausts its retries."""
        return replace(self, on_error="raise")

    def reported(self, error: Column) -> Column:
        """Apply ``on_error``: pass the row's error through, or fail the job with a message naming the paper."""
        if self.on_error == "reject":
            return error
        message = F.format_string(
            f"{EMBEDDING_FAILED_MESSAGE} %s: %s", F.col("paper_id"), error
        )
        return F.when(error.isNotNull(), F.raise_error(message)).cast("string")

    def with_embedded(self, df: DataFrame, texts: Column) -> DataFrame:
        """Add an ``embedded`` struct (vectors, error) for each row's array of texts. Null is treated as empty.

        Spark sends thousands of rows to Python per batch, so papers are exploded to one text per row. Regardless
        of input size, a task holds only one input batch, one batch of complete lists and its vector cache.
        """
        max_vectors = _MAX_VALUES_IN_FLIGHT // self.model.dimension

        @F.arrow_udf("struct<vectors: array<array<double>>, error: string>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = EmbeddingCache(max_vectors, self.model.dimension)
            for text_lists in _rebatch_text_lists(batches, max_vectors):
                yield self.embed_lists(text_lists, cache).take(
                    _first_row_list_indices(text_lists)
                )

        exploded_df = _explode_texts(
            df.coalesce(self.connections) if self.connections else df, texts
        )
        # Mark the UDF nondeterministic so the optimizer never duplicates or reorders the billed model calls.
        embedded_df = exploded_df.withColumn(
            "embedded", embed.asNondeterministic()(F.struct("size", "text"))
        )
        return embedded_df.filter(F.col("embedded").isNotNull()).select(
            "row.*", "embedded"
        )

    def embed_lists(
        self,
        text_lists: pa.ListArray | list[list[str]],
        cache: EmbeddingCache | None = None,
    ) -> pa.StructArray:
        """Compute the `with_embedded` struct for a batch of text lists. Texts found in ``cache`` are not sent."""
        text_lists = (
            text_lists.to_pylist() if isinstance(text_lists, pa.Array) else text_lists
        )
        cache = cache or EmbeddingCache(0, self.model.dimension)
        texts = [text for text_list in text_lists for text in text_list or ()]
        offsets = np.cumsum([0, *(len(text_list or ()) for text_list in text_lists)])
        digests = [hashlib.sha256(text.encode()).digest() for text in texts]
        list_indices = np.repeat(np.arange(len(text_lists)), np.diff(offsets)).tolist()
        cache_hits = cache.recall(digests)
        embeddings = dict(cache_hits)

        def build_requests(span: slice) -> Iterator[dict[bytes, str]]:
            pending = {
                digest: text
                for digest, text in zip(digests[span], texts[span])
                if digest not in embeddings
            }
            return map(dict, batched(pending.items(), self.batch_size))

        def send_request(request: dict[bytes, str]) -> None:
            embeddings.update(
                zip(request, map(bytes, self._ask(list(request.values()))))
            )

        def embed_single_list(index: int) -> None:
            for request in build_requests(slice(offsets[index], offsets[index + 1])):
                send_request(request)

        digest_errors: dict[bytes, str] = {}
        for request in build_requests(slice(None)):
            try:
                send_request(request)
            except Exception as exc:
                digest_errors.update(dict.fromkeys(request, format_error(exc)))
        errors = {
            index: digest_errors[digest]
            for index, digest in zip(list_indices, digests)
            if digest in digest_errors
        }
        for outcome in call_with_retries(
            embed_single_list, list(errors), self.retry, first_attempt=2
        ):
            errors[outcome.position] = outcome.error

        zero_vector = bytes(8 * self.model.dimension)
        vectors = np.frombuffer(
            b"".join(embeddings.get(digest, zero_vector) for digest in digests)
        )
        cache.remember(
            {
                digest: vector
                for digest, vector in embeddings.items()
                if digest not in cache_hits
            }
        )
        error_array = pa.array(
            [errors.get(index) for index in range(len(text_lists))], pa.string()
        )
        matrix = from_matrix(vectors.reshape(-1, self.model.dimension))
        vector_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), matrix, mask=error_array.is_valid()
        )
        return pa.StructArray.from_arrays(
            [vector_lists, error_array], ["vectors", "error"]
        )

    def _ask(self, texts: Sequence[str]) -> np.ndarray:
        vectors = np.asarray(self.model(texts), dtype=np.float64)
        if (
            vectors.shape != (len(texts), self.model.dimension)
            or not np.isfinite(vectors).all()
        ):
            raise ValueError(
                f"expected {len(texts)} finite vectors of {self.model.dimension} components"
            )
        return vectors


def _explode_texts(df: DataFrame, texts: Column) -> DataFrame:
    """Explode each list to one row per ``text``, at least one. Only the first has ``size`` and the source ``row``."""
    text_array = F.coalesce(texts, F.array())
    zipped = F.arrays_zip(
        F.array(F.struct(*df.columns)), F.array(F.array_size(text_array)), text_array
    )
    return df.select(F.inline(zipped).alias("row", "size", "text"))


def _rebatch_text_lists(
    batches: Iterator[pa.StructArray], max_texts: int
) -> Iterator[list[list[str]]]:
    """Regroup `_explode_texts` rows into batches of complete lists. A list may span any number of input batches."""
    texts, size = [], 0
    for batch in batches:
        buffer, text_count, char_count = [], 0, 0
        for declared_size, text in zip(
            batch.field("size").to_pylist(), batch.field("text")
        ):
            if declared_size is not None:
                texts, size = [], declared_size
            if size:
                texts.append(text.as_py())
            if len(texts) == size:
                buffer.append(texts)
                text_count = text_count + size
                char_count = char_count + sum(map(len, texts))
                if text_count >= max_texts or char_count >= _MAX_CHARACTERS_IN_FLIGHT:
                    yield buffer
                    buffer, text_count, char_count = [], 0, 0
        if buffer:
            yield buffer


def _first_row_list_indices(text_lists: Sequence[Sequence[str]]) -> list[int | None]:
    """For each `_explode_texts` row, return its list's index if it is the list's first row, otherwise None."""
    return [
        None if row else index
        for index, texts in enumerate(text_lists)
        for row in range(len(texts) or 1)
    ]


def select_papers_to_embed(
    silver: DataFrame, done: DataFrame | None = None
) -> DataFrame:
    """Select paper_id, title and full_text from every silver row.

    If ``done`` (the existing gold rows) is given, return only the current row of each paper missing from it.
    Those papers are found using ids alone; if there are few, Spark filters out all other texts at the scan.
    """
    if done is not None:
        silver_ids_df, embedded_ids_df = (
            df.select("paper_id").distinct() for df in (silver, done)
        )
        pending_df = materialize(
            silver_ids_df.join(embedded_ids_df, "paper_id", "left_anti")
        )
        silver = get_current_papers(silver).join(pending_df, "paper_id", "left_semi")
    return silver.select("paper_id", "title", "full_text")


def embed_chunks(papers_df: DataFrame, embedder: Embedder) -> DataFrame:
    """Add ``vectors`` for each row's array of ``chunks``. Failed rows get an ``error`` and null vectors."""
    error = embedder.reported(F.col("embedded.error")).alias("error")
    return embedder.with_embedded(papers_df, F.col("chunks")).select(
        *papers_df.columns, "embedded.vectors", error
    )


def embed_rows(df: DataFrame, text: Column, embedder: Embedder) -> DataFrame:
    """Add the ``embedding`` of each row's text, or a failure reason and detail. Null texts are skipped."""
    embedded_df = embedder.with_embedded(df, F.when(text.isNotNull(), F.array(text)))
    error = embedder.reported(F.col("embedded.error"))
    return embedded_df.select(
        *df.columns,
        F.get("embedded.vectors", 0).alias("embedding"),
        F.when(error.isNotNull(), EMBEDDING_FAILED).alias("reason"),
        error.alias("detail"),
    )


def build_gold_records(
    embedded_df: DataFrame, created_at: Column, start_index: Column | int = 0
) -> DataFrame:
    """Zip ``chunks`` and ``vectors`` and explode them into gold rows that also keep the ``embedding`` array.

    A paper with an ``error`` produces a single row with a reason and detail instead. ``start_index`` is the
    index of a row's first chunk, for papers split across multiple rows.
    """
    passthrough_cols = [
        name
        for name in embedded_df.columns
        if name not in ("chunks", "vectors", "error")
    ]
    pairs = F.when(F.col("error").isNull(), F.arrays_zip("chunks", "vectors"))
    exploded_df = embedded_df.select(
        *passthrough_cols,
        "error",
        F.posexplode_outer(pairs).alias("chunk_index", "pair"),
    )
    exploded_df = exploded_df.withColumn(
        "chunk_index", F.col("chunk_index") + start_index
    )
    text = F.col("pair.chunks")
    vector = F.col("pair.vectors")
    has_error = F.col("error").isNotNull()
    return exploded_df.select(
        *passthrough_cols,
        F.when(
            ~has_error, chunk_id(F.col("paper_id"), F.col("chunk_index"), text)
        ).alias("chunk_id"),
        "chunk_index",
        text.alias("chunk_text"),
        vector_string(vector).alias("vector_string"),
        created_at.alias("created_at"),
        vector.alias("embedding"),
        F.when(has_error, EMBEDDING_FAILED).alias("reason"),
        F.col("error").alias("detail"),
    )


def embed_texts(
    papers_df: DataFrame, embedder: Embedder, chunking: Chunking, created_at: Column
) -> DataFrame:
    """Chunk and embed each row's full_text, then apply `build_gold_records`, all in a single stage."""
    return build_gold_records(
        embed_chunks(with_chunks(papers_df, chunking), embedder), created_at
    )


def with_parsed_vectors(gold: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Parse each row's vector_string into ``embedding``, or report why it is invalid in ``problem``."""
    parsed_df = with_non_inlined_column(
        gold, "_parsed", parse_vector(F.col("vector_string"), dimension)
    )
    return parsed_df.select(*gold.columns, "_parsed.*")
