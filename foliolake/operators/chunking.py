"""Split papers into chunks, batch chunks into requests, and reconstruct texts from chunks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.functions.binding import bind_once, with_non_inlined_column
from foliolake.functions.chunks import Chunking, offsets
from foliolake.functions.text import word_count, word_tokens
from foliolake.operators.ordered import sum_before, with_running_aggregates
from foliolake.scratch import materialize

BATCH_SIZE = 32

_PACKING_BUCKET_BITS = 14
_CHUNKS_PER_PIECE = 1024


def _non_text_columns(df: DataFrame, text_col: str) -> list[str]:
    return [name for name in df.columns if name != text_col]


def sliding_chunks(
    df: DataFrame, config: Chunking = Chunking(), text_col: str = "full_text"
) -> DataFrame:
    """Return one row per chunk, replacing the text with chunk_index, first_word, word_count and chunk_text."""
    chunks = F.posexplode(config.chunks(F.col(text_col))).alias("chunk_index", "chunk")
    return df.select(*_non_text_columns(df, text_col), chunks).select(
        *_non_text_columns(df, text_col), "chunk_index", "chunk.*"
    )


def with_chunks(
    df: DataFrame, config: Chunking = Chunking(), text_col: str = "full_text"
) -> DataFrame:
    """Replace the text column with a ``chunks`` array, dropping rows that have no words."""
    chunked = with_non_inlined_column(
        df, "chunks", config.chunks(F.col(text_col))["chunk_text"]
    )
    return chunked.drop(text_col).filter(F.col("chunks").isNotNull())


def with_chunk_counts(
    df: DataFrame, config: Chunking = Chunking(), text_col: str = "full_text"
) -> DataFrame:
    """Replace the text column with ``words`` and ``chunks`` counts, without building the chunks."""
    word_counts = with_non_inlined_column(
        df, "words", word_count(F.col(text_col))
    ).drop(text_col)
    return word_counts.withColumn("chunks", config.count(F.col("words")))


def chunk_batches(papers: DataFrame, max_batch_size: int = BATCH_SIZE) -> DataFrame:
    """Explode each row from `with_chunks` into batches with batch_offset, batch_size and chunks."""
    chunks = F.col("chunks")
    batches = F.transform(
        offsets(F.array_size(chunks), max_batch_size),
        lambda offset: F.struct(
            offset.alias("batch_offset"),
            F.least(F.array_size(chunks) - offset, F.lit(max_batch_size)).alias(
                "batch_size"
            ),
            F.slice(chunks, offset + 1, max_batch_size).alias("chunks"),
        ),
    )
    return papers.select(*_non_text_columns(papers, "chunks"), F.inline(batches))


def batch_sizes(chunk_counts: DataFrame, max_batch_size: int = BATCH_SIZE) -> DataFrame:
    """Compute the paper_id, batch_offset and batch_size of `chunk_batches` using only `with_chunk_counts` output."""
    batches = chunk_counts.withColumn(
        "batch_offset", F.explode(offsets(F.col("chunks"), max_batch_size))
    )
    batch_size = F.least(F.col("chunks") - F.col("batch_offset"), F.lit(max_batch_size))
    return batches.select("paper_id", "batch_offset", batch_size.alias("batch_size"))


def pack_requests(
    chunk_counts: DataFrame, max_batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign a request_no and slot to each chunk counted by `with_chunk_counts`, filling all but the last request.

    Papers are ordered by the hash of their id, and a running total of chunk counts gives each chunk a global
    position. The packing is therefore independent of row order and cluster size.
    """
    papers = materialize(
        chunk_counts.select("paper_id", "chunks", F.xxhash64("paper_id").alias("place"))
    )
    bucket = F.shiftright("place", 64 - _PACKING_BUCKET_BITS)
    paper_offsets = with_running_aggregates(
        papers, [], ["place", "paper_id"], bucket, start=sum_before(F.col("chunks"))
    )
    chunks = paper_offsets.withColumn(
        "chunk_index", F.explode(offsets(F.col("chunks"), 1))
    )
    position = F.col("start") + F.col("chunk_index")
    return chunks.select(
        "paper_id",
        "chunk_index",
        F.floor(position / max_batch_size).alias("request_no"),
        (position % max_batch_size).cast("int").alias("slot"),
    )


def reconstruct_texts(chunks: DataFrame, config: Chunking = Chunking()) -> DataFrame:
    """Reconstruct each paper's text, returning its chunk count, restorable flag and restored_text.

    ``chunks`` has one row per paper_id and chunk_index. A paper is restorable if its indices are contiguous
    from 0, and every chunk but the last is full and ends with the words that start the next. Chunks are first
    merged into segments of bounded length. Invalid segments drop their text at that stage, so the final
    aggregation collects little more than the text it returns.
    """
    words = F.col("words")
    index = F.col("chunk_index")
    trailing_overlap = F.slice(words, config.step + 1, config.overlap)
    segment = F.struct(
        index.cast("long").alias("start"),
        (index.cast("long") + 1).alias("end"),
        F.array_join(F.slice(words, 1, config.overlap), " ").alias("opening"),
        F.when(
            F.array_size(words) == config.size, F.array_join(trailing_overlap, " ")
        ).alias("closing"),
        F.array_join(
            F.when(index == 0, words).otherwise(config.after_overlap(words)), " "
        ).alias("text"),
    )
    papers = (
        with_non_inlined_column(chunks, "words", word_tokens(F.col("chunk_text")))
        .groupBy("paper_id", F.floor(index / _CHUNKS_PER_PIECE))
        .agg(F.count("*").alias("chunks"), _merge_pieces(segment).alias("piece"))
        .groupBy("paper_id")
        .agg(
            F.sum("chunks").cast("int").alias("chunks"),
            _merge_pieces(F.col("piece")).alias("piece"),
        )
    )
    text = F.when(F.col("piece.start") == 0, F.col("piece.text"))
    return papers.select(
        "paper_id",
        "chunks",
        text.isNotNull().alias("restorable"),
        text.alias("restored_text"),
    )


def _merge_pieces(segment: Column) -> Column:
    """Merge segments into one with the same schema. Any gap, overlap mismatch or null text makes its text null."""

    def merge_sorted(segments: Column) -> Column:
        last_index = F.array_size(segments) - 1
        preceding = F.slice(segments, 1, last_index)
        following = F.slice(segments, 2, last_index)
        is_valid = (
            (preceding["end"] == following["start"])
            & (preceding["closing"] == following["opening"])
            & F.forall(segments, lambda x: x["text"].isNotNull())
        )
        return F.struct(
            segments[0]["start"].alias("start"),
            segments[last_index]["end"].alias("end"),
            segments[0]["opening"].alias("opening"),
            segments[last_index]["closing"].alias("closing"),
            F.when(
                is_valid, F.array_join(F.array_remove(segments["text"], ""), " ")
            ).alias("text"),
        )

    return bind_once(F.sort_array(F.collect_list(segment)), merge_sorted)
