"""Full-text search over chunks using an inverted index and BM25 (Robertson and Zaragoza, 2009)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolake.functions.binding import bind_once, with_non_inlined_column
from foliolake.operators.latest import CHUNK_KEY
from foliolake.operators.skew import broadcast_if_small
from foliolake.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75
# Number of term shards. Postings are stored sorted by shard so that a search can skip most of them.
TERM_SHARDS = 4_096


def terms(text: Column) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters, marks and numbers."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), lambda token: F.lower(token)
    )


def _term_shard(term_col: str) -> Column:
    return F.pmod(F.hash(term_col), F.lit(TERM_SHARDS))


def postings(chunks: DataFrame) -> DataFrame:
    """Return one row per chunk and distinct term: shard, term, chunk key, ``occurrences`` and chunk ``length``.

    Term frequencies are computed by run-length encoding each row's sorted terms, which avoids a shuffle.
    """
    sorted_terms = F.col("terms")
    length = F.array_size("terms")
    run_bounds = F.filter(
        F.sequence(F.lit(0), length),
        lambda i: ~F.get(sorted_terms, i).eqNullSafe(F.get(sorted_terms, i - 1)),
    )

    def encode_runs(bounds: Column) -> Column:
        def encode_run(start: Column, index: Column) -> Column:
            return F.struct(
                sorted_terms[start].alias("term"),
                (bounds[index + 1] - start).alias("occurrences"),
            )

        return F.transform(F.slice(bounds, 1, F.array_size(bounds) - 1), encode_run)

    tokenized_df = with_non_inlined_column(
        chunks, "terms", F.sort_array(terms(F.col("chunk_text")))
    ).filter(length > 0)
    term_counts = tokenized_df.select(
        *CHUNK_KEY, length.alias("length"), F.inline(bind_once(run_bounds, encode_runs))
    )
    return term_counts.withColumn("shard", _term_shard("term"))


def compute_document_frequencies(postings_df: DataFrame) -> DataFrame:
    """Count the ``chunks`` that contain each term, given the output of `postings`."""
    return postings_df.groupBy("shard", "term").agg(F.count("*").alias("chunks"))


def totals(chunks: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Return one row with the number of ``chunks`` that contain terms and their total number of ``terms``."""
    has_terms = F.col("chunk_text").rlike(TERM_PATTERN)
    total_terms = postings_df.agg(F.sum("occurrences")).scalar().alias("terms")
    return chunks.agg(F.count_if(has_terms).alias("chunks")).select(
        "chunks", total_terms
    )


def rank_chunks_bm25(
    questions: DataFrame,
    postings_df: DataFrame,
    doc_frequencies: DataFrame,
    n_chunks: int,
    n_terms: int,
    k: int,
) -> DataFrame:
    """Return question_id, hit_rank, chunk key and BM25 score for the top ``k`` chunks per question.

    Stop words are not removed. Scores are compared to nine decimal places, with ties broken by chunk key.
    """
    distinct_terms = F.array_distinct(terms(F.col("question")))
    query_terms = materialize(
        questions.select("question_id", F.explode(distinct_terms).alias("term"))
    )
    shard_filter = F.col("shard").isin(
        [
            shard
            for (shard,) in query_terms.select(_term_shard("term")).distinct().collect()
        ]
    )
    idf = F.log(1 + (n_chunks - F.col("chunks") + 0.5) / (F.col("chunks") + 0.5))
    matched_terms = query_terms.join(doc_frequencies.filter(shard_filter), "term")
    term_weights = materialize(
        matched_terms.select("question_id", "term", idf.alias("rarity"))
    )

    term_frequency = F.col("occurrences")
    relative_length = F.col("length") / (max(n_terms, 1) / max(n_chunks, 1))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    term_score = (
        F.col("rarity")
        * (BM25_K1 + 1)
        * term_frequency
        / (term_frequency + length_norm)
    )
    matches = postings_df.filter(shard_filter).join(
        broadcast_if_small(term_weights), "term"
    )
    scores = matches.groupBy("question_id", *CHUNK_KEY).agg(
        F.sum(term_score).alias("score")
    )
    rank_window = Window.partitionBy("question_id").orderBy(
        F.round("score", 9).desc(), *CHUNK_KEY
    )
    return scores.withColumn("hit_rank", F.row_number().over(rank_window)).filter(
        F.col("hit_rank") <= k
    )
