"""Named queries and pipeline stages over a corpus directory with documents, labels, benchmark and embeddings tables.

Queries take (spark, data_dir) and stages take (spark, docs, data_dir). Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.llm import stages
from foliolake.llm.decontamination import find_contamination
from foliolake.llm.hash_forest import find_nearest_neighbours
from foliolake.llm.jaccard_join import jaccard_join
from foliolake.llm.language_id import fit_language_model
from foliolake.llm.layout import compact_partitions
from foliolake.llm.pieces import PieceCodec
from foliolake.llm.pii import fit_pii_model
from foliolake.llm.quality import QualityModel, fit_quality_model
from foliolake.llm.recompression import remove_repeated_words
from foliolake.llm.suffix_dedup import remove_repeated_bytes
from foliolake.llm.texts import sanitize_text
from foliolake.llm.token_counts import token_count

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
PATTERN_KINDS = ("email", "ip", "card", "phone")


def _with_compacted_output(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Apply `compact_partitions` to the result of a query that returns a few small values per document."""

    @wraps(query)
    def wrapper(
        spark: SparkSession, data_dir: str, *args: str, **kwargs: str
    ) -> DataFrame:
        return compact_partitions(
            query(spark, data_dir, *args, **kwargs),
            _read_table(spark, data_dir, "documents"),
        )

    return wrapper


@_with_compacted_output
def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remainder."""
    return remove_repeated_bytes(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


@_with_compacted_output
def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    scored = docs.select("doc_id", held_out.alias("held_out"), prediction.alias("best"))
    return scored.select(
        "doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matching items and the top-matching item."""
    docs = _read_table(spark, data_dir, "documents")
    pairs = find_contamination(docs, _read_table(spark, data_dir, "benchmark"))
    overlaps = pairs.groupBy(F.col("doc_id").alias("hit_id")).agg(
        F.count("*").alias("n_items"),
        F.sum("n_windows").alias("n_windows"),
        F.min_by("item_id", F.struct(-F.col("n_windows"), "item_id")).alias("item_id"),
        F.min("substitutions").alias("substitutions"),
    )
    joined = docs.select("doc_id").join(
        overlaps, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left"
    )
    flagged = joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *overlaps.columns[1:],
    )
    return flagged.fillna(0, ["n_items", "n_windows"])


@_with_compacted_output
def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by previously seen 20-word sequences, and hash the remainder."""
    deduplicated = remove_repeated_words(_read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


@_with_compacted_output
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a third of the documents from training."""
    docs = _read_table(spark, data_dir, "documents")
    score = _train_quality_model(spark, docs, data_dir).assess("text")["score"]
    scored = docs.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= stages.MIN_QUALITY_SCORE).cast("int")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(_read_table(spark, data_dir, "documents"))


@_with_compacted_output
def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's PII pattern matches, plus all its spans as 'kind:start:end'."""
    docs = _read_table(spark, data_dir, "documents")
    detections = docs.select("doc_id", fit_pii_model(docs).find("text").alias("found"))
    matches = F.filter("found", lambda span: span["by_pattern"])

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(matches), 256)
    spans = format_spans(F.col("found"))
    return detections.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest.alias("base_sha256"),
        spans.alias("spans"),
    )


@_with_compacted_output
def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    encoded = encoding_stage(
        spark, _read_table(spark, data_dir, "documents"), data_dir, tokenizer_dir
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


@_with_compacted_output
def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the `CONTEXT_TOKENS` context window."""
    counts = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        token_count(
            spark, "text", _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER)
        ).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. See `stages.filter_by_quality`."""
    return stages.filter_by_quality(docs, _train_quality_model(spark, docs, data_dir))


def near_duplicate_stage(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. See `stages.drop_near_duplicates`."""
    return stages.drop_near_duplicates(docs)


def decontamination_stage(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop the documents that overlap the benchmark. See `stages.drop_contaminated`."""
    return stages.drop_contaminated(docs, _read_table(spark, data_dir, "benchmark"))


def redaction_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders. See `stages.redact`."""
    return stages.redact(docs, fit_pii_model(docs))


def encoding_stage(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode texts as SentencePiece token ids. See `stages.encode`."""
    return stages.encode(
        docs, PieceCodec(_resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL))
    )


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row's id hashes to ``fold``, where ``of`` is the number of folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    return fit_quality_model(
        docs, _read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
