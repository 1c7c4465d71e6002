"""Pipeline stages that filter or transform a DataFrame of documents (doc_id, text and any other columns)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.llm.decontamination import OverlapSettings, find_contamination
from foliolake.llm.jaccard_join import JoinSettings, jaccard_join
from foliolake.llm.pieces import PieceCodec
from foliolake.llm.pii import PiiModel
from foliolake.llm.quality import QualityModel
from foliolake.operators.skew import broadcast_if_small
from foliolake.scratch import materialize

MIN_QUALITY_SCORE = 0.5


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``. Null and blank texts score 0, so they are dropped by default."""
    return docs.filter(model.assess("text")["score"] >= min_score)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact or near duplicates.

    Rows with no words or a null id are not clustered and are kept. If several rows share a cluster's
    smallest id, the one with the lowest row hash is kept.
    """
    grouped = (
        jaccard_join(docs, settings=settings).filter("n_links > 0").groupBy("doc_id")
    )
    duplicate_ids_df = grouped.agg(
        F.bool_and(F.col("doc_id") != F.col("class_id")).alias("goes"),
        F.count("*").alias("rows"),
    )
    duplicate_ids_df = materialize(duplicate_ids_df.filter("goes OR rows > 1"))
    tied_df = _join_on_doc_id(
        docs, duplicate_ids_df.filter("NOT goes"), "left_semi"
    ).select(F.struct("*").alias("row"))
    canonical_df = tied_df.groupBy("row.doc_id").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return _join_on_doc_id(docs, duplicate_ids_df, "left_anti").union(
        canonical_df.select("row.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop rows that overlap a benchmark item. Rows that share an id, including null, are dropped together."""
    return _join_on_doc_id(
        docs,
        materialize(find_contamination(docs, benchmark, overlap=overlap)),
        "left_anti",
    )


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Redact PII in the text column and recompute ``n_chars`` if that column exists."""
    redacted_df = docs.withColumn("text", model.redact("text"))
    dtypes = dict(docs.dtypes)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast(dtypes["n_chars"]))
        if "n_chars" in dtypes
        else redacted_df
    )


def encode(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Tokenize each document.

    Returns doc_id, n_tokens, SHA-256 digests of the token ids and decoded text, and the ids with their byte spans.
    """
    return docs.select(
        "doc_id", codec.encode("text", round_trip=True).alias("pieces")
    ).select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        _digest(F.col("pieces.ids")).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
        "pieces.ids",
        "pieces.starts",
        "pieces.ends",
    )


def _digest(token_ids: Column) -> Column:
    return F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256)


def _join_on_doc_id(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    ids_df = broadcast_if_small(lookup_df.select("doc_id"))
    return docs.join(ids_df, docs["doc_id"].eqNullSafe(ids_df["doc_id"]), how)
