"""Embedding cost reports: billed usage, redundant work and estimates for alternative chunking configs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolake.functions.chunks import Chunking
from foliolake.functions.strict_json import parse_json_object
from foliolake.functions.text import word_count
from foliolake.functions.times import utc_date
from foliolake.operators.chunking import BATCH_SIZE, with_chunk_counts
from foliolake.operators.latest import get_current_texts
from foliolake.sources.http import OK

TOO_MANY_REQUESTS = 429
COMPARED_SETTINGS = (
    Chunking(200, 40),
    Chunking(200, 0),
    Chunking(100, 20),
    Chunking(400, 80),
)


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def compute_rerun_waste(gold: DataFrame) -> DataFrame:
    """Count the chunks and words embedded per day, and those duplicating text already embedded for the paper.

    Texts are compared by SHA-256, so only digests are shuffled.
    """
    text = F.col("chunk_text")
    chunks = gold.select("paper_id", text, "created_at").dropna()
    daily_texts = chunks.groupBy(
        "paper_id",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        utc_date(F.col("created_at")).alias("run_date"),
    ).agg(F.count("*").alias("rows"), F.max(word_count(text)).alias("length"))
    is_first_day = F.col("run_date") == F.min("run_date").over(
        Window.partitionBy("paper_id", "digest")
    )
    daily_totals = (
        daily_texts.withColumn("repeats", F.col("rows") - is_first_day.cast("int"))
        .groupBy("run_date")
        .agg(
            F.sum("rows").alias("chunks"),
            F.sum(F.col("rows") * F.col("length")).alias("words"),
            F.sum("repeats").alias("repeated_chunks"),
            F.sum(F.col("repeats") * F.col("length")).alias("repeated_words"),
        )
    )
    return daily_totals.withColumn(
        "waste_share", F.try_divide("repeated_words", "words")
    )


def compute_embedding_usage(responses: DataFrame) -> DataFrame:
    """Aggregate embedding requests, errors, billed tokens and retry tokens per day."""
    status = F.col("status_code")
    billed_tokens = parse_json_object(
        F.col("body"), "usage struct<total_tokens: bigint>"
    )["usage"]["total_tokens"]
    requests = responses.select(
        "paper_id",
        "attempt",
        "batch_offset",
        status,
        utc_date(F.col("received_at")).alias("usage_date"),
        F.greatest(F.when(status == OK, billed_tokens), F.lit(0)).alias("tokens"),
    )
    return (
        requests.distinct()
        .groupBy("usage_date")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("paper_id").alias("papers"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(status == TOO_MANY_REQUESTS).alias("throttled"),
            F.count_if(~status.isin(OK, TOO_MANY_REQUESTS)).alias("other_errors"),
            _sum_or_zero("tokens").alias("tokens"),
            _sum_or_zero(F.when(F.col("attempt") > 1, F.col("tokens"))).alias(
                "retry_tokens"
            ),
        )
    )


def estimate_chunking_costs(
    silver: DataFrame,
    configs: Sequence[Chunking] = COMPARED_SETTINGS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Estimate the chunks, words and requests each config needs for the current texts, in a single pass."""
    num_words = F.col("words").cast("long")

    def estimate_cost(config: Chunking) -> Column:
        num_chunks = config.count(num_words)
        words_sent = _sum_or_zero(
            num_words + (num_chunks - 1).cast("long") * config.overlap
        )
        return F.struct(
            F.lit(config.size).alias("chunk_size"),
            F.lit(config.overlap).alias("overlap"),
            F.count("*").alias("papers"),
            _sum_or_zero(num_chunks).alias("chunks"),
            words_sent.alias("words_sent"),
            _sum_or_zero(F.ceil(num_chunks / batch_size)).alias("requests"),
            F.try_divide(words_sent, F.sum(num_words)).alias("overhead"),
        )

    text_lengths = with_chunk_counts(get_current_texts(silver)).filter(num_words > 0)
    return text_lengths.agg(
        F.array(*map(estimate_cost, configs)).alias("costs")
    ).select(F.inline("costs"))
