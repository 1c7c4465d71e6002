"""Match recorded embedding service responses to their request batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.functions.binding import bind_once, with_non_inlined_column
from foliolake.functions.chunks import Chunking
from foliolake.functions.strict_json import parse_json_object
from foliolake.functions.vectors import DIMENSION, is_finite_vector
from foliolake.operators.chunking import chunk_batches, with_chunks
from foliolake.operators.retry import EMBEDDING_RETRY
from foliolake.scratch import materialize
from foliolake.sources.http import OK

EMBEDDED = "embedded"

_RESPONSE_KEY = ["paper_id", "attempt", "batch_offset"]


def parse_response_vectors(body: Column, dimension: int = DIMENSION) -> Column:
    """Parse a response body's vectors in order. Return null if the body is malformed or any vector is invalid."""
    vectors = parse_json_object(body, "data array<struct<embedding: array<double>>>")[
        "data"
    ]["embedding"]
    return bind_once(
        vectors,
        lambda parsed: F.when(
            F.forall(parsed, lambda v: is_finite_vector(v, dimension)), parsed
        ),
    )


def parse_responses(
    responses: DataFrame,
    max_attempts: int = EMBEDDING_RETRY.tries,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Parse responses within the attempt limit, setting ``vectors`` and their count (``size``) for valid ones."""
    valid_vectors = F.when(
        F.col("status_code") == OK, parse_response_vectors(F.col("body"), dimension)
    )
    parsed = with_non_inlined_column(
        responses.filter(F.col("attempt").between(1, max_attempts)),
        "vectors",
        valid_vectors,
    )
    return parsed.select(
        *_RESPONSE_KEY, "status_code", F.array_size("vectors").alias("size"), "vectors"
    )


def match_batches_to_responses(
    papers: DataFrame,
    responses: DataFrame,
    chunking: Chunking = Chunking(),
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return one row per batch, with its ``chunks`` and the ``vectors`` of the paper's first successful ``attempt``.

    A paper with no fully successful attempt yields one row with the outcome as its ``error``. The attempt is
    selected using only sizes and status codes, so no row ever holds more than one batch of vectors.
    """
    batches = materialize(chunk_batches(with_chunks(papers, chunking)))
    parsed = materialize(parse_responses(responses, dimension=dimension))
    error = F.nullif(F.col("outcome"), F.lit(EMBEDDED)).alias("error")
    outcomes = resolve_paper_outcomes(batches, parsed).select(
        "paper_id", F.col("attempts").alias("attempt"), error
    )
    output_batches = batches.join(materialize(outcomes), "paper_id").filter(
        "error IS NULL OR batch_offset = 0"
    )
    valid_responses = (
        parsed.filter(F.col("size").isNotNull())
        .select(*_RESPONSE_KEY, "vectors")
        .dropDuplicates(_RESPONSE_KEY)
    )
    return output_batches.join(valid_responses, _RESPONSE_KEY, "left").drop(
        "batch_size"
    )


def resolve_paper_outcomes(
    batches: DataFrame, responses: DataFrame, max_attempts: int = EMBEDDING_RETRY.tries
) -> DataFrame:
    """Find each paper's first attempt, if any, in which every batch succeeded, given `parse_responses` output.

    Returns paper_id, batches, attempts, outcome and failed_offset. The outcome is 'embedded' or the failure
    reason of the last recorded attempt: 'no_reply', 'timeout', 'http_error' or 'bad_body'.
    """
    attempts = range(1, max_attempts + 1)
    is_expected_batch = F.col("batch_size").isNotNull()
    aggregates = [
        F.count("batch_size").cast("int").alias("batches"),
        F.coalesce(F.max("last_attempt"), F.lit(0)).alias("last_attempt"),
        F.array(
            *(
                F.min(F.when(is_expected_batch, _attempt_failure(attempt)))
                for attempt in attempts
            )
        ).alias("first_faults"),
    ]
    first_failures = F.col("first_faults")
    successful_attempt = F.coalesce(
        *(F.when(first_failures[attempt - 1].isNull(), attempt) for attempt in attempts)
    )
    failure = F.when(
        successful_attempt.isNull(),
        first_failures[F.greatest(F.col("last_attempt") - 1, F.lit(0))],
    )
    outcome_cols = [
        F.coalesce(successful_attempt, "last_attempt").alias("attempts"),
        F.coalesce(failure["outcome"], F.lit(EMBEDDED)).alias("outcome"),
        failure["batch_offset"].alias("failed_offset"),
    ]
    joined = batches.join(
        _pivot_attempts_by_batch(responses, attempts),
        ["paper_id", "batch_offset"],
        "full",
    )
    papers = joined.groupBy("paper_id").agg(*aggregates).filter(F.col("batches") > 0)
    return papers.select("paper_id", "batches", *outcome_cols)


def _pivot_attempts_by_batch(responses: DataFrame, attempts: range) -> DataFrame:
    """Pivot to one row per batch, with a ``replies`` array holding each attempt's status code and size."""
    response = F.struct("status_code", "size")
    responses_by_attempt = F.array(
        *(F.any_value(F.when(F.col("attempt") == n, response), True) for n in attempts)
    )
    batches = responses.groupBy("paper_id", "batch_offset")
    return batches.agg(
        F.max("attempt").alias("last_attempt"), responses_by_attempt.alias("replies")
    )


def _attempt_failure(attempt: int) -> Column:
    """Return (batch_offset, outcome) if the batch has no valid response for this attempt, otherwise null."""
    response = F.col("replies")[attempt - 1]
    outcome = (
        F.when(response.isNull(), "no_reply")
        .when(response["status_code"].isNull(), "timeout")
        .when(response["status_code"] != OK, "http_error")
        .otherwise("bad_body")
    )
    is_valid = response["size"].eqNullSafe(F.col("batch_size"))
    return F.when(~is_valid, F.struct("batch_offset", outcome.alias("outcome")))
