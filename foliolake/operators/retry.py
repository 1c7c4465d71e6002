"""Call external services from Spark tasks, with retries and per-row error isolation."""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts, including the first, and the delay between them in seconds."""

    tries: int = 1
    delay: float = 0.0

    def __post_init__(self) -> None:
        if self.tries < 1 or self.delay < 0:
            raise ValueError(f"Need at least one try and no negative delay, got {self}")


# Retry policies for the four types of external call.
SEARCH_RETRY = RetryPolicy(tries=4, delay=10)
DOWNLOAD_RETRY = RetryPolicy(tries=4, delay=10)
STORAGE_RETRY = RetryPolicy(tries=3, delay=5)
EMBEDDING_RETRY = RetryPolicy(tries=4, delay=15)


class AttemptError(Exception):
    """Raised when a failed attempt still has a value to report, such as the status of a rejected request."""

    def __init__(self, message: str, value: Any = None) -> None:
        super().__init__(message)
        self.value = value


class RetryOutcome(NamedTuple):
    """The final result for one item after any retries. ``error`` is None on success."""

    position: int
    attempts: int
    value: Any
    error: str | None


def format_error(exc: Exception) -> str:
    """Format an exception for an error column."""
    return f"{type(exc).__name__}: {exc}"


def call_with_retries(
    func: Callable[[int], Any],
    positions: Iterable[int],
    policy: RetryPolicy,
    final: tuple[type[Exception], ...] = (),
    first_attempt: int = 1,
) -> Iterator[RetryOutcome]:
    """Call ``func`` per position until it succeeds, raises a non-retryable (``final``) error or exhausts its attempts.

    Each round attempts all pending items before retrying the failures, so they share one delay.
    """
    pending = list(positions)
    for attempt in range(first_attempt, policy.tries + 1):
        if pending and attempt > 1:
            time.sleep(policy.delay)
        current_round, pending = pending, []
        for position in current_round:
            try:
                outcome = RetryOutcome(position, attempt, func(position), None)
            except Exception as exc:
                if attempt < policy.tries and not isinstance(exc, final):
                    pending.append(position)
                    continue
                value = exc.value if isinstance(exc, AttemptError) else None
                outcome = RetryOutcome(position, attempt, value, format_error(exc))
            yield outcome


def map_rows_with_retry(
    df: DataFrame,
    func: Callable[..., Any],
    input_cols: Sequence[str],
    value_type: str,
    policy: RetryPolicy = RetryPolicy(),
    final: tuple[type[Exception], ...] = (),
    drop: Sequence[str] = (),
    rows_in_flight: int = 64,
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` with retries, adding attempts, value and error columns.

    Each input row is returned exactly once, without the columns in ``drop``. Values may be entire documents,
    so they are emitted in batches of ``rows_in_flight``. Spark may rerun a task, so ``func`` must be
    idempotent.
    """
    passthrough_fields = [field for field in df.schema if field.name not in drop]
    passthrough_cols = [field.name for field in passthrough_fields]
    return_type = DataType.fromDDL(value_type)
    schema = (
        StructType(passthrough_fields)
        .add("attempts", "integer")
        .add("value", return_type)
        .add("error", "string")
    )
    output_cols = schema.names
    arrow_type = to_arrow_type(return_type)

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        inputs = list(zip(*(batch[name].to_pylist() for name in input_cols)))
        outcomes = call_with_retries(
            lambda row_index: func(*inputs[row_index]),
            range(len(inputs)),
            policy,
            final,
        )
        for outcome_batch in batched(outcomes, rows_in_flight):
            positions, attempts, values, errors = zip(*outcome_batch)
            result_arrays = [
                pa.array(attempts, pa.int32()),
                pa.array(values, arrow_type),
                pa.array(errors, pa.string()),
            ]
            yield pa.record_batch(
                [
                    *batch.select(passthrough_cols).take(list(positions)).columns,
                    *result_arrays,
                ],
                output_cols,
            )

    return df.mapInArrow(
        lambda batches: (
            output for batch in batches for output in process_batch(batch)
        ),
        schema,
    )
