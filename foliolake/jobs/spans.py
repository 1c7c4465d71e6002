"""Batch jobs that process message deliveries from the span subscription."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.spans import Subscription
from foliolake.operators.messages import (
    REPLAY,
    get_latest_spans,
    parse_message_spans,
    triage_dead_letters,
)
from foliolake.reports.span_profile import compute_time_profile
from foliolake.sources.lake import Lake
from foliolake.sources.tables import Written

SPANS_PATH = "warehouse/spans"
SPANS_SCHEMA = (
    "trace_id string NOT NULL, span_id string NOT NULL, parent_span_id string, name string, status string, "
    "start_us bigint NOT NULL, duration_us bigint NOT NULL, publisher string, message_id bigint NOT NULL, "
    "publish_time timestamp NOT NULL"
)

PROFILE_PATH = "warehouse/span_time_profile"
PROFILE_SCHEMA = (
    "publisher string NOT NULL, name string NOT NULL, spans bigint, error_spans bigint, total_seconds double, "
    "own_seconds double, p95_us bigint"
)

REPLAYS_PATH = "spans/replay"
REPLAYS_SCHEMA = "message_id bigint NOT NULL, publisher string, payload string, dead_at timestamp, verdict string"


def load_spans(lake: Lake, deliveries: DataFrame) -> Written:
    """Upsert messages into the spans table, one row per span. Invalid messages go to its rejects with their payload.

    The most recently published message for each span is kept, so the load is idempotent.
    """
    table = lake.table(SPANS_PATH, SPANS_SCHEMA)
    existing = table.read().unionByName(
        table.rejects().drop("reason"), allowMissingColumns=True
    )
    merged = get_latest_spans(
        parse_message_spans(deliveries).unionByName(existing, allowMissingColumns=True)
    )
    reason = F.when(F.col("trace_id").isNull(), "invalid_payload")
    return table.replace(merged.withColumn("reason", reason), notes=["payload"])


def write_time_profile(lake: Lake) -> Written:
    """Overwrite the per-service time profile using the table written by `load_spans`."""
    return lake.table(PROFILE_PATH, PROFILE_SCHEMA).replace(
        compute_time_profile(lake.table(SPANS_PATH, SPANS_SCHEMA).read())
    )


def sort_dead_letters(
    lake: Lake, deliveries: DataFrame, subscription: Subscription = Subscription()
) -> Written:
    """Overwrite the replay table with replayable dead-letter messages. The rest go to its rejects."""
    triaged = triage_dead_letters(deliveries, subscription)
    reason = F.nullif(F.col("verdict"), F.lit(REPLAY))
    return lake.table(REPLAYS_PATH, REPLAYS_SCHEMA).replace(
        triaged.withColumn("reason", reason)
    )
