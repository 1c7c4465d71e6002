"""Streaming jobs that process message deliveries from the span subscription."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foliolake.functions.binding import with_non_inlined_column
from foliolake.functions.identifiers import row_digest
from foliolake.functions.spans import Subscription, parse_span
from foliolake.functions.times import HOUR, period_start, utc_date
from foliolake.operators.messages import (
    Handler,
    dead_letter,
    deciding_routes,
    get_first_deliveries,
    route_messages,
)
from foliolake.operators.skew import deduplicate_within_batches
from foliolake.reports.storage import LANDING_PREFIX
from foliolake.sources.keyed import KeyedTable
from foliolake.sources.lake import Lake
from foliolake.streaming.sinks import StreamConfig

LANDING_SCHEMA = "message_id bigint, publisher string, publish_time timestamp, payload string, publish_date date"


def landed_messages(lake: Lake) -> DataFrame:
    """Read the messages written by `land_messages`."""
    return lake.spark.read.schema(LANDING_SCHEMA).parquet(
        f"{lake.root}/{LANDING_PREFIX}"
    )


def land_messages(
    deliveries: DataFrame,
    lake: Lake,
    schedule: StreamConfig,
    horizon: str | None = None,
) -> StreamingQuery:
    """Write deduplicated messages to the landing zone, partitioned by publish date. Payloads are not parsed.

    The state store holds a digest of each message rather than its payload, indefinitely by default. If the
    subscription has a retention period, such as '7 days', pass it as ``horizon`` to set a watermark:
    older messages are then evicted from state, and dropped if they still arrive.
    """
    digest = row_digest(
        F.col("publisher"), F.unix_micros("publish_time"), F.sha2("payload", 256)
    )
    messages = deliveries.select(
        "message_id",
        "publisher",
        "publish_time",
        "payload",
        F.unhex(digest).alias("digest"),
    )
    dedup_keys = ["message_id", "digest"]
    batch_deduplicated = deduplicate_within_batches(messages, dedup_keys)
    if horizon:
        new_messages = batch_deduplicated.withWatermark(
            "publish_time", horizon
        ).dropDuplicates([*dedup_keys, "publish_time"])
    else:
        new_messages = batch_deduplicated.dropDuplicates(dedup_keys)
    output_df = new_messages.drop("digest").withColumn(
        "publish_date", utc_date(F.col("publish_time"))
    )
    writer = output_df.writeStream.format("parquet").partitionBy("publish_date")
    return schedule.start(
        lake.spark, writer.option("path", f"{lake.root}/{LANDING_PREFIX}")
    )


def get_routed_messages_table(lake: Lake) -> KeyedTable:
    """Return the output table of `route_deliveries` or `consume_messages`, split by route: ``read("dead_letter")``."""
    schema = "message_id bigint NOT NULL, route string NOT NULL, attempts int NOT NULL, payload string, error string"
    return lake.keyed_table("spans/routed", schema, ["message_id"], split_by="route")


def route_deliveries(
    deliveries: DataFrame,
    lake: Lake,
    schedule: StreamConfig,
    subscription: Subscription = Subscription(),
) -> StreamingQuery:
    """Route each message to the main, dead-letter or pending output.

    Each batch's route for a message is merged with the stored route by precedence. This keeps the stream
    stateless and lets a late successful delivery move a message out of the dead-letter output.
    """
    routes_table = get_routed_messages_table(lake)

    def route_batch(batch_df: DataFrame, _: str) -> None:
        routes_table.upsert(
            route_messages(batch_df, subscription).withColumn("error", F.lit(None)),
            choose=deciding_routes,
        )

    return schedule.each_batch(deliveries, route_batch)


def consume_messages(
    deliveries: DataFrame,
    lake: Lake,
    schedule: StreamConfig,
    handler: Handler,
    subscription: Subscription = Subscription(),
) -> StreamingQuery:
    """Process each message with ``handler`` and dead-letter those that fail repeatedly.

    Delivery is at-least-once, so the handler must be idempotent.
    """
    routes_table = get_routed_messages_table(lake)

    def consume_batch(batch_df: DataFrame, _: str) -> None:
        routes_table.upsert(
            dead_letter(get_first_deliveries(batch_df), handler, subscription),
            choose=deciding_routes,
        )

    return schedule.each_batch(deliveries, consume_batch)


def get_hourly_traffic_table(lake: Lake) -> KeyedTable:
    """Return the output table of `track_traffic`."""
    schema = (
        "publisher string NOT NULL, hour_start timestamp NOT NULL, deliveries bigint, redeliveries bigint, "
        "missed_deadline bigint, payload_bytes bigint"
    )
    return lake.keyed_table("spans/traffic", schema, ["publisher", "hour_start"])


def track_traffic(
    deliveries: DataFrame,
    lake: Lake,
    schedule: StreamConfig,
    subscription: Subscription = Subscription(),
) -> StreamingQuery:
    """Count distinct deliveries, redeliveries, missed deadlines and bytes per publisher and hour."""
    dedup_keys = ["message_id", "delivery_attempt"]
    delivery_metrics = deliveries.select(
        *dedup_keys,
        F.coalesce("publisher", F.lit("")).alias("publisher"),
        period_start(F.col("publish_time"), HOUR).alias("hour_start"),
        subscription.succeeded().alias("succeeded"),
        F.coalesce(F.octet_length("payload"), F.lit(0)).alias("bytes"),
    )
    hourly_traffic = (
        deduplicate_within_batches(delivery_metrics, dedup_keys)
        .dropDuplicates(dedup_keys)
        .groupBy("publisher", "hour_start")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("delivery_attempt") > 1).alias("redeliveries"),
            F.count_if(~F.col("succeeded")).alias("missed_deadline"),
            F.sum("bytes").alias("payload_bytes"),
        )
    )
    return schedule.keep_current(hourly_traffic, get_hourly_traffic_table(lake))


def get_trace_summaries_table(lake: Lake) -> KeyedTable:
    """Return the output table of `track_traces`."""
    schema = (
        "trace_id string NOT NULL, spans bigint, error_spans bigint, start_us bigint, end_us bigint, "
        "has_root boolean"
    )
    return lake.keyed_table("spans/traces", schema, ["trace_id"])


def track_traces(
    deliveries: DataFrame, lake: Lake, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain one summary row per trace, aggregated over all valid payloads.

    Distinct counts come from deduplicated 'exists' and 'failed' facts, so the state store holds a small row per
    fact instead of a set per trace. The timestamps and root flag are unaffected by duplicates and skip deduplication.
    """
    parsed = with_non_inlined_column(deliveries, "span", parse_span(F.col("payload")))
    spans = parsed.filter(F.col("span").isNotNull()).select("span.*")
    fact_types = F.array_compact(
        F.array(F.lit("exists"), F.when(F.col("status") == "error", "failed"))
    )
    span_facts = spans.select(
        "trace_id", "span_id", F.explode(fact_types).alias("fact")
    )
    span_bounds = spans.select(
        "trace_id",
        "start_us",
        "end_us",
        F.col("parent_span_id").isNull().alias("is_root"),
    )
    trace_summaries = (
        deduplicate_within_batches(span_facts, span_facts.columns)
        .dropDuplicates()
        .unionByName(span_bounds, allowMissingColumns=True)
        .groupBy("trace_id")
        .agg(
            F.count_if(F.col("fact") == "exists").alias("spans"),
            F.count_if(F.col("fact") == "failed").alias("error_spans"),
            F.min("start_us").alias("start_us"),
            F.max("end_us").alias("end_us"),
            F.bool_or("is_root").alias("has_root"),
        )
    )
    return schedule.keep_current(trace_summaries, get_trace_summaries_table(lake))
