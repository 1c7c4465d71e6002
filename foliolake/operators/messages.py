"""From the deliveries of the span subscription to routed messages and typed spans."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.functions.binding import with_non_inlined_column
from foliolake.functions.spans import Subscription, parse_span
from foliolake.functions.strict_json import parse_json_object
from foliolake.operators.latest import latest
from foliolake.operators.retry import RetryPolicy, map_rows_with_retry

MAIN = "main"
DEAD_LETTER = "dead_letter"
PENDING = "pending"
ROUTES = (MAIN, DEAD_LETTER, PENDING)

REPLAY = "replay"

# A consumer of payloads. It acknowledges a delivery by returning and refuses it by raising.
Handler = Callable[[str | None], object]


def delivery_precedence(route: Column, attempts: Column) -> Column:
    """Ranks a message's deliveries: its earliest success decides, and without one its latest failure."""
    return F.when(route == MAIN, F.lit(2**32) - attempts).otherwise(attempts)


def route_messages(
    deliveries: DataFrame, subscription: Subscription = Subscription()
) -> DataFrame:
    """One row per message with a delivery that counts: its route and the facts of the deciding delivery.

    The route is 'main' once a delivery is acknowledged in time, 'dead_letter' once the last allowed one
    has failed, and otherwise 'pending'. finished_at is when the message left the subscription, and
    ever_acked also covers late acknowledgements. Each fact is its own aggregate, so a caller pays only
    for those that it selects.
    """
    attempt = F.col("delivery_attempt")
    last = subscription.max_deliveries
    route = (
        F.when(subscription.succeeded(), MAIN)
        .when(attempt == last, DEAD_LETTER)
        .otherwise(PENDING)
    )
    ranked = deliveries.withColumns(
        {
            "succeeded": subscription.succeeded(),
            "attempts": attempt,
            "finished_at": F.when(route == MAIN, F.col("acked_at")).when(
                attempt == last, subscription.deadline()
            ),
            "rank": F.when(
                attempt.between(1, last), delivery_precedence(route, attempt)
            ),
        }
    )
    facts = (
        "succeeded",
        "attempts",
        "publisher",
        "publish_time",
        "finished_at",
        "payload",
    )
    messages = ranked.groupBy("message_id").agg(
        *(F.max_by(fact, "rank").alias(fact) for fact in facts),
        F.bool_or(F.col("acked_at").isNotNull()).alias("ever_acked"),
    )
    decided = (
        F.when(F.col("succeeded"), MAIN)
        .when(F.col("attempts") == last, DEAD_LETTER)
        .otherwise(PENDING)
    )
    return (
        messages.filter(F.col("attempts").isNotNull())
        .withColumn("route", decided)
        .drop("succeeded")
    )


def deciding_routes(routes: DataFrame) -> DataFrame:
    """Of the routes that several batches found for each message, the one whose delivery decides."""
    best = F.max_by(
        F.struct("*"), delivery_precedence(F.col("route"), F.col("attempts"))
    )
    return routes.groupBy("message_id").agg(best.alias("best")).select("best.*")


def dead_letter(
    messages: DataFrame, handler: Handler, subscription: Subscription = Subscription()
) -> DataFrame:
    """Deliver each payload until the handler takes it or the deliveries run out; adds attempts, error, route."""

    def deliver(payload: str | None) -> None:
        handler(payload)

    handled = map_rows_with_retry(
        messages,
        deliver,
        ["payload"],
        "boolean",
        RetryPolicy(subscription.max_deliveries),
    )
    return handled.drop("value").withColumn(
        "route", F.when(F.col("error").isNull(), MAIN).otherwise(DEAD_LETTER)
    )


def triage_dead_letters(
    deliveries: DataFrame, subscription: Subscription = Subscription()
) -> DataFrame:
    """Give each dead letter a verdict: 'empty', 'malformed', 'invalid', 'handled' or 'replay'."""
    payload = F.col("payload")
    # Only a last delivery can become a dead letter, so no other payload needs to be shuffled.
    last_payload = F.when(
        F.col("delivery_attempt") == subscription.max_deliveries, payload
    )
    messages = route_messages(
        deliveries.withColumn("payload", last_payload), subscription
    )
    verdict = (
        F.when(payload.isNull() | (payload == ""), "empty")
        .when(parse_json_object(payload).isNull(), "malformed")
        .when(parse_span(payload).isNull(), "invalid")
        .when(F.col("ever_acked"), "handled")
        .otherwise(REPLAY)
    )
    return messages.filter(F.col("route") == DEAD_LETTER).select(
        "message_id",
        "publisher",
        "payload",
        F.col("finished_at").alias("dead_at"),
        verdict.alias("verdict"),
    )


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each message's publisher, publish_time and payload, as its first recorded delivery has them."""
    first = F.min_by(
        F.struct("publisher", "publish_time", "payload"), "delivery_attempt"
    )
    return (
        deliveries.groupBy("message_id")
        .agg(first.alias("first"))
        .select("message_id", "first.*")
    )


def parse_message_spans(deliveries: DataFrame) -> DataFrame:
    """One row per message, from its first delivery: its span, or a null trace_id and the bad payload."""
    return with_non_inlined_column(
        get_first_deliveries(deliveries), "span", parse_span(F.col("payload"))
    ).select(
        "span.trace_id",
        "span.span_id",
        "span.parent_span_id",
        "span.name",
        "span.status",
        "span.start_us",
        (F.col("span.end_us") - F.col("span.start_us")).alias("duration_us"),
        "publisher",
        "message_id",
        "publish_time",
        F.when(F.col("span").isNull(), F.col("payload")).alias("payload"),
    )


def get_latest_spans(messages: DataFrame) -> DataFrame:
    """From `message_spans`, the last published message of each span, and each invalid message once."""
    keys = ["trace_id", "span_id", "invalid_message"]
    recency = ["publish_time", "message_id"]
    others = [name for name in messages.columns if name not in (*keys, *recency)]
    keyed = messages.withColumn(
        "invalid_message", F.when(F.col("trace_id").isNull(), F.col("message_id"))
    )
    return latest(keyed, keys, [*recency, *others]).select(messages.columns)
