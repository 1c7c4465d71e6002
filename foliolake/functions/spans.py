"""Span subscription delivery policy and span payload validation."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliolake.functions.binding import bind_once
from foliolake.functions.strict_json import json_string_or_null, parse_json_object
from foliolake.functions.times import add_seconds

_TEXT_FIELDS = ("trace_id", "span_id", "parent_span_id", "name", "status")
_TIME_FIELDS = ("start_us", "end_us")


@dataclass(frozen=True)
class Subscription:
    """Delivery policy: the acknowledgement deadline and the maximum delivery attempts per message."""

    ack_deadline_seconds: int = 60
    max_deliveries: int = 5

    def deadline(self) -> Column:
        """Return a delivery's acknowledgement deadline (inclusive)."""
        return add_seconds(F.col("delivered_at"), self.ack_deadline_seconds)

    def succeeded(self) -> Column:
        """Return whether a delivery was acknowledged by its deadline. Never null."""
        return F.coalesce(F.col("acked_at") <= self.deadline(), F.lit(False))


def parse_span(payload: Column) -> Column:
    """Parse a payload into a span struct, or return null if it is not a valid span.

    A valid payload is a single JSON object with non-empty strings trace_id and span_id, and unsigned
    integers start_us <= end_us. parent_span_id, name and status are null unless they are strings.
    """
    time_fields = [f"{name} bigint" for name in _TIME_FIELDS]

    def build_span(record: Column) -> Column:
        # '-0' parses as 0, so reparse it as '-1' to detect the sign. Only spans that start at 0 need this check.
        reparsed = parse_json_object(
            F.replace(payload, F.lit("-0"), F.lit("-1")), *time_fields
        )
        is_unsigned = F.when(
            record["start_us"] == 0, bind_once(reparsed, _in_order)
        ).otherwise(True)
        text_columns = [
            json_string_or_null(record[name], payload, name).alias(name)
            for name in _TEXT_FIELDS
        ]
        return F.when(
            is_unsigned,
            F.struct(
                *text_columns, *(record[name].alias(name) for name in _TIME_FIELDS)
            ),
        )

    def validate_span(span: Column) -> Column:
        return F.when(
            (span["trace_id"] != "") & (span["span_id"] != "") & _in_order(span), span
        )

    parsed = parse_json_object(
        payload, *(f"{name} string" for name in _TEXT_FIELDS), *time_fields
    )
    return bind_once(bind_once(parsed, build_span), validate_span)


def _in_order(times: Column) -> Column:
    return times["start_us"].between(0, times["end_us"])
