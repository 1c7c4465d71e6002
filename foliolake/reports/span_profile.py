"""Latency profiles per service and operation, separating self time from time spent in child spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.operators.ordered import max_before, sum_before, with_running_aggregates
from foliolake.operators.skew import salted_join
from foliolake.scratch import materialize

PERCENTILE = 95

_SPAN_KEY = ["trace_id", "span_id"]
_OPERATION_KEY = ["publisher", "name"]
# Number of range buckets: per parent interval when ordering child spans, and per power of two for durations.
_BUCKETS = 64


def compute_child_time(spans: DataFrame) -> DataFrame:
    """Compute the microseconds within each parent span during which at least one child is running.

    Children are ordered by start time, and each contributes only the time past the latest preceding end.
    """
    end_us = F.col("start_us") + F.col("duration_us")
    parents = spans.select(
        *_SPAN_KEY, F.col("start_us").alias("opens"), end_us.alias("closes")
    )
    children = spans.filter(F.col("parent_span_id") != F.col("span_id"))
    children = children.select(
        "trace_id",
        F.col("parent_span_id").alias("span_id"),
        "start_us",
        end_us.alias("end_us"),
    )
    clipped_start = F.greatest("start_us", "opens")
    clipped_end = F.least("end_us", "closes")
    overlapping = salted_join(children, parents, _SPAN_KEY, "inner").filter(
        clipped_start < clipped_end
    )
    intervals = materialize(
        overlapping.groupBy(
            *_SPAN_KEY, "opens", "closes", clipped_start.alias("first")
        ).agg(F.max(clipped_end).alias("last"))
    )

    bucket = F.floor(
        (F.col("first") - F.col("opens"))
        / (F.col("closes") - F.col("opens"))
        * _BUCKETS
    )
    ordered = with_running_aggregates(
        intervals, _SPAN_KEY, ["first"], bucket, reached=max_before(F.col("last"))
    )
    incremental_us = F.greatest(
        F.col("last") - F.greatest("first", "reached"), F.lit(0)
    )
    return ordered.groupBy(*_SPAN_KEY).agg(F.sum(incremental_us).alias("children_us"))


def compute_time_profile(spans: DataFrame) -> DataFrame:
    """Aggregate stored spans by publisher and name: span and error counts, total and self seconds, and p95.

    A null publisher or name is treated as ''. The percentile is exact, using the nearest-rank method.
    """
    normalized = spans.fillna("", _OPERATION_KEY)
    duration = F.col("duration_us")
    spans_with_child_time = normalized.join(
        compute_child_time(spans), _SPAN_KEY, "left"
    )
    operation_stats = spans_with_child_time.groupBy(*_OPERATION_KEY).agg(
        F.count("*").alias("spans"),
        F.count_if(F.col("status") == "error").alias("error_spans"),
        _sum_as_seconds(duration).alias("total_seconds"),
        _sum_as_seconds(duration - F.coalesce("children_us", F.lit(0))).alias(
            "own_seconds"
        ),
    )
    duration_counts = materialize(normalized.groupBy(*_OPERATION_KEY, duration).count())
    bucket = F.floor(F.log2(duration + 1.0) * _BUCKETS)
    ranked = with_running_aggregates(
        duration_counts,
        _OPERATION_KEY,
        ["duration_us"],
        bucket,
        shorter=sum_before(F.col("count")),
    )
    target_rank = F.expr(f"({PERCENTILE} * spans + 99) div 100")
    contains_target_rank = target_rank.between(
        F.col("shorter") + 1, F.col("shorter") + F.col("count")
    )
    profile = ranked.join(materialize(operation_stats), _OPERATION_KEY).filter(
        contains_target_rank
    )
    return profile.select(*operation_stats.columns, duration.alias("p95_us"))


def _sum_as_seconds(microseconds: Column) -> Column:
    """Sum microseconds and convert to seconds. The sum uses decimals to stay exact and avoid overflow."""
    return F.sum(microseconds.cast("decimal(38, 0)")).cast("double") / 1e6
