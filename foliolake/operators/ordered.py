"""Running aggregates and as-of lookups that never put all rows of a key into one task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foliolake.functions.times import MINUTE, period_number

_BUCKET = "_bucket"


class RunningAggregate(NamedTuple):
    """An aggregate over the rows before or after each row, and how two partial results combine."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """The sum over the earlier rows; 0 for the first."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """The sum over the later rows; 0 for the last."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """The greatest value of the earlier rows. With a struct that starts with the order, it is a lag."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """The least value of the later rows. With a struct that starts with the order, it is a lead."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def _build_exclusive_window(
    partition: Sequence[str], order: Sequence[str], looks_ahead: bool
) -> WindowSpec:
    # Looking ahead sorts backwards: a frame that grows is updated row by row, one that shrinks is not.
    direction = F.desc if looks_ahead else F.asc
    window = Window.partitionBy(*partition).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, in the given order. Keys must not be null.

    ``bucket`` cuts each key's rows into runs and must never decrease along the order. A window runs
    inside each bucket, a second one over the buckets' totals, and the two are combined. So a task holds
    one bucket of a key, or one row for each of its buckets.
    """
    rows = df.withColumn(_BUCKET, bucket)
    part = [*keys, _BUCKET]
    totals = rows.groupBy(*part).agg(
        *(run.aggregate(run.value).alias(name) for name, run in columns.items())
    )
    carried, combined = [], []
    for name, run in columns.items():
        outside = run.aggregate(F.col(name)).over(
            _build_exclusive_window(keys, [_BUCKET], run.looks_ahead)
        )
        inside = run.aggregate(run.value).over(
            _build_exclusive_window(part, order, run.looks_ahead)
        )
        carried.append(outside.alias(f"_carried_{name}"))
        combined.append(run.combine(F.col(f"_carried_{name}"), inside).alias(name))
    return rows.join(totals.select(*part, *carried), part, "left").select(
        *df.columns, *combined
    )


def with_running_aggregates_by_time(
    df: DataFrame, keys: Sequence[str], time: str, **columns: RunningAggregate
) -> DataFrame:
    """`with_running` for rows that are unique in key and time, with a bucket per minute."""
    return with_running_aggregates(
        df, keys, [time], period_number(F.col(time), MINUTE), **columns
    )


def as_of_join(
    probes: DataFrame, facts: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """For each distinct key and time of ``probes``, the ``value`` of the key's latest fact up to that time.

    Facts of one instant yield their greatest value. A null key or time never matches and gives no row.
    Both sides are merged into one timeline, so no probe is ever paired with all facts of its key.
    """
    timeline = (
        probes.select(key, time, F.lit(True).alias("_asked"))
        .unionByName(facts.select(key, time, value), allowMissingColumns=True)
        .filter(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(key, time)
        .agg(F.max("_asked").alias("_asked"), F.max(value).alias(value))
    )
    fact = F.when(F.col(value).isNotNull(), F.struct(time, value))
    resolved = with_running_aggregates_by_time(
        timeline, [key], time, _earlier=max_before(fact)
    ).filter("_asked")
    return resolved.select(
        key, time, F.coalesce(value, F.col("_earlier")[value]).alias(value)
    )
