"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def run_timestamp(run_at: datetime | None = None) -> Column:
    """Return the run timestamp (default: now) as a literal, so retried tasks write the same value."""
    return F.lit(run_at or datetime.now(UTC))


def period_number(instant: Column, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def period_start(instant: Column, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its period, such as a UTC minute, hour or day."""
    return F.timestamp_seconds(period_number(instant, period_seconds) * period_seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def add_seconds(instant: Column, seconds: int) -> Column:
    """Add elapsed seconds to the timestamp, unaffected by daylight saving time transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * 1_000_000)
