"""Ingestion health reports built from the audit log."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foliolake.functions.audit import (
    FAILURE_PREFIX,
    failure_cause,
    failure_rate,
    is_failed,
    is_ingested,
    outcome_counts,
)
from foliolake.functions.times import utc_date
from foliolake.operators.feeds import get_discovered_papers
from foliolake.operators.ordered import with_running_aggregates_by_time, min_after
from foliolake.operators.skew import salted_join
from foliolake.scratch import materialize

# A sketch keeps 2**14 hashes (128 KB): exact up to that many papers, and within about 1% beyond.
_SKETCH_BITS = 14


def _with_event_date(audit: DataFrame) -> DataFrame:
    return audit.filter(F.col("timestamp").isNotNull()).withColumn(
        "event_date", utc_date(F.col("timestamp"))
    )


def _trailing_days_window(num_days: int | None = None) -> WindowSpec:
    """Return a window over the last ``num_days`` calendar days, or all preceding days if None.

    The window is unpartitioned, but its input is one row per day regardless of the log's size.
    """
    start = Window.unboundedPreceding if num_days is None else 1 - num_days
    return Window.orderBy(F.unix_date("event_date")).rangeBetween(
        start, Window.currentRow
    )


def compute_daily_health(audit: DataFrame) -> DataFrame:
    """Compute daily counts of events, outcomes, ingested papers and new papers, plus the 7-day failure rate."""
    daily_paper_counts = (
        _with_event_date(audit).groupBy("paper_id", "event_date").agg(*outcome_counts())
    )
    ingestion_date = F.when(
        F.col("paper_id").isNotNull() & (F.col("ingested") > 0), F.col("event_date")
    )
    is_new = ingestion_date == F.min(ingestion_date).over(
        Window.partitionBy("paper_id")
    )
    daily_totals = (
        daily_paper_counts.withColumn("is_new", is_new)
        .groupBy("event_date")
        .agg(
            *(F.sum(name).alias(name) for name in ("events", "ingested", "failed")),
            F.count(ingestion_date).alias("papers"),
            F.count_if("is_new").alias("new_papers"),
        )
    )
    window_7d = _trailing_days_window(7)
    return daily_totals.withColumn(
        "failure_rate_7d",
        failure_rate(
            F.sum("ingested").over(window_7d), F.sum("failed").over(window_7d)
        ),
    )


def summarize_failure_causes(audit: DataFrame) -> DataFrame:
    """Return event, paper and recovered-paper counts per failure cause, with its latest occurrence."""
    failures = (
        audit.filter(F.col("status").startswith(FAILURE_PREFIX))
        .groupBy(failure_cause(F.col("status")).alias("cause"), "paper_id")
        .agg(F.count("*").alias("events"), F.max("timestamp").alias("failed_at"))
    )
    successes = (
        audit.filter(is_ingested())
        .groupBy("paper_id")
        .agg(F.max("timestamp").alias("ingested_at"))
    )
    return (
        salted_join(materialize(failures), successes, ["paper_id"])
        .groupBy("cause")
        .agg(
            F.sum("events").alias("events"),
            F.count("paper_id").alias("papers"),
            F.count_if(F.col("ingested_at") > F.col("failed_at")).alias("recovered"),
            F.max("failed_at").alias("last_seen"),
        )
    )


def find_failure_streaks(audit: DataFrame) -> DataFrame:
    """Find each paper's streaks of consecutive failures by grouping failures on their next success.

    A failure is ordered before a success with the same timestamp.
    """
    outcomes = (
        audit.dropna(subset=["paper_id", "timestamp"])
        .filter(is_ingested() | is_failed())
        .groupBy("paper_id", "timestamp")
        .agg(
            F.bool_or(is_failed()).alias("failed"),
            F.bool_or(is_ingested()).alias("ingested"),
        )
    )
    succeeded_at = F.when(F.col("ingested"), F.col("timestamp"))
    failures = with_running_aggregates_by_time(
        outcomes, ["paper_id"], "timestamp", next_success=min_after(succeeded_at)
    ).filter("failed")
    streaks = failures.groupBy(
        "paper_id", F.coalesce(succeeded_at, "next_success").alias("recovered_at")
    ).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("last_failed_at"),
        F.count("*").alias("failures"),
    )
    return streaks.select(
        "paper_id", "started_at", "last_failed_at", "failures", "recovered_at"
    )


def daily_paper_sketches(audit: DataFrame) -> DataFrame:
    """Return the daily count of successful events and a bounded-size ``sketch`` of their paper IDs.

    A theta sketch keeps the smallest hashes, so it is unaffected by input order or duplicates.
    """
    ingested = _with_event_date(audit).filter(
        is_ingested() & F.col("paper_id").isNotNull()
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("paper_id"), _SKETCH_BITS)
    return ingested.groupBy("event_date").agg(
        F.count("*").alias("events"), sketch.alias("sketch")
    )


def estimate_distinct_papers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct paper counts from `daily_paper_sketches` alone."""

    def estimate_over_window(num_days: int | None) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg("sketch", _SKETCH_BITS).over(
                _trailing_days_window(num_days)
            )
        )

    return sketches.select(
        "event_date",
        "events",
        F.theta_sketch_estimate("sketch").alias("papers_day"),
        estimate_over_window(7).alias("papers_7d"),
        estimate_over_window(None).alias("papers_to_date"),
    )


def find_truncated_ids(feeds: DataFrame, audit: DataFrame) -> DataFrame:
    """Find stored IDs truncated at a 'v' in the archive name, each with its original full_id.

    ``sharing`` is the number of distinct papers that collide on the stored ID, and ``audit_events`` is
    the number of events that reference it.
    """
    truncated = get_discovered_papers(feeds).filter(
        F.col("paper_id") != F.col("full_id")
    )
    id_pairs = materialize(
        truncated.groupBy("paper_id", "full_id").agg(F.count("*").alias("entries"))
    )
    id_references = id_pairs.select("paper_id", "full_id").unionByName(
        audit.select("paper_id"), allowMissingColumns=True
    )
    counts_by_id = id_references.groupBy("paper_id").agg(
        F.count("full_id").alias("sharing"),
        F.count_if(F.col("full_id").isNull()).alias("audit_events"),
    )
    return salted_join(id_pairs, counts_by_id, ["paper_id"], "inner")
