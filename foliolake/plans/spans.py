"""Batch queries over the span subscription."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.jobs import spans
from foliolake.operators.messages import get_latest_spans, parse_message_spans
from foliolake.operators.span_trees import resolve_ancestry
from foliolake.reports.subscription import backlog
from foliolake.sources.lake import Lake, Snapshot
from foliolake.sources.tables import REJECTS, ROWS


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read("span_deliveries")


def span_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid messages into a typed table with one row per span."""
    spans_df = spans.load_spans(
        Lake.temporary(spark), _read_deliveries(spark, data_dir)
    ).read()
    return spans_df.drop("publish_time", "payload")


def span_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operation's total time, self time (excluding child calls) and 95th percentile."""
    lake = Lake.temporary(spark)
    spans.load_spans(lake, _read_deliveries(spark, data_dir))
    return spans.write_time_profile(lake).read()


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dead-letter message by whether it can be replayed."""
    write_result = spans.sort_dead_letters(
        Lake.temporary(spark), _read_deliveries(spark, data_dir)
    )
    return write_result.read(ROWS, REJECTS).drop("reason")


def subscription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscription's message backlog for each minute."""
    return backlog(_read_deliveries(spark, data_dir))


def span_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each span's root and depth, flagging orphaned and cyclic parent chains."""
    messages = parse_message_spans(_read_deliveries(spark, data_dir)).filter(
        F.col("trace_id").isNotNull()
    )
    parent_links = messages.select(
        "trace_id", "span_id", "parent_span_id", "publish_time", "message_id"
    )
    return resolve_ancestry(get_latest_spans(parent_links))
