"""Reports on paper lineage, latency and completeness across the bronze, silver and gold layers."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolake.functions.audit import is_failed, is_ingested
from foliolake.functions.chunks import Chunking, offsets
from foliolake.functions.identifiers import (
    extract_partition_date,
    extract_partition_date_string,
    resolve_search_keyword,
)
from foliolake.functions.times import utc_date
from foliolake.functions.vectors import DIMENSION, parse_vector
from foliolake.operators.chunking import with_chunk_counts
from foliolake.operators.extraction import get_ingested_files
from foliolake.operators.feeds import explode_feed_outcomes
from foliolake.operators.latest import (
    CHUNK_KEY,
    get_current_texts,
    current_vectors,
    get_latest_value,
)
from foliolake.operators.ordered import (
    with_running_aggregates_by_time,
    as_of_join,
    max_before,
    min_after,
    sum_after,
    sum_before,
)
from foliolake.operators.skew import salted_join
from foliolake.scratch import materialize

QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}


def paper_lineage(audit: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return each paper's row count and first timestamp per layer, furthest stage and skipped-stage flag."""

    def select_events(df: DataFrame, stage: Column, time_col: str) -> DataFrame:
        return df.select(
            "paper_id", stage.alias("kind"), F.col(time_col).alias("seen_at")
        )

    def count_events(stage: str) -> Column:
        return F.count_if(F.col("kind") == stage)

    def first_seen_at(stage: str) -> Column:
        return F.min(F.when(F.col("kind") == stage, F.col("seen_at")))

    events = (
        select_events(
            audit,
            F.when(is_ingested(), "bronze").when(is_failed(), "failed"),
            "timestamp",
        )
        .union(select_events(silver, F.lit("silver"), "processed_timestamp"))
        .union(select_events(gold, F.lit("gold"), "created_at"))
        .filter(F.col("paper_id").isNotNull())
    )
    reached = {
        stage: count_events(stage) > 0
        for stage in ("gold", "silver", "bronze", "failed")
    }
    return events.groupBy("paper_id").agg(
        count_events("bronze").alias("ingested"),
        count_events("failed").alias("failed"),
        count_events("silver").alias("silver_rows"),
        count_events("gold").alias("gold_rows"),
        first_seen_at("bronze").alias("first_ingested_at"),
        first_seen_at("silver").alias("first_silver_at"),
        first_seen_at("gold").alias("first_gold_at"),
        F.coalesce(
            *(F.when(is_reached, stage) for stage, is_reached in reached.items()),
            F.lit("unknown"),
        ).alias("stage"),
        (
            (reached["gold"] & ~reached["silver"])
            | (reached["silver"] & ~reached["bronze"])
        ).alias("broken"),
    )


def compute_stage_latencies(lineage: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the latency between layers from `paper_lineage`, by start week."""

    def build_transition(name: str, start_col: str, end_col: str) -> Column:
        return F.struct(
            F.lit(name).alias("hop"),
            F.trunc(utc_date(F.col(start_col)), "week").alias("week_start"),
            (F.unix_micros(end_col) - F.unix_micros(start_col)).alias("wait"),
        )

    transitions = F.array(
        build_transition("bronze_to_silver", "first_ingested_at", "first_silver_at"),
        build_transition("silver_to_gold", "first_silver_at", "first_gold_at"),
    )
    latencies = lineage.select(F.inline(transitions)).filter(F.col("wait") >= 0)
    quantiles = F.percentile_approx("wait", list(QUANTILES.values()))
    return latencies.groupBy("hop", "week_start").agg(
        F.count("*").alias("papers"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("wait").alias("max_us"),
    )


def trace_chunk_provenance(
    audit: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Trace each gold row to the silver row current at its creation time, and to that row's source file."""

    def select_timeline(df: DataFrame, time_col: str, *columns: Column) -> DataFrame:
        return df.select("paper_id", F.col(time_col).alias("at"), *columns)

    file = F.struct(F.col("timestamp").alias("ingested_at"), "storage_path").alias(
        "file"
    )
    files = select_timeline(audit.filter(is_ingested()), "timestamp", file)
    silver_sources = as_of_join(
        select_timeline(silver, "processed_timestamp"), files, "paper_id", "at", "file"
    )
    origin = F.struct(
        F.col("at").alias("silver_at"), "file.ingested_at", "file.storage_path"
    ).alias("origin")
    origins = as_of_join(
        select_timeline(gold, "created_at"),
        materialize(select_timeline(silver_sources, "at", origin)),
        "paper_id",
        "at",
        "origin",
    )

    chunks = gold.select("chunk_id", *CHUNK_KEY, "created_at")
    provenance = salted_join(
        chunks,
        origins.withColumnRenamed("at", "created_at"),
        ["paper_id", "created_at"],
    )
    return provenance.select(*chunks.columns, "origin.*")


def find_silver_gaps(audit: DataFrame, silver: DataFrame) -> DataFrame:
    """Find (paper, date) pairs with a download but no same-day silver row, and the next processing time, if any."""
    ingested = get_ingested_files(audit).select(
        "paper_id",
        extract_partition_date(F.col("storage_path")).alias("ingestion_date"),
    )
    processed = silver.select(
        "paper_id",
        utc_date(F.col("processed_timestamp")).alias("ingestion_date"),
        "processed_timestamp",
    )
    daily_activity = (
        ingested.unionByName(processed, allowMissingColumns=True)
        .filter(F.col("ingestion_date").isNotNull())
        .groupBy("paper_id", "ingestion_date")
        .agg(
            F.count_if(F.col("processed_timestamp").isNull()).alias("events"),
            F.min("processed_timestamp").alias("processed_at"),
        )
    )
    # Each window partition has one row per day, regardless of how many events the paper has.
    lookahead_window = Window.partitionBy("paper_id").orderBy(F.desc("ingestion_date"))
    daily_activity = daily_activity.withColumn(
        "caught_up_at", F.min("processed_at").over(lookahead_window)
    )
    return daily_activity.filter(F.col("processed_at").isNull()).drop("processed_at")


def compute_gold_completeness(
    silver: DataFrame,
    gold: DataFrame,
    chunking: Chunking = Chunking(),
    dimension: int = DIMENSION,
) -> DataFrame:
    """Reconcile the chunks expected from each paper's current text with those stored with a valid vector."""
    expected = (
        with_chunk_counts(get_current_texts(silver), chunking)
        .select(
            "paper_id",
            F.explode_outer(offsets(F.col("chunks"), 1)).alias("chunk_index"),
        )
        .withColumn("wanted", F.col("chunk_index"))
    )
    is_invalid = parse_vector(F.col("vector_string"), dimension)["problem"].isNotNull()
    stored = current_vectors(gold).select(*CHUNK_KEY, is_invalid.alias("is_bad"))
    paper_stats = (
        expected.join(stored, list(CHUNK_KEY), "full")
        .groupBy("paper_id")
        .agg(
            F.count("wanted").cast("int").alias("expected"),
            F.count("is_bad").cast("int").alias("stored"),
            F.sort_array(
                F.collect_list(F.when(F.col("is_bad").isNull(), F.col("chunk_index")))
            ).alias("missing"),
            (F.count("chunk_index") - F.count("wanted")).cast("int").alias("extra"),
            F.count_if("is_bad").cast("int").alias("bad_vectors"),
        )
    )
    return paper_stats.withColumn(
        "complete", F.array_size("missing") + F.col("extra") + F.col("bad_vectors") == 0
    )


def text_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each paper's text. Reverting to an earlier text creates a new version."""
    timestamped = silver.withColumnRenamed("processed_timestamp", "valid_from").dropna(
        subset="valid_from"
    )
    digests = get_latest_value(
        timestamped,
        ["paper_id", "valid_from"],
        [],
        "full_text",
        F.sha2("full_text", 256),
    )
    observations = with_running_aggregates_by_time(
        materialize(digests.withColumnRenamed("value", "text_sha256")),
        ["paper_id"],
        "valid_from",
        previous=max_before(F.struct("valid_from", "text_sha256")),
        later=sum_after(F.lit(1)),
    )
    is_new_version = F.col("previous").isNull() | ~F.col(
        "previous.text_sha256"
    ).eqNullSafe(F.col("text_sha256"))
    versions = with_running_aggregates_by_time(
        materialize(observations.filter(is_new_version).drop("previous")),
        ["paper_id"],
        "valid_from",
        earlier=sum_before(F.lit(1)),
        next=min_after(F.struct("valid_from", "later")),
    )
    return versions.select(
        "paper_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        (F.col("later") - F.coalesce("next.later", F.lit(-1))).alias("observations"),
        "text_sha256",
    )


def compute_run_metrics(
    feeds: DataFrame,
    audit: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    chunking: Chunking = Chunking(),
) -> DataFrame:
    """Return metrics for the three stages as (metric, item, n) rows. ``feeds`` is the output of `fetch_feeds`."""

    def aggregate_metric(
        name: str, df: DataFrame, group_key: Column, agg_expr: Column
    ) -> DataFrame:
        return df.groupBy(F.lit(name).alias("metric"), group_key.alias("item")).agg(
            agg_expr.alias("n")
        )

    row_count = F.count("*")
    paper_id = F.col("paper_id")
    partition_date = extract_partition_date_string(F.col("storage_path"))
    texts = silver.select("paper_id", "full_text")
    metrics = [
        aggregate_metric(
            "papers_found",
            explode_feed_outcomes(feeds),
            resolve_search_keyword(F.col("keyword")),
            F.count(paper_id),
        ),
        aggregate_metric(
            "papers_selected",
            audit.filter(is_ingested() & partition_date.isNotNull()),
            partition_date,
            row_count,
        ),
        silver.select(F.lit("papers_read"), F.lit("all"), row_count),
        aggregate_metric(
            "chunks", with_chunk_counts(texts, chunking), paper_id, F.sum("chunks")
        ),
        aggregate_metric("vectors", gold, paper_id, row_count),
    ]
    return reduce(DataFrame.union, metrics)
