"""Reports on search keyword effectiveness. Each report takes the feeds returned by `fetch_feeds`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.audit import is_ingested
from foliolake.functions.identifiers import resolve_search_keyword
from foliolake.operators.components import connected_components
from foliolake.operators.feeds import SEARCH_FAILED, explode_feed_outcomes
from foliolake.operators.overlap import (
    SimilarityThreshold,
    count_shared_items,
    build_similarity_edges,
    with_owner_count,
    join_owner_attributes,
)
from foliolake.operators.skew import salted_join
from foliolake.scratch import materialize


def _aggregate_keyword_papers(feeds: DataFrame) -> DataFrame:
    """Compute additive counts per keyword and paper_id. Outcomes without a paper have a null paper_id."""
    is_first_search_row = F.coalesce("entry_index", F.lit(0)) == 0
    counts = (
        explode_feed_outcomes(feeds)
        .groupBy(resolve_search_keyword(F.col("keyword")).alias("keyword"), "paper_id")
        .agg(
            F.count_if(is_first_search_row).alias("searches"),
            F.count_if(F.col("error") == SEARCH_FAILED).alias("failed_searches"),
            F.count("paper_id").alias("entries"),
        )
    )
    return materialize(counts)


def _to_owner_items(keyword_papers: DataFrame) -> DataFrame:
    return keyword_papers.select(
        F.col("keyword").alias("owner"), F.col("paper_id").alias("item")
    ).dropna()


def compute_keyword_yield(feeds: DataFrame, audit: DataFrame) -> DataFrame:
    """Count each keyword's searches, papers, papers not yet ingested and papers unique to that keyword."""
    keyword_papers = _aggregate_keyword_papers(feeds)
    paper_references = keyword_papers.unionByName(
        audit.filter(is_ingested()).select("paper_id"), allowMissingColumns=True
    )
    paper_flags = paper_references.groupBy("paper_id").agg(
        (F.count("keyword") == 1).alias("is_sole"),
        F.bool_and(F.col("keyword").isNotNull()).alias("is_new"),
    )
    return (
        salted_join(keyword_papers, paper_flags, ["paper_id"])
        .groupBy("keyword")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("searches", "failed_searches", "entries")
            ),
            F.count("paper_id").alias("papers"),
            F.count_if("is_new").alias("new_papers"),
            F.count_if("is_sole").alias("sole_papers"),
        )
    )


def compute_keyword_overlap(feeds: DataFrame) -> DataFrame:
    """Compute the shared paper count and Jaccard similarity for each keyword pair with papers in common."""
    owner_items = _to_owner_items(_aggregate_keyword_papers(feeds))
    set_sizes = materialize(
        owner_items.groupBy("owner").agg(F.count("*").alias("size"))
    )
    shared_count = F.col("shared")
    return join_owner_attributes(
        count_shared_items(with_owner_count(owner_items)), set_sizes
    ).select(
        F.col("owner_a").alias("keyword_a"),
        F.col("owner_b").alias("keyword_b"),
        shared_count.alias("shared_papers"),
        (shared_count / (F.col("a.size") + F.col("b.size") - shared_count)).alias(
            "jaccard"
        ),
    )


def group_similar_keywords(
    feeds: DataFrame, threshold: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Group keywords into connected components by paper-set similarity, each labeled by its smallest keyword."""
    keyword_papers = _aggregate_keyword_papers(feeds)
    components = connected_components(
        build_similarity_edges(_to_owner_items(keyword_papers), threshold)
    ).toDF("keyword", "root")
    labeled = salted_join(keyword_papers, components, ["keyword"]).withColumn(
        "group_keyword", F.coalesce("root", "keyword")
    )
    group_stats = labeled.groupBy("group_keyword").agg(
        F.count_distinct("keyword").alias("group_size"),
        F.count_distinct("paper_id").alias("group_papers"),
    )
    members = materialize(labeled.select("keyword", "group_keyword").distinct())
    return salted_join(members, group_stats, ["group_keyword"]).select(
        "keyword", *group_stats.columns
    )
