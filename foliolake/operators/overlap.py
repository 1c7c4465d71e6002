"""Set overlap and similarity joins. The input is a table of distinct (owner, item) rows, read directly from files."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolake.operators.skew import salted_join, get_task_count
from foliolake.scratch import materialize

OWNERS_PER_TILE = 256

_DUPLICATE_SET_KEY = ["size", "common", "fingerprint_high", "fingerprint_low"]


def with_owner_count(owner_items: DataFrame) -> DataFrame:
    """Add a ``holders`` column with the number of owners of each row's item."""
    return salted_join(
        owner_items,
        owner_items.groupBy("item").agg(F.count("*").alias("holders")),
        ["item"],
    )


def count_shared_items(
    owner_items: DataFrame, owners_per_tile: int = OWNERS_PER_TILE
) -> DataFrame:
    """Count the ``shared`` items of each pair owner_a < owner_b with at least one item in common.

    ``owner_items`` needs the ``holders`` column from `with_owner_count`; an upper bound is sufficient.
    This is a tiled sparse product of the owner-item matrix with its transpose. Items with many owners
    are split into tiles distributed across all tasks, and items with identical owners are counted once
    with a weight. Only pairs that appear in the result are generated.
    """
    num_tiles = F.ceil(F.col("holders") / owners_per_tile)
    tiled = owner_items.filter(F.col("holders") > 1).select(
        "owner",
        "item",
        F.pmod(F.xxhash64("owner"), num_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
    )

    def collect_owners(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("owner"))))

    tile, other_tile = F.col("tile"), F.col("other")
    blocks = (
        tiled.groupBy("item", F.least(tile, other_tile), F.greatest(tile, other_tile))
        .agg(
            collect_owners(tile <= other_tile).alias("rows"),
            collect_owners(tile >= other_tile).alias("columns"),
        )
        .groupBy("rows", "columns")
        .agg(F.count("*").alias("items"))
        .repartition(get_task_count(owner_items.sparkSession))
    )
    cells = (
        blocks.withColumn("diagonal", F.col("rows") == F.col("columns"))
        .withColumn("row", F.explode("rows"))
        .withColumn("column", F.explode("columns"))
        .filter(~F.col("diagonal") | (F.col("row") < F.col("column")))
    )
    pair_key = F.least("row", "column").alias("owner_a"), F.greatest(
        "row", "column"
    ).alias("owner_b")
    return cells.groupBy(*pair_key).agg(F.sum("items").alias("shared"))


def join_owner_attributes(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Join each side's row of ``owners`` as the structs ``a`` and ``b``. The pairs are never broadcast."""
    for side in "ab":
        attributes = owners.select(
            F.col("owner").alias(f"owner_{side}"), F.struct("*").alias(side)
        )
        pairs = pairs.join(attributes, f"owner_{side}", "left")
    return pairs


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum overlap (``min_shared``) and Jaccard similarity (``min_jaccard``) for two sets to be similar."""

    min_shared: int = 2
    min_jaccard: Fraction = Fraction(1, 3)

    def holds(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether both thresholds are met, using integer arithmetic."""
        numerator, denominator = self.min_jaccard.as_integer_ratio()
        return (overlap >= self.min_shared) & (
            overlap * denominator >= (size_a + size_b - overlap) * numerator
        )

    def needed(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any similar set."""
        numerator, denominator = self.min_jaccard.as_integer_ratio()
        return F.greatest(
            F.ceil(size * numerator / denominator), F.lit(self.min_shared)
        )


def build_similarity_edges(
    owner_items: DataFrame, threshold: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Build edges between owners that yield the same connected components as the full similarity graph.

    Frequent items would pair nearly all owners, so three lossless reductions are applied first:

    * Deduplication: owners of equal size that differ only in unshared items have the same neighbours,
      so one representative replaces them.
    * Prefix filtering: a set that must share n items shares one outside its n - 1 most frequent, so only
      the rarer items generate candidates (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).
    * Pre-clustering: each owner is first compared with the lowest-id owner (the pivot) of each prefix item.
      Owners assigned to the same pivot are not paired again, so a clique needs only one edge per member.
    """
    counted_items = materialize(with_owner_count(owner_items))
    profiles = materialize(_build_owner_profiles(counted_items, threshold))
    representatives = materialize(
        profiles.groupBy(*_DUPLICATE_SET_KEY, "cut", "popular").agg(
            F.min("owner").alias("owner")
        )
    )
    edges = materialize(
        _link_representatives(counted_items, representatives, threshold)
    )

    linked_owners = edges.select(
        F.explode(F.array("owner_a", "owner_b")).alias("owner")
    )
    similar_to_duplicates = representatives.filter(
        threshold.holds(F.col("common"), F.col("size"), F.col("size"))
    ).select("owner")
    groups_to_expand = representatives.join(
        linked_owners.union(similar_to_duplicates).distinct(), "owner"
    ).select(*_DUPLICATE_SET_KEY, F.col("owner").alias("leader"))
    return edges.union(
        salted_join(profiles, groups_to_expand, _DUPLICATE_SET_KEY, "inner").select(
            "leader", "owner"
        )
    )


def _build_owner_profiles(
    counted_items: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Build one profile row per owner that could meet the similarity threshold.

    Each row has the set size, the count (``common``) and 128-bit fingerprint of the items shared with any
    other owner, the maximum item frequency in the prefix (``cut``), and the number of more frequent items
    in the suffix (``popular``). The windows run over one row per item frequency rather than per item.
    """
    frequency_groups = counted_items.groupBy("owner", "holders").agg(
        F.count("*").alias("items"),
        F.bit_xor(F.xxhash64(F.lit(0), "item")).alias("fingerprint_high"),
        F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("fingerprint_low"),
    )
    owner_window = Window.partitionBy("owner")
    cumulative_count = F.sum("items").over(owner_window.orderBy(F.desc("holders")))
    frequency_groups = frequency_groups.withColumn(
        "proposes",
        cumulative_count >= threshold.needed(F.sum("items").over(owner_window)),
    )
    is_shared = F.col("holders") > 1
    in_prefix = F.col("proposes")
    profiles = frequency_groups.groupBy("owner").agg(
        F.sum("items").alias("size"),
        F.sum(F.when(is_shared, F.col("items"))).alias("common"),
        F.bit_xor(F.when(is_shared, F.col("fingerprint_high"))).alias(
            "fingerprint_high"
        ),
        F.bit_xor(F.when(is_shared, F.col("fingerprint_low"))).alias("fingerprint_low"),
        F.max(F.when(in_prefix, F.col("holders"))).alias("cut"),
        F.sum(F.when(in_prefix, 0).otherwise(F.col("items"))).alias("popular"),
    )
    return profiles.filter(F.col("common") >= threshold.needed(F.col("size")))


def _link_representatives(
    counted_items: DataFrame, representatives: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return a subset of the similar representative pairs that preserves their connected components."""
    shared_items = counted_items.filter(F.col("holders") > 1)
    items = materialize(
        salted_join(
            shared_items, representatives.select("owner", "cut"), ["owner"], "inner"
        )
    )
    prefix_items = items.filter(F.col("holders") <= F.col("cut")).select(
        "owner", "item"
    )

    pivots = prefix_items.groupBy("item").agg(F.min("owner").alias("other"))
    pivot_matches = salted_join(prefix_items, pivots, ["item"]).filter("other < owner")
    pivot_edges = materialize(
        _filter_similar_pairs(pivot_matches, items, representatives, threshold)
    )
    clusters = pivot_edges.groupBy(F.greatest(*pivot_edges.columns).alias("owner")).agg(
        F.min(F.least(*pivot_edges.columns)).alias("clan")
    )
    members = materialize(
        salted_join(prefix_items, clusters, ["owner"]).withColumn(
            "clan", F.coalesce("clan", "owner")
        )
    )
    return pivot_edges.union(
        _filter_similar_pairs(
            _generate_cross_cluster_pairs(members), items, representatives, threshold
        )
    )


def _generate_cross_cluster_pairs(members: DataFrame) -> DataFrame:
    """Generate (``owner``, ``other``) pairs from different clusters (``clan``), with one row per shared item.

    One side of the join excludes each item's largest cluster, avoiding a quadratic self-join of that cluster.
    """
    cluster_sizes = members.groupBy("item", "clan").count()
    largest_clusters = cluster_sizes.groupBy("item").agg(
        F.max_by("clan", F.struct("count", "clan")).alias("largest")
    )
    small_cluster_members = salted_join(members, largest_clusters, ["item"]).filter(
        "clan <> largest"
    )
    other_members = small_cluster_members.withColumnsRenamed(
        {"owner": "other", "clan": "other_clan"}
    )
    pairs = salted_join(
        members, other_members, ["item"], "inner", rows_per_slice=OWNERS_PER_TILE
    )
    return pairs.filter("clan = largest OR clan < other_clan")


def _filter_similar_pairs(
    prefix_matches: DataFrame,
    items: DataFrame,
    representatives: DataFrame,
    threshold: SimilarityThreshold,
) -> DataFrame:
    """Return the pairs that meet the threshold, given one (owner, other) row per shared prefix item.

    Missing input rows can cause false negatives, but never false positives.
    """
    pairs = prefix_matches.groupBy(
        F.least("owner", "other").alias("owner_a"),
        F.greatest("owner", "other").alias("owner_b"),
    )
    enriched_pairs = join_owner_attributes(
        pairs.agg(F.count("*").alias("shared")), representatives
    )

    # Overlap is already counted up to the lower frequency cutoff. Any remaining overlap is in that side's suffix.
    a_has_lower_cutoff = F.col("a.cut") <= F.col("b.cut")
    low_side = F.when(a_has_lower_cutoff, F.col("a")).otherwise(F.col("b"))
    high_side = F.when(a_has_lower_cutoff, F.col("b")).otherwise(F.col("a"))
    max_overlap = F.least(F.col("shared") + low_side["popular"], high_side["common"])
    candidates = materialize(
        enriched_pairs.filter(
            threshold.holds(max_overlap, F.col("a.size"), F.col("b.size"))
        ).select(
            low_side["owner"].alias("owner_a"),
            high_side["owner"].alias("owner_b"),
            low_side["size"].alias("size_a"),
            high_side["size"].alias("size_b"),
            "shared",
        )
    )
    suffix_items = items.filter(F.col("holders") > F.col("cut")).select(
        F.col("owner").alias("owner_a"), "item"
    )
    suffix_matches = (
        candidates.join(suffix_items, "owner_a")
        .join(
            items.select(F.col("owner").alias("owner_b"), "item"),
            ["owner_b", "item"],
            "left_semi",
        )
        .withColumn("shared", F.lit(1))
    )
    overlaps = (
        candidates.unionByName(suffix_matches.drop("item"))
        .groupBy("owner_a", "owner_b", "size_a", "size_b")
        .agg(F.sum("shared").alias("shared"))
    )
    is_similar = threshold.holds(F.col("shared"), F.col("size_a"), F.col("size_b"))
    return overlaps.filter(is_similar).select("owner_a", "owner_b")
