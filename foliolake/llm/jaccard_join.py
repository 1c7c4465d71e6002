"""A similarity self-join on word shingles, using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

In each tree of the forest, a text's label is a string of MinHash digits. Two texts with Jaccard similarity s
match on the first d digits of a label with probability s ** d, in which case they share a node of that tree's
trie. The search starts with full labels. It uses the similarities of the links found so far to estimate how
many were missed, and shortens the matched prefix until the estimated recall reaches the target.
Every candidate pair is verified against its actual shingles.

Candidate pairs are never materialized as rows. Identical texts are deduplicated, similar texts are co-located
in *cells* of bounded size, and a task compares one *tile*: the texts of two cells that share a node. It returns
each text's link count and a spanning forest of the links, so a large near-duplicate cluster spans many tiles.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.llm.arrays import (
    to_binary_array,
    distinct,
    mix64,
    dictionary_encode_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    hash_spans,
)
from foliolake.llm.layout import compact_partitions
from foliolake.llm.texts import TextUnits, map_texts, split_words, sanitize_text
from foliolake.operators.components import (
    connected_components,
    local_connected_components,
)
from foliolake.operators.skew import broadcast_if_small, salted_join
from foliolake.scratch import materialize

# Each text has a weight of at least cell_bytes / TEXTS_PER_CELL, which bounds the number of texts per cell.
TEXTS_PER_CELL = 256
# Groups that fill at most this fraction of a cell share it with other groups.
SMALL_SUBSET_FRACTION = 1 / 8
CELLS_PER_TASK = 16
WORDS_PER_STEP = 2**19

LINKS_SCHEMA = "key long, doc_id long, root long, links long, weakest double"


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Texts are linked if their ``shingle_words``-word shingle sets meet the Jaccard ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    digits: int = 8
    cell_bytes: int = 2**19

    def chance(self, similarity: np.ndarray, depth: int) -> np.ndarray:
        """Return the probability that two texts collide on the first ``depth`` digits in at least one tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depth_for(self, link_histogram: dict[float, int], searched_depth: int) -> int:
        """Return the longest prefix length that meets the target recall, or 0 if none does.

        ``link_histogram`` counts the links found at ``searched_depth`` by similarity. Each link is weighted by
        its inverse collision probability. One extra link is assumed at the threshold, so an empty result is not
        mistaken for full recall and instead gives the shortest prefix that can ever be needed.
        """
        similarity = np.array([self.threshold, *link_histogram])
        weights = np.array([1, *link_histogram.values()]) / self.chance(
            similarity, searched_depth
        )
        valid_depths = (
            d
            for d in range(searched_depth, 0, -1)
            if weights @ self.chance(similarity, d) >= self.recall * weights.sum()
        )
        return next(valid_depths, 0)


def jaccard_join(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: JoinSettings = JoinSettings(),
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    ``n_links`` is the number of other similar rows, including exact duplicates. ``class_id`` is the smallest id
    in the row's connected component. Texts are lower-cased and split into words on ASCII whitespace; a text
    shorter than the shingle size has a single shingle containing all its words.

    A row with a null id or no words has no links and forms its own class. Rows that share an id are treated as
    separate documents, but different texts with the same minimum id are assigned to the same class.
    """
    min_depth = settings.depth_for({}, settings.digits)
    if not min_depth:
        raise ValueError("This recall needs more trees at this threshold")
    input_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    input_df = input_df.withColumn(
        "digest", F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2("text", 256)))
    )
    signatures_df = materialize(
        compact_partitions(
            input_df.select(
                "doc_id", "digest", _lsh_label_prefixes(settings, min_depth)
            ),
            docs,
        )
    )
    valid_df = signatures_df.dropna()
    deduped_df = valid_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )

    candidates_df = _filter_colliding_texts(deduped_df, valid_df, settings, min_depth)
    candidates_df = materialize(
        candidates_df.withColumn("key", F.monotonically_increasing_id())
    )
    candidate_texts_df = input_df.join(
        broadcast_if_small(candidates_df), ["doc_id", "digest"]
    ).drop("digest")
    weight = F.greatest(
        F.octet_length("text"), F.lit(math.ceil(settings.cell_bytes / TEXTS_PER_CELL))
    )
    forest_df = candidate_texts_df.select(
        "*", weight.alias("weight"), _lsh_label_prefixes(settings, settings.digits)
    )
    links_df = _search_forest(
        materialize(compact_partitions(forest_df, docs)), settings
    )

    degrees_df = (
        links_df.groupBy("key")
        .agg(F.sum("links").alias("links"))
        .join(candidates_df, "key")
        .select("digest", "links")
    )
    components_df = connected_components(
        links_df.filter("doc_id != root").select("doc_id", "root")
    ).toDF("doc_id", "root")
    classes_df = (
        deduped_df.join(degrees_df, "digest", "left")
        .join(components_df, "doc_id", "left")
        .select(
            "digest",
            F.coalesce("root", "doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    return salted_join(signatures_df.drop("labels"), classes_df, ["digest"]).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _extract_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[TextUnits, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, each shingle's start and end word indices, and each text's offset into the shingles."""
    words = split_words(pc.utf8_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    return (
        words,
        starts,
        starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles),
        lengths_to_offsets(n_shingles),
    )


def _lsh_label_prefixes(settings: JoinSettings, depth: int) -> Column:
    """Return the first ``depth`` two-byte digits of a text's label in every tree, or null if it has no words."""

    def compute_labels(texts: pa.Array) -> pa.Array:
        words, starts, ends, offsets = _extract_shingles(texts, settings.shingle_words)
        hashes = hash_spans(words.data, words.edges[starts], words.edges[ends]).astype(
            np.uint32
        ) | np.uint32(1)
        has_words = np.diff(offsets) > 0
        text_starts = offsets[:-1][has_words]
        permuted = np.empty_like(hashes)
        seeds = np.arange(settings.trees)[:, None] * settings.digits + np.arange(depth)
        multipliers = mix64(seeds.ravel()).astype(np.uint32) | np.uint32(1)
        minhashes = [
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), text_starts
            )
            for multiplier in multipliers
        ]
        digits = (np.column_stack(minhashes) >> 1).astype("<u2")
        labels = to_binary_array(
            digits.ravel(), lengths_to_offsets(has_words * 2 * len(multipliers))
        )
        return pc.if_else(has_words, labels, None)

    return map_texts("text", compute_labels, "binary").alias("labels")


def _nodes(
    df: DataFrame, settings: JoinSettings, stored_depth: int, depth: int
) -> DataFrame:
    """Explode to one row per tree, replacing the labels with the hash of the trie ``node`` at ``depth``."""
    prefix = F.substring("labels", F.col("tree") * (2 * stored_depth) + 1, 2 * depth)
    exploded_df = df.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(settings.trees - 1)))
    )
    return exploded_df.withColumn("node", F.xxhash64("tree", prefix)).drop(
        "tree", "labels"
    )


def _filter_colliding_texts(
    texts_df: DataFrame, signatures_df: DataFrame, settings: JoinSettings, depth: int
) -> DataFrame:
    """Keep texts that share a node with another text at ``depth``. The rest cannot match on any longer prefix."""
    digest_hash = F.hash("digest")
    nodes = _nodes(
        signatures_df.withColumn("mark", digest_hash), settings, depth, depth
    ).groupBy("node")
    nodes = nodes.agg(
        F.min("doc_id").alias("doc_id"),
        F.min("mark").alias("mark"),
        F.max("mark").alias("other"),
    )
    singletons_df = (
        nodes.filter("mark = other")
        .groupBy("doc_id", "mark")
        .count()
        .filter(F.col("count") == settings.trees)
    )
    return (
        texts_df.withColumn("mark", digest_hash)
        .join(singletons_df, ["doc_id", "mark"], "left_anti")
        .drop("mark")
    )


def _search_forest(forest_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Shorten the prefix until the target recall is met and return `LINKS_SCHEMA` rows. No link is counted twice."""
    n_cells = math.ceil(
        (forest_df.agg(F.sum("weight")).first()[0] or 1) / settings.cell_bytes
    )
    level_dfs = []
    searched_depth = settings.digits + 1
    depth = settings.digits
    while depth < searched_depth:
        level_dfs.append(
            materialize(
                _search_level(forest_df, settings, n_cells, depth, searched_depth)
            )
        )
        links_df = reduce(DataFrame.union, level_dfs)
        # Use a text's minimum similarity within a tile for all its links there, so the recall estimate is conservative.
        similarity = F.greatest(
            F.floor(F.col("weakest") * 100) / 100, F.lit(settings.threshold)
        )
        link_histogram = dict(links_df.groupBy(similarity).sum("links").collect())
        searched_depth = depth
        depth = settings.depth_for(link_histogram, depth)
    return links_df


def _search_level(
    forest_df: DataFrame,
    settings: JoinSettings,
    n_cells: int,
    depth: int,
    searched_depth: int,
) -> DataFrame:
    """Verify the pairs whose longest common prefix across all trees has a length in ``[depth, searched_depth)``."""
    nodes_df = _nodes(
        forest_df.select("key", "weight", "labels"), settings, settings.digits, depth
    )
    leaders_df = nodes_df.groupBy("node").agg(
        F.min("key").alias("leader"), F.max("key").alias("last")
    )
    collisions_df = salted_join(
        nodes_df, leaders_df.filter("leader < last"), ["node"], "inner", deal_by=["key"]
    )
    members_df = collisions_df.groupBy("key", "weight").agg(
        F.min("leader").alias("leader"), F.collect_set("node").alias("nodes")
    )
    members_df = materialize(members_df)

    # Texts with the same leader (the minimum key across their nodes) are likely similar, so co-locate them.
    # Small groups share a cell; large groups get as many dedicated cells as their size requires.
    loads_df = members_df.groupBy("leader").agg(
        (F.sum("weight") / settings.cell_bytes).alias("load")
    )
    dedicated_cell = F.xxhash64("leader", F.pmod(F.xxhash64("key"), F.ceil("load")))
    cell = (
        F.when(F.col("load") > SMALL_SUBSET_FRACTION, dedicated_cell)
        .otherwise(F.pmod(dedicated_cell, F.lit(n_cells)))
        .alias("cell")
    )
    assignments_df = salted_join(members_df, loads_df, ["leader"]).select(
        "key", cell, F.explode("nodes").alias("node")
    )
    assignments_df = materialize(assignments_df)
    node_cells_df = assignments_df.select(
        "node", F.col("cell").alias("other")
    ).distinct()
    cell_pairs_df = materialize(
        salted_join(assignments_df, node_cells_df, ["node"], "inner")
        .drop("node")
        .distinct()
    )

    tile_cols = {"low": F.least("cell", "other"), "high": F.greatest("cell", "other")}
    tiles_df = forest_df.join(broadcast_if_small(cell_pairs_df), "key").withColumns(
        tile_cols
    )
    n_partitions = max(
        n_cells // CELLS_PER_TASK,
        forest_df.sparkSession.sparkContext.defaultParallelism,
    )
    tile_groups = tiles_df.repartition(n_partitions, *tile_cols).groupBy(*tile_cols)
    return tile_groups.applyInArrow(
        lambda tile: _verify_tile(tile, settings, depth, searched_depth), LINKS_SCHEMA
    )


def _verify_tile(
    tile: pa.Table, settings: JoinSettings, depth: int, searched_depth: int
) -> pa.Table:
    tile = tile.take(np.unique(tile["key"].to_numpy(), return_index=True)[1]).sort_by(
        "doc_id"
    )
    key, doc_id, copies, cell = (
        tile[name].to_numpy() for name in ("key", "doc_id", "copies", "cell")
    )
    labels = np.frombuffer(b"".join(tile["labels"].to_pylist()), "<u2").reshape(
        len(tile), settings.trees, -1
    )
    is_candidate = np.triu(_new_candidate_mask(labels, depth, searched_depth), 1)
    if tile["low"][0] != tile["high"][0]:
        is_candidate &= cell[:, None] != cell
    candidate_rows = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    left, right = np.nonzero(is_candidate[np.ix_(candidate_rows, candidate_rows)])
    similarity = _compute_jaccard_similarities(
        tile["text"].take(candidate_rows), left, right, settings.shingle_words
    )

    is_match = similarity >= settings.threshold
    left = candidate_rows[left[is_match]]
    right = candidate_rows[right[is_match]]
    n_links = np.zeros(len(tile), np.int64)
    min_similarity = np.ones(len(tile))
    for src, dst in ((left, right), (right, left)):
        np.add.at(n_links, src, copies[dst])
        np.minimum.at(min_similarity, src, similarity[is_match])
    root = doc_id[local_connected_components(left, right, len(tile))]
    return pa.table(
        {
            "key": key,
            "doc_id": doc_id,
            "root": root,
            "links": n_links,
            "weakest": min_similarity,
        }
    ).filter(n_links > 0)


def _new_candidate_mask(
    labels: np.ndarray, depth: int, searched_depth: int
) -> np.ndarray:
    """Return a mask of the text pairs that share a node at ``depth`` in some tree, but at ``searched_depth`` in none.

    Each trie is a sorted array of labels; a node is a range in which adjacent labels share a long enough prefix.
    """
    n_texts, n_trees, n_digits = labels.shape
    tries = np.ascontiguousarray(labels.transpose(1, 0, 2))
    order = tries.view(f"S{2 * n_digits}")[:, :, 0].argsort(axis=1)
    tries = np.take_along_axis(tries, order[:, :, None], axis=1)
    common_prefix_lengths = np.logical_and.accumulate(
        tries[:, 1:] == tries[:, :-1], axis=2
    ).sum(axis=2)

    def find_collisions(prefix_length: int) -> np.ndarray:
        node_ids = np.zeros((n_trees, n_texts), np.int32)
        collides = np.zeros((n_texts, n_texts), bool)
        np.put_along_axis(
            node_ids,
            order[:, 1:],
            np.cumsum(common_prefix_lengths < prefix_length, axis=1),
            axis=1,
        )
        for tree_node_ids in node_ids[
            (common_prefix_lengths >= prefix_length).any(axis=1)
        ]:
            collides |= tree_node_ids[:, None] == tree_node_ids
        return collides

    return find_collisions(depth) & ~find_collisions(searched_depth)


def _compute_jaccard_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of text pairs, using bitsets of the shingles found in multiple texts."""
    if not len(left):
        return np.zeros(0)
    words, starts, ends, offsets = _extract_shingles(texts, shingle_words)
    shingles = dictionary_encode_spans(
        words.data, words.edges[starts], words.edges[ends]
    )[0]
    packed_pairs = distinct(offsets_to_segment_ids(offsets) << 32 | shingles)
    text_ids = packed_pairs >> 32
    shingle_ids = packed_pairs & 0xFFFFFFFF
    set_sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingle_ids) > 1
    text_ids = text_ids[is_shared[shingle_ids]]
    bit_indices = lengths_to_offsets(is_shared)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        text_ids * bitsets.shape[1] + (bit_indices >> 6),
        (1 << (bit_indices & 63)).view(np.uint64),
    )
    batch_size = max(WORDS_PER_STEP // bitsets.shape[1], 1)
    intersections = (
        bitsets[left[i : i + batch_size]] & bitsets[right[i : i + batch_size]]
        for i in range(0, len(left), batch_size)
    )
    intersection_sizes = np.concatenate(
        [np.bitwise_count(batch).sum(axis=1, dtype=np.int64) for batch in intersections]
    )
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )
