"""Resolve span ancestry by traversing parent chains.

Each span tracks its highest known ancestor (top_span_id), the distance to it (depth) and that
ancestor's parent (next_id). Its state is null until the chain is resolved.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.scratch import IterationCheckpointer, materialize

ROOTED = "rooted"
ORPHANED = "orphaned"
CYCLIC = "cyclic"

_ANCESTRY_SCHEMA = "trace_id string, span_id string, top_span_id string, depth bigint, next_id string, state string"
_BATCHES_PER_BLOCK = 10


def resolve_ancestry(spans: DataFrame) -> DataFrame:
    """Compute the state, top_span_id and depth of each span.

    A chain is 'rooted' if it ends at a span with no parent, 'orphaned' if it ends at a span whose parent
    is missing, and 'cyclic' if it never ends. For cyclic chains, top_span_id and depth are null.

    A single partition-local pass resolves nearly all spans. Chains that cross block boundaries are resolved by
    pointer doubling, which takes a number of joins logarithmic in the chain length and processes only the
    ancestors that unresolved spans point to.
    """
    parent = F.col("parent_span_id")
    initial_cols = {
        "top_span_id": F.col("span_id"),
        "depth": F.lit(0),
        "state": F.when(parent.isNull(), ROOTED),
    }
    local_ancestry = _resolve_local_ancestry(
        spans.select("trace_id", "span_id", parent).withColumns(
            {**initial_cols, "next_id": parent}
        )
    )

    ancestor_keys = (
        _open(local_ancestry)
        .select("trace_id", F.col("next_id").alias("span_id"))
        .distinct()
    )
    ancestors = _resolve_local_ancestry(
        local_ancestry.join(ancestor_keys, ["trace_id", "span_id"], "left_semi")
    )
    checkpointer = IterationCheckpointer()
    unresolved_count = _open(ancestors).count()
    previous_count = None
    # Each iteration resolves the topmost unresolved span of every acyclic chain. No progress means only cycles remain.
    while unresolved_count not in (0, previous_count):
        ancestors = checkpointer.advance(_jump_pointers(ancestors, ancestors))
        unresolved_count, previous_count = _open(ancestors).count(), unresolved_count

    is_acyclic = F.col("state").isin(ROOTED, ORPHANED)
    return _jump_pointers(local_ancestry, ancestors).select(
        "trace_id",
        "span_id",
        F.coalesce("state", F.lit(CYCLIC)).alias("state"),
        F.when(is_acyclic, F.col("top_span_id")).alias("top_span_id"),
        F.when(is_acyclic, F.col("depth").cast("int")).alias("depth"),
    )


def _open(spans: DataFrame) -> DataFrame:
    return spans.filter(F.col("state").isNull())


def _jump_pointers(spans: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Advance each unresolved span's pointer to the target of its next ancestor's pointer.

    Both sides are read directly from files, so adaptive query execution can split the skewed partition
    of a parent with very many children.
    """
    ancestor_lookup = ancestors.select(
        "trace_id",
        F.col("span_id").alias("next_id"),
        F.struct("top_span_id", "depth", "next_id", "state").alias("ahead"),
    )
    joined_df = _open(spans).join(ancestor_lookup, ["trace_id", "next_id"], "left")
    return spans.filter(F.col("state").isNotNull()).unionByName(
        joined_df.select(
            "trace_id",
            "span_id",
            F.coalesce("ahead.top_span_id", "top_span_id").alias("top_span_id"),
            (F.col("depth") + F.coalesce(F.col("ahead.depth") + 1, F.lit(0))).alias(
                "depth"
            ),
            "ahead.next_id",
            F.when(F.col("ahead").isNull(), ORPHANED)
            .otherwise(F.col("ahead.state"))
            .alias("state"),
        )
    )


def _resolve_local_ancestry(spans: DataFrame) -> DataFrame:
    """Traverse each parent chain as far as possible within its block of rows.

    Range partitioning keeps a small trace in one block and splits a very large one across many tasks.
    """

    def resolve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batched(batches, _BATCHES_PER_BLOCK):
            yield from _resolve_block_ancestry(
                pa.Table.from_batches(block).combine_chunks()
            ).to_batches()

    ancestry_df = spans.select(
        "trace_id", "span_id", "top_span_id", "depth", "next_id", "state"
    )
    partitioned_df = ancestry_df.repartitionByRange(
        "trace_id", "span_id"
    ).sortWithinPartitions("trace_id")
    return materialize(partitioned_df.mapInArrow(resolve_blocks, _ANCESTRY_SCHEMA))


def _resolve_block_ancestry(spans: pa.Table) -> pa.Table:
    trace_codes = (
        spans["trace_id"].combine_chunks().dictionary_encode().indices.cast(pa.string())
    )
    span_keys, next_keys = (
        pc.binary_join_element_wise(trace_codes, spans[name], ":")
        for name in ("span_id", "next_id")
    )
    next_idx = pc.index_in(next_keys, value_set=span_keys).fill_null(-1).to_numpy()
    has_next = next_idx >= 0
    depth = spans["depth"].to_numpy().astype(np.int64)
    top_idx = np.where(has_next, next_idx, np.arange(len(spans)))
    distance = np.where(has_next, depth + 1, 0)
    for _ in range(len(spans).bit_length()):
        top_idx, distance = top_idx[top_idx], distance + distance[top_idx]
    return pa.table(
        {
            "trace_id": spans["trace_id"],
            "span_id": spans["span_id"],
            "top_span_id": spans["top_span_id"].take(top_idx),
            "depth": np.where(has_next[top_idx], 0, distance + depth[top_idx]),
            "next_id": spans["next_id"].take(top_idx),
            "state": pc.if_else(
                has_next[top_idx], CYCLIC, spans["state"].take(top_idx)
            ),
        }
    )
