"""Benchmark decontamination using spaced seeds.

A document is contaminated if one of its token windows matches a window of a benchmark item, allowing for a
few substituted tokens. A *mask* such as ``##-#`` hashes the tokens at its ``#`` positions and ignores the
others (Ma, Tromp and Li, "PatternHunter", 2002). The masks are chosen so that, wherever the substitutions
occur, at least one mask placement avoids them all. Joining both sides on their seeds therefore has no false
negatives, and each candidate match is then verified against the surrounding tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.llm.arrays import GOLDEN_RATIO_64, to_list_array, offsets_to_segment_ids
from foliolake.llm.layout import compact_partitions
from foliolake.llm.texts import iter_batch_slices, split_tokens, sanitize_text
from foliolake.operators.skew import salted_join
from foliolake.scratch import materialize

# Before the join, document seeds are checked against a Bloom filter with about 16 words per benchmark seed.
# It is capped at 2 ** MAX_BLOOM_INDEX_BITS words; a fuller filter passes more false positives to the join.
MAX_BLOOM_INDEX_BITS = 22

SEEDS_SCHEMA = "id long, seed long, position int, n_tokens int, context array<long>"


@dataclass(frozen=True)
class OverlapSettings:
    """Overlap criteria: ``window`` aligned tokens with at most ``substitutions`` mismatches.

    An item with fewer tokens than the window must match exactly and in full. An item shorter than
    every mask is too short to indicate contamination and never matches.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#####-#", "#-##---###")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset, char in enumerate(mask) if char == "#"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"These masks miss a window with substitutions at {mismatch_positions}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return one row for each overlapping (document, benchmark item) pair.

    The columns are ``doc_id``, ``item_id``, ``n_windows`` (number of document windows matching the item),
    ``first_token`` (start of the first matching window) and ``substitutions`` (minimum across those windows).
    Tokens are runs of letters and digits; case and punctuation are ignored. Null and empty texts never
    match. Rows with the same ID, including null, are treated as one document or item.
    """
    item_seeds = materialize(
        _extract_seeds(benchmark, item_col, item_text_col, overlap)
        .drop("position")
        .distinct()
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    doc_seeds = materialize(
        compact_partitions(
            _extract_seeds(docs, id_col, text_col, overlap, bloom_filter).drop(
                "n_tokens"
            ),
            docs,
        )
    )
    item_seeds = item_seeds.withColumnsRenamed(
        {"id": "item_id", "context": "item_context"}
    )
    candidates = salted_join(
        doc_seeds, item_seeds, ["seed"], "inner", deal_by=["id", "position"]
    )

    # Positions outside either text are null and get a penalty that exceeds the substitution limit.
    token_costs = F.zip_with(
        "context",
        "item_context",
        lambda a, b: F.nvl((a != b).cast("int"), F.lit(overlap.window)),
    )
    compared = candidates.select(
        "id", "item_id", "position", "n_tokens", token_costs.alias("differs")
    )

    def count_substitutions(shift: Column) -> Column:
        window_slice = F.slice(
            "differs", shift + 1, F.least("n_tokens", F.lit(overlap.window))
        )
        return F.aggregate(window_slice, F.lit(0), lambda acc, cost: acc + cost)

    window_costs = F.transform(
        F.sequence(F.lit(0), F.lit(overlap.lead)), count_substitutions
    )
    max_cost = F.when(
        F.col("n_tokens") >= overlap.window, overlap.substitutions
    ).otherwise(0)
    windows = compared.select(
        "*", F.posexplode(window_costs).alias("shift", "cost")
    ).filter(F.col("cost") <= max_cost)
    window_start = F.col("position") + F.col("shift") - overlap.lead
    return windows.groupBy(F.col("id").alias("doc_id"), "item_id").agg(
        F.count_distinct(window_start).alias("n_windows"),
        F.min(window_start).alias("first_token"),
        F.min("cost").alias("substitutions"),
    )


def _extract_seeds(
    texts: DataFrame,
    id_col: str,
    text_col: str,
    overlap: OverlapSettings,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract the seed and context tokens for every mask and position, optionally prefiltered by ``bloom_filter``."""
    context_offsets = np.arange(-overlap.lead, overlap.window)

    def extract_batch_seeds(ids: pa.Array, batch: pa.Array) -> Iterator[pa.RecordBatch]:
        tokens = split_tokens(batch.to_pylist())
        token_rows = offsets_to_segment_ids(tokens.offsets)
        for mask_index, mask in enumerate(overlap.masks):
            seeds = np.full(
                max(len(tokens.hashes) - len(mask) + 1, 0), mask_index, np.uint64
            )
            for offset in (offset for offset, char in enumerate(mask) if char == "#"):
                seeds += tokens.hashes[offset : offset + len(seeds)]
                seeds *= np.uint64(GOLDEN_RATIO_64)
            seed_starts = (
                np.arange(len(seeds))
                if bloom_filter is None
                else np.flatnonzero(_bloom_might_contain(bloom_filter.value, seeds))
            )
            seed_starts = seed_starts[
                seed_starts + len(mask) <= tokens.offsets[token_rows[seed_starts] + 1]
            ]
            row_starts = tokens.offsets[token_rows[seed_starts]]
            row_ends = tokens.offsets[token_rows[seed_starts] + 1]
            context_indices = seed_starts[:, None] + context_offsets
            out_of_bounds = (context_indices < row_starts[:, None]) | (
                context_indices >= row_ends[:, None]
            )
            context = pa.array(
                tokens.hashes.take(context_indices.ravel(), mode="clip").view(np.int64),
                mask=out_of_bounds.ravel(),
            )
            yield pa.record_batch(
                {
                    "id": ids.take(token_rows[seed_starts]),
                    "seed": seeds[seed_starts].view(np.int64),
                    "position": (seed_starts - row_starts).astype(np.int32),
                    "n_tokens": (row_ends - row_starts).astype(np.int32),
                    "context": to_list_array(
                        context, np.arange(len(seed_starts) + 1) * len(context_offsets)
                    ),
                }
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                yield from extract_batch_seeds(
                    batch["id"][row_slice], batch["text"][row_slice]
                )

    rows = texts.select(
        F.col(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    return rows.mapInArrow(process_batches, SEEDS_SCHEMA)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. Each seed's high bits select one 64-bit word and two bits to set in it."""
    index_bits = min(seeds.count().bit_length() + 4, MAX_BLOOM_INDEX_BITS)
    index_shift = 64 - index_bits
    bit_positions = (
        (F.shiftrightunsigned("seed", index_shift - offset) % 64).cast("int")
        for offset in (6, 12)
    )
    first_mask, second_mask = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        for bit in bit_positions
    )
    words = (
        seeds.groupBy(F.shiftrightunsigned("seed", index_shift))
        .agg(F.bit_or(first_mask.bitwiseOR(second_mask)))
        .toArrow()
    )
    bloom_filter = np.zeros(2**index_bits, np.int64)
    bloom_filter[words[0].to_numpy()] = words[1].to_numpy()
    return bloom_filter


def _bloom_might_contain(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    high_bits = (
        seeds >> np.uint64(64 - (len(bloom_filter) - 1).bit_length() - 12)
    ).view(np.int64)
    words = bloom_filter[high_bits >> 12]
    return (words >> (high_bits >> 6 & 63)) & (words >> (high_bits & 63)) & 1
