"""Deduplicate exact byte substrings across documents using a Burrows-Wheeler transform.

The transform (BWT) and longest common prefix (LCP) array of a string collection are built column by column,
following Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing
datasets" (2012). Each round inserts one more symbol from every string, streaming the arrays from one file
to the next. Suffixes that start with the same window end up adjacent.

The number of rounds equals the length of the longest string, so the input is short document pieces, and only
pieces with candidate matches are added to a collection. See `foliolake.llm.repeats`.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foliolake import scratch
from foliolake.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_strings,
    lengths_to_offsets,
    run_offsets,
)
from foliolake.llm.repeats import (
    HOT_ANCHOR_THRESHOLD,
    SLAB_BYTES,
    remove_duplicate_spans,
)
from foliolake.llm.texts import TextUnits, split_bytes
from foliolake.sources.folders import get_task_file_system

# Prepended to each string. This byte never occurs in valid UTF-8.
START_SENTINEL = 0xFF
# LCP values are stored in one byte and capped at this length.
MAX_LCP = 254
# Target collection size, chosen to fit in the CPU cache during a round.
COLLECTION_BYTES = 2**18


def remove_repeated_bytes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 50,
    slab_bytes: int = SLAB_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a window of ``width`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (byte positions, end exclusive) and the ``kept`` bytes, which may contain partial UTF-8 characters.
    ``slab_bytes`` and ``hot_anchor`` control task size and do not affect the result.

    Null text is treated as empty. Repeats within a document are kept, and rows with the same id are not
    deduplicated against each other. Null ids sort last. Other columns are ignored, and empty input produces no rows.
    """
    if not 8 <= width <= MAX_LCP:
        raise ValueError(f"The width must be from 8 to {MAX_LCP} bytes")
    matcher = _SuffixMatcher(width, scratch.create_temp_folder(docs.sparkSession).uri)
    deduped_df = remove_duplicate_spans(
        docs, matcher, id_col, text_col, slab_bytes, hot_anchor
    )
    return deduped_df.withColumnRenamed("n_units", "n_bytes")


class SuffixCollection:
    """State for incrementally building the BWT and LCP array of a string collection, shortest suffixes first.

    Row i corresponds to the i-th smallest suffix inserted so far: ``bwt`` holds its preceding byte, and
    ``lcp`` the length of its common prefix with row i - 1. The first rows are the empty suffixes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.lengths = np.diff(offsets)
        self._symbols = np.insert(
            data[offsets[0] : offsets[-1]], offsets[:-1] - offsets[0], START_SENTINEL
        )
        # For the latest suffix of each unfinished string, in row order: its row and the index of its preceding byte.
        self._rows = np.arange(len(self.lengths))
        self._cursors = offsets[1:] - offsets[0] + self._rows

    def empty_suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial BWT and LCP arrays, which cover only the empty suffixes."""
        return self._symbols[self._cursors], np.zeros(len(self._rows), np.uint8)

    def insert_column(
        self, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each unfinished string's latest suffix by one byte and return the updated BWT and LCP arrays."""
        n_strings = len(self.lengths)
        leading_bytes = bwt[self._rows]
        active_idx = np.argsort(leading_bytes, kind="stable")[
            : np.count_nonzero(leading_bytes != START_SENTINEL)
        ]
        # After the empty suffixes, the new arrays contain the extensions of these source rows, in this order.
        source_rows = np.argsort(bwt, kind="stable")[
            : len(bwt) - n_strings + len(active_idx)
        ]
        is_latest = np.zeros(len(bwt), bool)
        is_latest[self._rows] = True
        is_new = np.concatenate(
            [np.zeros(n_strings, bool), is_latest.take(source_rows)]
        )
        self._rows, self._cursors = (
            np.flatnonzero(is_new),
            self._cursors[active_idx] - 1,
        )

        new_bwt = np.empty(len(is_new), np.uint8)
        new_lcp = np.zeros(len(is_new), np.uint8)
        is_old = ~is_new
        new_bwt[is_old], new_lcp[is_old] = bwt, lcp
        new_bwt[self._rows] = self._symbols[self._cursors]

        # The LCP changes only at an inserted row and the row after it. If two adjacent suffixes start with the
        # same byte, their LCP is one plus the minimum LCP over the range between their source rows.
        changed = np.flatnonzero(is_new[n_strings + 1 :] | is_new[n_strings:-1])[::-1]
        prev_rows = source_rows[changed]
        next_rows = source_rows[changed + 1]
        same_byte = bwt[prev_rows] == bwt[next_rows]
        if same_byte.any():
            bounds = np.column_stack(
                [prev_rows[same_byte], next_rows[same_byte]]
            ).ravel()
            min_lcp = np.minimum.reduceat(np.append(lcp[1:], np.uint8(0)), bounds)[::2]
            new_lcp[n_strings + 1 + changed[same_byte]] = np.minimum(
                min_lcp + 1, MAX_LCP
            )
        return new_bwt, new_lcp

    def window_rows(self, bwt: np.ndarray, width: int) -> np.ndarray:
        """Return the final BWT row of each suffix of at least ``width`` bytes, ordered by string, longest first."""
        n_strings = len(self.lengths)
        lf_mapping = np.empty(len(bwt), np.int64)
        lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(
            n_strings, n_strings + len(bwt)
        )
        ends = lengths_to_offsets(np.maximum(self.lengths - width + 1, 0))[1:]
        suffix_rows = np.empty(ends[-1], np.int64)
        rows = np.arange(n_strings)
        for length in range(1, self.lengths.max() + 1):
            rows = lf_mapping.take(rows, mode="clip")
            if length >= width:
                is_active = self.lengths >= length
                suffix_rows[ends[is_active] - 1 - (length - width)] = rows[is_active]
        return suffix_rows


def build_bwt_and_lcp(
    collections: list[SuffixCollection], folder: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each collection's BWT and LCP array, spilling them to one file under ``folder`` between rounds."""
    fs, root = get_task_file_system(folder)
    spill_dir = f"{root}/{uuid.uuid4().hex}"

    def write_arrays(
        column: int, arrays: Iterator[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        with fs.open_output_stream(f"{spill_dir}/{column}") as sink:
            for bwt, lcp in arrays:
                sink.write(b"".join([len(bwt).to_bytes(8), bwt, lcp]))

    def read_arrays(column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        with fs.open_input_stream(f"{spill_dir}/{column}") as source:
            for _ in collections:
                n_rows = int.from_bytes(source.read(8))
                yield tuple(
                    np.frombuffer(source.read(2 * n_rows), np.uint8).reshape(2, n_rows)
                )
        fs.delete_file(f"{spill_dir}/{column}")

    fs.create_dir(spill_dir)
    try:
        write_arrays(0, (collection.empty_suffixes() for collection in collections))
        n_columns = max(collection.lengths.max() for collection in collections)
        for column in range(n_columns):
            write_arrays(
                column + 1,
                (
                    coll.insert_column(*arrays)
                    for arrays, coll in zip(read_arrays(column), collections)
                ),
            )
        yield from read_arrays(n_columns)
    finally:
        fs.delete_dir(spill_dir)


@dataclass(frozen=True)
class _SuffixMatcher:
    width: int
    folder: str
    within_document = False

    def split(self, texts: pa.Array) -> TextUnits:
        return split_bytes(texts)

    def anchors(
        self, units: TextUnits, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Anchor each window on its minimizer: the smallest n-gram hash, with n about two thirds of the width."""
        data = units.data[start : end + self.width - 1]
        blocks = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)).copy()
        ngram_size = max(self.width // 12, 1) * 8
        hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
        for offset in range(0, ngram_size, 8):
            hashes += blocks[offset : offset + len(hashes)]
            hashes ^= hashes >> np.uint64(32)
            hashes *= np.uint64(GOLDEN_RATIO_64)
        n_covered = 1
        while len(hashes) > end - start:
            step = min(n_covered, len(hashes) - (end - start))
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        return hashes, np.zeros(len(hashes), bool)

    def classes(self, pieces: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Assign one equivalence class id per interval of sorted suffixes with an LCP of at least ``width``.

        Single-piece groups have no candidate matches, so they skip suffix sorting and their windows get unique ids.
        """
        group_sizes = np.diff(run_offsets(groups))
        window_counts = pc.binary_length(pieces).to_numpy() - self.width + 1
        is_candidate = np.repeat(group_sizes > 1, group_sizes)
        classes = np.arange(window_counts.sum())
        if is_candidate.any():
            data, offsets = flatten_strings(pieces.filter(is_candidate))
            group_offsets = run_offsets(groups[is_candidate])
            bounds = group_offsets[
                run_offsets(offsets[group_offsets[:-1]] // COLLECTION_BYTES)
            ]
            collections = [
                SuffixCollection(data, offsets[start : end + 1])
                for start, end in pairwise(bounds)
            ]
            classes[np.repeat(is_candidate, window_counts)] = np.concatenate(
                list(self._intervals(collections, len(classes)))
            )
        return classes

    def _intervals(
        self, collections: list[SuffixCollection], id_offset: int
    ) -> Iterator[np.ndarray]:
        for (bwt, lcp), collection in zip(
            build_bwt_and_lcp(collections, self.folder), collections
        ):
            interval_ids = id_offset + np.cumsum(lcp < self.width)
            yield interval_ids[collection.window_rows(bwt, self.width)]
            id_offset = interval_ids[-1]
