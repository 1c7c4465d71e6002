"""Deduplicate repeated word sequences using recompression.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016) compresses a
text in alternating rounds. Block compression replaces each run of equal symbols with a new symbol. Pair
compression partitions the alphabet into left and right sets and replaces each left-right pair. A new symbol is
identified by a hash of the symbols it replaces, so ids are consistent across tasks without shuffling a dictionary.

Identical passages are parsed identically except near their boundaries. Each symbol tracks its context (the range
of words that determines it), and each window is anchored on the longest symbol whose context it contains.
`foliolake.llm.repeats` groups the windows that share an anchor, and these candidates are then compared exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.llm.arrays import (
    combine,
    mix64,
    dictionary_encode_spans,
    concat_ranges,
    hash_spans,
)
from foliolake.llm.repeats import (
    HOT_ANCHOR_THRESHOLD,
    SLAB_BYTES,
    remove_duplicate_spans,
)
from foliolake.llm.texts import TextUnits, split_words


def remove_repeated_words(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 20,
    slab_bytes: int = SLAB_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also occurs earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a lower position in the same document. Words are
    delimited by ASCII whitespace. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    the maximal removed ``spans`` (word positions, end exclusive) and the ``kept`` words joined by spaces.
    ``slab_bytes`` and ``hot_anchor`` control task size and do not affect the result.

    Null text is treated as empty. Rows with the same id are compared by position only, so duplicate rows get
    identical results. Null ids sort last. Other columns are ignored, and empty input produces no rows.
    """
    if not 2 <= width < 2**12:
        raise ValueError("The width must be from 2 to 4095 words")
    deduped_df = remove_duplicate_spans(
        docs, _SymbolMatcher(width), id_col, text_col, slab_bytes, hot_anchor
    )
    return deduped_df.withColumnRenamed("n_units", "n_words").withColumn(
        "kept", F.rtrim(F.col("kept").cast("string"))
    )


class Symbols(NamedTuple):
    """Symbols created in one round, with their hashes (``names``) and lengths (``words``).

    Any text containing the context words from ``since`` to ``until`` produces the same symbol at that position.
    """

    names: np.ndarray
    words: np.ndarray
    since: np.ndarray
    until: np.ndarray


def recompress(hashes: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield each round's new symbols until no more can be determined from ``max_context`` words."""
    # Track the position of each symbol boundary and the range of words that determines it.
    # A range that extends outside the sequence depends on unknown words.
    positions = since = until = np.arange(len(hashes) + 1)
    left_pad = -max_context
    right_pad = len(hashes) + max_context
    for level in count():
        if len(hashes) < 4 or (until[4:] - since[:-4]).min() > max_context:
            return
        is_boundary = np.ones(len(positions), bool)
        if level % 2 == 0:
            is_boundary[1:-1] = hashes[:-1] != hashes[1:]
        else:
            is_left = (hashes >> np.uint64(level // 2 % 64)).astype(np.uint8) & 1
            is_boundary[1:-1] = is_left[:-1] <= is_left[1:]
        bounds = np.flatnonzero(is_boundary)
        positions = positions[bounds]
        since = np.append(left_pad, since)[bounds]
        until = np.append(until, right_pad)[bounds + 1]
        merged = np.flatnonzero(np.diff(bounds) > 1)
        starts, ends = bounds[merged], bounds[merged + 1]
        new_hashes = combine(
            hashes[starts], hashes[ends - 1], (ends - starts) * 256 + level % 256
        )
        yield Symbols(
            new_hashes,
            positions[merged + 1] - positions[merged],
            since[merged],
            until[merged + 1],
        )
        hashes = hashes[bounds[:-1]]
        hashes[merged] = new_hashes


@dataclass(frozen=True)
class _SymbolMatcher:
    width: int
    within_document = True

    def split(self, texts: pa.Array) -> TextUnits:
        return split_words(texts)

    def anchors(
        self, units: TextUnits, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Anchor each window on its longest interior symbol, hashed with its context to reduce false positives.

        A window with no such symbol, e.g. inside a long run, falls back to a hash of all its words.
        """
        word_hashes = units.hashes(start, end + self.width - 1)
        best_scores = np.zeros(end - start, np.int64)
        symbol_hashes = np.zeros(end - start, np.uint64)
        since = np.arange(len(best_scores))
        until = np.arange(len(best_scores)) + self.width
        for symbols in recompress(word_hashes, self.width):
            first_windows = np.maximum(symbols.until - self.width, 0)
            window_counts = np.maximum(
                np.minimum(symbols.since + 1, len(best_scores)) - first_windows, 0
            )
            # Rank by length, then hash, then position. The low 32 bits hold the symbol index for the argmax.
            scores = (
                symbols.words << 51
                | (mix64(symbols.names) >> np.uint64(45)).astype(np.int64) << 32
            )
            scores |= np.arange(len(scores))
            round_scores = np.zeros_like(best_scores)
            np.maximum.at(
                round_scores,
                concat_ranges(first_windows, window_counts),
                np.repeat(scores, window_counts),
            )
            improved = np.flatnonzero(round_scores >> 32 > best_scores)
            best_idx = round_scores[improved] & 0xFFFFFFFF
            best_scores[improved], symbol_hashes[improved] = (
                round_scores[improved] >> 32,
                symbols.names[best_idx],
            )
            since[improved], until[improved] = (
                symbols.since[best_idx],
                symbols.until[best_idx],
            )
        return symbol_hashes ^ hash_spans(word_hashes, since, until), since

    def classes(self, pieces: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Assign each candidate window an equivalence class id by dictionary-encoding its words."""
        data, edges, offsets = split_words(pieces)
        starts = concat_ranges(offsets[:-1], np.diff(offsets) - self.width + 1)
        return dictionary_encode_spans(data, edges[starts], edges[starts + self.width])[
            0
        ]
