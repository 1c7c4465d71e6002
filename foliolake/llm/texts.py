"""Utilities for sanitizing and batching texts, and splitting them into bytes, words or alphanumeric tokens."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from foliolake.llm.arrays import (
    flatten_strings,
    lengths_to_offsets,
    run_offsets,
    hash_spans,
)

SPACE = ord(" ")
BATCH_BYTES = 2**19
BATCH_ROWS = 2**10

# Character classes. Every class greater than SEPARATOR is part of a token.
SEPARATOR, LOWER, UPPER, DIGIT = range(4)


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for the operators by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``batch_bytes`` without splitting any text.

    Each text counts as at least 1/1024 of a batch, which limits the number of rows per slice.
    """
    weights = np.maximum(pc.binary_length(texts).to_numpy(), batch_bytes // BATCH_ROWS)
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(weights)[:-1] // batch_bytes)
        )
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to small batches of whole texts in an Arrow UDF. No shuffle is required."""

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts, batch_bytes):
                yield func(texts[batch_slice])
        # The Python worker outlives this stage, so release unused memory for later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return map_batches(sanitize_text(text))


class TextUnits(NamedTuple):
    """Texts as sequences of units. Unit i is ``data[edges[i]:edges[i + 1]]``; text j starts at unit ``offsets[j]``."""

    data: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    def hashes(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each unit in ``[start, end)``."""
        edges = self.edges[start : None if end is None else end + 1]
        return hash_spans(
            self.data[edges[0] : edges[-1]], edges[:-1] - edges[0], edges[1:] - edges[0]
        )


def split_bytes(texts: pa.Array) -> TextUnits:
    """Split texts into UTF-8 bytes."""
    data, offsets = flatten_strings(texts)
    return TextUnits(data, np.arange(len(data) + 1, dtype=np.int32), offsets)


def split_words(texts: pa.Array) -> TextUnits:
    """Split texts on ASCII whitespace. Each word includes a single trailing space."""
    data, offsets = flatten_strings(texts)
    data = np.insert(data, offsets[1:], SPACE)
    data[(data >= 0x09) & (data <= 0x0D)] = SPACE
    in_word = data != SPACE
    after_word = np.roll(in_word, 1)
    word_offsets = np.searchsorted(
        np.flatnonzero(after_word & ~in_word), offsets + np.arange(len(offsets))
    )
    data = data[in_word | after_word]
    return TextUnits(
        data, np.append(0, np.flatnonzero(data == SPACE) + 1), word_offsets
    )


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline after each text, and the text offsets."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) + 1 for text in texts])


def translate(
    code_points: np.ndarray, *funcs: Callable[[str], int]
) -> list[np.ndarray]:
    """Map the code points through each function, calling it only once per distinct character."""
    code_points = code_points.astype(np.intp)
    counts = np.bincount(code_points)
    distinct_points = np.flatnonzero(counts)
    results = []
    for func in funcs:
        values = [func(chr(code_point)) for code_point in distinct_points]
        lookup_table = np.zeros(len(counts), np.min_scalar_type(max(values, default=0)))
        lookup_table[distinct_points] = values
        results.append(lookup_table[code_points])
    return results


class Tokens(NamedTuple):
    """Alphanumeric tokens in a batch of texts. Positions are in code points, and hashes are case-insensitive."""

    folded: np.ndarray
    kinds: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_tokens(texts: list[str]) -> Tokens:
    """Tokenize texts by splitting on whitespace, punctuation and symbols."""
    code_points, text_starts = to_code_points(texts)
    lowercased, char_classes = translate(
        code_points, lambda character: ord(character.lower()[0]), _classify_character
    )
    edges = np.flatnonzero(np.diff(char_classes != SEPARATOR, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = hash_spans(lowercased, starts, ends)
    return Tokens(
        lowercased,
        char_classes,
        text_starts,
        starts,
        ends,
        hashes,
        np.searchsorted(starts, text_starts),
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return UPPER
    return {"L": LOWER, "M": LOWER, "N": DIGIT}.get(category[0], SEPARATOR)
