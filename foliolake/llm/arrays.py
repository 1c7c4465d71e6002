"""Executor-side array helpers. Ragged sequences are stored in one flat array, with ``offsets`` marking each start."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the maximal runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def lookup_vocabulary_indices(vocabulary: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in a sorted vocabulary, or ``len(vocabulary)`` for out-of-vocabulary values."""
    if not len(vocabulary):
        return np.zeros(values.shape, np.int64)
    indices = np.searchsorted(vocabulary, values)
    return np.where(
        vocabulary.take(indices, mode="clip") == values, indices, len(vocabulary)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN_RATIO_64)
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def combine(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine several integer columns into one 64-bit hash per row."""
    hashes = mix64(first)
    for other in others:
        hashes = mix64(hashes + other.astype(np.uint64))
    return hashes


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each span of symbols. Spans may overlap."""
    high_powers, low_powers = _build_power_tables(GOLDEN_RATIO_64, len(symbols))
    prefix_sums = (high_powers[:, None] * low_powers).ravel()[: len(symbols) + 1]
    prefix_sums[1:] *= symbols
    np.cumsum(prefix_sums, out=prefix_sums)
    high_powers, low_powers = _build_power_tables(
        pow(GOLDEN_RATIO_64, -1, 2**64), len(symbols)
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * high_powers[starts >> 10]
        * low_powers[starts & 1023]
    )


def _build_power_tables(base: int, max_exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Build small lookup tables (high, low) with base ** n = high[n // 1024] * low[n % 1024], modulo 2 ** 64."""
    exponents = np.arange(0, max_exponent + 1, 1024, dtype=np.uint64), np.arange(
        1024, dtype=np.uint64
    )
    return np.uint64(base) ** exponents[0], np.uint64(base) ** exponents[1]


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null strings into a byte array and offsets."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into a value array and offsets. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array without copying the bytes. Inverse of `flatten_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def dictionary_encode_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode byte spans by exact equality, returning each span's index and the distinct values.

    Spans may overlap. They are compared in place as Arrow binary views: a length, followed by either up to
    12 inline bytes or a 4-byte prefix and a buffer offset.
    """
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(12, np.uint8)])
    uint32_windows = np.ndarray(len(padded) - 3, np.uint32, padded, strides=(1,))
    byte_masks = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
    views = np.zeros((len(starts), 4), np.uint32)
    views[:, 0], views[:, 1], views[:, 3] = lengths, uint32_windows[starts], starts
    inline_rows = np.flatnonzero(lengths <= 12)
    for slot, offset in enumerate((0, 4, 8), start=1):
        views[inline_rows, slot] = uint32_windows[
            starts[inline_rows] + offset
        ] & byte_masks.take(lengths[inline_rows] - offset, mode="clip")
    spans = pa.Array.from_buffers(
        pa.binary_view(), len(starts), [None, pa.py_buffer(views), pa.py_buffer(padded)]
    )
    encoded = spans.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary
