"""SentencePiece model parsing, and text normalisation that tracks source byte offsets."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foliolake.llm.arrays import (
    flatten_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from foliolake.llm.texts import SPACE

# The character that represents a space inside a piece.
SPACE_MARK = "▁"

# Protobuf field numbers for the model, piece, trainer and normaliser messages, in that order.
PIECES, TRAINER, NORMALIZER, DENORMALIZER = 1, 2, 3, 5
PIECE_TEXT, PIECE_TYPE = 1, 3
SPACE_AS_SUFFIX, UNKNOWN_SURFACE = 24, 44
CHARACTER_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5


def parse_protobuf_fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values by field number: ints for varints, bytes for other wire types."""
    fields, position = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while message[position] >= 0x80:
            value, shift, position = (
                value | (message[position] & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
        position += 1
        return value | message[position - 1] << shift

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[position : position + length])
            position += length
    return fields


def merge_protobuf_fields(messages: list[bytes]) -> dict[int, int | bytes]:
    """Merge partial protobuf messages, keeping the last value of each field."""
    return {
        field_number: values[-1]
        for field_number, values in parse_protobuf_fields(b"".join(messages)).items()
    }


class AlignedTexts(NamedTuple):
    """Normalised texts with the original offset of each byte (``source``) and of each text's end (``ends``)."""

    data: np.ndarray
    offsets: np.ndarray
    source: np.ndarray
    ends: np.ndarray

    def replace(
        self,
        starts: np.ndarray,
        lengths: np.ndarray | int,
        new_bytes: np.ndarray | int,
        new_lengths: np.ndarray | int,
    ):
        """Replace disjoint spans with ``new_bytes``, split by ``new_lengths`` and aligned to each span's start."""
        if not len(starts):
            return self
        repeats = np.ones(len(self.data), np.int64)
        repeats[concat_ranges(starts, np.broadcast_to(lengths, starts.shape))] = 0
        repeats[starts] = new_lengths
        data = np.repeat(self.data, repeats)
        new_positions = lengths_to_offsets(repeats)
        data[concat_ranges(new_positions[starts], repeats[starts])] = new_bytes
        return AlignedTexts(
            data,
            new_positions[self.offsets],
            np.repeat(self.source, repeats),
            self.ends,
        )


class CharacterMap:
    """Compiled replacement rules: a double-array trie over bytes whose leaves point to null-terminated strings."""

    def __init__(self, precompiled_charsmap: bytes) -> None:
        trie_bytes = int.from_bytes(precompiled_charsmap[:4], "little")
        self._units = np.frombuffer(
            precompiled_charsmap, "<u4", trie_bytes // 4, 4
        ).astype(np.int64)
        self._strings = np.frombuffer(
            precompiled_charsmap, np.uint8, offset=4 + trie_bytes
        )

    def apply(self, texts: AlignedTexts) -> tuple[AlignedTexts, np.ndarray]:
        """Apply the rules with leftmost-longest matching, leaving unmatched characters unchanged.

        Also return a mask of the input bytes that were normalised to a single space.
        """
        starts, lengths, replacement_offsets = self._longest_matches(texts)
        selected, previous_end = [], 0
        for index, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist())):
            if start >= previous_end:
                selected.append(index)
                previous_end = start + length
        terminators = np.flatnonzero(self._strings == 0)
        replacement_offsets = replacement_offsets[selected]
        new_lengths = (
            terminators[np.searchsorted(terminators, replacement_offsets)]
            - replacement_offsets
        )
        starts = starts[selected]
        lengths = lengths[selected]
        is_space = texts.data == SPACE
        is_space[concat_ranges(starts, lengths)] = np.repeat(
            (new_lengths == 1) & (self._strings[replacement_offsets] == SPACE), lengths
        )
        return (
            texts.replace(
                starts,
                lengths,
                self._strings[concat_ranges(replacement_offsets, new_lengths)],
                new_lengths,
            ),
            is_space,
        )

    def _longest_matches(
        self, texts: AlignedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the longest match at every character at once. A trie unit packs a label, leaf flag and child offset."""

        def get_child_offsets(units: np.ndarray) -> np.ndarray:
            return units >> 10 << ((units & 0x200) >> 6)

        lengths, replacement_offsets = np.zeros((2, len(texts.data)), np.int64)
        starts = np.flatnonzero(texts.data & 0xC0 != 0x80)
        text_ends = texts.offsets[1:][offsets_to_segment_ids(texts.offsets)]
        nodes = np.full(len(starts), get_child_offsets(self._units[0]))
        length = 0
        while len(starts):
            labels = texts.data.take(starts + length, mode="clip")
            units = self._units.take(nodes ^ labels, mode="clip")
            is_match = (units & 0x800000FF == labels) & (
                starts + length < text_ends[starts]
            )
            starts = starts[is_match]
            nodes = (nodes ^ labels ^ get_child_offsets(units))[is_match]
            length = length + 1
            has_leaf = units[is_match] & 0x100 > 0
            lengths[starts[has_leaf]], replacement_offsets[starts[has_leaf]] = (
                length,
                self._units[nodes[has_leaf]] & 0x7FFFFFFF,
            )
        match_starts = np.flatnonzero(lengths)
        return match_starts, lengths[match_starts], replacement_offsets[match_starts]


class Normalizer:
    """A SentencePiece model's normaliser. Its output uses a plain space in place of `SPACE_MARK`."""

    def __init__(self, settings: dict[int, int | bytes]) -> None:
        self.character_map = (
            CharacterMap(settings[CHARACTER_MAP])
            if settings.get(CHARACTER_MAP)
            else None
        )
        self.adds_prefix = bool(settings.get(ADD_DUMMY_PREFIX, True))
        self.trims_spaces = bool(settings.get(REMOVE_EXTRA_SPACES, True))

    def __call__(self, strings: pa.Array) -> AlignedTexts:
        data, offsets = flatten_strings(strings)
        source_offsets = concat_ranges(0, np.diff(offsets)).astype(np.int32)
        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        for _ in range(3):
            source_offsets[continuation_positions] = source_offsets[
                continuation_positions - 1
            ]
        texts = AlignedTexts(data, offsets, source_offsets, np.diff(offsets))
        texts, is_space = (
            self.character_map.apply(texts)
            if self.character_map
            else (texts, data == SPACE)
        )
        is_nonempty = np.diff(offsets) > 0
        leading_space_bytes = 0
        if self.trims_spaces:
            texts = _collapse_spaces(texts)
            is_nonempty = np.diff(texts.offsets) > 0
            nonspace_positions = np.flatnonzero(~is_space)
            leading_space_bytes = source_offsets[
                nonspace_positions[
                    np.searchsorted(nonspace_positions, offsets[:-1][is_nonempty])
                ]
            ]
        if self.adds_prefix:
            text_starts = texts.offsets[:-1][is_nonempty]
            data = np.insert(texts.data, text_starts, SPACE)
            source_offsets = np.insert(texts.source, text_starts, leading_space_bytes)
            texts = AlignedTexts(
                data,
                texts.offsets + lengths_to_offsets(is_nonempty),
                source_offsets,
                texts.ends,
            )
        mark_bytes = np.frombuffer(SPACE_MARK.encode(), np.uint8)
        mark_starts = np.flatnonzero(texts.data == mark_bytes[0])
        mark_starts = mark_starts[
            (texts.data[mark_starts + 1] == mark_bytes[1])
            & (texts.data[mark_starts + 2] == mark_bytes[2])
        ]
        texts = texts.replace(mark_starts, len(mark_bytes), SPACE, 1)
        return _strip_trailing_spaces(texts) if self.trims_spaces else texts


def _collapse_spaces(texts: AlignedTexts) -> AlignedTexts:
    follows_space = np.append(True, texts.data == SPACE)
    follows_space[texts.offsets] = True
    return texts.replace(
        np.flatnonzero((texts.data == SPACE) & follows_space[:-1]), 1, 0, 0
    )


def _strip_trailing_spaces(texts: AlignedTexts) -> AlignedTexts:
    nonspace_ends = np.append(0, np.flatnonzero(texts.data != SPACE) + 1)
    trim_starts = np.maximum(
        nonspace_ends[np.searchsorted(nonspace_ends, texts.offsets[1:], "right") - 1],
        texts.offsets[:-1],
    )
    ends = texts.ends.copy()
    needs_trim = trim_starts < texts.offsets[1:]
    ends[needs_trim] = texts.source[trim_starts[needs_trim]]
    return texts._replace(ends=ends).replace(
        concat_ranges(trim_starts, texts.offsets[1:] - trim_starts), 1, 0, 0
    )
