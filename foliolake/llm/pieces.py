"""SentencePiece encoding and decoding, with byte offsets that map each piece to the original text.

Each batch of texts is normalised while tracking the source offset of every byte (`foliolake.llm.piece_model`),
then split into words. Only distinct words are segmented, using the model's own segmenter with normalisation
disabled. The piece lengths give spans in the normalised text, which are then mapped back to source offsets.
"""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from foliolake.llm import piece_model as proto
from foliolake.llm.arrays import (
    to_list_array,
    to_binary_array,
    to_struct_array,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from foliolake.llm.piece_model import (
    SPACE_MARK,
    Normalizer,
    parse_protobuf_fields,
    merge_protobuf_fields,
)
from foliolake.llm.texts import BATCH_ROWS, SPACE, map_texts

# SentencePiece piece types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Append to a serialised model to disable its character map, dummy prefix and whitespace trimming.
NO_NORMALIZER = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"

# Larger batches contain more repeated words, so deduplication saves more work.
BATCH_BYTES = 2**20


class PieceCodec:
    """Encoder and decoder for the model at ``path``, which is read on the driver and shipped to the executors."""

    def __init__(self, path: str) -> None:
        model_bytes = Path(path).read_bytes()
        model = parse_protobuf_fields(model_bytes)
        trainer_spec = merge_protobuf_fields(model[proto.TRAINER])
        normalizer_spec = merge_protobuf_fields(model[proto.NORMALIZER])
        entries = [merge_protobuf_fields([entry]) for entry in model[proto.PIECES]]
        pieces = [
            (entry[proto.PIECE_TEXT].decode(), entry.get(proto.PIECE_TYPE, NORMAL))
            for entry in entries
        ]
        self._normalizer = Normalizer(normalizer_spec)
        if (
            trainer_spec.get(proto.SPACE_AS_SUFFIX)
            or not normalizer_spec.get(proto.ESCAPE_SPACES, True)
            or merge_protobuf_fields(model[proto.DENORMALIZER]).get(proto.CHARACTER_MAP)
            or (
                self._normalizer.character_map
                and any(piece_type == USER_DEFINED for _, piece_type in pieces)
            )
        ):
            raise ValueError(
                f"{path} needs unusual spaces, a denormaliser or symbols exempt from normalisation"
            )

        self._segmenter = SentencePieceProcessor(
            model_proto=model_bytes + NO_NORMALIZER
        )
        self._splits_words = not any(
            SPACE_MARK in text.lstrip(SPACE_MARK) for text, _ in pieces
        )
        unk_surface = trainer_spec.get(proto.UNKNOWN_SURFACE, " ⁇ ".encode())
        surfaces = [
            _piece_to_bytes(text, piece_type, unk_surface)
            for text, piece_type in pieces
        ]
        strip_leading_space = (
            self._normalizer.adds_prefix or self._normalizer.trims_spaces
        )
        leading_surfaces = [
            (
                surface[1:]
                if strip_leading_space and text.startswith(SPACE_MARK)
                else surface
            )
            for (text, _), surface in zip(pieces, surfaces)
        ]
        self._lengths = np.array([len(surface) for surface in surfaces], np.int32)
        # Decoding table: the surface forms of all pieces, followed by their start-of-text variants.
        self._surfaces = pa.array(surfaces + leading_surfaces)
        self._ends_opening = np.array(
            [
                bool(s)
                for s in (
                    leading_surfaces if self._normalizer.trims_spaces else surfaces
                )
            ]
        )

    def encode(self, text: Column | str, round_trip: bool = False) -> Column:
        """Encode the full text as a struct of piece ``ids`` and their source byte offsets, ``starts`` and ``ends``.

        No BOS or EOS ids are added. If a character is split into several pieces, the last gets its span and
        the others get empty spans. A null or empty text has no pieces. With ``round_trip``, the struct also has
        the text ``decoded`` from the ids, which avoids a second pass through `decode`.
        """

        def encode_batch(texts: pa.Array) -> pa.Array:
            fields = self.encode_batch(texts)
            return to_struct_array(
                **fields,
                **({"decoded": self.decode_batch(fields["ids"])} if round_trip else {}),
            )

        fields_ddl = "ids:array<int>,starts:array<int>,ends:array<int>" + (
            ",decoded:string" if round_trip else ""
        )
        return map_texts(text, encode_batch, f"struct<{fields_ddl}>", BATCH_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids to text. Null arrays and null ids produce no text; out-of-range ids raise an error."""

        @F.arrow_udf("string")
        def decode_column(id_lists: pa.Array) -> pa.Array:
            batch_starts = range(0, len(id_lists) + 1, BATCH_ROWS)
            return pa.concat_arrays(
                [
                    self.decode_batch(id_lists[start : start + BATCH_ROWS])
                    for start in batch_starts
                ]
            )

        return decode_column(F.array_compact(ids))

    def encode_batch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Encode an in-memory batch of texts and return the fields described in `encode`."""
        data, offsets, source_offsets, text_ends = self._normalizer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            self._splits_words & (data[1:] == SPACE) & (data[:-1] != SPACE)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, lengths, piece_offsets = self._segment(
            words.dictionary.view(pa.string()).to_numpy(zero_copy_only=False)
        )

        word_indices = words.indices.to_numpy()
        n_pieces = np.diff(piece_offsets)[word_indices]
        piece_indices = concat_ranges(piece_offsets[word_indices], n_pieces)
        row_offsets = lengths_to_offsets(n_pieces)[
            np.searchsorted(word_offsets, offsets)
        ]
        starts = source_offsets[lengths_to_offsets(lengths[piece_indices])[:-1]]
        ends = np.roll(starts, -1)
        is_nonempty = np.diff(row_offsets) > 0
        ends[row_offsets[1:][is_nonempty] - 1] = text_ends[is_nonempty]
        return {
            "ids": to_list_array(ids[piece_indices], row_offsets),
            "starts": to_list_array(starts, row_offsets),
            "ends": to_list_array(ends, row_offsets),
        }

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode an in-memory batch of id lists, as in `decode`. Each invalid UTF-8 byte is replaced with U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._lengths):
            raise ValueError("An id is outside the model's vocabulary")
        nonempty_positions = np.append(
            np.flatnonzero(self._ends_opening[ids]), len(ids)
        )
        n_leading = (
            np.minimum(
                nonempty_positions[np.searchsorted(nonempty_positions, offsets[:-1])]
                + 1,
                offsets[1:],
            )
            - offsets[:-1]
        )
        surface_indices = ids.copy()
        surface_indices[concat_ranges(offsets[:-1], n_leading)] += len(self._lengths)
        data, byte_offsets = flatten_strings(self._surfaces.take(surface_indices))
        decoded = to_binary_array(data, byte_offsets[offsets])
        try:
            return pc.cast(decoded, pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in decoded.to_pylist()
            )
            return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])

    def _segment(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment normalised words and return the piece ids, their normalised byte lengths and each word's offset."""
        ids, offsets = flatten_lists(
            pa.array(
                self._segmenter.encode(words.tolist(), num_threads=1),
                pa.list_(pa.int32()),
            )
        )
        lengths = self._lengths[ids]
        for word_index in np.unique(
            np.searchsorted(
                offsets, np.flatnonzero(ids == self._segmenter.unk_id()), "right"
            )
            - 1
        ):
            pieces = self._segmenter.encode_as_pieces(words[word_index])
            lengths[offsets[word_index] : offsets[word_index + 1]] = [
                len(piece.replace(SPACE_MARK, " ").encode()) for piece in pieces
            ]
        return ids, lengths, offsets


def _piece_to_bytes(text: str, piece_type: int, unk_surface: bytes) -> bytes:
    if piece_type == BYTE:
        return bytes([int(text[1:-1], 16)])
    return {UNKNOWN: unk_surface, CONTROL: b""}.get(
        piece_type, text.replace(SPACE_MARK, " ").encode()
    )
