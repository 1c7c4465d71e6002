"""Count tokens without materializing them, using a tokenizer compiled into two deterministic transducers.

The *scanner* implements the tokenizer's word pattern as a six-state machine. Text is split into fixed-length
chunks regardless of word boundaries. Each chunk is run from every state to build a map from entry to exit
states, and a parallel prefix scan composes these maps to find the actual entry state of every chunk.

The *merge transducer* reads the bytes of a word. Its state is the pending bytes whose tokenization still depends
on the rest of the word, and each transition emits the number of tokens it finalizes. It returns to its start
state after every word, so each word maps to a plain count and the scan reduces to a prefix sum.
"""

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from foliolake.llm.arrays import to_binary_array, lengths_to_offsets
from foliolake.llm.texts import to_code_points, map_texts, translate

# Only lowercasing byte-level BPE tokenizers with this word pattern and an end-of-word suffix can be compiled.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# One representative per character class in the pattern: space, number, other, letter, and each literal.
CHARACTER_CLASSES = " 0!a'stmdrvle"
BETWEEN, IN_LETTERS, IN_OTHERS, AFTER_QUOTE, AWAITING_E, AWAITING_L = STATES = range(6)
# Scanner output flags: a word or gap starts at this character (CUT) or at the previous one (LATE_CUT).
CUT, LATE_CUT = 1, 2

CHUNK = 256
BATCH_BYTES = 2**22
# The merge transducer reads each byte as a code point, adding this offset for the last byte of a word.
WORD_END = 256
# Transitions are compiled lazily and cached. A worker clears its cache when it reaches this size.
KEPT_TRANSITIONS = 2**20


def _scan_step(state: int, character: str) -> tuple[int, int]:
    """Return the scanner's next state and output flags."""
    if state in (AWAITING_E, AWAITING_L):
        if character == ("e" if state == AWAITING_E else "l"):
            return BETWEEN, 0
        state, flags = _scan_step(IN_LETTERS, character)
        return state, flags | LATE_CUT
    if state == AFTER_QUOTE and character in "stmdrvl":
        return {"r": AWAITING_E, "v": AWAITING_E, "l": AWAITING_L}.get(
            character, BETWEEN
        ), 0
    if character.isalpha():
        return IN_LETTERS, 0 if state == IN_LETTERS else CUT
    if character in "!'" and state in (IN_OTHERS, AFTER_QUOTE):
        return IN_OTHERS, 0
    return {"!": IN_OTHERS, "'": AFTER_QUOTE}.get(character, BETWEEN), CUT


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Compose each row's state-to-state map with those of all preceding rows, in log2(rows) steps."""
    composed, stride = state_maps.copy(), 1
    while stride < len(state_maps):
        composed[stride:] = np.take_along_axis(
            composed[stride:], composed[:-stride], axis=1
        )
        stride *= 2
    return composed


def scan_word_boundaries(class_ids: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """Return a mask of the characters that start a word or gap, given their indices in `CHARACTER_CLASSES`."""
    next_states, flags = np.array(
        [_scan_step(s, c) for c in CHARACTER_CLASSES for s in STATES], np.uint8
    ).T.copy()
    columns = (
        (np.pad(class_ids, (0, -len(class_ids) % chunk)) * np.uint8(len(STATES)))
        .reshape(-1, chunk)
        .T.copy()
    )
    state_maps = np.repeat(
        np.array(STATES, np.uint8)[:, None], columns.shape[1], axis=1
    )
    for column in columns:
        state_maps = next_states.take(state_maps + column)
    states = np.append(np.uint8(BETWEEN), compose_prefixes(state_maps.T)[:-1, BETWEEN])
    for column in columns:
        transition = states + column
        states, column[:] = next_states.take(transition), flags.take(transition)
    output = columns.T.ravel()[: len(class_ids)]
    return ((output & CUT) | (np.roll(output, -1) & LATE_CUT)) > 0


class MergeTransducer:
    """Transducer that counts tokens for a list of BPE merges. The ``transitions`` cache is populated lazily."""

    def __init__(
        self, ranks: dict[tuple[str, str], int], prefixes: set[str], transitions: dict
    ) -> None:
        self._ranks = ranks
        self._prefixes = prefixes
        self._transitions = transitions

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a word."""
        transitions = self._transitions
        state = ""
        total = 0
        for symbol in word[:-1].decode("latin-1") + chr(word[-1] + WORD_END):
            state, num_finalized = transitions.get(state + symbol) or self._compile(
                state + symbol
            )
            total += num_finalized
        return total

    def _compile(self, pending: str) -> tuple[str, int]:
        """Compute and cache the next state and finalized token count for a state followed by an input symbol."""
        if ord(pending[-1]) >= WORD_END:
            transition = "", len(self._merge(pending))
        elif finalized_token := self._settled_token(pending):
            remaining = pending[len(finalized_token) :]
            state, num_finalized = (
                (self._transitions.get(remaining) or self._compile(remaining))
                if remaining
                else ("", 0)
            )
            transition = state, num_finalized + 1
        else:
            transition = pending, 0
        if len(self._transitions) >= KEPT_TRANSITIONS:
            self._transitions.clear()
        self._transitions[pending] = transition
        return transition

    def _settled_token(self, pending: str) -> str | None:
        """Return the first token if it is the same for every continuation of the word, otherwise None.

        The token containing the next byte must start where the remainder of ``pending`` is a prefix of a
        longer token. Everything before that position is merged independently of what follows.
        """
        if pending in self._prefixes:
            return None
        split_points = (
            i for i in range(1, len(pending) + 1) if pending[i:] in self._prefixes
        )
        first_tokens = (self._merge(pending[:i])[0] for i in split_points)
        token = next(first_tokens)
        return token if all(candidate == token for candidate in first_tokens) else None

    def _merge(self, symbols: str) -> list[str]:
        tokens = list(symbols)
        get_rank = self._ranks.get
        no_merge_rank = len(self._ranks)
        ranks = [get_rank(pair, no_merge_rank) for pair in zip(symbols, symbols[1:])]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), no_merge_rank)
        return tokens


def compile_tokenizer(path: str) -> dict:
    """Compile a tokenizer file into lookup tables for `count_batch_tokens`. Raise ValueError if unsupported."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    special_tokens = spec["added_tokens"]
    suffix = model.get("end_of_word_suffix")
    if (
        (spec["normalizer"] or {}).get("normalizers") != NORMALIZERS
        or (spec["pre_tokenizer"] or {}).get("pretokenizers") != PRE_TOKENIZERS
        or not suffix
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in special_tokens
            for option in ("normalized", "single_word")
        )
    ):
        raise ValueError(
            f"{path} is not a lower-casing byte-level BPE tokenizer with word ends"
        )

    # The vocabulary stores printable bytes as is and maps the others to code points starting at U+0100.
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(escaped_bytes)}

    def to_symbols(token: str) -> str:
        decoded = token.removesuffix(suffix).translate(byte_decoder)
        return (
            decoded[:-1] + chr(ord(decoded[-1]) + WORD_END)
            if token.endswith(suffix)
            else decoded
        )

    merges = [
        tuple(map(to_symbols, pair.split(" ") if isinstance(pair, str) else pair))
        for pair in model["merges"]
    ]
    special_strings = sorted(
        (token["content"] for token in special_tokens), key=len, reverse=True
    )
    return {
        "ranks": {pair: rank for rank, pair in enumerate(merges)},
        "prefixes": {
            "",
            *(
                token[:end]
                for token in map("".join, merges)
                for end in range(len(token))
            ),
        },
        "transitions": {},
        "characters": {},
        "specials": "|".join(map(re.escape, special_strings)) or "(?!)",
        "front_end": json.dumps(
            spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        ),
    }


def count_batch_tokens(
    tables: dict, texts: list[str], chunk: int = CHUNK
) -> np.ndarray:
    """Return the number of tokens in each text."""
    front_end = Tokenizer.from_str(tables["front_end"])
    character_cache = tables["characters"]

    def get_character_info(character: str) -> tuple[int, int]:
        if character not in character_cache:
            character_cache[character] = _normalize_and_classify(front_end, character)
        return character_cache[character]

    substitutions = [re.subn(tables["specials"], " ", text) for text in texts]
    # Normalization is a table lookup, except where characters compose or lowercase to multiple code points.
    prepared_texts = [
        (
            text
            if unicodedata.is_normalized("NFC", text) and "İ" not in text
            else front_end.normalizer.normalize_str(text)
        )
        for text, _ in substitutions
    ]
    code_points, offsets = to_code_points(prepared_texts)
    normalized, class_ids = translate(
        code_points,
        lambda c: get_character_info(c)[0],
        lambda c: get_character_info(c)[1],
    )
    in_word = class_ids != CHARACTER_CLASSES.index(" ")
    starts_word = scan_word_boundaries(class_ids, chunk) & in_word

    word_bytes = np.frombuffer(
        normalized[in_word].astype("<u4").tobytes().decode("utf-32-le").encode(),
        np.uint8,
    )
    is_first_byte = word_bytes & 0xC0 != 0x80
    is_first_byte[is_first_byte] = starts_word[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_first_byte), len(word_bytes))
    ).dictionary_encode()
    transducer = MergeTransducer(
        tables["ranks"], tables["prefixes"], tables["transitions"]
    )
    counts = np.fromiter(
        map(transducer.count, words.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    cumulative_counts = lengths_to_offsets(counts[words.indices.to_numpy()])
    special_counts = np.array(
        [num_matches for _, num_matches in substitutions], np.int64
    )
    return (
        np.diff(
            cumulative_counts[np.searchsorted(np.flatnonzero(starts_word), offsets)]
        )
        + special_counts
    )


def _normalize_and_classify(front_end: Tokenizer, character: str) -> tuple[int, int]:
    """Return a character's normalized code point and class, using the tokenizer to match its Unicode version."""
    normalized = front_end.normalizer.normalize_str(character)

    def count_words(text: str) -> int:
        return len(front_end.pre_tokenizer.pre_tokenize_str(text))

    if normalized in CHARACTER_CLASSES:
        representative = normalized
    elif not count_words(normalized):
        representative = " "
    else:
        representative = next(
            (
                candidate
                for candidate in "a!"
                if count_words(candidate + normalized) == 1
            ),
            "0",
        )
    return ord(normalized), CHARACTER_CLASSES.index(representative)


def token_count(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Return the exact token count of the full text, excluding special tokens the tokenizer would add.

    A special token that appears in the text counts as one token. Null, empty and blank texts have zero tokens.
    """
    # Size is bounded by the vocabulary. Workers reuse the broadcast, and its compiled transitions, across tasks.
    tables = spark.sparkContext.broadcast(compile_tokenizer(tokenizer_path))
    return map_texts(
        text,
        lambda texts: pa.array(count_batch_tokens(tables.value, texts.to_pylist())),
        "long",
        BATCH_BYTES,
    )
