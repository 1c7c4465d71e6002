"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is labelled good or bad. A line's unary score comes from its own features and those of the
previous and next lines, and transition weights couple adjacent labels. The forward-backward algorithm
computes each line's probability of being good; the document score is their length-weighted mean.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.llm.arrays import (
    to_list_array,
    to_struct_array,
    combine,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from foliolake.llm.fitting import maximize_rprop
from foliolake.llm.texts import map_texts, split_words, sanitize_text

# Byte classes whose per-line fractions are used as features. All other ASCII bytes form one additional class.
BYTE_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " ",
    ".,;:?'\"()-",
    "".join(map(chr, range(0x80, 0x100))),
)
LINE_FEATURES = len(BYTE_CLASSES) + 10
LINES_PER_BLOCK = 2**14

# A document's label is applied to its longest lines, up to this fraction of its text. The other lines stay
# unlabelled, because a low-quality page can have a well-formed footer and vice versa.
LABELLED_FRACTION = 0.8


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a feature row per non-blank line, each line's number within its text, and each text's row offset.

    The first feature is the log of the line length in bytes, with runs of whitespace counted once.
    """
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.flatten())
    non_blank = np.flatnonzero(np.diff(words.offsets))
    line_offsets = lengths_to_offsets(lines.value_lengths().to_numpy())
    line_to_doc = offsets_to_segment_ids(line_offsets)[non_blank]
    word_offsets = np.append(words.offsets[non_blank], words.offsets[-1])
    byte_offsets = words.edges[word_offsets]
    word_to_line = offsets_to_segment_ids(word_offsets)
    n_bytes = np.diff(byte_offsets)
    n_words = np.diff(word_offsets)

    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES):
        byte_to_class[list(chars.encode("latin-1"))] = class_id
    n_classes = len(BYTE_CLASSES) + 1
    bin_ids = np.repeat(
        np.arange(len(non_blank)) * n_classes, n_bytes
    ) + byte_to_class.take(words.data)
    class_fractions = (
        np.bincount(bin_ids, minlength=len(non_blank) * n_classes).reshape(
            -1, n_classes
        )
        / n_bytes[:, None]
    )

    def fraction_of_words(mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(mask)[word_offsets]) / n_words

    hashes = words.hashes()
    positions = concat_ranges(0, n_words)
    lag1_hashes, lag2_hashes = (
        np.roll(hashes, lag) * (positions >= lag) for lag in (1, 2)
    )
    features = [
        np.log(n_bytes),
        np.sqrt(class_fractions),
        np.log(n_bytes / n_words),
        fraction_of_words(np.diff(words.edges) <= 4),
        fraction_of_words(
            byte_to_class[words.data[words.edges[1:] - 2]] == len(BYTE_CLASSES)
        ),
        fraction_of_words(hashes == lag1_hashes),
        fraction_of_words(_duplicate_mask(combine(word_to_line, hashes))),
        fraction_of_words(
            _duplicate_mask(
                combine(line_to_doc[word_to_line], hashes, lag1_hashes, lag2_hashes)
            )
        ),
        byte_to_class[words.data[byte_offsets[:-1]]]
        == BYTE_CLASSES.index(ascii_lowercase),
        np.isin(words.data[byte_offsets[1:] - 2], list(b'.?!"')),
    ]
    return (
        np.column_stack(features),
        non_blank - line_offsets[line_to_doc],
        np.searchsorted(non_blank, line_offsets),
    )


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


class LinearChainBatch:
    """A batch of linear chains with binary labels, with message passing vectorised across chains."""

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        positions = concat_ranges(0, lengths)
        self.followers = np.flatnonzero(positions)
        self._forward, self._backward = self._by_place(positions), self._by_place(
            np.repeat(lengths, lengths) - 1 - positions
        )

    @staticmethod
    def _by_place(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(positions, kind="stable")
        return order, run_offsets(positions[order])[1:]

    def forward_backward(
        self, logits: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal probability of label 1 and the expected counts of the four transitions.

        ``logits`` holds each node's unary log-odds, and ``transitions[a, b]`` is the weight of label b after label a.
        """
        forward = self._pass(*self._forward, -1, logits, transitions)
        backward = self._pass(*self._backward, 1, logits, transitions.T)
        prev_probs = _to_binary_probabilities(forward[self.followers - 1])
        next_probs = _to_binary_probabilities(backward[self.followers])
        joint = prev_probs[:, None] * np.exp(transitions)[:, :, None] * next_probs[None]
        return _to_binary_probabilities(forward + backward - logits)[1], (
            joint / joint.sum(axis=(0, 1))
        ).sum(axis=2)

    @staticmethod
    def _pass(
        order: np.ndarray,
        step_bounds: np.ndarray,
        neighbour_offset: int,
        logits: np.ndarray,
        transitions: np.ndarray,
    ) -> np.ndarray:
        """Run a forward or backward pass, returning each node's log-odds given itself and the nodes on one side."""
        (bad_to_bad, bad_to_good), (good_to_bad, good_to_good) = transitions
        log_odds = logits.copy()
        for start, end in pairwise(step_bounds):
            nodes = order[start:end]
            incoming = log_odds[nodes + neighbour_offset]
            log_odds[nodes] += np.logaddexp(
                incoming + good_to_good, bad_to_good
            ) - np.logaddexp(incoming + good_to_bad, bad_to_bad)
        return log_odds


def _to_binary_probabilities(log_odds: np.ndarray) -> np.ndarray:
    prob_diff = np.tanh(log_odds / 2)
    return np.stack([1 - prob_diff, 1 + prob_diff]) / 2


def _iter_context_features(
    features: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield blocks of rows with a bias term, a line's features, and the deltas to its previous and next lines."""
    for lines in np.array_split(
        np.arange(len(features)), len(features) // LINES_PER_BLOCK + 1
    ):
        next_doc, line_features = (
            np.searchsorted(offsets, lines, "right"),
            features[lines],
        )
        prev_lines, next_lines = np.maximum(
            lines - 1, offsets[next_doc - 1]
        ), np.minimum(lines + 1, offsets[next_doc] - 1)
        # Scale the deltas down so that L2 regularisation favours the line's own features.
        yield np.column_stack(
            [
                np.ones(len(lines)),
                line_features,
                *(
                    (features[neighbours] - line_features) / 4
                    for neighbours in (prev_lines, next_lines)
                ),
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF. Features are standardised with ``centre`` and ``scale`` before the weights are applied."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of a full document's ``score`` (0 to 1) and its non-blank ``lines`` (``number``, ``good``).

        Null, empty or blank text has no such lines and scores 0.
        """

        def assess_batch(texts: pa.Array) -> pa.Array:
            features, line_numbers, offsets = extract_line_features(texts)
            blocks = _iter_context_features(
                (features - self.centre) / self.scale, offsets
            )
            logits = np.concatenate([block @ self.weights for block in blocks])
            good_probs, _ = LinearChainBatch(offsets).forward_backward(
                logits, self.transitions
            )
            lengths = np.exp(features[:, 0]).round()
            line_to_doc = offsets_to_segment_ids(offsets)
            score = np.bincount(
                line_to_doc, good_probs * lengths, len(texts)
            ) / np.maximum(np.bincount(line_to_doc, lengths, len(texts)), 1)
            lines = to_list_array(
                to_struct_array(number=line_numbers.astype(np.int32), good=good_probs),
                offsets,
            )
            return to_struct_array(score=score.clip(0, 1), lines=lines)

        return map_texts(
            text,
            assess_batch,
            "struct<score:double,lines:array<struct<number:int,good:double>>>",
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_training_rows: int = 4_000,
    l2_penalty: float = 1.0,
    steps: int = 60,
) -> QualityModel:
    """Fit the CRF on at most ``max_training_rows`` documents labelled good (1) or bad (0) in ``labels``.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to bad.
    Documents are deduplicated by id. If there are no labelled lines, every non-blank text scores 0.5.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    doc_labels = labels.select(
        F.col(id_col).alias("id"), (F.col(label_col).cast("int") > 0).alias("good")
    ).dropna()
    doc_labels = (
        doc_labels.groupBy("id")
        .agg(F.min("good").alias("good"))
        .join(texts, "id", "left_semi")
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("id")).limit(max_training_rows)
    )
    sample = (
        texts.join(sampled_labels, "id")
        .groupBy("id", "good")
        .agg(F.min("text").alias("text"))
    )

    def extract_features(batch: pa.Array) -> pa.Array:
        features, _, offsets = extract_line_features(batch)
        return to_list_array(features.ravel(), offsets * LINE_FEATURES)

    table = sample.select(
        "id",
        "good",
        map_texts("text", extract_features, "array<double>").alias("lines"),
    ).toArrow()
    table = table.sort_by("id")
    values, offsets = flatten_lists(table["lines"])
    return _fit_crf(
        values.reshape(-1, LINE_FEATURES),
        offsets // LINE_FEATURES,
        table["good"].to_numpy(),
        l2_penalty,
        steps,
    )


def _fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    doc_labels: np.ndarray,
    l2_penalty: float,
    steps: int,
) -> QualityModel:
    """Maximise the likelihood of the labelled lines, marginalising over the unlabelled ones."""
    centre = features.sum(axis=0) / max(len(features), 1)
    scale = np.sqrt(
        np.square(features - centre).sum(axis=0) / max(len(features), 1) + 0.01
    )
    inputs = np.vstack(
        list(_iter_context_features((features - centre) / scale, offsets))
    )

    line_to_doc = offsets_to_segment_ids(offsets)
    lengths = np.exp(features[:, 0]).round()
    longest_first = np.lexsort((-lengths, line_to_doc))
    prefix_sums = lengths_to_offsets(lengths[longest_first])
    is_labelled = np.empty(len(line_to_doc), bool)
    is_labelled[longest_first] = (
        prefix_sums[:-1] - prefix_sums[offsets[line_to_doc]]
        < LABELLED_FRACTION * np.diff(prefix_sums[offsets])[line_to_doc]
    )
    clamp_logits = np.where(doc_labels[line_to_doc], 1e3, -1e3) * is_labelled
    # Chain documents in pairs so that the model also sees transitions between good and bad lines.
    chains = LinearChainBatch(np.append(offsets[:-1:2], offsets[-1]))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        logits = inputs @ params[4:]
        transitions = params[:4].reshape(2, 2)
        expected, expected_transitions = chains.forward_backward(logits, transitions)
        observed, observed_transitions = chains.forward_backward(
            logits + clamp_logits, transitions
        )
        return (
            np.append(
                observed_transitions - expected_transitions,
                (observed - expected) @ inputs,
            )
            - l2_penalty * params
        )

    params = maximize_rprop(compute_gradient, 4 + inputs.shape[1], steps)
    return QualityModel(centre, scale, params[4:], params[:4].reshape(2, 2))
