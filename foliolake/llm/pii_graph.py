"""Graph construction and belief propagation for the skip-chain CRF used in PII detection.

Nodes are tokens that start with an uppercase letter or a digit; other tokens only provide context. Chain edges
connect adjacent nodes. Skip edges connect *mentions* at any distance within a document: nodes with the same word
(case-insensitive) or the same last four digits. A word's potential is split across its mentions, so repetition
alone is not evidence for any label. Tokens inside a pattern match are included with a fixed label.
"""

import numpy as np

from foliolake.llm.arrays import (
    combine,
    distinct,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_vocabulary_indices,
    run_offsets,
    hash_spans,
)
from foliolake.llm.pii_patterns import Span
from foliolake.llm.texts import DIGIT, LOWER, UPPER, split_tokens
from foliolake.operators.components import local_connected_components

PII_KINDS = ("email", "ip", "card", "phone", "name")
LABELS = (None, *PII_KINDS)
# Labels allowed for a token outside any pattern match, keyed by the class of its first character.
CANDIDATE_LABELS = {UPPER: (None, "name"), DIGIT: (None, "card", "phone")}

# Number of leading rows in the feature matrix that describe a node's context. The rest describe its own token.
CONTEXT_FEATURES = 3
PROPAGATION_ITERATIONS = 10
LOG_ZERO = -1e30

Edges = tuple[np.ndarray, ...]


class PiiGraph:
    """CRF nodes and edges for a batch of texts and their pattern matches.

    Attributes:
        row, starts, ends: index of each node's text, and the node's code point offsets in that text.
        allowed: mask of the labels each node can take, indexed by (label, node).
        continues: whether each node can belong to the same entity as the previous node.
        features, shares: feature hashes and the fraction of each feature's weight applied, indexed by (feature, node).
        edges: chain edges and skip edges, each as a (2, n_edges) array of node indices.
    """

    def __init__(self, texts: list[str], matches: list[list[Span]]) -> None:
        self._tokens = tokens = split_tokens(texts)
        fixed_labels = self._token_labels(matches)
        first_char_classes = tokens.kinds[tokens.starts]
        rows = offsets_to_segment_ids(tokens.offsets)
        is_node = (first_char_classes != LOWER) | (fixed_labels > 0)
        self._nodes = nodes = np.flatnonzero(is_node)
        self._initials = first_char_classes[nodes]
        self._starts = tokens.starts[nodes]
        self._ends = tokens.ends[nodes]

        # Treat a word as a common word rather than a proper noun if it also appears in lowercase in the same text.
        word_keys = tokens.hashes + rows.astype(np.uint64)
        lowercase_keys = distinct(word_keys[~is_node])
        self._is_ordinary = lookup_vocabulary_indices(
            lowercase_keys, word_keys[nodes]
        ) < len(lowercase_keys)

        self.row = rows[nodes]
        self.starts, self.ends = (
            bounds - tokens.text_starts[self.row]
            for bounds in (self._starts, self._ends)
        )
        self.allowed = self._allowed(fixed_labels[nodes])
        self.continues = self._continues()
        self.features = self._features()
        first_mentions = self._first_mentions()
        self.shares = np.ones(self.features.shape)
        self.shares[CONTEXT_FEATURES:] /= np.bincount(first_mentions)[first_mentions]
        self.edges = self._edges(first_mentions)

    def labels_for(self, annotations: list[list[Span]]) -> np.ndarray:
        """Return each node's annotated label if it is allowed, otherwise the node's first allowed label."""
        labels = self._token_labels(annotations)[self._nodes]
        return np.where(
            self.allowed[labels, np.arange(len(labels))],
            labels,
            self.allowed.argmax(axis=0),
        )

    def scores(self, weights: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        """Compute unary scores by (label, node). ``feature_ids`` maps node features to columns of ``weights``."""
        unary_scores = sum(
            weights.take(ids, axis=1) * fraction
            for ids, fraction in zip(feature_ids, self.shares)
        )
        return np.where(self.allowed, unary_scores, LOG_ZERO)

    def _token_labels(self, spans: list[list[Span]]) -> np.ndarray:
        tokens = self._tokens
        labels = np.zeros(len(tokens.starts), np.int64)
        for text_start, text_spans in zip(tokens.text_starts, spans):
            for kind, start, end in text_spans:
                first_token = np.searchsorted(tokens.ends, text_start + start, "right")
                labels[
                    first_token : np.searchsorted(tokens.starts, text_start + end)
                ] = LABELS.index(kind)
        return labels

    def _allowed(self, fixed_labels: np.ndarray) -> np.ndarray:
        allowed = np.arange(len(LABELS))[:, None] == fixed_labels
        for char_class, labels in CANDIDATE_LABELS.items():
            allowed[[LABELS.index(label) for label in labels]] |= (
                self._initials == char_class
            ) & (fixed_labels == 0)
        return allowed

    def _nearby(self, token_bounds: np.ndarray, step: int) -> np.ndarray:
        """Return the start or end of the token ``step`` positions from each node, or the text boundary if absent."""
        tokens = self._tokens
        neighbours = self._nodes + step
        in_bounds = (neighbours >= tokens.offsets[self.row]) & (
            neighbours < tokens.offsets[self.row + 1]
        )
        return np.where(
            in_bounds,
            token_bounds.take(neighbours, mode="clip"),
            tokens.text_starts[self.row + (step > 0)],
        )

    def _continues(self) -> np.ndarray:
        """Flag nodes that can continue the previous node's entity.

        Both must allow the same labels and be separated by one non-newline character, or two with a parenthesis.
        """
        gap_starts = self._nearby(self._tokens.ends, -1)
        gap = self._starts - gap_starts
        first_char = self._tokens.folded[gap_starts]
        last_char = self._tokens.folded[self._starts - 1]
        continues = ((gap == 1) & (first_char != ord("\n"))) | (
            (gap == 2) & ((first_char == ord(")")) | (last_char == ord("(")))
        )
        same_allowed_labels = (self.allowed[:, 1:] == self.allowed[:, :-1]).all(axis=0)
        continues[:1] = False
        continues[1:] &= (
            (np.diff(self._nodes) == 1) & (np.diff(self.row) == 0) & same_allowed_labels
        )
        return continues

    def _features(self) -> np.ndarray:
        """Hash each node's context (previous token, previous two, next; with punctuation), then its word features."""
        tokens = self._tokens
        starts = self._starts
        ends = self._ends
        context_windows = [
            (self._nearby(tokens.starts, -1), starts),
            (self._nearby(tokens.starts, -2), starts),
            (ends, self._nearby(tokens.ends, 1)),
        ]
        context_hashes = hash_spans(tokens.folded, *np.stack(context_windows, axis=1))
        number_lengths = np.where(
            self._initials == DIGIT, np.minimum(ends - starts, 20), 0
        )
        word_shape = combine(self._initials, tokens.kinds[ends - 1], number_lengths)
        values = [
            *context_hashes,
            tokens.hashes[self._nodes],
            word_shape,
            self._is_ordinary,
        ]
        return np.stack(
            [combine(value, np.array(index)) for index, value in enumerate(values)]
        )

    def _first_mentions(self) -> np.ndarray:
        """Map each node to its first mention. Short tokens, and common words in a pattern match, map to themselves."""
        suffix_hashes = hash_spans(
            self._tokens.folded, np.maximum(self._starts, self._ends - 4), self._ends
        )
        keys = combine(
            np.where(
                self._initials == DIGIT, suffix_hashes, self._tokens.hashes[self._nodes]
            ),
            self.row,
        )
        linkable = np.flatnonzero(
            (self._ends - self._starts >= 3) & (self.allowed[0] | ~self._is_ordinary)
        )
        linkable = linkable[np.argsort(keys[linkable], kind="stable")]
        run_bounds = run_offsets(keys[linkable])
        first_mentions = np.arange(len(keys))
        first_mentions[linkable] = np.repeat(
            linkable[run_bounds[:-1]], np.diff(run_bounds)
        )
        return first_mentions

    def _edges(self, first_mentions: np.ndarray) -> Edges:
        """Build the chain edges and skip edges.

        Common words are not chained to proper nouns, and a repeated pair of neighbours keeps only its first chain
        edge. Skip edges all start at the first mention, so their count is bounded by the number of nodes.
        """
        chained = np.flatnonzero(
            self.continues & (self._is_ordinary == np.roll(self._is_ordinary, 1))
        )
        chained = chained[
            np.unique(
                first_mentions[chained - 1] << 32 | first_mentions[chained],
                return_index=True,
            )[1]
        ]
        later_mentions = np.flatnonzero(
            first_mentions != np.arange(len(first_mentions))
        )
        return np.stack([chained - 1, chained]), np.stack(
            [first_mentions[later_mentions], later_mentions]
        )


def predict_labels(
    scores: np.ndarray, edges: Edges, pair_weights: np.ndarray
) -> np.ndarray:
    """Predict each node's most probable label, skipping connected components where no unary score favours PII."""
    components = local_connected_components(*np.hstack(edges), scores.shape[1])
    is_candidate = np.isin(components, components[scores[1:].max(axis=0) > scores[0]])
    subgraph_indices = lengths_to_offsets(is_candidate)
    labels = np.zeros(len(components), np.int64)
    subgraph_edges = tuple(
        subgraph_indices[endpoints[:, is_candidate[endpoints[0]]]]
        for endpoints in edges
    )
    labels[is_candidate] = propagate_beliefs(
        scores[:, is_candidate], subgraph_edges, pair_weights
    )[0].argmax(axis=0)
    return labels


def propagate_beliefs(
    scores: np.ndarray, edges: Edges, pair_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run loopy sum-product belief propagation on ``scores[label, node]``, with one weight matrix per edge type.

    Returns each node's marginal label distribution and the expected label-pair counts for each edge type.
    """
    factors, beliefs = np.exp(pair_weights), scores
    # Log-space messages to each edge's source and destination nodes, per edge type.
    messages = [np.zeros((2, len(scores), endpoints.shape[1])) for endpoints in edges]

    def compute_cavity_beliefs(
        endpoints: np.ndarray, incoming: np.ndarray
    ) -> list[np.ndarray]:
        return [
            _softmax(beliefs.take(nodes, axis=1) - message)
            for nodes, message in zip(endpoints, incoming)
        ]

    for _ in range(PROPAGATION_ITERATIONS):
        new_beliefs = scores.copy()
        for endpoints, incoming, factor in zip(edges, messages, factors):
            src_probs, dst_probs = compute_cavity_beliefs(endpoints, incoming)
            incoming[0], incoming[1] = np.log(factor @ dst_probs), np.log(
                factor.T @ src_probs
            )
            for label, label_beliefs in enumerate(new_beliefs):
                np.add.at(label_beliefs, endpoints.ravel(), incoming[:, label].ravel())
        beliefs = new_beliefs

    pair_counts = []
    for endpoints, incoming, factor in zip(edges, messages, factors):
        src_probs, dst_probs = compute_cavity_beliefs(endpoints, incoming)
        pair_counts.append(
            factor
            * (
                (src_probs / (src_probs * (factor @ dst_probs)).sum(axis=0))
                @ dst_probs.T
            )
        )
    return _softmax(beliefs), np.stack(pair_counts)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -200))
    return exp_scores / exp_scores.sum(axis=0)
