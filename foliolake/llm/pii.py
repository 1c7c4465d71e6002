"""PII detection using regex patterns and a skip-chain conditional random field (CRF; Sutton and McCallum, 2004).

The patterns match PII with a fixed format. The CRF adds names and loosely formatted phone and card numbers:
loopy belief propagation spreads the label of one unambiguous mention to all other mentions in the document.
See `foliolake.llm.pii_graph` for the CRF's nodes and edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliolake.llm.arrays import distinct, lookup_vocabulary_indices, run_offsets
from foliolake.llm.fitting import maximize_rprop, sample_by_priority, uniform
from foliolake.llm.pii_examples import generate_synthetic_example
from foliolake.llm.pii_graph import (
    CONTEXT_FEATURES,
    PII_KINDS,
    LABELS,
    PiiGraph,
    predict_labels,
    propagate_beliefs,
)
from foliolake.llm.pii_patterns import Span, masked_spans, find_pattern_spans
from foliolake.llm.texts import map_texts, sanitize_text

# An edge's weight applies only when its nodes' labels conflict. A name is compatible with its own email address.
LABEL_CONFLICTS = np.array(
    [[a != b and {a, b} != {"email", "name"} for a in LABELS] for b in LABELS]
)

# A feature needs this minimum document frequency to get a weight. Context features must also predict PII
# with this minimum precision, so that weak signals do not accumulate over many mentions.
MIN_DOCUMENTS = 5
MIN_PRECISION = 0.95

SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"


@dataclass(frozen=True)
class PiiModel:
    """A fitted CRF. ``weights`` has one column per feature in ``vocabulary``, plus a zero column for unseen ones."""

    vocabulary: np.ndarray
    weights: np.ndarray
    pair_weights: np.ndarray

    def find(self, text: Column | str) -> Column:
        """Return the PII spans (``kind``, ``start``, ``end``, ``by_pattern``) of a full document.

        Spans are sorted in `PII_KINDS` order, then by start. Every pattern match is included, and matches of
        different kinds may overlap. Null text has no spans.
        """

        def find_in_batch(texts: pa.Array) -> pa.Array:
            fields = {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "by_pattern": pa.bool_(),
            }
            return pa.array(self.spans(texts.to_pylist()), pa.list_(pa.struct(fields)))

        return map_texts(text, find_in_batch, SPANS_SCHEMA)

    def redact(self, text: Column | str) -> Column:
        """Replace each PII span in a full document with a placeholder such as '<EMAIL>'. Null text stays null.

        Overlapping spans are merged and take the kind of the first span.
        """

        def redact_batch(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            return pa.array(map(_redact_spans, texts, self.spans(texts)), pa.string())

        return F.when(F.isnotnull(text), map_texts(text, redact_batch, "string"))

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return the same spans as `find` for in-memory texts."""
        matches = [find_pattern_spans(text) for text in texts]
        extra_matches = list(map(masked_spans, texts, matches))
        graph = PiiGraph(
            texts, [base + extra for base, extra in zip(matches, extra_matches)]
        )
        scores = graph.scores(
            self.weights, lookup_vocabulary_indices(self.vocabulary, graph.features)
        )
        labels = (
            predict_labels(scores, graph.edges, self.pair_weights) * graph.allowed[0]
        )
        run_bounds = run_offsets(labels, np.cumsum(~graph.continues))
        entity_runs = np.flatnonzero(labels[run_bounds[:-1]])
        doc_spans = [
            [(*s, True) for s in base] + [(*s, False) for s in extra]
            for base, extra in zip(matches, extra_matches)
        ]
        for first, last in zip(
            run_bounds[entity_runs], run_bounds[entity_runs + 1] - 1
        ):
            row = graph.row[first]
            start = graph.starts[first]
            end = graph.ends[last]
            include_open_paren = (
                texts[row].endswith("(", 0, start) and ")" in texts[row][start:end]
            )
            doc_spans[row].append(
                (LABELS[labels[first]], start - include_open_paren, end, False)
            )
        return [
            sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))
            for spans in doc_spans
        ]


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts.append(f"{text[cursor:start]}<{kind.upper()}>")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def fit_pii_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str | None = None,
    max_training_rows: int = 200,
    n_synthetic_examples: int = 500,
    l2_penalty: float = 0.02,
    steps: int = 40,
) -> PiiModel:
    """Fit the PII model on at most ``max_training_rows`` documents, sampled by id.

    ``spans_col`` is the annotation column: arrays of (kind, start, end), with kinds from `PII_KINDS`. If omitted,
    the model trains on ``n_synthetic_examples`` synthetic examples, injected into the sampled texts until those
    run out and into empty strings after that. This also works for an empty DataFrame.
    """
    columns = [uniform(id_col).alias("priority"), sanitize_text(text_col).alias("text")]
    columns += [F.col(spans_col).alias("spans")] if spans_col else []
    sample = sorted(
        sample_by_priority(docs.select(columns), max_training_rows).collect()
    )
    if spans_col:
        examples = [
            (row.text, [Span(s.kind, s.start, s.end) for s in row.spans or () if s])
            for row in sample
        ]
    else:
        base_texts = [row.text for row in sample] + [""] * n_synthetic_examples
        examples = [
            generate_synthetic_example(text, seed)
            for seed, text in enumerate(base_texts[:n_synthetic_examples])
        ]
    return fit_examples(
        [text for text, _ in examples],
        [spans for _, spans in examples],
        l2_penalty,
        steps,
    )


def fit_examples(
    texts: list[str], annotations: list[list[Span]], l2_penalty: float, steps: int
) -> PiiModel:
    """Fit the CRF by maximising the likelihood of the annotations, using expectations from belief propagation."""
    graph = PiiGraph(texts, [find_pattern_spans(text) for text in texts])
    true_labels = graph.labels_for(annotations)
    vocabulary = _vocabulary(graph, true_labels)
    feature_ids = lookup_vocabulary_indices(vocabulary, graph.features)
    n_labels = len(LABELS)
    one_hot = np.eye(n_labels)[:, true_labels]
    observed_pairs = np.stack(
        [one_hot[:, src] @ one_hot[:, dst].T for src, dst in graph.edges]
    )

    def build_model(params: np.ndarray) -> PiiModel:
        return PiiModel(
            vocabulary,
            params[2:].reshape(n_labels, -1),
            params[:2, None, None] * LABEL_CONFLICTS,
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        model = build_model(params)
        beliefs, expected_pairs = propagate_beliefs(
            graph.scores(model.weights, feature_ids), graph.edges, model.pair_weights
        )
        weight_grads = np.zeros_like(model.weights)
        for label_grad, error in zip(weight_grads, one_hot - beliefs):
            np.add.at(label_grad, feature_ids.ravel(), (error * graph.shares).ravel())
        weight_grads[:, -1] = 0
        return (
            np.append(
                ((observed_pairs - expected_pairs) * LABEL_CONFLICTS).sum(axis=(1, 2)),
                weight_grads,
            )
            - l2_penalty * params
        )

    return build_model(
        maximize_rprop(compute_gradient, 2 + n_labels * (len(vocabulary) + 1), steps)
    )


def _vocabulary(graph: PiiGraph, true_labels: np.ndarray) -> np.ndarray:
    unique_features, feature_ids = np.unique(graph.features, return_inverse=True)
    doc_freq = np.bincount(distinct((feature_ids << 32 | graph.row).ravel()) >> 32)
    precision = np.bincount(
        feature_ids.ravel(), np.tile(true_labels > 0, len(feature_ids))
    ) / np.bincount(feature_ids.ravel())
    precision[feature_ids[CONTEXT_FEATURES:]] = 1
    return unique_features[(doc_freq >= MIN_DOCUMENTS) & (precision >= MIN_PRECISION)]
