"""Tests for PII detection and redaction. All names, addresses and numbers in this file are synthetic."""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from foliolake.llm import queries
from foliolake.llm.pii import fit_pii_model
from foliolake.llm.pii_examples import generate_synthetic_example
from foliolake.llm.pii_graph import propagate_beliefs
from foliolake.llm.pii_patterns import find_pattern_spans
from tests.llm.builders import EDGE_CASE_TEXTS, create_df, generate_text, number_to_word


def find_reference_spans(text):
    """Return the PII spans matched by simple backtracking versions of the regex patterns."""

    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(match):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(reversed(extract_digits(match)))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def generate_filler_text(seed, n_sentences=5):
    return " ".join(
        f"{generate_text(seed + n, 8).capitalize()}." for n in range(n_sentences)
    )


def extract_mentions(model, text):
    return [(kind, text[start:end]) for kind, start, end, _ in model.spans([text])[0]]


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        *((n, generate_filler_text(10 * n)) for n in range(40)),
        *((None, text) for text in EDGE_CASE_TEXTS),
        (0, generate_filler_text(0)),
    ]
    return fit_pii_model(create_df(spark, docs))


PII_FRAGMENTS = [
    *"a1.@-+ ()_é😀",
    "0",
    "255",
    "256",
    "0001",
    "a@b.c",
    "1.2.3.4",
    "4242424242424242",
    "+1 (555) 010-9999",
]


@examples(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_patterns_take_linear_time_on_long_runs():
    text = f"{'a' * 10**6} {'7' * 10**6} {'0' * 10**5}.1.2.3 {'@' * 10**5} x@y.z"
    assert [span.kind for span in find_pattern_spans(text)] == ["email", "ip"]


def test_belief_propagation_is_exact_on_a_tree():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    weights = rng.normal(size=(2, 3, 3))
    edges = np.array([[0, 3], [1, 4]]), np.array([[0, 0], [2, 3]])
    node_beliefs = np.zeros((3, 5))
    pair_beliefs = np.zeros((2, 3, 3))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        counts = np.zeros((2, 3, 3))
        for edge_type, (src, dst) in enumerate(edges):
            np.add.at(counts[edge_type], (labels[src], labels[dst]), 1)
        weight = np.exp(scores[labels, range(5)].sum() + (counts * weights).sum())
        node_beliefs[labels, range(5)] += weight
        pair_beliefs += weight * counts
    actual = propagate_beliefs(scores, edges, weights)
    total = node_beliefs[:, 0].sum()
    assert actual[0] == pytest.approx(node_beliefs / total) and actual[
        1
    ] == pytest.approx(pair_beliefs / total)


def test_skip_edges_propagate_name_labels_to_distant_mentions(model):
    text = f"Quimby left early. {generate_filler_text(1, 300)} Dr. Orla Quimby spoke. {generate_filler_text(2, 300)} We met QUIMBY there."
    assert extract_mentions(model, text) == [
        ("name", "Quimby"),
        ("name", "Orla Quimby"),
        ("name", "QUIMBY"),
    ]
    linear_chain_model = replace(
        model, pair_weights=model.pair_weights * np.array([1, 0])[:, None, None]
    )
    assert ("name", "QUIMBY") not in extract_mentions(linear_chain_model, text)
    assert (
        model.spans(
            ["Dr. Orla Quimby spoke.", "Quimby left early. We met Quimby there."]
        )[1]
        == []
    )


def test_precision_and_recall_on_held_out_examples(model):
    texts, annotations = zip(
        *(
            generate_synthetic_example(generate_filler_text(seed), seed)
            for seed in range(10_000, 10_200)
        )
    )
    predicted = {
        (row, *span[:3])
        for row, spans in enumerate(model.spans(texts))
        for span in spans
        if not span[3]
    }
    expected = {(row, *span) for row, spans in enumerate(annotations) for span in spans}
    assert len(predicted & expected) >= 0.95 * len(predicted) and len(
        predicted & expected
    ) >= 0.9 * len(expected)


def test_pattern_labels_propagate_to_partial_mentions(model):
    text = f"Use +44 555-010-9999 or 4242424242424242 today. {generate_filler_text(3)} It is 555-010-9999 and 4242 for all, not 8080."
    assert extract_mentions(model, text) == [
        ("card", "4242424242424242"),
        ("card", "4242"),
        ("phone", "+44 555-010-9999"),
        ("phone", "555-010-9999"),
    ]


def test_detects_phone_number_adjacent_to_ip_address(model):
    text = "use +1 (555) 010-9999 192.168.100.200 today"
    assert model.spans([text]) == [[("ip", 22, 37, True), ("phone", 4, 21, False)]]


def test_preserves_edge_case_texts_and_redacts_overlaps_once(spark, model):
    redactions = {
        f"😀 {generate_filler_text(4, 20_000)} a.b@c.example!": f"😀 {generate_filler_text(4, 20_000)} <EMAIL>!",
        "x me@10.0.0.1 y 10.0.0.2": "x <EMAIL> y <IP>",
    }
    docs_df = create_df(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, *redactions, *redactions]]
    )
    for text, spans, redacted in docs_df.select(
        "text", model.find("text"), model.redact("text")
    ).collect():
        assert redacted == redactions.get(text, text)
        assert [tuple(span)[:3] for span in spans] == find_pattern_spans(text or "")


def test_fits_model_on_annotations_or_empty_input(spark):
    names = [number_to_word(n).title() for n in range(100, 130)]
    rows = [
        (n, f"Saw patient {name} in Ward today", [("name", 12, 12 + len(name))])
        for n, name in enumerate(names)
    ]
    docs_df = create_df(
        spark,
        [*rows, (99, None, None)],
        "doc_id long, text string, marks array<struct<kind:string,start:int,end:int>>",
    )
    assert extract_mentions(
        fit_pii_model(docs_df, spans_col="marks"), "Saw patient Quimby in Ward today"
    ) == [("name", "Quimby")]
    assert extract_mentions(
        fit_pii_model(docs_df.limit(0)), "Ask Mrs. Quimby now."
    ) == [("name", "Quimby")]
    untrained_model = fit_pii_model(docs_df.limit(0), spans_col="marks")
    assert extract_mentions(untrained_model, "Ask Mrs. Quimby: a@b.example") == [
        ("email", "a@b.example")
    ]


def test_personal_data_query_matches_reference_spans(spark, corpus_dir, corpus):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, corpus_dir).collect()
    }
    assert len(rows_by_id) == len(corpus)
    for doc_id, text in corpus:
        row, spans = rows_by_id[doc_id], find_reference_spans(text or "")
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in queries.PATTERN_KINDS
        ]
        assert (
            set(formatted_spans) <= set(row.spans.split(","))
            if spans
            else row.spans == ""
        )
