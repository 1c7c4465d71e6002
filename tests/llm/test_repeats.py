import hashlib
import os
import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from foliolake.llm import queries, recompression, suffix_dedup
from foliolake.llm.arrays import flatten_strings, dictionary_encode_spans
from foliolake.llm.recompression import remove_repeated_words
from foliolake.llm.suffix_dedup import (
    START_SENTINEL,
    SuffixCollection,
    build_bwt_and_lcp,
    remove_repeated_bytes,
)
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    sort_rows,
    generate_text,
)


def brute_force_remove_repeats(docs, width, by_words):
    """Return (doc_id, unit count, removed count, spans, kept text) by indexing each window's first occurrence."""
    split = (
        (lambda text: tuple(re.findall(r"[^\x20\x09-\x0D]+", text)))
        if by_words
        else str.encode
    )
    docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, split(text or ""))
        for doc_id, text in docs
    ]
    first_seen, result = {}, []
    for _, rank, units in docs:
        for start in range(len(units) - width + 1):
            window = units[start : start + width]
            position = (rank, start * by_words)
            first_seen[window] = min(first_seen.get(window, position), position)
    for doc_id, rank, units in docs:
        removed = [False] * len(units)
        for start in range(len(units) - width + 1):
            if first_seen[units[start : start + width]] < (rank, start * by_words):
                removed[start : start + width] = [True] * width
        runs = [
            [i for i, _ in run]
            for is_removed, run in groupby(enumerate(removed), lambda p: p[1])
            if is_removed
        ]
        kept_units = [
            unit for unit, is_removed in zip(units, removed) if not is_removed
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        result.append(
            (
                doc_id,
                len(units),
                sum(removed),
                spans,
                " ".join(kept_units) if by_words else bytes(kept_units),
            )
        )
    return result


def collect_results(df):
    return sort_rows(
        (*row[:3], [tuple(span) for span in row.spans], row.kept)
        for row in df.collect()
    )


def make_edge_case_docs():
    passage = generate_text(1, 60)
    original = generate_text(2, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        original,
        original,
        f"{passage} {passage}",
        generate_text(3, 40_000),
    ]
    texts += [replace_random_words(original, seed, 4) for seed in range(8)]
    texts += [
        f"{generate_text(seed, 30)}\n{passage}\t {generate_text(-seed, 5)}"
        for seed in range(10, 40)
    ]
    texts += [generate_text(seed, 200, vocabulary=2) for seed in range(5)]
    texts += [
        "é" * 24,
        "é" * 25,
        "é" * 26,
        generate_text(3, 40_000)[1000:],
        passage[:50] + original[:50],
    ]
    texts += [
        f"{generate_text(100 + period, period)} " * (20 // period + 2)
        for period in range(1, 9)
    ]
    ids = random.Random(0).sample(range(-50, 50), len(texts))
    shared = generate_text(4, 50)
    return [
        *zip(ids, texts),
        (77, shared),
        (77, shared),
        (77, f"one more {shared}"),
        (None, original),
        (None, None),
    ]


@pytest.mark.parametrize("sizes", [{}, {"slab_bytes": 20_000, "hot_anchor": 3}])
def test_byte_dedup_matches_brute_force(spark, sizes):
    docs = make_edge_case_docs()
    assert collect_results(
        remove_repeated_bytes(create_df(spark, docs), **sizes)
    ) == sort_rows(brute_force_remove_repeats(docs, 50, False))


@pytest.mark.parametrize("sizes", [{}, {"slab_bytes": 20_000, "hot_anchor": 3}])
def test_word_dedup_matches_brute_force(spark, sizes):
    docs = make_edge_case_docs()
    assert collect_results(
        remove_repeated_words(create_df(spark, docs), **sizes)
    ) == sort_rows(brute_force_remove_repeats(docs, 20, True))


def test_custom_widths_and_column_names(spark):
    docs = [(doc_id, generate_text(doc_id, 80, vocabulary=4)) for doc_id in range(12)]
    df = create_df(spark, docs, "n long, body string")
    assert collect_results(
        remove_repeated_bytes(df, "n", "body", width=17)
    ) == sort_rows(brute_force_remove_repeats(docs, 17, False))
    assert collect_results(
        remove_repeated_words(df, "n", "body", width=6)
    ) == sort_rows(brute_force_remove_repeats(docs, 6, True))


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_df(spark, [])).collect() == []


def test_repeated_bytes_query_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in brute_force_remove_repeats(corpus, 50, False)
    ]
    assert sort_rows(queries.repeated_bytes(spark, corpus_dir).collect()) == sort_rows(
        expected
    )


def test_repeated_words_query_matches_brute_force_with_one_file_scan(
    spark, corpus_dir, corpus
):
    expected = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest())
        for row in brute_force_remove_repeats(corpus, 20, True)
    ]
    result_df = queries.repeated_words(spark, corpus_dir)
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


@examples(deadline=None, max_examples=60)
@given(
    strings=st.lists(
        st.text("ab\x00é", max_size=12).map(str.encode), min_size=1, max_size=8
    )
)
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path_factory, strings):
    scratch_dir = tmp_path_factory.mktemp("rounds")
    ((bwt, lcp),) = build_bwt_and_lcp(
        [SuffixCollection(*flatten_strings(pa.array(strings)))], str(scratch_dir)
    )
    suffixes = sorted(
        (s[i:], n, s[i - 1] if i else START_SENTINEL)
        for n, s in enumerate(strings)
        for i in range(len(s) + 1)
    )
    assert list(bwt) == [prev_symbol for _, _, prev_symbol in suffixes]
    assert list(lcp[1:]) == [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert not list(scratch_dir.iterdir())


@pytest.mark.parametrize(
    "matcher", [suffix_dedup._SuffixMatcher(50, ""), recompression._SymbolMatcher(20)]
)
@pytest.mark.parametrize("vocabulary", [1, 2, 3, 1000])
def test_anchor_depends_only_on_its_window(matcher, vocabulary):
    units = matcher.split(pa.array([generate_text(5, 300, vocabulary)]))
    n_windows = int(units.offsets[-1]) - matcher.width + 1
    per_window_anchors = [
        matcher.anchors(units, start, start + 1)[0][0] for start in range(n_windows)
    ]
    assert list(matcher.anchors(units, 0, n_windows)[0]) == per_window_anchors


def test_adjacent_windows_share_anchor_symbols():
    matcher = recompression._SymbolMatcher(20)
    assert (
        len(
            set(
                matcher.anchors(
                    matcher.split(pa.array([generate_text(6, 5_019)])), 0, 5_000
                )[0]
            )
        )
        < 1_500
    )


@given(
    st.text("ab", max_size=40),
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 20))),
)
def test_dictionary_encoding_assigns_one_code_per_distinct_value(text, spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    starts, ends = np.minimum(starts, len(text)), np.minimum(
        starts + lengths, len(text)
    )
    codes, values = dictionary_encode_spans(
        np.frombuffer(text.encode(), np.uint8), starts, ends
    )
    expected = [text[start:end].encode() for start, end in zip(starts, ends)]
    assert [values[code].as_py() for code in codes] == expected
    assert len(values) == len(set(expected))
