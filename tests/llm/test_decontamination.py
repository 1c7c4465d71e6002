import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from foliolake.llm import queries
from foliolake.llm.decontamination import OverlapSettings, find_contamination
from tests.llm.builders import EDGE_CASE_TEXTS, create_df, sort_rows, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(docs, items):
    """Return (doc_id, item_id, window count, first token, min substitutions) by comparing all window pairs."""
    vocab = {}

    def tokenize(text):
        return [
            vocab.setdefault(token, len(vocab))
            for token in re.findall(r"[^\W_]+", (text or "").lower())
        ]

    tokenized_docs = [tokenize(text) for _, text in docs]
    token_ids = np.array(
        [token for tokens in tokenized_docs for token in tokens], np.int32
    )
    positions = [
        (row, pos)
        for row, tokens in enumerate(tokenized_docs)
        for pos in range(len(tokens))
    ]
    matches = {}
    for item_id, text in items:
        item_tokens = tokenize(text)
        width, max_substitutions = min(len(item_tokens), 13), 2 * (
            len(item_tokens) >= 13
        )
        for window in (
            sliding_window_view(item_tokens, width) if len(item_tokens) >= 7 else ()
        ):
            distances = sum(
                (token_ids[i : len(token_ids) - width + 1 + i] != token).view(np.int8)
                for i, token in enumerate(window)
            )
            for hit in np.flatnonzero(distances <= max_substitutions):
                row, pos = positions[hit]
                if pos + width <= len(tokenized_docs[row]):
                    matches.setdefault((docs[row][0], item_id), set()).add(
                        (pos, int(distances[hit]))
                    )
    return [
        (
            *pair,
            len({pos for pos, _ in hits}),
            min(hits)[0],
            min(distance for _, distance in hits),
        )
        for pair, hits in matches.items()
    ]


def replace_words_at(text, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def test_matches_any_two_substitutions_but_never_three(spark):
    item = generate_text(1, 13)
    position_sets = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        (n, f"{generate_text(n, n % 9)} {replace_words_at(item, positions)}")
        for n, positions in enumerate(position_sets, start=10)
    ]
    actual = find_contamination(
        create_df(spark, docs), create_df(spark, [(0, item)], ITEMS_SCHEMA)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (n, 0, 1, n % 9, 2) for n in range(10, 10 + 78)
    )


def test_edge_cases_match_brute_force(spark):
    long = generate_text(1, 50)
    short = generate_text(2, 8)
    tiny = generate_text(3, 4)
    items = [
        (1, long),
        (1, long),
        (2, short),
        (3, tiny),
        (4, None),
        (5, ""),
        (None, generate_text(4, 20)),
        (6, "ab " * 15),
    ]
    halves = " ".join(long.split()[:7]), " ".join(long.split()[7:14])
    texts = [
        *EDGE_CASE_TEXTS,
        *halves,
        long.upper().replace(" ", ",\n"),
        f"{generate_text(5, 100_000)} {replace_words_at(long, range(0, 50, 7))}",
        replace_words_at(long, range(0, 50, 4)),
        f"{tiny} {short} {generate_text(4, 20)}",
        replace_words_at(short, [5]),
    ]
    docs = [*enumerate(texts), (None, long), (90, short), (90, short)]
    actual = find_contamination(
        create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_contamination(docs, items))
    assert len(actual) == 7


def test_empty_inputs_return_no_rows(spark):
    docs_df = create_df(spark, [(1, generate_text(1, 20))])
    items_df = create_df(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert find_contamination(docs_df, items_df.limit(0)).collect() == []


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapSettings(masks=("######",))


def test_contamination_query_matches_brute_force(spark, corpus_dir, corpus):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    expected = brute_force_contamination(corpus, items)
    result = queries.contamination(spark, corpus_dir).collect()
    assert len(result) == len(corpus)
    assert (
        {row.doc_id for row in result if row.contaminated}
        == {doc_id for doc_id, *_ in expected}
        != set()
    )
    assert sum(row.n_windows for row in result) == sum(
        n_windows for _, _, n_windows, *_ in expected
    )
