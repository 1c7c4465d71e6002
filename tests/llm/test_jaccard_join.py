import re
from collections import Counter, defaultdict

import pytest

from foliolake.llm import queries
from foliolake.llm.jaccard_join import JoinSettings, jaccard_join
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    sort_rows,
    generate_text,
)


def brute_force_clusters(docs, shingle_size=5, threshold=0.8):
    """Return (doc_id, class_id, n_links) using the exact Jaccard similarity of all pairs that share a shingle."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row, (doc_id, text) in enumerate(docs):
        words = (
            []
            if doc_id is None
            else re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        )
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row)
    neighbours = []
    for row, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != row
        )
        neighbours.append(
            [
                other
                for other, n in overlaps.items()
                if n / (len(shingles) + len(shingle_sets[other]) - n) >= threshold
            ]
        )
    labels, previous = [doc_id for doc_id, _ in docs], None
    while labels != previous:
        previous, labels = labels, [
            min(labels[other] for other in [row, *neighbours[row]])
            for row in range(len(docs))
        ]
    return sort_rows(
        (doc_id, labels[row], len(neighbours[row]))
        for row, (doc_id, _) in enumerate(docs)
    )


def test_edge_cases_duplicates_and_transitive_matches(spark):
    words = generate_text(1, 400).split()
    chain = [" ".join(words[offset : offset + 100]) for offset in range(0, 100, 8)]
    # The 14- and 12-word texts share 8 of 10 shingles, exactly the threshold. The 14/11-word pair falls below it.
    borderline = [
        generate_text(2, 14),
        generate_text(2, 12),
        generate_text(3, 14),
        generate_text(3, 11),
    ]
    long_text = generate_text(4, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *borderline,
        long_text,
        replace_random_words(long_text, 0, 100),
        "Two words",
        "two\n WORDS",
        "ab " * 9,
    ]
    docs = [
        *enumerate(reversed(texts), start=-5),
        (900, chain[0]),
        (900, chain[0]),
        (None, chain[0]),
        (None, None),
    ]
    assert sort_rows(
        jaccard_join(create_df(spark, docs)).collect()
    ) == brute_force_clusters(docs)


def test_counts_all_links_in_a_cluster_spanning_many_tiles(spark):
    original = generate_text(5, 120)
    docs = [
        (doc_id, replace_random_words(original, doc_id % 150, doc_id % 4))
        for doc_id in range(400)
    ]
    joined_df = jaccard_join(
        create_df(spark, docs, "n long, body string"),
        "n",
        "body",
        JoinSettings(cell_bytes=20_000),
    )
    assert sort_rows(joined_df.collect()) == brute_force_clusters(docs)


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, generate_text(1, 30)), (3, generate_text(2, 30))]]
)
def test_inputs_without_candidate_pairs(spark, docs):
    assert sort_rows(
        jaccard_join(create_df(spark, docs)).collect()
    ) == brute_force_clusters(docs)


def test_lower_similarity_selects_a_shorter_prefix():
    settings = JoinSettings()
    depths = [
        settings.depth_for({similarity: 10_000}, settings.digits)
        for similarity in (0.97, 0.85, 0.8)
    ]
    assert (
        settings.digits
        == depths[0]
        > depths[1]
        > depths[2]
        == settings.depth_for({}, settings.digits)
    )


def test_rejects_unachievable_recall_target(spark):
    with pytest.raises(ValueError, match="more trees"):
        jaccard_join(create_df(spark, []), settings=JoinSettings(trees=2))


def test_near_duplicates_query_matches_brute_force(spark, corpus_dir, corpus):
    assert sort_rows(
        queries.near_duplicates(spark, corpus_dir).collect()
    ) == brute_force_clusters(corpus)
