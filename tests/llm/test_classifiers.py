import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from foliolake.llm import queries
from foliolake.llm.fitting import sample_by_priority
from foliolake.llm.language_id import Landmarks, fit_language_model
from foliolake.llm.quality import LinearChainBatch, fit_quality_model
from tests.llm.builders import EDGE_CASE_TEXTS, create_df, generate_text

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu".split(),
    "bb": "sch tz ung ei".split(),
    "cc": "жа ко ли ну".split(),
}


def generate_language_text(lang, seed, num_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def sound(seed):
    return f"{generate_text(seed, 20 + seed % 30).capitalize()}."


def junk(seed):
    """Generate a deliberately corrupted, low-quality line."""
    return generate_text(seed, 20 + seed % 30).upper().replace(" ", "$$$ ")


def test_kernel_computes_normalized_ngram_overlap():
    def extract_ngrams(text):
        padded = re.sub(
            rb"[^a-z\x80-\xff]", b" ", b"   " + text.lower().encode() + b"   "
        )
        return {
            padded[start : start + length]
            for length in range(1, 5)
            for start in range(len(padded) - 3)
        }

    landmarks = [
        generate_text(n, 900) + generate_language_text("cc", n) for n in range(11)
    ]
    texts = ["", "Kalo, mi!", generate_language_text("cc", 0), "ü"]
    expected = [
        [
            len(extract_ngrams(a) & extract_ngrams(b))
            / np.sqrt(len(extract_ngrams(a)) * len(extract_ngrams(b)))
            for b in landmarks
        ]
        for a in texts
    ]
    assert Landmarks(pa.array(landmarks)).kernel(pa.array(texts)) == pytest.approx(
        np.array(expected)
    )


def test_language_model_handles_class_imbalance_and_invalid_rows(spark):
    langs = ["aa"] * 600 + ["bb"] * 40 + ["cc"] * 2
    train_rows = [
        (n, generate_language_text(lang, n), lang) for n, lang in enumerate(langs)
    ]
    train_rows += [
        (700, None, "xx"),
        (701, "123", "xx"),
        (702, generate_language_text("bb", 0), None),
        (None, generate_language_text("aa", 0), "aa"),
        *train_rows[:3],
    ]
    model = fit_language_model(
        create_df(spark, train_rows, LABELLED_DOCS_SCHEMA),
        landmarks=24,
        max_training_rows=60,
    )
    assert model.languages == ["aa", "bb", "cc"]

    test_rows = [
        (0, generate_language_text(lang, -1, num_words), lang)
        for lang in SYLLABLES
        for num_words in (3, 200_000)
    ]
    test_rows += [
        (0, "1 " * 50_000 + generate_language_text("cc", -2), "cc"),
        *((0, text, "und") for text in (None, "", " 12 !", "😀 ٣")),
    ]
    for row in (
        create_df(spark, test_rows, LABELLED_DOCS_SCHEMA)
        .select("lang", model.predict("text").alias("best"))
        .collect()
    ):
        assert row.best.lang == row.lang
        assert row.best.score == 0 if row.lang == "und" else 0 < row.best.score <= 1


def test_language_is_undetermined_without_labels(spark):
    model = fit_language_model(create_df(spark, [], LABELLED_DOCS_SCHEMA))
    docs = create_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    assert {tuple(row[0]) for row in docs.select(model.predict("text")).collect()} == {
        ("und", 0.0)
    }


def test_language_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    result = queries.languages(spark, corpus_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    assert np.mean([row.lang == row.lang_pred for row in result if row.held_out]) > 0.97


def test_sample_respects_size_limit_with_duplicate_priorities(spark):
    df = spark.range(100).selectExpr("id div 10 AS priority", "id")
    assert sorted(row.id for row in sample_by_priority(df, 25).collect()) == [0, 10, 20]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 4, 4, 5, 8])
    emissions = rng.normal(size=8)
    transitions = rng.normal(size=(2, 2))
    label_sums = np.zeros(8)
    transition_sums = np.zeros((2, 2))
    total_weight = 0
    for labels in map(np.array, itertools.product((0, 1), repeat=8)):
        counts = np.zeros((2, 2))
        for line in (1, 2, 3, 6, 7):
            counts[labels[line - 1], labels[line]] += 1
        weight = np.exp(labels @ emissions + (counts * transitions).sum())
        label_sums = label_sums + weight * labels
        transition_sums = transition_sums + weight * counts
        total_weight = total_weight + weight
    actual = LinearChainBatch(offsets).forward_backward(emissions, transitions)
    assert actual[0] == pytest.approx(label_sums / total_weight) and actual[
        1
    ] == pytest.approx(transition_sums / total_weight)


def test_quality_score_is_length_weighted_mean_of_line_scores(spark):
    docs = [
        (
            n,
            "\n".join(
                [(sound if n % 3 else junk)(n + line) for line in range(4)]
                + ["Kalo mi."]
            ),
        )
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(95)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (1, 1),
    ]
    model = fit_quality_model(
        create_df(spark, [*docs, docs[0], (90, None), (91, " "), (None, "x")]),
        create_df(spark, labels, LABELS_SCHEMA),
    )

    mixed_text = "\n".join(
        [sound(200), sound(201), "", junk(202), junk(203), sound(204)]
    )
    corrupted_tail_text = "\n".join(
        [sound(n) for n in range(1_000)] + [junk(n) for n in range(5_000)]
    )
    test_df = create_df(
        spark,
        list(
            enumerate([mixed_text, corrupted_tail_text, sound(300), *EDGE_CASE_TEXTS])
        ),
    )
    results = [
        row[1]
        for row in sorted(test_df.select("doc_id", model.assess("text")).collect())
    ]
    assert [(line.number, round(line.good)) for line in results[0].lines] == [
        (0, 1),
        (1, 1),
        (3, 0),
        (4, 0),
        (5, 1),
    ]
    lengths = [len(line) + 1 for line in mixed_text.split("\n") if line]
    assert results[0].score == pytest.approx(
        np.average([line.good for line in results[0].lines], weights=lengths)
    )
    assert results[1].score < 0.2 and results[2].score > 0.9
    assert [result.score for result in results[3:7]] == [0, 0, 0, 0] and all(
        0 <= result.score <= 1 for result in results
    )


def test_quality_score_is_neutral_without_labels(spark):
    docs = create_df(spark, [(1, sound(1)), (2, junk(2))])
    model = fit_quality_model(docs.limit(0), create_df(spark, [], LABELS_SCHEMA))
    assert [row[0] for row in docs.select(model.assess("text")["score"]).collect()] == [
        0.5,
        0.5,
    ]


def test_quality_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    result = queries.quality_scores(spark, corpus_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    assert all(row.predicted == (row.score >= 0.5) for row in result)
    assert (
        np.mean([row.quality == row.predicted for row in result if row.held_out]) > 0.97
    )
