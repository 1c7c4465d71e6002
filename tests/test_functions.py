"""Tests for column expressions using hand-picked and generated inputs."""

import json
import math
import random
import sys
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foliolake.functions import audit, identifiers, text, times, vectors
from foliolake.functions.chunks import Chunking
from foliolake.functions.spans import parse_span
from foliolake.functions.strict_json import parse_json_object
from tests.support import brute_force as slow
from tests.support.builders import span, words
from tests.support.compare import rows


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        result
        for (result,) in rows(df.select(column_fn(F.col("value")).alias("result")))
    ]


def test_whitespace_handling_matches_python(spark):
    whitespace_chars = [
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ]
    assert sorted(text.WHITE_SPACE) == whitespace_chars
    unicode_text = "a".join(
        chr(code) for code in range(0x11000) if not 0xD800 <= code < 0xE000
    )
    assert apply(spark, text.word_tokens, [unicode_text]) == [unicode_text.split()]


def test_title_abstract_and_page_formatting(spark):
    assert apply(spark, text.clean_title, [" A\n  B\xa0", None]) == ["A   B", None]
    assert apply(spark, text.abstract_snippet, ["é" * 200, "é" * 201, None]) == [
        "",
        "é" * 200 + "...",
        "",
    ]
    assert apply(
        spark, text.join_pages, [[" a", "", " ", None, "b\n"], []], "array<string>"
    ) == ["a\n \nb", ""]


def test_chunk_lengths_at_boundaries(spark):
    expected_lengths = {
        0: [],
        1: [1],
        161: [161],
        200: [200],
        201: [200, 41],
        360: [200, 200],
        361: [200, 200, 41],
    }
    actual = apply(
        spark,
        lambda value: Chunking().chunks(value)["word_count"],
        map(words, expected_lengths),
    )
    assert [counts or [] for counts in actual] == list(expected_lengths.values())


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab \n\xa0​", max_size=60), min_size=8),
    st.integers(1, 5),
    st.integers(0, 4),
)
def test_chunks_match_brute_force_for_any_config(spark, texts, step, overlap):
    actual = apply(
        spark,
        lambda value: Chunking(step + overlap, overlap).chunks(value)["chunk_text"],
        texts,
    )
    assert [chunks or [] for chunks in actual] == [
        slow.chunks(value, step + overlap, overlap) for value in texts
    ]


@pytest.mark.parametrize("size, overlap", [(200, -1), (200, 200), (200, 201), (0, 0)])
def test_rejects_invalid_chunking_config(size, overlap):
    with pytest.raises(ValueError):
        Chunking(size, overlap)


def test_normalizes_paper_ids(spark):
    links = [
        f"http://preprints.example/abs/{versioned_id}"
        for versioned_id in ("2401.01234v2", "hep-th/99v1", "solv-int/97v1")
    ]
    assert apply(spark, identifiers.normalize_paper_id, links) == [
        "2401.01234",
        "hep-th/99",
        "sol",
    ]
    assert (
        apply(
            spark,
            lambda link: identifiers.normalize_paper_id(link, suffix_only=True),
            links,
        )[2]
        == "solv-int/97"
    )


def test_event_ids_and_dates_truncate_to_utc_seconds_and_days(spark):
    timestamps = [
        datetime(2024, 1, 1, 0, 0, 7, 900_000, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 0, UTC),
    ]
    assert apply(spark, identifiers.event_id, timestamps, "timestamp") == [
        "evt_1704067207",
        "evt_-1",
    ]
    assert apply(spark, times.utc_date, timestamps, "timestamp") == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]


def test_event_id_digests_do_not_collide(spark):
    pairs = [
        ["a", "b"],
        ["ab", ""],
        ["ab", None],
        [None, "ab"],
        ["ab", "null"],
        ['a","b', None],
    ]
    timestamp = F.timestamp_seconds(F.lit(1))
    event_ids = apply(
        spark,
        lambda pair: identifiers.event_id(timestamp, pair[0], pair[1]),
        pairs,
        "array<string>",
    )
    assert len(set(event_ids)) == len(pairs) and all(
        value.startswith("evt_1_") for value in event_ids
    )


def test_extracts_failure_causes(spark):
    statuses = [
        "FAILED: x, status code: 404",
        "FAILED: status code: 5\n",
        "FAILED: a\nb",
        "FAILED: ",
    ]
    assert apply(spark, audit.failure_cause, statuses) == [
        "http_404",
        "status code: 5",
        "a",
        "",
    ]


def test_vector_serialization_round_trip_is_exact_for_long_vectors(spark):
    rng = random.Random(0)
    vector = [
        0.5,
        -0.0001,
        1.234e-05,
        5e-324,
        1.7e308,
        *(rng.gauss(0, 1) for _ in range(4091)),
    ]
    parsed = apply(
        spark,
        lambda v: vectors.parse_vector(vectors.vector_string(v), 4096),
        [vector],
        "array<double>",
    )
    assert parsed == [{"embedding": vector, "problem": None}]


def test_unit_vector_handles_extreme_magnitudes(spark):
    scaled = [[3 * scale, -4 * scale] for scale in (1.0, 1e300, 1e-300)]
    assert (
        apply(spark, vectors.unit_vector, scaled, "array<double>")
        == [pytest.approx([0.6, -0.8])] * 3
    )


def generate_mutated_payloads():
    """Yield synthetic span payloads as spaced and compact JSON, most of them corrupted at a random position."""
    rng = random.Random(1)
    spaced_payloads = [span("t", "s", "p", 10, 25), span("7", "null", None, 0, 0)]
    spaced_payloads.append(span("t", "s", end=90, extra=[1, {"a": "\n"}]))
    seed_payloads = (
        spaced_payloads + [payload.replace(" ", "") for payload in spaced_payloads] * 2
    )
    insertions = [
        *"{}[]\",:\\-0.e' \t\n",
        "",
        "",
        "null",
        '"status":5,',
        '"span_id":null,',
    ]
    for _ in range(4000):
        payload = rng.choice(seed_payloads)
        position = rng.randrange(len(payload) + 1)
        yield payload[:position] + rng.choice(insertions) + payload[
            position + rng.choice([0, 0, 1, 3]) :
        ]


def parse_strict_json_object(payload):
    try:
        document = json.loads(
            payload,
            parse_int=lambda digits: int(digits) if digits.isdigit() else math.nan,
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def test_json_object_validation_matches_python(spark):
    payloads = list(generate_mutated_payloads())
    actual = apply(
        spark, lambda payload: parse_json_object(payload).isNotNull(), payloads
    )
    assert dict(zip(payloads, actual)) == {
        payload: parse_strict_json_object(payload) is not None for payload in payloads
    }


def test_span_parsing_matches_python(spark):
    field_types = dict.fromkeys(
        ["trace_id", "span_id", "parent_span_id", "name", "status"], str
    )
    field_types |= {"start_us": int, "end_us": int}

    def parse_expected_span(payload):
        document = parse_strict_json_object(payload) or {}
        fields = {
            name: document[name] if type(document.get(name)) is field_type else None
            for name, field_type in field_types.items()
        }
        start, end = fields["start_us"], fields["end_us"]
        is_valid = (
            fields["trace_id"]
            and fields["span_id"]
            and None not in (start, end)
            and start <= end
        )
        return fields if is_valid else None

    payloads = list(generate_mutated_payloads())
    actual = dict(zip(payloads, apply(spark, parse_span, payloads)))
    assert actual == {payload: parse_expected_span(payload) for payload in payloads}
    assert 0.1 < sum(map(bool, actual.values())) / len(actual) < 0.9


def test_parse_span_rejects_sentinel_injection_and_tolerates_invalid_optional_fields(
    spark,
):
    # These synthetic payloads are deliberately malformed or unusual.
    valid_span = span("t", "s")
    injection_payloads = [
        f'{valid_span},{{"{sentinel}":true}}]}} junk'
        for sentinel in ("_whole_document_", "_mark_")
    ]
    injection_payloads += [
        f'{valid_span}],"items":[{{}},{valid_span}',
        f'{valid_span},{{}}],"x":[{{}}',
    ]
    assert apply(spark, parse_span, injection_payloads) == [None] * len(
        injection_payloads
    )

    expected_names = {
        '{"a":1,"a":2}': None,
        "1e999": None,
        "-0.0": None,
        "[]": None,
        '"12"': "12",
        '"{}"': "{}",
        '"true"': "true",
    }
    valid_payloads = [
        valid_span.replace('"step"', name_json) for name_json in expected_names
    ]
    valid_payloads += [
        span("t", "s", **{field: value})
        for field in ("_whole_document_", "_mark_", "corrupt")
        for value in ("x", [1])
    ]
    assert [parsed["name"] for parsed in apply(spark, parse_span, valid_payloads)] == [
        *expected_names.values(),
        *["step"] * 6,
    ]
