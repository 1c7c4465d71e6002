"""A small edge-case snapshot with nulls, ties, duplicates, hot keys and boundary values.

All data is synthetic, including the deliberately corrupted XML, JSON and PDF bodies.
"""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from foliolake.sources.lake import SNAPSHOT_SCHEMAS
from tests.support import brute_force
from tests.support.builders import (
    ATOM_NAMESPACE,
    PLACEHOLDER_TITLE,
    at,
    embedding_reply,
    entry,
    feed,
    pdf,
    pdf_url,
    raw_key,
    span,
    serialize_vector,
    words,
)

HOT_PAPER_ID = "2511.0000000"
PAPER_IDS = [
    HOT_PAPER_ID,
    "2501.1",
    "2501.2",
    "geo-dyn/25",
    "",
    "wa",
    "urn:mirror:7",
    "_x y%20é",
    "\U0001d465",
    "\uffef",
]
TIMESTAMPS = [
    at(27, 23, 59, 59, 999_999),
    at(28),
    at(28, 0, 0, 1),
    at(28, 0, 1),
    at(28, 19),
    at(20),
    at(21),
    at(2),
    None,
]
DAYS = ["2026-02-27", "2026-02-28"]
TIMEOUT_PAPER_ID = "slow.1"
NON_CANONICAL_PATHS = ["a//b", "./c", "/d", "e/", "f/./g", ".."]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def write_table(path, name, rows):
    """Write tuples as a Parquet file with the schema of a snapshot table."""
    columns = [column.split()[:2] for column in SNAPSHOT_SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_snapshot(output_dir, seed=0):
    for name, rows in generate_tables(random.Random(seed)).items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def generate_tables(rng):
    papers = _generate_papers(rng)
    tables = {
        "searches": _generate_searches(rng),
        "feed_replies": _generate_feed_responses(rng),
        "pdf_replies": _generate_pdf_responses(),
        "processing_events": _generate_events(rng),
        "bronze_files": _files(rng),
        "paper_pages": _generate_pages(rng),
        "papers": papers,
        "embedding_replies": _generate_embedding_responses(rng, papers),
        "paper_embeddings": _generate_gold_rows(rng),
        "questions": _generate_questions(rng),
        "span_deliveries": _generate_deliveries(rng),
        "lake_objects": _generate_objects(rng),
        "documents": [(number - 1, text) for number, text in enumerate(TEXTS * 2)],
        "embedding_rejects": _generate_embedding_rejects(papers),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _sample_paper_id(rng):
    return HOT_PAPER_ID if rng.random() < 1 / 3 else rng.choice(PAPER_IDS)


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 4)


TEXTS = [
    None,
    "",
    " \xa0\n\x1c\u3000",
    "one",
    "\ufeffa\xa0b\x1cc\td\u200be\u180e \U0001d465\u2028\u2014f\x85",
    "x" * 200,
    "\U0001d465" * 201,
    *(words(count) for count in (40, 161, 200, 201, 360, 361)),
    "\n " + words(5160).replace(" ", " \u2003\n"),
    words(5161),
    words(11_200),
]


def _generate_searches(rng):
    keywords = [
        None,
        "",
        "LLM observability",
        "rag",
        "RAG",
        " rag",
        'a b/c~d*e+é"&%2F',
        "\U0001d465",
        "\uffef",
    ]
    keywords += [f"topic {number}" for number in range(12)]
    return [
        (
            search_id,
            rng.choice(keywords),
            rng.choice([None, 0, 3, 200]),
            rng.choice(TIMESTAMPS[:5]),
        )
        for search_id in range(45)
    ]


def _generate_feed_responses(rng):
    edge_case_entries = [
        "<entry><title>No id</title></entry>",
        "<entry><id>2501.9</id><title></title></entry>",
        "<entry><id>2501.8</id><title> \n </title></entry>",
        "<entry><id><b/>2501.7</id><title>Id after an element</title></entry>",
        "<entry><id>a/abs/b/abs/2501.1v2</id><id>x</id><title> A &amp;\n <![CDATA[<b>]]><i>c</i>d</title></entry>",
        "<entry><id>2501.2v1\n</id><title>Version before a line feed</title><category/><category term='z'/></entry>",
        "<entry xmlns='urn:other'><id>2501.6</id><title>Foreign</title></entry>",
        "<entry><source><id>2501.5</id></source><title>Nested id</title></entry>",
        f"<group>{entry('2501.4')}</group>",
        *map(
            entry,
            (
                "wave-ph/2501",
                "wave-ph/2502",
                "vis-geo/1",
                "../../escape",
                "a/../b",
                "new.1",
                "new.2",
            ),
        ),
        *map(entry, NON_CANONICAL_PATHS),
    ]

    def generate_feed():
        count = rng.choice([0, 1, 2, 2, 3, 5])
        regular_entries = [
            entry(
                _sample_paper_id(rng),
                f"Title {rng.randrange(4)}",
                rng.choice(["a", "b", None]),
            )
            for _ in range(count)
        ]
        return feed(
            *regular_entries, *rng.sample(edge_case_entries, rng.choice([0, 1, 2]))
        )

    prefixed_feed = f'<a:feed xmlns:a="{ATOM_NAMESPACE}"><a:entry><a:id>2501.2</a:id><a:title>Prefixed</a:title></a:entry></a:feed>'
    edge_case_bodies = [
        None,
        "",
        "<html><p>Closed</p></html>",
        feed(entry(HOT_PAPER_ID))[:-3],
        feed() + "x",
        "<a:feed/>",
        prefixed_feed,
    ]
    responses = [(0, 1, 200, feed(*edge_case_entries)), (1, 1, 200, prefixed_feed)]
    authors = "<author><name> A\nB </name><name>x</name></author><author/><author><name/></author>"
    versions = {
        "v9": "",
        "v010": f"<summary> a\nb</summary>{authors}",
        "v10": "",
        "v1234567890": "",
    }
    versioned_entries = [
        f"<entry><id>2501.3{v}</id><title>{v}.</title>{details}</entry>"
        for v, details in versions.items()
    ]
    responses.append(
        (
            900,
            1,
            200,
            feed(
                *versioned_entries,
                "<entry><id>2501.33</id><title>.</title><summary/></entry>",
            ),
        )
    )
    for search_id in range(2, 48):
        for attempt in rng.sample(range(6), rng.choice([0, 2, 3, 4])):
            body = (
                rng.choice(edge_case_bodies) if rng.random() < 0.25 else generate_feed()
            )
            responses.append(
                (search_id, attempt, rng.choice([200, 200, 200, 200, 500, None]), body)
            )
    return responses


def _generate_pdf_responses():
    multipage_pdf = pdf(words(150), "", words(260, "p"), compress=True)
    return [
        (pdf_url(HOT_PAPER_ID), 1, 503, b"busy"),
        (pdf_url(HOT_PAPER_ID), 3, 200, multipage_pdf),
        (pdf_url(HOT_PAPER_ID), 4, 200, pdf("other bytes")),
        (pdf_url("2501.1"), 1, 200, None),
        (pdf_url("2501.2"), 4, 404, b"gone"),
        (pdf_url("2501.2"), 5, 200, multipage_pdf),
        (pdf_url("geo-dyn/25"), 4, 200, pdf("old style")),
        (pdf_url("wa"), 4, None, None),
        (pdf_url("new.1"), 0, 200, multipage_pdf),
        (pdf_url("new.1"), 3, 500, None),
        (pdf_url("new.2"), 2, 200, multipage_pdf),
        (pdf_url("2501.8"), 1, 200, b"<html/>"),
        (pdf_url("lost.1"), 2, 200, multipage_pdf),
        (pdf_url("lost.2"), 4, 410, None),
        *(
            (pdf_url(paper_id), 1, 200, pdf("odd name"))
            for paper_id in ("", "../../escape", *PAPER_IDS[6:9], *NON_CANONICAL_PATHS)
        ),
    ]


def _generate_events(rng):
    statuses = ["INGESTED"] * 8 + [
        None,
        "ingested",
        "INGESTED ",
        "FAILED",
        "FAILED:x",
        "FAILED: ",
    ]
    statuses += [
        "FAILED: a, status code: 404",
        "FAILED: status code: 007",
        "FAILED: status code: 5\n",
        "FAILED: a\nb",
    ]
    days = [
        *DAYS,
        "2026-02-28",
        "2026-02-20",
        "2026-02-30",
        "2026-2-8",
        "x/ingestion_date=2026-02-28",
    ]
    rows = [
        ("evt_0", failed_id, "", "FAILED: x", rng.choice(TIMESTAMPS))
        for failed_id in ("lost.1", "lost.2", "lost.3") * 2
    ]
    rows.append(("evt_0", "../../escape", "", "FAILED", None))
    for _ in range(260):
        paper_id = _sample_paper_id(rng)
        path = rng.choice(
            [raw_key(paper_id, rng.choice(days))] * 6
            + ["", None, raw_key(HOT_PAPER_ID)]
        )
        event_paper_id = None if rng.random() < 0.08 else paper_id
        rows.append(
            (
                f"evt_{rng.randrange(5)}",
                event_paper_id,
                path,
                rng.choice(statuses),
                rng.choice(TIMESTAMPS),
            )
        )
    return _with_duplicates(rng, rows)


def _files(rng):
    valid_pdfs = [
        pdf(" a (b) \\ \u20ac endstream", "", " ", "c\n"),
        pdf(words(90), words(130), compress=True),
    ]
    corrupt_pdf = valid_pdfs[1].replace(b"stream\nx\x9c", b"stream\n??")
    contents = [
        *valid_pdfs,
        *valid_pdfs,
        b"",
        b"<html/>",
        valid_pdfs[0][:-9],
        corrupt_pdf,
        pdf("", " \xa0"),
        pdf(),
    ]
    files = {
        raw_key(paper_id, day): rng.choice(contents)
        for paper_id in PAPER_IDS
        for day in [*DAYS, "2026-02-20"]
    }
    files |= {
        raw_key(HOT_PAPER_ID): valid_pdfs[1],
        raw_key(PAPER_IDS[6]): corrupt_pdf,
        raw_key(PAPER_IDS[6], DAYS[0]): valid_pdfs[0],
    }
    del files[raw_key("wa")]
    invalid_paths = [
        raw_key("a", "2026-02-30"),
        raw_key("a", "0000-01-01"),
        "Bronze/a.pdf",
        "/" + raw_key("a"),
    ]
    invalid_paths += [
        raw_key("../../../a"),
        raw_key("a//b"),
        raw_key("./a"),
        raw_key("a") + "\n",
    ]
    return [*files.items(), *((path, valid_pdfs[0]) for path in invalid_paths)]


def _generate_pages(rng):
    texts = [None, "", " ", " a", "b\n", "\u200b", "\x1cc\u2029", words(60)]
    rows = [
        (paper_id, index, rng.choice(texts))
        for paper_id in PAPER_IDS
        for index in rng.sample(range(12), 4)
    ]
    return _with_duplicates(
        rng, [*rows, ("blank", 0, " "), ("void", 3, None), ("text.3", 0, " one\n")]
    )


def _generate_papers(rng):
    rows = [
        (f"text.{number}", PLACEHOLDER_TITLE, "", text, at(3))
        for number, text in enumerate(TEXTS)
    ]
    rows += [(f"short.{number}", None, None, words(201), None) for number in range(40)]
    rows.append((TIMEOUT_PAPER_ID, None, None, "slow", None))
    for _ in range(90):
        paper_id = rng.choice([HOT_PAPER_ID, *PAPER_IDS[:6]])
        title = rng.choice([None, "", PLACEHOLDER_TITLE, "Real"])
        abstract = rng.choice([None, "", "x"])
        rows.append(
            (
                paper_id,
                title,
                abstract,
                rng.choice([*TEXTS[:11], "\uffef"]),
                rng.choice(TIMESTAMPS),
            )
        )
    return _with_duplicates(rng, rows)


def _generate_embedding_rejects(papers):
    paper_ids = sorted({paper_id for paper_id, *_ in papers} | {"unknown", "text.3 "})
    timestamps = [at(5), at(5, micros=-1), at(5, micros=1)]
    return [
        (paper_id, None, timestamps[n % 3]) for n, paper_id in enumerate(paper_ids[1:])
    ] + [(HOT_PAPER_ID, "no\nkey", at(1))] * 3


def _generate_embedding_responses(rng, papers):
    def generate_body(batch_size):
        vectors = [
            [rng.randrange(-9, 9) / 8 for _ in range(32)] for _ in range(batch_size)
        ]
        valid_body = embedding_reply(
            vectors, rng.choice([7, 7, 0, 12345678901, -3, 2.0, "5", None])
        )
        invalid_batches = [
            vectors[1:],
            [*vectors, vectors[0]],
            [*vectors[1:], [1] * 31],
            [*vectors[1:], None],
        ]
        invalid_batches += [
            [*vectors[1:], [invalid_value] + [1] * 31]
            for invalid_value in (None, "1", True)
        ]
        invalid_bodies = [
            None,
            "",
            valid_body[:-1],
            valid_body + "}",
            f"[{valid_body}]",
            '{"data": 5}',
            *map(embedding_reply, invalid_batches),
        ]
        return valid_body if rng.random() < 0.7 else rng.choice(invalid_bodies)

    columns = ["paper_id", "title", "abstract", "full_text", "processed_timestamp"]
    rows = [
        ("unknown", 1, 0, 200, generate_body(1), at(28)),
        (TIMEOUT_PAPER_ID, 4, 0, None, None, at(28)),
    ]
    for paper in brute_force.get_latest_papers(
        [dict(zip(columns, row)) for row in papers if row[0] != TIMEOUT_PAPER_ID]
    ):
        chunk_count = len(brute_force.chunks(paper["full_text"]))
        for attempt in rng.sample(
            range(6), rng.choice([0, 1, 2, 4, 5]) if chunk_count < 33 else 6
        ):
            for offset in [*range(0, chunk_count, 32), 5]:
                status = rng.choice([200] * 9 + [429, 500, None])
                body = generate_body(max(1, min(32, chunk_count - offset)))
                rows.append(
                    (
                        paper["paper_id"],
                        attempt,
                        offset,
                        status,
                        body,
                        rng.choice(TIMESTAMPS[:-1]),
                    )
                )
    return _with_duplicates(rng, rows)


def _generate_gold_rows(rng):
    def generate_vector():
        return [rng.randrange(-40, 40) / 16 for _ in range(32)]

    ones = ["1"] * 31
    shared_vector = serialize_vector(generate_vector())
    invalid_vectors = [
        None,
        "",
        "1,2",
        "0," * 31 + "-0.0e5",
        f"[{shared_vector}]",
        shared_vector + ",",
        shared_vector + "\n",
    ]
    invalid_vectors += [
        ",".join([token, *ones])
        for token in ("nan", " 1", "+1", ".5", "1.", "1e999", "1d", "\u0663")
    ]
    valid_vectors = [
        shared_vector,
        shared_vector,
        ",".join(["007.50", "1.234e-05", "-2E+3", *ones[2:]]),
        "1e300," * 31 + "-1e300",
    ]
    valid_vectors.append("1e-300," * 31 + "3e-300")

    def build_row(paper_id, index, text, vector_string, created_at=at(5)):
        title = rng.choice([None, PLACEHOLDER_TITLE, "Real"])
        return (
            f"chk_{rng.randrange(3)}",
            paper_id,
            title,
            index,
            text,
            vector_string,
            created_at,
        )

    rows = []
    for _ in range(170):
        vector_string = rng.choice(
            [
                rng.choice(invalid_vectors),
                rng.choice(valid_vectors),
                serialize_vector(generate_vector()),
            ]
        )
        text = rng.choice([*TEXTS[:5], words(45), words(200)])
        rows.append(
            build_row(
                _sample_paper_id(rng),
                rng.randrange(-1, 5),
                text,
                vector_string,
                rng.choice(TIMESTAMPS),
            )
        )
    rows += [
        build_row(f"bad.{number}", 0, "", vector_string)
        for number, vector_string in enumerate(invalid_vectors + valid_vectors)
    ]
    for number in (3, 9, 10, 12, 14):
        chunks = brute_force.chunks(TEXTS[number])
        rows += [
            build_row(
                f"text.{number}", index, text, serialize_vector(generate_vector())
            )
            for index, text in enumerate(chunks)
        ]
    first, second, third = brute_force.chunks(words(361))
    layouts = {
        "gap": {0: first, 2: third},
        "late": {1: second, 2: third},
        "torn": {0: first, 1: third},
    }
    layouts["overlap only"] = {0: first, 1: words(40, start=160)}
    rows += [
        build_row(paper_id, index, text, shared_vector)
        for paper_id, layout in layouts.items()
        for index, text in layout.items()
    ]
    rows += [
        build_row("cancels", 0, "a", "1," * 31 + "1"),
        build_row("cancels", 1, "b", "-3," * 31 + "-3"),
    ]
    rows.append(build_row("p" * 26, 0, None, shared_vector, at(28, 20)))
    return _with_duplicates(rng, rows)


def _generate_questions(rng):
    valid_vectors = [
        [rng.gauss(0, scale) for _ in range(32)]
        for scale in (1, 1, 1, 1, 5, 1e200, 1e-200)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 31,
        [0.0] * 32,
        *([x] + [1.0] * 31 for x in (None, float("nan"), float("inf"))),
    ]
    question_texts = ["?", None, "w1 W1, w199", "W44-w360 unheard", "a B", "w0"]
    vectors = [*valid_vectors, valid_vectors[0], [1.0] * 32, *invalid_vectors]
    return [
        (question_id, question_texts[question_id % len(question_texts)], vector)
        for question_id, vector in enumerate(vectors)
    ]


def _generate_payloads(rng):
    valid_span = span("t", "s")
    edge_cases = [
        None,
        "",
        " ",
        "null",
        "{}",
        valid_span[:-1],
        valid_span + "x",
        valid_span + valid_span,
        f"{valid_span},{valid_span}",
        f"[{valid_span}]",
    ]
    edge_cases += [
        valid_span.replace('"', "'"),
        f" {span('t', 'padded')}\n",
        valid_span.replace("trace_id", "Trace_Id"),
    ]
    edge_cases += [
        span("t", "s", start=invalid_start)
        for invalid_start in ("1", 1.0, -1, 3, None, True)
    ]
    edge_cases += [
        span("t", "huge", end=2**63),
        span("t", "widest", start=0, end=2**63 - 1, note="x-0"),
    ]
    edge_cases += [
        span("t", "signed", start=0).replace(": 0", ": -0"),
        span("t", "zeros").replace(": 1", ": 01"),
    ]
    edge_cases += [
        span(7, "s"),
        span("t", ""),
        span("7", "8", 9, status=["error"], name={"a": 1}),
        span("t", "blank", ""),
    ]
    edge_cases += [
        span(
            "t", 'q"\\é\U0001d465', attributes={"status": "error", "trace_id": "inner"}
        )
    ]
    chained_spans = [
        span("deep", f"n{depth}", f"n{depth - 1}" if depth else None)
        for depth in range(40)
    ]
    cyclic_spans = [
        span("loop", "a", "b"),
        span("loop", "b", "a"),
        span("loop", "c", "a"),
        span("loop", "self", "self"),
    ]
    random_spans = [
        span(
            rng.choice("xxy"),
            rng.choice("abcdef"),
            rng.choice([None, *"abcdefg"]),
            start,
            start + 5,
            status,
        )
        for start in range(15)
        for status in ("ok", "error")
    ]
    payloads = edge_cases + chained_spans + cyclic_spans + random_spans
    nested_intervals = [
        (None, 10, 100),
        ("p0", 0, 20),
        ("p0", 15, 40),
        ("p0", 15, 30),
        ("p0", 20, 25),
        ("p0", 90, 200),
        ("p3", 0, 99),
    ]
    payloads += [
        span("timed", f"p{n}", parent, start, end, name="call")
        for n, (parent, start, end) in enumerate(nested_intervals)
    ]
    return payloads + [
        payload.replace(" ", "") for payload in filter(None, edge_cases + random_spans)
    ]


def _generate_deliveries(rng):
    rows = []
    for message_id, payload in enumerate(_generate_payloads(rng)):
        publisher = rng.choice([None, "", "svc", "svc", "Svc"])
        published_at = rng.choice(TIMESTAMPS[:-1])
        for attempt in sorted(rng.sample(range(7), rng.choice([1, 2, 4]))):
            offset_seconds = rng.randrange(-90, 200)
            acked_at = rng.choice(
                [None] * 4
                + [
                    at(28, 0, 0, offset_seconds + 60),
                    at(28, 0, 0, offset_seconds + 60, 1),
                    at(1),
                ]
            )
            rows.append(
                (
                    message_id,
                    attempt,
                    publisher,
                    published_at,
                    at(28, 0, 0, offset_seconds),
                    acked_at,
                    payload,
                )
            )
            if rng.random() < 0.1:
                publisher, payload = rng.choice([(None, payload), (publisher, None)])
    return _with_duplicates(rng, rows)


def _generate_objects(rng):
    keys = [f"spans/landing/{number}.json" for number in range(12)]
    keys += [
        "spans/landing",
        "spans/landing_old/a",
        "Spans/Landing/a",
        "a/spans/landing/b",
        "top",
        "a/b",
        "//",
        "/a/",
    ]
    keys += [
        raw_key(paper_id, day)
        for paper_id in PAPER_IDS[:7]
        for day in (*DAYS, "2026-01-01")
    ]
    timestamps = [at(22), at(22, micros=1), at(22, micros=-1), at(1), at(29, 1)]
    return [
        (key, rng.choice([0, 5, 2**20 - 1, 2**20]), rng.choice(timestamps))
        for key in keys
    ]
