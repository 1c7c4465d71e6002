"""Tests for executor-side helpers: PDF and feed parsing, retries, HTTP and embedding models."""

import io
import json
import sys
from http.client import HTTPConnection, IncompleteRead
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliolake.operators import retry
from foliolake.operators.embedding import Embedder
from foliolake.operators.retry import RetryPolicy, call_with_retries
from foliolake.sources import atom, http, listing
from foliolake.sources.pdf import get_extractor, plain_pages, typeset_pages
from foliolake.sources.services import Catalog
from tests.support.builders import entry, feed, pdf, build_pdf_from_streams

PAGE_TEXTS = st.lists(
    st.sampled_from([*"a1 ()\\%\n\t€é", "endstream", "endobj", "9 0 obj", ") Tj"])
).map("".join)


@settings(database=None, derandomize=True)
@given(st.lists(PAGE_TEXTS, max_size=4), st.booleans())
def test_pdf_round_trip(pages, compress):
    assert plain_pages(pdf(*pages, compress=compress)) == pages


@pytest.mark.parametrize("depth", [40, 5_000])
def test_parses_deeply_nested_pdf_strings(depth):
    nested = "(" * depth + "x" + ")" * depth
    assert plain_pages(
        build_pdf_from_streams([f"({nested}) Tj (a(b)) BMC (c) Tj".encode()], True)
    ) == [f"{nested}\nc"]


def test_get_extractor_does_not_fall_back_when_pypdf_is_missing(monkeypatch):
    monkeypatch.setattr("importlib.util.find_spec", lambda name: None)
    assert get_extractor("plain") is plain_pages
    with pytest.raises(ValueError, match="pypdf"):
        get_extractor("typeset")


def test_pdf_string_syntax():
    stream = (
        b"% (a comment\n(a (b (c)) d) Tj (not shown) BMC (x\\\ny\\q\\t\\53\\0533) Tj"
    )
    assert plain_pages(build_pdf_from_streams([stream])) == ["a (b (c)) d\nxyq\t++3"]


@pytest.mark.parametrize(
    "content",
    # Synthetic files, deliberately corrupted for this test.
    [
        b"",
        b"<html>%%EOF",
        pdf("a")[:-4],
        pdf("a", compress=True).replace(b"stream\nx\x9c", b"stream\n??"),
        pdf("a").replace(b"/Contents 4", b"/Contents 9"),
        pdf("a").replace(b"/Kids [3", b"/Kids [2"),
        pdf("a").replace(b"/Length 1", b"/Length 2"),
        build_pdf_from_streams([b"(never ends Tj"]),
        build_pdf_from_streams([b"[(ker) 20 (ned)] TJ"]),
    ],
    ids=range(9),
)
def test_invalid_pdfs_raise(content):
    with pytest.raises(Exception):
        plain_pages(content)


def test_typeset_extractor_delegates_to_pypdf(monkeypatch):
    def fake_reader(source):
        texts = [source.read().decode(), None]
        return SimpleNamespace(
            pages=[
                SimpleNamespace(extract_text=lambda text=text: text) for text in texts
            ]
        )

    monkeypatch.setitem(sys.modules, "pypdf", SimpleNamespace(PdfReader=fake_reader))
    assert typeset_pages(b"page") == ["page", ""]


def test_parses_non_utf8_feeds():
    body = feed(entry("1", "café")).replace("UTF-8", "ISO-8859-1").encode("latin-1")
    assert atom.read_entries(body) == atom.read_entries(atom.read_text(body))
    assert atom.read_entries(body)[0][1] == "café"


def test_failed_items_share_one_delay_per_retry_round(monkeypatch):
    delays, calls = [], []
    monkeypatch.setattr(retry.time, "sleep", delays.append)

    def flaky_call(num_failures):
        calls.append(num_failures)
        if num_failures == 9:
            raise KeyError("final")
        if calls.count(num_failures) <= num_failures:
            raise OSError("busy")
        return "done"

    assert sorted(
        call_with_retries(
            flaky_call, [0, 3, 4, 9], RetryPolicy(4, 10), final=(KeyError,)
        )
    ) == [
        (0, 1, "done", None),
        (3, 4, "done", None),
        (4, 4, None, "OSError: busy"),
        (9, 1, None, "KeyError: 'final'"),
    ]
    assert delays == [10, 10, 10]


@pytest.mark.parametrize(
    "build",
    [
        lambda: RetryPolicy(0),
        lambda: RetryPolicy(1, -1),
        lambda: Catalog(search_endpoint=""),
    ],
)
def test_invalid_config_raises_on_construction(build):
    with pytest.raises(ValueError):
        build()


class FakeSocket:
    """Socket test double that returns canned HTTP responses and records the bytes sent."""

    def __init__(self, *replies):
        self.replies = list(replies)
        self.sent = b""
        self.hosts = []

    def connect(self, scheme, host, timeout):
        self.hosts.append((host, timeout))
        connection = HTTPConnection(host)
        connection.sock, connection.auto_open = self, False
        return connection

    def sendall(self, data):
        self.sent += data

    def makefile(self, mode):
        return io.BytesIO(self.replies.pop(0))

    def close(self):
        pass


def reply(status, body=b"", header=b"Server: none"):
    return b"HTTP/1.1 %d Reason\r\n%s\r\nContent-Length: %d\r\n\r\n%s" % (
        status,
        header,
        len(body),
        body,
    )


def test_http_error_status_is_returned_without_raising():
    sock = FakeSocket(reply(429, b"later"))
    assert http.Client(sock.connect)(
        "https://models.example/v1?a=b", 3, b"{}", {"Token": "x"}
    ) == (429, b"later")
    assert (
        sock.sent.startswith(b"POST /v1?a=b ")
        and b"Token: x" in sock.sent
        and sock.hosts == [("models.example", 3)]
    )


def test_connection_is_reused_until_server_closes_it():
    sock = FakeSocket(
        reply(200, b"one"), reply(404), reply(200, b"two"), b"", reply(200, b"three")
    )
    client = http.Client(sock.connect)
    results = [
        (http.whole(client("https://a.example", 3)[1]), len(sock.hosts))
        for _ in range(4)
    ]
    assert results == [(b"one", 1), (b"", 1), (b"two", 1), (b"three", 2)]


def test_redirect_drops_headers_and_truncated_body_raises():
    sock = FakeSocket(
        reply(302, header=b"Location: https://b.example/x"),
        reply(200, b"whole body")[:-2],
    )
    status, body = http.Client(sock.connect)(
        "https://a.example", 3, headers={"Token": "x"}
    )
    assert (
        status == 200
        and sock.sent.count(b"Token") == 1
        and sock.hosts[-1] == ("b.example", 3)
    )
    with pytest.raises(IncompleteRead):
        http.whole(body)


def test_s3_listing_is_bounded_by_key_range(monkeypatch):
    fetched_keys = []

    def paginate(Bucket, Prefix, StartAfter):
        for key in (
            f"{Prefix}{name}" for name in "abcdef" if f"{Prefix}{name}" > StartAfter
        ):
            fetched_keys.append(key)
            yield {"Contents": [{"Key": key}]}

    client = SimpleNamespace(
        get_paginator=lambda name: SimpleNamespace(paginate=paginate)
    )
    monkeypatch.setitem(
        sys.modules, "boto3", SimpleNamespace(client=lambda name: client)
    )
    filesystem = SimpleNamespace(
        type_name="s3", get_file_info=lambda path: SimpleNamespace(is_file=False)
    )
    assert list(
        listing.list_paths(filesystem, "lake/day", "lake/day/b", "lake/day/d")
    ) == ["lake/day/c", "lake/day/d"]
    assert fetched_keys == ["day/c", "day/d", "day/e"]


def embed(model, text_lists, batch_size=2):
    return (
        Embedder(model, batch_size, RetryPolicy(4))
        .embed_lists(pa.array(text_lists, pa.list_(pa.string())))
        .to_pylist()
    )


@pytest.mark.parametrize(
    "answer",
    [[[1.0, 2.0]], [[1.0], [2.0]], [[1.0, 2.0], [3.0]], [[1.0, 2.0], [3.0, None]]],
)
def test_malformed_embedding_response_marks_paper_as_failed(answer):
    def fake_model(texts):
        return answer

    fake_model.dimension = 2
    (result,) = embed(fake_model, [["a", "b"]])
    assert result["vectors"] is None and result["error"].startswith("ValueError")
