"""Builders for small synthetic feeds, PDFs, responses and rows."""

import json
import zlib
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

ATOM_NAMESPACE = "http://www.w3.org/2005/Atom"
PLACEHOLDER_TITLE = "Dynamic Processed Paper"


def at(day, hour=0, minute=0, second=0, micros=0):
    """Return a UTC timestamp, where day 1 is 1 February 2026."""
    offset = timedelta(
        days=day - 1, hours=hour, minutes=minute, seconds=second, microseconds=micros
    )
    return datetime(2026, 2, 1, tzinfo=UTC) + offset


def words(count, stem="w", start=0):
    return " ".join(f"{stem}{number}" for number in range(start, start + count))


def raw_key(paper_id, day="2026-02-28"):
    return f"bronze/arxiv_papers/ingestion_date={day}/{paper_id}.pdf"


def pdf_url(paper_id):
    return f"https://preprints.example/pdf/{paper_id}.pdf"


def entry(paper_id, title="A title", subject=None):
    category = f'<category term="{subject}"/>' if subject else ""
    link = f"http://preprints.example/abs/{escape(paper_id)}v1"
    return f"<entry><id>{link}</id><title>{escape(title)}</title>{category}</entry>"


def feed(*entries):
    return f'<?xml version="1.0" encoding="UTF-8"?><feed xmlns="{ATOM_NAMESPACE}">{"".join(entries)}</feed>'


def _escape_pdf_string(line):
    encoded_chars = (
        bytes([byte]) if 32 <= byte < 127 else b"\\%03o" % byte
        for byte in line.encode("cp1252")
    )
    return b"".join(
        b"\\" + char if char in (b"(", b")", b"\\") else char for char in encoded_chars
    )


def build_pdf_from_streams(streams, compress=False):
    """Build a PDF from content streams, writing its page objects in reverse order."""
    page_object_ids = [3 + 2 * index for index in reversed(range(len(streams)))]
    page_refs = b" ".join(b"%d 0 R" % object_id for object_id in page_object_ids)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] >>" % page_refs,
    }
    for object_id, stream in zip(page_object_ids, streams):
        data, stream_filter = (
            (zlib.compress(stream), b" /Filter /FlateDecode")
            if compress
            else (stream, b"")
        )
        objects[object_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            object_id + 1
        )
        objects[object_id + 1] = b"<< /Length %d%s >>\nstream\n%s\nendstream" % (
            len(data),
            stream_filter,
            data,
        )
    body = b"%PDF-1.4\n"
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_id in sorted(objects):
        xref_table += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (object_id, objects[object_id])
    return (
        body
        + xref_table
        + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % len(body)
    )


def pdf(*pages, compress=False):
    """Build a simple PDF with the given page texts."""

    def build_content_stream(page):
        text_ops = (
            [b"(%s) Tj\n" % _escape_pdf_string(line) for line in page.split("\n")]
            if page
            else []
        )
        return b"BT\n" + b"T*\n".join(text_ops) + b"ET"

    return build_pdf_from_streams(
        [build_content_stream(page) for page in pages], compress
    )


def embedding_reply(vectors, tokens=7):
    data = [{"index": 0, "embedding": vector} for vector in vectors]
    return json.dumps(
        {"model": "made-up", "data": data, "usage": {"total_tokens": tokens}}
    )


def span(trace_id, span_id, parent=None, start=1, end=2, status="ok", **extra_fields):
    fields = {
        "trace_id": trace_id,
        "span_id": span_id,
        "parent_span_id": parent,
        "name": "step",
        "status": status,
    }
    return json.dumps({**fields, "start_us": start, "end_us": end, **extra_fields})


def serialize_vector(vector):
    return ",".join(map(str, vector))
