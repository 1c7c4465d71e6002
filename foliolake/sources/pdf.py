"""PDF text extractors. Each takes PDF bytes, returns the text of each page and raises on an invalid file."""

import importlib.util
import io
import re
import zlib
from collections.abc import Callable, Iterator

Extractor = Callable[[bytes], list[str]]

_OBJECT = re.compile(
    rb"(\d++)\s++\d++\s++obj\b(.*?)(?:\b(stream)\r?\n|endobj|\Z)", re.DOTALL
)
_STREAM_END = re.compile(rb"\s*endstream")
_OBJECT_REF = rb"(\d+)\s+\d+\s+R"
# Matches a literal string without nested parentheses and its optional Tj operator, the start of any other
# string, a comment, or a text-showing operator that this extractor cannot handle.
_TOKEN = re.compile(
    rb"\(((?:[^\\()]++|\\.)*+)\)(\s*+Tj)?|(\()|%[^\r\n]*|(T[jJ]\b)", re.DOTALL
)
_BRACKET = re.compile(rb"\\.|[()]", re.DOTALL)
_SHOW_TEXT_OPERATOR = re.compile(rb"\s*+Tj")
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))", re.DOTALL)

# Escape sequences for control characters in PDF literal strings.
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}


def typeset_pages(content: bytes) -> list[str]:
    """Extract page text from any PDF, including columns, embedded fonts and formulas. Executors need ``pypdf``."""
    pypdf = importlib.import_module("pypdf")
    return [
        page.extract_text() or "" for page in pypdf.PdfReader(io.BytesIO(content)).pages
    ]


def get_extractor(name: str) -> Extractor:
    """Return the 'typeset' or 'plain' extractor. Raises if it is unavailable instead of falling back to the other."""
    if name == "typeset" and not importlib.util.find_spec("pypdf"):
        raise ValueError(
            "The extractor 'typeset' needs pypdf; 'plain' needs nothing but reads only simple files"
        )
    return {"typeset": typeset_pages, "plain": plain_pages}[name]


def plain_pages(content: bytes) -> list[str]:
    """Extract page text from a simple PDF in which each line is a Windows-1252 string drawn with ``Tj``."""
    if not content.startswith(b"%PDF-") or not content.rstrip().endswith(b"%%EOF"):
        raise ValueError("not a whole PDF file")
    headers, streams = _parse_objects(content)
    catalog = headers[_parse_references(content[content.rfind(b"/Root") :], b"Root")[0]]
    page_texts = []
    for page in _iter_pages(headers, _parse_references(catalog, b"Pages")[0], set()):
        content_stream = b"\n".join(
            _decode_stream(headers[ref], streams[ref])
            for ref in _parse_references(page, b"Contents")
        )
        page_texts.append(_extract_stream_text(content_stream))
    return page_texts


def _parse_objects(content: bytes) -> tuple[dict[int, bytes], dict[int, bytes]]:
    """Index dictionaries and streams by object number. Streams may contain PDF keywords, so skip them by length."""
    headers, streams, position = {}, {}, 0
    while match := _OBJECT.search(content, position):
        object_number = int(match[1])
        position = match.end()
        headers[object_number] = match[2]
        length_match = match[3] and re.search(rb"/Length\s+(\d+)", match[2])
        if length_match and _STREAM_END.match(
            content, end := position + int(length_match[1])
        ):
            streams[object_number], position = content[position:end], end
    return headers, streams


def _parse_references(header: bytes, key: bytes) -> list[int]:
    """Return the object numbers referenced by a dictionary entry."""
    match = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|" + _OBJECT_REF + rb")", header)
    if not match:
        raise ValueError(f"no /{key.decode()} entry")
    return [int(object_number) for object_number in re.findall(_OBJECT_REF, match[1])]


def _iter_pages(
    headers: dict[int, bytes], node: int, visited: set[int]
) -> Iterator[bytes]:
    if b"/Kids" not in headers[node]:
        yield headers[node]
        return
    if node in visited:
        raise ValueError("the page tree loops")
    visited.add(node)
    for child in _parse_references(headers[node], b"Kids"):
        yield from _iter_pages(headers, child, visited)


def _decode_stream(header: bytes, stream: bytes) -> bytes:
    return zlib.decompress(stream) if b"/Filter" in header else stream


def _extract_stream_text(content_stream: bytes) -> str:
    lines, position = [], 0
    while token := _TOKEN.search(content_stream, position):
        (line, show_operator, is_nested, unsupported_operator), position = (
            token.groups(),
            token.end(),
        )
        if unsupported_operator:
            raise ValueError("typeset text needs a full extractor")
        if is_nested:
            end = _find_string_end(content_stream, token.start())
            line = content_stream[position : end - 1]
            show_operator = _SHOW_TEXT_OPERATOR.match(content_stream, end)
            position = show_operator.end() if show_operator else end
        if show_operator:
            lines.append(line)
    return _ESCAPE.sub(_unescape, b"\n".join(lines)).decode("cp1252")


def _find_string_end(content_stream: bytes, start: int) -> int:
    depth = 0
    for bracket in _BRACKET.finditer(content_stream, start):
        depth += {b"(": 1, b")": -1}.get(bracket[0], 0)
        if not depth:
            return bracket.end()
    raise ValueError("a string never ends")


def _unescape(escape: re.Match[bytes]) -> bytes:
    octal, char = escape.groups(b"")
    return bytes([int(octal, 8) % 256]) if octal else _CONTROL_ESCAPES.get(char, char)
