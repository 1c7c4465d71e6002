"""Atom feed parsers.

Spark's XML functions ignore namespaces and accept truncated documents, so this module uses Python's parser.
"""

from xml.etree import ElementTree

from foliolake.sources.services import Decoder

_ATOM = "{http://www.w3.org/2005/Atom}"


def _parse_xml_root(body: bytes | str) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(body)
    except (ElementTree.ParseError, LookupError, ValueError):
        return None


def read_text(body: bytes | str) -> str | None:
    """Return the body as text, or None if it is malformed XML. The body need not be an Atom feed."""
    root = _parse_xml_root(body)
    if root is None or isinstance(body, str):
        return None if root is None else body
    try:
        return body.decode()
    except UnicodeDecodeError:
        return ElementTree.tostring(root, encoding="unicode")


def read_entries(
    body: bytes | str,
) -> list[tuple[str | None, str | None, str | None]] | None:
    """Return the ID, title and first category of each top-level entry, or None if the XML is malformed."""
    root = _parse_xml_root(body)
    if root is None:
        return None
    return [
        (
            entry.findtext(f"{_ATOM}id"),
            entry.findtext(f"{_ATOM}title"),
            next(
                (
                    category.get("term")
                    for category in entry.findall(f"{_ATOM}category")
                ),
                None,
            ),
        )
        for entry in root.findall(f"{_ATOM}entry")
    ]


def read_descriptions(body: bytes | str) -> list[tuple] | None:
    """Return each top-level entry's ID, title, summary, authors and categories, or None if the XML is malformed."""
    root = _parse_xml_root(body)
    if root is None:
        return None
    return [
        (
            *(entry.findtext(f"{_ATOM}{tag}") for tag in ("id", "title", "summary")),
            [
                author.findtext(f"{_ATOM}name")
                for author in entry.findall(f"{_ATOM}author")
            ],
            [category.get("term") for category in entry.findall(f"{_ATOM}category")],
        )
        for entry in root.findall(f"{_ATOM}entry")
    ]


FEED_TEXT = Decoder(read_text, "string")
FEED_ENTRIES = Decoder(
    read_entries, "array<struct<id: string, title: string, subject: string>>"
)
FEED_DESCRIPTIONS = Decoder(
    read_descriptions,
    "array<struct<id: string, title: string, summary: string, authors: array<string>, categories: array<string>>>",
)
