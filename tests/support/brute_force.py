"""Brute-force, in-memory reference implementations of the jobs, independent of the library code."""

import codecs
import hashlib
import re
import zlib
from collections import defaultdict
from itertools import combinations, takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np
import pyarrow.parquet as pq

from tests.support.builders import ATOM_NAMESPACE, PLACEHOLDER_TITLE, pdf_url, raw_key


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def max_row_by(rows, *columns):
    """Return the maximum row ordered by the given columns, with nulls sorting lowest."""
    return max(
        rows,
        key=lambda row: [
            (0,) if row[name] is None else (1, row[name]) for name in columns
        ],
    )


def get_latest_papers(papers):
    sort_columns = ("processed_timestamp", "full_text", "title", "abstract")
    return [
        max_row_by(rows, *sort_columns)
        for rows in group_by(papers, "paper_id").values()
    ]


def chunks(text, size=200, overlap=40):
    remaining_words = (text or "").split()
    chunk_texts = []
    while remaining_words:
        chunk_texts.append(" ".join(remaining_words[:size]))
        remaining_words = (
            remaining_words[size - overlap :] if len(remaining_words) > size else []
        )
    return chunk_texts


def hash_embedding(text):
    return [(byte - 128) / 128 for byte in hashlib.sha256(text.encode()).digest()]


def gold_rows(papers):
    """Return (paper_id, title, chunk_index, chunk_text, vector_string) for each chunk of the silver rows."""
    return [
        (
            paper["paper_id"],
            paper["title"],
            index,
            text,
            ",".join(map(repr, hash_embedding(text))),
        )
        for paper in papers
        for index, text in enumerate(chunks(paper["full_text"]))
    ]


def _parse_xml(body):
    try:
        return minidom.parseString(body or "").documentElement
    except ExpatError:
        return None


def get_first_valid_responses(data_dir):
    """Return the first valid response for each search ID."""
    valid_responses = [
        response
        for response in table(data_dir, "feed_replies")
        if 1 <= response["attempt"] <= 4
        and response["status_code"] == 200
        and _parse_xml(response["body"])
    ]
    return {
        key: min(rows, key=lambda row: row["attempt"])
        for key, rows in group_by(valid_responses, "search_id").items()
    }


def _find_children(node, name):
    return [
        child
        for child in node.childNodes
        if (child.namespaceURI, child.localName) == (ATOM_NAMESPACE, name)
    ]


def _get_leading_text(node, name):
    parts = [
        part for child in _find_children(node, name)[:1] for part in child.childNodes
    ]
    return "".join(
        part.data
        for part in takewhile(lambda part: part.nodeType != part.ELEMENT_NODE, parts)
    )


def entries(data_dir):
    """Return one dict per feed entry, with paper_id set to None for invalid entries."""
    records = []
    for search_id, response in get_first_valid_responses(data_dir).items():
        for index, node in enumerate(
            _find_children(_parse_xml(response["body"]), "entry")
        ):
            link = _get_leading_text(node, "id")
            title = _get_leading_text(node, "title")
            row = {
                "search_id": search_id,
                "entry_index": index,
                "paper_id": None,
                "title": None,
            }
            if link and title:
                versioned_id = link.rpartition("/abs/")[2]
                terms = [
                    category.attributes.get("term")
                    for category in _find_children(node, "category")
                ]
                row["paper_id"] = versioned_id.partition("v")[0]
                row["full_id"] = re.sub(r"v[0-9]+\Z", "", versioned_id)
                row["title"] = " ".join(title.strip().split("\n"))
                row["subject"] = terms[0].value if terms and terms[0] else None
                row["node"], row["version"] = (
                    node,
                    versioned_id[len(row["full_id"]) + 1 :],
                )
            records.append(row)
    return records


def build_catalogue(data_dir):
    def get_clean_text(node, name):
        return (
            _get_leading_text(node, name).strip().replace("\n", " ")
            if _find_children(node, name)
            else None
        )

    def parse_version(row):
        return int(row["version"]) if 0 < len(row["version"]) <= 9 else -1

    for full_id, paper_entries in group_by(
        [row for row in entries(data_dir) if "node" in row], "full_id"
    ).items():
        row = max(
            paper_entries,
            key=lambda row: (parse_version(row), row["search_id"], -row["entry_index"]),
        )
        authors = [
            get_clean_text(author, "name")
            for author in _find_children(row["node"], "author")
            if _find_children(author, "name")
        ]
        terms = [
            category.getAttribute("term")
            for category in _find_children(row["node"], "category")
            if category.hasAttribute("term")
        ]
        version = None if parse_version(row) < 0 else parse_version(row)
        yield full_id, row["paper_id"], version, row["title"], get_clean_text(
            row["node"], "summary"
        ), authors, terms, len(paper_entries)


def searches(data_dir):
    rows = table(data_dir, "searches")
    return [
        {
            **row,
            "keyword": (
                "LLM observability" if row["keyword"] is None else row["keyword"]
            ),
        }
        for row in rows
    ]


def get_search_results(data_dir):
    """Inner join valid feed entries to searches on search_id."""
    searches_by_id = {search["search_id"]: search for search in searches(data_dir)}
    valid_entries = [row for row in entries(data_dir) if row["paper_id"] is not None]
    return [
        {**row, **searches_by_id[row["search_id"]]}
        for row in valid_entries
        if row["search_id"] in searches_by_id
    ]


def get_ingested_ids(data_dir):
    return {
        row["paper_id"]
        for row in table(data_dir, "processing_events")
        if row["status"] == "INGESTED"
    }


class FakeDownloadHost:
    """A download host that replays a snapshot's recorded PDF responses."""

    def __init__(self, data_dir):
        self.replies = {
            (row["url"], row["attempt"]): row for row in table(data_dir, "pdf_replies")
        }

    def download(self, paper_id):
        """Return (attempt count, status code, content). Content is None if every attempt fails."""
        for attempt in (1, 2, 3, 4):
            response = self.replies.get(
                (pdf_url(paper_id), attempt), {"status_code": None}
            )
            if response["status_code"] == 200:
                return attempt, 200, response["content"] or b""
        return 4, response["status_code"] or 0, None

    def land(self, paper_id, day):
        """Return the audit event's (storage_path, status). Keys with path traversal get the status 'FAILED'."""
        _, status_code, content = self.download(paper_id)
        if ".." in raw_key(paper_id, day).split("/"):
            return "", "FAILED"
        if content is None:
            return (
                "",
                f"FAILED: Failed to download PDF from {pdf_url(paper_id)}, status code: {status_code}",
            )
        return raw_key(paper_id, day), "INGESTED"


def pages(content):
    """Extract page texts from a simple PDF using its cross-reference table. Return None if it is unreadable."""
    if not (content.startswith(b"%PDF-") and content.rstrip().endswith(b"%%EOF")):
        return None
    offsets = [
        int(offset)
        for offset in re.findall(
            rb"(\d{10}) \d{5} [nf]", content[int(content.split()[-2]) :]
        )
    ]
    texts = []
    for page_ref in re.search(rb"/Kids \[(.*?)\]", content)[1].split()[::3]:
        contents_ref = int(
            re.search(rb"/Contents (\d+)", content[offsets[int(page_ref)] :])[1]
        )
        header, _, rest = content[offsets[contents_ref] :].partition(b"stream\n")
        stream = rest[: int(re.search(rb"/Length (\d+)", header)[1])]
        try:
            lines = (
                zlib.decompress(stream) if b"FlateDecode" in header else stream
            ).split(b"\n")
        except zlib.error:
            return None
        text_lines = [
            re.sub(rb"(\\\\)|\\([()])", rb"\1\2", line[1:-4])
            for line in lines
            if line.endswith(b") Tj")
        ]
        texts.append(
            b"\n".join(codecs.escape_decode(line)[0] for line in text_lines).decode(
                "cp1252"
            )
        )
    return texts


def extract_silver_row(paper_id, content):
    """Return the silver row for a work item, or its rejection reason."""
    if paper_id is None:
        return "no_paper_id"
    if content is None:
        return "missing_file"
    if pages(content) is None:
        return "unreadable"
    text = "\n".join(filter(None, pages(content))).strip()
    if not text:
        return "empty_text"
    abstract = f"{text[:200]}..." if text[200:] else ""
    return {
        "paper_id": paper_id,
        "title": PLACEHOLDER_TITLE,
        "abstract": abstract,
        "full_text": text,
    }


def components(nodes, edges):
    """Map each node to its connected component, including the node itself."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_similarity_components(sets):
    """Return connected components, linking sets with at least two shared items and Jaccard similarity >= 1/3."""
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    return components(
        sets,
        [
            (a, b)
            for a, b, overlap in pairs
            if overlap >= 2 and 3 * overlap >= len(sets[a] | sets[b])
        ],
    )


def l2_normalize(vector):
    scaled = np.array(vector) / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)


def get_chunk_vectors(data_dir):
    """Map each (paper_id, chunk_index) to the unit vector of its latest row, skipping invalid vectors."""
    vectors = {}
    rows_by_chunk = group_by(
        table(data_dir, "paper_embeddings"),
        lambda row: (row["paper_id"], row["chunk_index"]),
    )
    for chunk_key, rows in rows_by_chunk.items():
        latest_row = max_row_by(
            rows, "created_at", "chunk_id", "chunk_text", "vector_string"
        )
        tokens = (latest_row["vector_string"] or "").split(",")
        if len(tokens) == 32 and all(
            re.fullmatch(r"-?\d+(\.\d+)?([eE][+-]?\d+)?", token, re.ASCII)
            for token in tokens
        ):
            values = np.array([float(token) for token in tokens])
            if np.isfinite(values).all() and values.any():
                vectors[chunk_key] = l2_normalize(values)
    return vectors


def paper_vectors(data_dir):
    """Mean-pool valid chunk vectors into one (paper_id, chunks, cohesion, embedding) tuple per paper."""
    pooled = []
    for paper_id, items in group_by(
        get_chunk_vectors(data_dir).items(), lambda item: item[0][0]
    ).items():
        mean = np.mean([vector for _, vector in items], axis=0)
        norm = float(np.linalg.norm(mean))
        pooled.append(
            (
                paper_id,
                len(items),
                norm,
                (mean / norm).tolist() if norm >= 1e-9 else None,
            )
        )
    return pooled
