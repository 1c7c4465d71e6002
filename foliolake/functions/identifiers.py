"""Build and parse ids, URLs and storage keys."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults for searches that omit the keyword or result limit.
DEFAULT_KEYWORD = "LLM observability"
DEFAULT_MAX_RESULTS = 3

# Default paper catalog endpoints.
SEARCH_ENDPOINT = "http://preprints.example/api/query"
DOWNLOAD_ENDPOINT = "https://preprints.example/pdf"

# Raw files are stored at <RAW_FOLDER>/<DATE_PARTITION_PREFIX><YYYY-MM-DD>/<paper id>.pdf.
RAW_FOLDER = "bronze/arxiv_papers"
DATE_PARTITION_PREFIX = "ingestion_date="

_DATE_PATTERN = "([0-9]{4}-[0-9]{2}-[0-9]{2})"
_RAW_KEY_PATTERN = (
    rf"(?s)\A{re.escape(RAW_FOLDER)}/{DATE_PARTITION_PREFIX}{_DATE_PATTERN}/(.*)\.pdf\z"
)

# Replacements that convert Spark's HTML form encoding to percent-encoding.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def resolve_search_keyword(keyword: Column) -> Column:
    """Return the search keyword, falling back to the default if it is null."""
    return F.coalesce(keyword, F.lit(DEFAULT_KEYWORD))


def build_search_url(
    keyword: Column, max_results: Column, endpoint: str = SEARCH_ENDPOINT
) -> Column:
    """Build the URL that searches all fields for the keyword as a phrase."""
    query = F.url_encode(
        F.concat(F.lit('all:"'), resolve_search_keyword(keyword), F.lit('"'))
    )
    for form_encoded, percent_encoded in _FORM_TO_PERCENT.items():
        query = F.replace(query, F.lit(form_encoded), F.lit(percent_encoded))
    limit = F.coalesce(max_results, F.lit(DEFAULT_MAX_RESULTS)).cast("string")
    return F.concat(
        F.lit(f"{endpoint}?search_query="), query, F.lit("&max_results="), limit
    )


def normalize_paper_id(id_url: Column, suffix_only: bool = False) -> Column:
    """Extract the unversioned paper id from a feed entry's id.

    The lake's ids are truncated at the first 'v', which mangles archive names that contain one. With
    ``suffix_only``, only a version suffix such as 'v2' is removed.
    """
    versioned_id = F.substring_index(id_url, "/abs/", -1)
    if suffix_only:
        return F.regexp_replace(versioned_id, r"v[0-9]+\z", "")
    return F.substring_index(versioned_id, "v", 1)


def extract_paper_version(id_url: Column) -> Column:
    """Extract the trailing version number from a feed entry's id; null if missing or longer than nine digits."""
    return F.nullif(F.regexp_extract(id_url, r"v([0-9]{1,9})\z", 1), F.lit("")).cast(
        "int"
    )


def download_url(paper_id: Column, endpoint: str = DOWNLOAD_ENDPOINT) -> Column:
    """Build the URL of a paper's PDF."""
    return F.concat(F.lit(f"{endpoint}/"), paper_id, F.lit(".pdf"))


def landing_key(paper_id: Column, ingestion_date: Column) -> Column:
    """Build the date-partitioned storage key of a paper's raw file, relative to the lake root."""
    partition_path = F.concat(
        F.lit(f"{RAW_FOLDER}/{DATE_PARTITION_PREFIX}"), ingestion_date.cast("string")
    )
    return F.concat(partition_path, F.lit("/"), paper_id, F.lit(".pdf"))


def extract_partition_date_string(key: Column) -> Column:
    """Extract the YYYY-MM-DD string after a key's first date partition prefix; null if there is no match."""
    return F.nullif(
        F.regexp_extract(
            key, rf"(?s)\A(?>.*?{DATE_PARTITION_PREFIX}){_DATE_PATTERN}", 1
        ),
        F.lit(""),
    )


def extract_partition_date(key: Column) -> Column:
    """Parse the date after a key's first date partition prefix; null if missing or invalid."""
    partition_date = extract_partition_date_string(key).try_cast("date")
    return F.when(F.year(partition_date) > 0, partition_date)


def is_landing_key(key: Column) -> Column:
    """Return whether the key matches the `landing_key` format and has a valid date."""
    return key.rlike(_RAW_KEY_PATTERN) & extract_partition_date(key).isNotNull()


def extract_paper_id_from_key(key: Column) -> Column:
    """Extract the paper id from a landing key. The id may contain slashes."""
    return F.regexp_extract(key, _RAW_KEY_PATTERN, 2)


def is_canonical_path(key: Column) -> Column:
    """Return whether the path has no '', '.' or '..' segments that a file system would normalize."""
    return ~key.rlike(r"(?:\A|/)\.{0,2}(?:/|\z)")


def row_digest(*values: Column) -> Column:
    """Return a SHA-256 hex digest of strings or numbers, preserving value boundaries and distinguishing null from ''."""
    return F.sha2(F.to_json(F.array(*(value.cast("string") for value in values))), 256)


def event_id(instant: Column, *unique_by: Column) -> Column:
    """Build an audit event id from a timestamp. Ids in the same second collide unless ``unique_by`` differs."""
    base_id = F.concat(F.lit("evt_"), F.unix_seconds(instant).cast("string"))
    return add_hash_suffix(base_id, *unique_by) if unique_by else base_id


def add_hash_suffix(base_id: Column, *unique_by: Column) -> Column:
    """Append a deterministic 128-bit hash of the ``unique_by`` values to the id."""
    return F.concat(base_id, F.lit("_"), F.substring(row_digest(*unique_by), 1, 32))


def chunk_id(
    paper_id: Column, chunk_index: Column, chunk_text: Column, hash_length: int = 12
) -> Column:
    """Build a chunk id from a content hash, so it is stable across task retries. It is not a unique key."""
    content = F.concat_ws(":", paper_id, chunk_index.cast("string"), chunk_text)
    return F.concat(F.lit("chk_"), F.substring(F.sha2(content, 256), 1, hash_length))
