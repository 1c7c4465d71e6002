"""Fetch feeds for keyword searches and extract the papers they list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.functions.identifiers import (
    download_url,
    normalize_paper_id,
    extract_paper_version,
    build_search_url,
)
from foliolake.functions.text import clean_title
from foliolake.operators.retry import SEARCH_RETRY
from foliolake.sources import atom
from foliolake.sources.services import Catalog, Decoder, build_recorded_search_service

# Error codes produced by `explode_feed_outcomes`.
BAD_ENTRY = "bad_entry"
SEARCH_FAILED = "search_failed"
NO_ENTRIES = "no_entries"


def _ask(searches_df: DataFrame, catalog: Catalog, decoder: Decoder) -> DataFrame:
    url = build_search_url(
        F.col("keyword"), F.col("max_results"), catalog.search_endpoint
    )
    return catalog.search.get(
        searches_df.withColumn("url", url), catalog.search_retry, decoder
    )


def fetch_feed_text(searches_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Fetch each search's feed as text, retrying on failed requests and malformed XML."""
    return _ask(searches_df, catalog, atom.FEED_TEXT).select(
        "search_id",
        "url",
        "attempts",
        F.col("body").isNotNull().alias("answered"),
        F.col("body").alias("feed_xml"),
    )


def fetch_feeds(
    searches_df: DataFrame, catalog: Catalog, decoder: Decoder = atom.FEED_ENTRIES
) -> DataFrame:
    """Fetch each search's feed and add its parsed ``entries``, or null if the search failed."""
    return _ask(searches_df, catalog, decoder).select(
        *searches_df.columns, F.col("body").alias("entries")
    )


def parse_recorded_feeds(
    responses_df: DataFrame, decoder: Decoder = atom.FEED_ENTRIES
) -> DataFrame:
    """Return search_id and ``entries`` for each successful search in a table of recorded responses."""
    decoded_df = build_recorded_search_service(responses_df).answers(
        SEARCH_RETRY, decoder
    )
    return decoded_df.filter(F.col("body").isNotNull()).select(
        "search_id", F.col("body").alias("entries")
    )


def explode_feed_outcomes(
    feeds_df: DataFrame, catalog: Catalog = Catalog()
) -> DataFrame:
    """Return one row per entry, plus one row with a null entry_index for each failed or empty search.

    Adds entry_index and error. Rows without an error also get paper_id, full_id (the id with only its
    version removed), title, subject and download_url.
    """
    passthrough_cols = [name for name in feeds_df.columns if name != "entries"]
    entries_df = feeds_df.select(
        *passthrough_cols,
        F.col("entries").isNotNull().alias("answered"),
        F.posexplode_outer("entries").alias("entry_index", "entry"),
    )
    is_valid = (F.col("entry.id") != "") & (F.col("entry.title") != "")
    error = (
        F.when(is_valid, None)
        .when(F.col("entry_index").isNotNull(), BAD_ENTRY)
        .when(F.col("answered"), NO_ENTRIES)
        .otherwise(SEARCH_FAILED)
    )
    entry = F.when(is_valid, F.col("entry"))
    paper_id = normalize_paper_id(entry["id"], suffix_only=catalog.full_ids)
    return entries_df.select(
        *passthrough_cols,
        "entry_index",
        paper_id.alias("paper_id"),
        normalize_paper_id(entry["id"], suffix_only=True).alias("full_id"),
        clean_title(entry["title"]).alias("title"),
        entry["subject"].alias("subject"),
        download_url(paper_id, catalog.download_endpoint).alias("download_url"),
        error.alias("error"),
    )


def explode_feed_entries(
    feeds_df: DataFrame, catalog: Catalog = Catalog()
) -> DataFrame:
    """Return one row per entry in feed order. Entries missing an id or title get the error 'bad_entry'."""
    return explode_feed_outcomes(feeds_df, catalog).filter(
        F.col("entry_index").isNotNull()
    )


def get_discovered_papers(
    feeds_df: DataFrame, catalog: Catalog = Catalog()
) -> DataFrame:
    """Return the valid feed entries, including duplicates."""
    return explode_feed_outcomes(feeds_df, catalog).filter(F.col("error").isNull())


def get_latest_titles(feeds_df: DataFrame) -> DataFrame:
    """Return each paper's title from its first entry in the most recent search, ignoring blank titles."""
    recency = F.struct("requested_at", "search_id", -F.col("entry_index"))
    titled_df = get_discovered_papers(feeds_df).filter(F.col("title") != "")
    return titled_df.groupBy("paper_id").agg(F.max_by("title", recency).alias("title"))


def get_most_common_subjects(feeds_df: DataFrame) -> DataFrame:
    """Return each paper's most frequent subject (an entry's first category). Ties go to the smallest value."""
    counts_df = (
        get_discovered_papers(feeds_df)
        .filter(F.col("subject").isNotNull())
        .groupBy("paper_id", "subject")
        .count()
    )
    top_subject = F.min_by("subject", F.struct(-F.col("count"), "subject"))
    return counts_df.groupBy("paper_id").agg(top_subject.alias("subject"))


def get_paper_descriptions(feeds_df: DataFrame) -> DataFrame:
    """Return the latest version's metadata and the ``entries`` count per full id in `atom.FEED_DESCRIPTIONS` feeds.

    Ties within that version are broken by highest search_id, then lowest entry_index.
    """
    entries_df = feeds_df.select(
        "search_id", F.posexplode("entries").alias("entry_index", "entry")
    )
    valid_df = entries_df.filter(
        (F.col("entry.id") != "") & (F.col("entry.title") != "")
    )
    entry_id = F.col("entry.id")
    latest_entry = F.max_by(
        "entry",
        F.struct(extract_paper_version(entry_id), "search_id", -F.col("entry_index")),
    )
    by_paper = valid_df.groupBy(
        normalize_paper_id(entry_id, suffix_only=True).alias("full_id")
    )
    return by_paper.agg(
        latest_entry.alias("entry"), F.count("*").alias("entries")
    ).select(
        "full_id",
        normalize_paper_id(entry_id).alias("paper_id"),
        extract_paper_version(entry_id).alias("version"),
        clean_title(F.col("entry.title")).alias("title"),
        clean_title(F.col("entry.summary")).alias("abstract"),
        F.transform(F.array_compact("entry.authors"), clean_title).alias("authors"),
        F.array_compact("entry.categories").alias("categories"),
        "entries",
    )
