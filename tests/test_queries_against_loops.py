"""Compare named queries with plain Python reference implementations.

These queries have no SQL equivalent because they parse XML or PDF, or leave an output value unspecified.
"""

import hashlib
import math
import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import combinations
from urllib.parse import quote

from foliolake.plans import (
    SNAPSHOT_TIME,
    bronze,
    gold,
    reports,
    silver,
    sql,
    steps,
    streams,
    upkeep,
)
from tests.support import brute_force as slow
from tests.support.builders import PLACEHOLDER_TITLE, pdf_url
from tests.support.compare import assert_same_rows, collect_records, rows, run_sql

TEXT_COLUMNS = ("paper_id", "title", "abstract", "full_text")
CHUNK_COLUMNS = ("paper_id", "title", "chunk_index", "chunk_text", "vector_string")


def select_columns(records, *columns):
    return [tuple(row[name] for name in columns) for row in records]


def collect_audit_rows(df):
    """Collect audit rows, normalizing the free-form error for path traversal keys to 'FAILED'."""
    records = collect_records(df)
    for row in records:
        if ".." in row["paper_id"].split("/")[:-1]:
            row["status"] = row["status"].split(":")[0]
    return select_columns(records, *df.columns)


def get_valid_entries(data_dir):
    return [row for row in slow.entries(data_dir) if row["paper_id"] is not None]


def assert_recent_timestamps(df, column):
    for (timestamp,) in rows(df.select(column).distinct()):
        assert timedelta(0) <= datetime.now(UTC) - timestamp < timedelta(minutes=10)


def assert_gold_rows(df, papers):
    assert df.columns == ["chunk_id", *CHUNK_COLUMNS, "created_at"]
    assert_same_rows(rows(df, *CHUNK_COLUMNS), slow.gold_rows(papers))
    assert all(
        re.fullmatch("chk_[0-9a-f]{12}", chunk_id)
        for (chunk_id,) in rows(df, "chunk_id")
    )
    assert_recent_timestamps(df, "created_at")


class TestFeeds:
    def test_feed_search(self, spark, data_dir):
        responses = slow.get_first_valid_responses(data_dir)
        expected = []
        for search in slow.searches(data_dir):
            max_results = 3 if search["max_results"] is None else search["max_results"]
            query = quote(f'all:"{search["keyword"]}"')
            url = f"http://preprints.example/api/query?search_query={query}&max_results={max_results}"
            response = responses.get(search["search_id"], {"attempt": 4, "body": None})
            expected.append(
                (
                    search["search_id"],
                    url,
                    response["attempt"],
                    response["body"] is not None,
                    response["body"],
                )
            )
        assert_same_rows(rows(bronze.feed_search(spark, data_dir)), expected)

    def test_feed_entries(self, spark, data_dir):
        expected = [
            (
                (*row, None, "bad_entry")
                if row[2] is None
                else (*row, pdf_url(row[2]), None)
            )
            for row in select_columns(
                slow.entries(data_dir), "search_id", "entry_index", "paper_id", "title"
            )
        ]
        assert_same_rows(rows(bronze.feed_entries(spark, data_dir)), expected)

    def test_normalizes_ids_and_titles(self, spark, data_dir):
        entries = get_valid_entries(data_dir)
        ids_df = steps.normalize_paper_id(spark, data_dir)
        assert_same_rows(rows(ids_df), select_columns(entries, *ids_df.columns))
        assert_same_rows(
            rows(steps.clean_title(spark, data_dir)),
            set(select_columns(entries, "paper_id", "title")),
        )

    def test_paper_id_repair(self, spark, data_dir):
        pair_counts = Counter(
            pair
            for pair in select_columns(
                get_valid_entries(data_dir), "paper_id", "full_id"
            )
            if pair[0] != pair[1]
        )
        full_id_counts = Counter(stored_id for stored_id, _ in pair_counts)
        event_counts = Counter(
            row["paper_id"] for row in slow.table(data_dir, "processing_events")
        )
        expected = [
            (stored_id, full_id, n, full_id_counts[stored_id], event_counts[stored_id])
            for (stored_id, full_id), n in pair_counts.items()
        ]
        assert_same_rows(rows(reports.paper_id_repair(spark, data_dir)), expected)

    def test_title_backfill(self, spark, data_dir):
        titled_entries = [
            row for row in slow.get_search_results(data_dir) if row["title"]
        ]
        titled_entries.sort(
            key=lambda row: (row["requested_at"], row["search_id"], -row["entry_index"])
        )
        titles = dict(select_columns(titled_entries, "paper_id", "title"))
        update_counts = Counter(
            (layer, row["paper_id"], titles[row["paper_id"]])
            for layer, table_name in (
                ("silver", "papers"),
                ("gold", "paper_embeddings"),
            )
            for row in slow.table(data_dir, table_name)
            if row["title"] in (None, PLACEHOLDER_TITLE) and row["paper_id"] in titles
        )
        assert_same_rows(
            rows(upkeep.title_backfill(spark, data_dir)),
            [(*key, n) for key, n in update_counts.items()],
        )


class TestDownloads:
    def test_document_fetch(self, spark, data_dir):
        host = slow.FakeDownloadHost(data_dir)
        expected = []
        for paper_id in {row["paper_id"] for row in get_valid_entries(data_dir)}:
            attempts, status_code, content = host.download(paper_id)
            if content is None:
                outcome = (
                    None,
                    None,
                    f"Failed to download PDF from {pdf_url(paper_id)}, status code: {status_code}",
                )
            else:
                outcome = len(content), hashlib.sha256(content).hexdigest(), None
            expected.append((pdf_url(paper_id), attempts, status_code, *outcome))
        assert_same_rows(rows(bronze.document_fetch(spark, data_dir)), expected)

    def test_bronze_ingest(self, spark, data_dir):
        host = slow.FakeDownloadHost(data_dir)
        entries = select_columns(
            slow.get_search_results(data_dir),
            "search_id",
            "entry_index",
            "paper_id",
            "requested_at",
        )
        expected = [
            (
                search_id,
                index,
                f"evt_{math.floor(requested_at.timestamp())}",
                paper_id,
                *host.land(paper_id, requested_at.date()),
                requested_at,
            )
            for search_id, index, paper_id, requested_at in entries
        ]
        assert_same_rows(
            collect_audit_rows(bronze.bronze_ingest(spark, data_dir)), expected
        )

    def test_bronze_ingest_new_only(self, spark, data_dir):
        host = slow.FakeDownloadHost(data_dir)
        ingested_ids = slow.get_ingested_ids(data_dir)
        expected = []
        for paper_id, entries in slow.group_by(
            slow.get_search_results(data_dir), "paper_id"
        ).items():
            if paper_id not in ingested_ids:
                requested_at, search_id = min(
                    select_columns(entries, "requested_at", "search_id")
                )
                expected.append(
                    (
                        paper_id,
                        search_id,
                        *host.land(paper_id, requested_at.date()),
                        requested_at,
                        len(entries),
                    )
                )
        assert_same_rows(
            collect_audit_rows(bronze.bronze_ingest_new_only(spark, data_dir)), expected
        )

    def test_bronze_retry_failed(self, spark, data_dir):
        host = slow.FakeDownloadHost(data_dir)
        excluded_ids = slow.get_ingested_ids(data_dir) | {None}
        events = slow.table(data_dir, "processing_events")
        failure_counts = Counter(
            row["paper_id"]
            for row in events
            if (row["status"] or "").startswith("FAILED")
        )
        expected = [
            (
                paper_id,
                count,
                host.download(paper_id)[0],
                *host.land(paper_id, "2026-03-01"),
            )
            for paper_id, count in failure_counts.items()
            if paper_id not in excluded_ids
        ]
        assert_same_rows(
            collect_audit_rows(bronze.bronze_retry_failed(spark, data_dir)), expected
        )

    def test_raw_landing_audit_events(self, spark, data_dir):
        host = slow.FakeDownloadHost(data_dir)
        paper_ids = {row["paper_id"] for row in get_valid_entries(data_dir)}
        expected = [
            (
                "evt_1772323200",
                paper_id,
                *host.land(paper_id, "2026-03-01"),
                SNAPSHOT_TIME,
            )
            for paper_id in paper_ids
        ]
        assert_same_rows(
            collect_audit_rows(steps.audit_events(spark, data_dir)), expected
        )


class TestExtraction:
    @staticmethod
    def outcomes(data_dir, path_substring=""):
        """Return (event, silver row or reject reason) for each ingested event whose path contains `path_substring`."""
        files = dict(
            select_columns(
                slow.table(data_dir, "bronze_files"), "storage_path", "content"
            )
        )
        return [
            (
                event,
                slow.extract_silver_row(
                    event["paper_id"], files.get(event["storage_path"])
                ),
            )
            for event in slow.table(data_dir, "processing_events")
            if event["status"] == "INGESTED"
            and path_substring in (event["storage_path"] or "")
        ]

    def texts(self, data_dir, path_substring=""):
        return [
            event | outcome
            for event, outcome in self.outcomes(data_dir, path_substring)
            if isinstance(outcome, dict)
        ]

    def test_pdf_pages(self, spark, data_dir):
        expected = []
        for path, content in select_columns(
            slow.table(data_dir, "bronze_files"), "storage_path", "content"
        ):
            pages = slow.pages(content)
            error_rows = [(path, -1, None, "unreadable")]
            expected += (
                error_rows
                if pages is None
                else [(path, *page, None) for page in enumerate(pages)]
            )
        assert_same_rows(rows(silver.pdf_pages(spark, data_dir)), expected)

    def test_attempts_per_file(self, spark, data_dir):
        parsed_files = [
            (row["storage_path"], slow.pages(row["content"]))
            for row in slow.table(data_dir, "bronze_files")
        ]
        expected = [
            (path, 3, None, True) if pages is None else (path, 1, len(pages), False)
            for path, pages in parsed_files
        ]
        actual = rows(steps.retry_isolate(spark, data_dir))
        assert_same_rows([(*row[:3], row[3] is not None) for row in actual], expected)

    def test_silver_extract_day(self, spark, data_dir):
        result_df = silver.silver_extract_day(spark, data_dir)
        expected = self.texts(data_dir, "ingestion_date=2026-02-28")
        assert_same_rows(
            rows(result_df, *TEXT_COLUMNS), select_columns(expected, *TEXT_COLUMNS)
        )
        assert_recent_timestamps(result_df, "processed_timestamp")

    def test_silver_rejects(self, spark, data_dir):
        expected = [
            (event["event_id"], event["paper_id"], event["storage_path"], reason)
            for event, reason in self.outcomes(data_dir, "ingestion_date=2026-02-28")
            if isinstance(reason, str)
        ]
        assert_same_rows(rows(silver.silver_rejects(spark, data_dir)), expected)

    def test_typeset_extraction_preserves_words_in_simple_pdfs(self, spark, data_dir):
        text_by_path = dict(
            rows(
                silver.typeset_pdf_extraction(spark, data_dir),
                "storage_path",
                "full_text",
            )
        )
        for path, text in select_columns(
            self.texts(data_dir, "ingestion_date="), "storage_path", "full_text"
        ):
            assert text_by_path[path].split() == text.split()

    def test_silver_backfill(self, spark, data_dir):
        existing_ids = {row["paper_id"] for row in slow.table(data_dir, "papers")}
        missing_papers = slow.group_by(
            [
                row
                for row in self.texts(data_dir)
                if row["paper_id"] not in existing_ids
            ],
            "paper_id",
        )
        expected = [
            slow.max_row_by(files, "storage_path") for files in missing_papers.values()
        ]
        columns = (*TEXT_COLUMNS, "storage_path")
        assert_same_rows(
            rows(silver.silver_backfill(spark, data_dir), *columns),
            select_columns(expected, *columns),
        )

    def test_silver_from_audit_stream(self, spark, data_dir):
        result_df = streams.silver_from_audit_stream(spark, data_dir)
        assert_same_rows(
            rows(result_df),
            set(select_columns(self.texts(data_dir), *result_df.columns)),
        )


class TestEmbedding:
    def test_gold_embed_all(self, spark, data_dir):
        assert_gold_rows(
            gold.gold_embed_all(spark, data_dir), slow.table(data_dir, "papers")
        )

    def test_gold_embed_new_only(self, spark, data_dir):
        embedded_ids = {
            row["paper_id"] for row in slow.table(data_dir, "paper_embeddings")
        }
        latest_papers = slow.get_latest_papers(slow.table(data_dir, "papers"))
        assert_gold_rows(
            gold.gold_embed_new_only(spark, data_dir),
            [p for p in latest_papers if p["paper_id"] not in embedded_ids],
        )

    def test_search_to_vectors(self, spark, data_dir):
        host = slow.FakeDownloadHost(data_dir)
        paper_ids = [row["paper_id"] for row in slow.get_search_results(data_dir)]
        ingested_ids = [
            paper_id
            for paper_id in paper_ids
            if host.land(paper_id, date.min)[1] == "INGESTED"
        ]
        outcomes = [
            slow.extract_silver_row(paper_id, host.download(paper_id)[2])
            for paper_id in ingested_ids
        ]
        assert_gold_rows(
            gold.search_to_vectors(spark, data_dir),
            [outcome for outcome in outcomes if isinstance(outcome, dict)],
        )

    def test_packed_requests(self, spark, data_dir):
        actual = collect_records(gold.packed_requests(spark, data_dir))
        chunks = slow.gold_rows(slow.get_latest_papers(slow.table(data_dir, "papers")))
        assert_same_rows(
            select_columns(actual, "paper_id", "chunk_index"),
            [(row[0], row[2]) for row in chunks],
        )
        assert sorted(select_columns(actual, "request_no", "slot")) == [
            divmod(i, 32) for i in range(len(chunks))
        ]

    def test_vector_string_round_trip(self, spark, data_dir):
        parsed = run_sql(sql.load_sql("gold_vector_migration"), data_dir).to_pylist()
        valid_rows = select_columns(
            [row for row in parsed if not row["problem"]],
            "chunk_id",
            "paper_id",
            "chunk_index",
            "embedding",
        )
        serialized = rows(steps.vector_string(spark, data_dir))
        assert sorted(
            (*key, list(map(float, text.split(",")))) for *key, text in serialized
        ) == sorted(valid_rows)


class TestKeywords:
    @staticmethod
    def papers_by_keyword(data_dir):
        papers = {search["keyword"]: set() for search in slow.searches(data_dir)}
        for row in slow.get_search_results(data_dir):
            papers[row["keyword"]].add(row["paper_id"])
        return papers

    def test_keyword_yield(self, spark, data_dir):
        papers = self.papers_by_keyword(data_dir)
        ingested_ids = slow.get_ingested_ids(data_dir)
        keyword_counts = Counter(
            paper_id for paper_ids in papers.values() for paper_id in paper_ids
        )
        entry_counts = Counter(
            row["keyword"] for row in slow.get_search_results(data_dir)
        )
        responses = slow.get_first_valid_responses(data_dir)
        expected = []
        for keyword, searches in slow.group_by(
            slow.searches(data_dir), "keyword"
        ).items():
            paper_ids, failed_count = papers[keyword], sum(
                search["search_id"] not in responses for search in searches
            )
            exclusive_count = sum(
                keyword_counts[paper_id] == 1 for paper_id in paper_ids
            )
            expected.append(
                (
                    keyword,
                    len(searches),
                    failed_count,
                    entry_counts[keyword],
                    len(paper_ids),
                    len(paper_ids - ingested_ids),
                    exclusive_count,
                )
            )
        assert_same_rows(rows(reports.keyword_yield(spark, data_dir)), expected)

    def test_keyword_overlap(self, spark, data_dir):
        papers = self.papers_by_keyword(data_dir)
        expected = [
            (
                a,
                b,
                len(papers[a] & papers[b]),
                len(papers[a] & papers[b]) / len(papers[a] | papers[b]),
            )
            for a, b in combinations(sorted(papers), 2)
            if papers[a] & papers[b]
        ]
        assert_same_rows(rows(reports.keyword_overlap(spark, data_dir)), expected)

    def test_keyword_groups(self, spark, data_dir):
        papers = self.papers_by_keyword(data_dir)
        expected = [
            (
                keyword,
                min(group),
                len(group),
                len(set().union(*(papers[member] for member in group))),
            )
            for keyword, group in slow.find_similarity_components(papers).items()
        ]
        assert_same_rows(rows(reports.keyword_groups(spark, data_dir)), expected)


class TestFigures:
    def test_run_counts(self, spark, data_dir):
        papers = slow.table(data_dir, "papers")
        counts = Counter(
            {
                ("papers_found", search["keyword"]): 0
                for search in slow.searches(data_dir)
            }
        )
        counts.update(
            ("papers_found", row["keyword"])
            for row in slow.get_search_results(data_dir)
        )
        for event in slow.table(data_dir, "processing_events"):
            ingestion_date = (event["storage_path"] or "").partition("ingestion_date=")[
                2
            ][:10]
            if event["status"] == "INGESTED" and re.fullmatch(
                "[0-9]{4}-[0-9]{2}-[0-9]{2}", ingestion_date
            ):
                counts["papers_selected", ingestion_date] += 1
        counts["papers_read", "all"] = len(papers)
        for paper in papers:
            counts["chunks", paper["paper_id"]] += len(slow.chunks(paper["full_text"]))
        counts.update(
            ("vectors", row["paper_id"])
            for row in slow.table(data_dir, "paper_embeddings")
        )
        assert_same_rows(
            rows(reports.run_counts(spark, data_dir)),
            [(*key, n) for key, n in counts.items()],
        )

    def test_audit_rekey(self, spark, data_dir):
        row_counts = Counter(
            tuple(row.values()) for row in slow.table(data_dir, "processing_events")
        )
        events_per_id = Counter(event[0] for event in row_counts)
        actual = rows(upkeep.audit_rekey(spark, data_dir))
        assert_same_rows(
            [row[1:] for row in actual],
            [(*event, n, events_per_id[event[0]]) for event, n in row_counts.items()],
        )
        assert len({row[0] for row in actual}) == len(actual)
        assert all(re.fullmatch(f"{row[1]}_[0-9a-f]+", row[0]) for row in actual)

    def test_stage_latency_quantiles(self, spark, data_dir):
        stages = {
            "bronze_to_silver": ("ingested", "silver"),
            "silver_to_gold": ("silver", "gold"),
        }
        latencies = {}
        for paper in run_sql(sql.load_sql("paper_lineage"), data_dir).to_pylist():
            for stage, layers in stages.items():
                start, end = (paper[f"first_{layer}_at"] for layer in layers)
                if start and end and end >= start:
                    day = start.astimezone(UTC).date()
                    week_start = day - timedelta(days=day.weekday())
                    latencies.setdefault((stage, week_start), []).append(
                        (end - start) // timedelta(microseconds=1)
                    )
        actual = rows(reports.stage_latency_quantiles(spark, data_dir))
        assert sorted(row[:2] for row in actual) == sorted(latencies)
        for stage, week_start, paper_count, *quantiles, max_latency in actual:
            sorted_latencies = sorted(latencies[stage, week_start])
            assert (paper_count, max_latency) == (
                len(sorted_latencies),
                sorted_latencies[-1],
            )
            for probability, value in zip((0.5, 0.9, 0.99), quantiles):
                ranks = [
                    rank
                    for rank, latency in enumerate(sorted_latencies, 1)
                    if latency == value
                ]
                assert any(
                    abs(rank - probability * paper_count) <= 0.01 * paper_count + 1
                    for rank in ranks
                )

    def test_distinct_paper_counts_are_exact_below_sketch_capacity(
        self, spark, data_dir
    ):
        events = [
            row
            for row in slow.table(data_dir, "processing_events")
            if row["status"] == "INGESTED"
        ]
        valid_events = [
            row for row in events if row["timestamp"] and row["paper_id"] is not None
        ]
        events_by_day = slow.group_by(valid_events, lambda row: row["timestamp"].date())

        def count_distinct(day, window_days):
            return len(
                {
                    row["paper_id"]
                    for event_day in events_by_day
                    if 0 <= (day - event_day).days < window_days
                    for row in events_by_day[event_day]
                }
            )

        expected = [
            (
                day,
                len(events_by_day[day]),
                count_distinct(day, 1),
                count_distinct(day, 7),
                count_distinct(day, math.inf),
            )
            for day in events_by_day
        ]
        assert_same_rows(rows(upkeep.distinct_papers_approx(spark, data_dir)), expected)


def test_paper_catalog(spark, data_dir):
    assert_same_rows(
        rows(upkeep.paper_catalog(spark, data_dir)), slow.build_catalogue(data_dir)
    )


def test_gold_outage_recovery(spark, data_dir):
    initial_counts = Counter(
        row["paper_id"] for row in slow.table(data_dir, "paper_embeddings")
    )
    pending_chunks = [
        row
        for row in run_sql(sql.load_sql("sliding_chunks"), data_dir).to_pylist()
        if row["paper_id"] not in initial_counts
    ]
    final_counts = initial_counts + Counter(row["paper_id"] for row in pending_chunks)
    failed_ids = {
        row["paper_id"]
        for row in pending_chunks
        if hashlib.sha256(row["chunk_text"].encode()).digest()[0] < 16
    }

    actual = rows(gold.gold_outage_recovery(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(final_counts)
    for paper_id, aborted, initial_count, interim_count, final_count in actual:
        assert (aborted, initial_count, final_count) == (
            bool(failed_ids),
            initial_counts[paper_id],
            final_counts[paper_id],
        )
        assert interim_count in (
            {initial_count}
            if paper_id in failed_ids
            else {initial_count, final_count} if failed_ids else {final_count}
        )
