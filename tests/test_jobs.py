"""Tests for batch job effects on the lake: file writes, rejects, reruns and failures."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from foliolake import schemas
from foliolake.jobs import bronze, gold, silver, spans, upkeep
from foliolake.operators.downloads import fetch_documents, land_raw_files
from foliolake.operators.embedding import Embedder
from foliolake.operators.retry import RetryPolicy
from foliolake.plans.bronze import load_search_feeds
from foliolake.sources.lake import Lake, Snapshot
from foliolake.sources.raw import RawFolder
from foliolake.sources.services import Catalog, HttpService
from foliolake.sources.tables import REJECTS
from tests.support.builders import at, entry, pdf, raw_key, words
from tests.support.compare import assert_same_rows, rows

DAY = date(2026, 2, 28)
TEXTS = {"2501.1": words(201), "geo-dyn/7": "short"}


def search_url(keyword):
    return f"http://preprints.example/api/query?search_query=all%3A%22{keyword}%22&max_results=3"


def read_bronze_files(lake):
    root = Path(lake.root.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.glob("bronze/**/*")
        if path.is_file()
    }


def embedder(model):
    return Embedder(model, retry=RetryPolicy(4))


def append_silver_papers(lake, texts, processed_at=at(1)):
    papers = [
        (paper_id, "Title", "", text, processed_at) for paper_id, text in texts.items()
    ]
    lake.silver.append(lake.spark.createDataFrame(papers, schemas.SILVER))


@pytest.fixture
def searches(spark):
    return spark.createDataFrame(
        [(1, "rag", None, at(28)), (2, "unknown", 3, at(28))], schemas.SEARCHES
    )


@pytest.fixture
def data(spark, awkward_dir):
    return Snapshot(spark, awkward_dir)


class TestBronze:

    def test_download_streams_to_disk_and_cleans_up_on_failure(self, spark, lake):
        lake_root = Path(lake.root.removeprefix("file:"))

        def stream_body(url):
            yield b"a" * 2**20
            assert any(
                temp_file.stat().st_size for temp_file in lake_root.rglob("*.draft")
            )
            if "broken" in url:
                raise ConnectionResetError("connection lost")
            yield b"b"

        service = HttpService(
            lambda url, timeout: (200, stream_body(url)), connections=1
        )
        papers_df = spark.createDataFrame(
            [(paper_id, [DAY, date(2026, 3, 1)]) for paper_id in ("whole", "broken")],
            ["paper_id", "days"],
        )
        landed = rows(
            land_raw_files(
                papers_df,
                Catalog(downloads=service, download_retry=RetryPolicy(2)),
                lake.raw,
            ).filter("error IS NULL")
        )
        assert read_bronze_files(lake) == {
            row[-1]: b"a" * 2**20 + b"b" for row in landed
        }
        assert sorted(read_bronze_files(lake)) == [
            raw_key("whole"),
            raw_key("whole", "2026-03-01"),
        ]

    def test_import_overwrites_files_and_rejects_unwritable_keys(self, spark, tmp_path):
        lake = Lake(spark, str(tmp_path / "a lake 100%"))
        bronze.import_files(
            lake, spark.createDataFrame([(raw_key("a"), b"old")], schemas.RAW_FILES)
        )
        unwritable_keys = [raw_key("a.pdf/b"), raw_key("x" * 300), raw_key("nul\0")]
        files = [
            (raw_key("a"), b""),
            ("elsewhere.pdf", b"x"),
            *((key, b"x") for key in unwritable_keys),
        ]
        output = bronze.import_files(
            lake, spark.createDataFrame(files, schemas.RAW_FILES)
        )

        assert read_bronze_files(lake) == {raw_key("a"): b""}
        assert {key for key, _ in rows(output.read(REJECTS))} == {
            "elsewhere.pdf",
            *unwritable_keys,
        }
        assert rows(bronze.scan_files(lake), "paper_id", "ingestion_date") == [
            ("a", DAY)
        ]


class TestSilver:

    def test_extract_day_attempts_reads_three_times_and_accepts_custom_extractor(
        self, spark, lake
    ):
        class FlakyRawFolder(RawFolder):
            tries = Counter()

            def _get(self, key):
                self.tries[key] += 1
                if self.tries[key] <= int(Path(key).stem):
                    raise OSError("store is busy")
                return b"raw"

        events = [
            ("evt_1", paper_id, raw_key(paper_id), "INGESTED", None)
            for paper_id in ("2", "3")
        ]
        lake.audit.append(spark.createDataFrame(events, schemas.AUDIT))
        silver.extract_day(
            lake,
            DAY,
            lambda content: [content.decode(), None, "\ud800"],
            FlakyRawFolder("", RetryPolicy(3)),
        )

        assert rows(lake.silver.read(), "paper_id", "full_text") == [("2", "raw\n?")]
        assert rows(lake.silver.rejects(), "paper_id", "reason", "detail") == [
            ("3", "unreadable", "OSError: store is busy")
        ]

    def test_upsert_timestamps_only_changed_rows_and_is_idempotent(self, data):
        lake = data.branch()
        pages_df = data.read("paper_pages")
        merged = rows(
            silver.upsert_pages(lake, pages_df, at(40)).read(),
            "action",
            "processed_timestamp",
        )
        assert {action for action, _ in merged} == {"inserted", "updated", "kept"}
        assert all(
            (processed_at == at(40)) == (action != "kept")
            for action, processed_at in merged
        )

        before = rows(lake.silver.read())
        assert set(
            rows(silver.upsert_pages(lake, pages_df, at(41)).read(), "action")
        ) == {("kept",)}
        assert_same_rows(rows(silver.compact(lake).read().drop("copies")), before)


class TestGold:

    def test_records_papers_with_missing_or_failed_responses(self, data):
        lake = data.branch()
        responses_df = data.read("embedding_replies")
        failures = rows(
            gold.record_outcomes(lake, responses_df).read(REJECTS),
            "paper_id",
            "outcome",
        )
        assert {outcome for _, outcome in failures} == {
            "no_reply",
            "timeout",
            "http_error",
            "bad_body",
        }
        assert_same_rows(
            rows(
                gold.load_recorded_embeddings(lake, responses_df).read(REJECTS),
                "paper_id",
                "detail",
            ),
            failures,
        )

    def test_migration_quarantines_original_vector_string(self, data):
        rejects = rows(
            gold.migrate_vectors(data.branch()).read(REJECTS), "vector_string", "reason"
        )
        assert {("1,2", "wrong_dimension"), (None, "missing")} <= set(rejects)


class TestUpkeep:
    def test_status_overwrite_removes_stale_rows(self, spark, data):
        lake = data.branch()
        table = lake.table(upkeep.STATUS_PATH, upkeep.STATUS_SCHEMA)
        table.append(
            spark.createDataFrame([("stale", "Old", "Old")], upkeep.STATUS_SCHEMA)
        )
        output = upkeep.overwrite_status(lake)

        assert_same_rows(rows(table.read()), rows(output.read()))
        assert table.read().filter("paper_id = 'stale'").isEmpty()
        null_id_count = lake.audit.read().filter("paper_id IS NULL").count()
        assert rows(table.rejects(), "reason") == [("no_paper_id",)] * null_id_count

    def test_rekeyed_audit_ids_are_stable_after_append(self, spark, lake):
        events = [
            ("evt_1", paper_id, path, "INGESTED", at(1))
            for paper_id in (None, "")
            for path in (None, "")
        ]
        lake.audit.append(spark.createDataFrame(events[:2], schemas.AUDIT))
        before = rows(
            upkeep.rekey_audit(lake).read(), "unique_id", "paper_id", "storage_path"
        )
        lake.audit.append(spark.createDataFrame(events, schemas.AUDIT))
        after = rows(
            upkeep.rekey_audit(lake).read(), "unique_id", "paper_id", "storage_path"
        )
        assert set(before) < set(after) and len({row[0] for row in after}) == 4

    def test_title_backfill_updates_only_titles_and_is_idempotent(self, data):
        lake = data.branch()
        upkeep.backfill_titles(lake, load_search_feeds(data))
        for table, name in ((lake.silver, "papers"), (lake.gold, "paper_embeddings")):
            assert_same_rows(
                rows(table.read().drop("title")), rows(data.read(name).drop("title"))
            )
        for output in upkeep.backfill_titles(lake, load_search_feeds(data)).values():
            assert set(rows(output.read(), "action")) == {("kept",)}

    def test_expiration_manifest_respects_prefix_and_max_age(self, spark, lake):
        listing = [
            ("tmp/old", 1, at(1)),
            ("tmp/new", 1, at(1, micros=1)),
            ("spans/landing/a", 1, at(1)),
        ]
        objects_df = spark.createDataFrame(listing, schemas.LAKE_OBJECTS)
        upkeep.write_expiration_manifest(
            lake, objects_df, at(3), prefix="tmp/", max_age=timedelta(days=2)
        )
        assert rows(lake.table(upkeep.EXPIRED_PATH, upkeep.EXPIRED_SCHEMA).read()) == [
            ("tmp/old", 1, at(3))
        ]


class TestSpans:
    def test_overlapping_incremental_loads_match_full_load(self, spark, lake, data):
        deliveries_df = data.read("span_deliveries")
        full_output = spans.load_spans(Lake.temporary(spark), deliveries_df)
        for predicate in ("message_id >= 40", "message_id < 70", "message_id < 20"):
            incremental_output = spans.load_spans(lake, deliveries_df.filter(predicate))
        assert_same_rows(rows(incremental_output.read()), rows(full_output.read()))
        assert_same_rows(
            rows(incremental_output.read(REJECTS)), rows(full_output.read(REJECTS))
        )
        assert ("{}",) in rows(incremental_output.read(REJECTS), "payload")

    def test_replay_table_contains_only_replayable_dead_letters(self, lake, data):
        spans.sort_dead_letters(lake, data.read("span_deliveries"))
        assert set(
            rows(lake.table(spans.REPLAYS_PATH, spans.REPLAYS_SCHEMA).read(), "verdict")
        ) == {("replay",)}
