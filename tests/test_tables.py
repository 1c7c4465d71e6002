"""Tests for table schemas, rejected rows, atomic writes and idempotent reruns."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from foliolake import schemas, scratch
from foliolake.sources.folders import Folder
from foliolake.sources.keyed import KeyedTable
from foliolake.sources.lake import SILVER_PATH, Lake
from foliolake.sources.tables import REJECTS, Table, missing_required_reason
from tests.support.compare import rows

SCHEMA = "id int NOT NULL, name string"


@pytest.fixture
def table(lake):
    return lake.table("things", SCHEMA)


def create_df(spark, *records):
    return spark.createDataFrame(records, "id bigint, name string")


def test_missing_table_reads_as_empty_with_schema(table):
    assert table.read().dtypes == [("id", "int"), ("name", "string")]
    assert table.read().isEmpty() and table.rejects().isEmpty()
    assert not Path(table.path.removeprefix("file:")).exists()


def test_append_adds_rows_and_replace_overwrites_them(spark, table):
    table.append(create_df(spark, (1, "a")))
    table.append(
        create_df(spark, (1, "a"), (2, None)).select(
            "name", F.lit("stray").alias("extra"), "id"
        )
    )
    assert sorted(rows(table.read())) == [(1, "a"), (1, "a"), (2, None)]
    table.replace(table.read().filter("id = 2"))
    table.append(create_df(spark, (3, "c")))
    assert sorted(rows(table.read())) == [(2, None), (3, "c")]


def test_base_rows_are_included_until_first_replace(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "t"),
        SCHEMA,
        base=spark.createDataFrame([(0, "base")], SCHEMA),
    )
    table.append(create_df(spark, (1, "a")))
    assert sorted(rows(table.read())) == [(0, "base"), (1, "a")]
    table.replace(create_df(spark).withColumn("reason", F.lit("none")))
    assert table.read().isEmpty()


def test_lake_appends_to_existing_orc_table(spark, tmp_path):
    existing_df, new_df = (
        spark.createDataFrame([(paper_id, "T", "", "text", None)], schemas.SILVER)
        for paper_id in "ab"
    )
    existing_df.write.orc(str(tmp_path / SILVER_PATH))
    lake = Lake(spark, str(tmp_path), format="orc")
    lake.silver.append_run(new_df)
    assert (
        sorted(rows(lake.silver.read(), "paper_id")) == [("a",), ("b",)]
        and lake.gold.read().isEmpty()
    )
    assert spark.read.orc(str(tmp_path / SILVER_PATH)).count() == 2


def test_self_managed_format_uses_spark_save_modes(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), SCHEMA, format="json")
    for _ in range(2):
        table.append_run(
            create_df(spark, (1, "a"), (None, "b")).withColumn(
                "reason", missing_required_reason(SCHEMA)
            ),
            label="once",
        )
    assert (
        rows(table.read()) == rows(table.read_run("once")) == [(1, "a")]
        and table.rejects().count() == 1
    )
    table.replace(table.read().withColumn("name", F.lit("new")))
    assert rows(spark.read.json(table.path)) == [(1, "new")]


def test_direct_parquet_read_returns_only_current_rows(spark, table):
    validated_df = create_df(spark, (1, "a"), (None, "b")).withColumn(
        "reason", missing_required_reason(SCHEMA)
    )
    table.append(create_df(spark, (0, "first")))
    table.append_run(validated_df)
    assert sorted(rows(spark.read.parquet(table.path), "id", "name")) == [
        (0, "first"),
        (1, "a"),
    ]
    table.replace(validated_df)
    assert rows(spark.read.parquet(table.path), "id", "name") == [(1, "a")]
    table.replace(validated_df.filter("id IS NULL"))
    assert rows(spark.read.parquet(table.path, recursiveFileLookup=True)) == []


@pytest.fixture
def stop_at_move(monkeypatch):
    """Return a function that schedules a ``KeyboardInterrupt`` just before the n-th rename (zero-based)."""
    original_move_to = Folder.move_to
    interrupt_flags = []

    def move_or_interrupt(folder, target):
        if interrupt_flags and interrupt_flags.pop():
            raise KeyboardInterrupt
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", move_or_interrupt)
    return lambda move_index: interrupt_flags.extend([True] + [False] * move_index)


@pytest.mark.parametrize("move", range(4))
def test_run_retried_after_interrupted_commit_is_streamed_exactly_once(
    spark, table, tmp_path, stop_at_move, move
):
    output_df = spark.range(6, numPartitions=2).withColumn("name", F.lit("x"))
    streamed_rows = []

    def consume_stream():
        writer = table.stream().writeStream.foreachBatch(
            lambda batch_df, _: streamed_rows.extend(rows(batch_df))
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()

    stop_at_move(move)
    with pytest.raises(KeyboardInterrupt):
        table.append_run(output_df, label="run")
    assert not table.has_run("run")
    consume_stream()
    table.append_run(output_df, label="run")
    consume_stream()
    assert sorted(streamed_rows) == sorted(rows(table.read())) == rows(output_df)


def test_read_recovers_all_rows_of_partially_committed_run(spark, table, stop_at_move):
    stop_at_move(2)
    with pytest.raises(KeyboardInterrupt):
        table.append_run(spark.range(6, numPartitions=2).withColumn("name", F.lit("x")))
    assert table.read().count() == 6


@pytest.mark.parametrize("move", range(4))
def test_interrupted_replace_is_atomic(spark, table, stop_at_move, move):
    table.append(create_df(spark, (1, "old"), (2, "old")))
    stop_at_move(move)
    with pytest.raises(KeyboardInterrupt):
        table.replace(create_df(spark, (3, "new"), (4, "new")))
    recovered_rows = sorted(rows(table.read()))
    assert recovered_rows in ([(1, "old"), (2, "old")], [(3, "new"), (4, "new")])
    table.append(create_df(spark, (5, "later")))
    assert sorted(rows(table.read())) == [*recovered_rows, (5, "later")]


def test_replace_fails_on_concurrent_write(spark, table):
    table.append(create_df(spark, (1, "old")))
    with pytest.raises(RuntimeError, match="was written to"):
        table.replace(
            table.read(),
            verify=lambda _: table.append(create_df(spark, (2, "meanwhile"))),
        )
    assert sorted(rows(table.read())) == [(1, "old"), (2, "meanwhile")]

    keyed_table = KeyedTable(table, ["id"], buckets=1)
    keyed_table.upsert(create_df(spark, (1, "first")))
    with pytest.raises(RuntimeError, match="was written to"):
        table.replace(
            table.read(),
            verify=lambda _: keyed_table.upsert(create_df(spark, (1, "second"))),
        )
    assert sorted(rows(table.read())) == [(1, "second"), (2, "meanwhile")]


@pytest.mark.parametrize("move", range(4))
def test_interrupted_upsert_can_be_retried_by_new_writer(
    spark, table, stop_at_move, move
):
    table.append(create_df(spark, *((key, "old") for key in range(8))))
    KeyedTable(table, ["id"], buckets=2).upsert(create_df(spark, (8, "added")))
    updates_and_deletes = create_df(
        spark, *((key, "new") for key in range(1, 6))
    ), create_df(spark, (0, None))
    stop_at_move(move)
    with pytest.raises(KeyboardInterrupt):
        KeyedTable(table, ["id"], buckets=2).upsert(*updates_and_deletes)
    KeyedTable(table, ["id"], buckets=2).upsert(*updates_and_deletes)
    expected = [
        *((key, "new") for key in range(1, 6)),
        (6, "old"),
        (7, "old"),
        (8, "added"),
    ]
    assert sorted(rows(spark.read.parquet(table.path), "id", "name")) == expected


def test_null_in_required_column_fails_write_and_preserves_existing_rows(spark, table):
    table.append(create_df(spark, (1, "old")))
    for write in (table.append, table.append_run, table.replace):
        with pytest.raises(Exception, match="Required column id is null"):
            write(create_df(spark, (2, "fine"), (None, "bad")))
    assert rows(table.read()) == [(1, "old")]


def test_failed_verification_preserves_existing_rows(spark, table):
    def fail_verification(staged_df):
        raise ValueError(f"saw {rows(staged_df)}")

    table.append(create_df(spark, (1, "old")))
    with pytest.raises(ValueError, match="new"):
        table.replace(create_df(spark, (2, "new")), verify=fail_verification)
    assert rows(table.read()) == [(1, "old")]


def test_read_excludes_rejected_rows_and_note_columns(spark, table):
    validated_df = create_df(spark, (1, "a"), (None, "b")).withColumns(
        {"reason": missing_required_reason(SCHEMA), "note": F.lit(7)}
    )
    write_result = table.append_run(validated_df, notes=["note"])
    assert rows(table.read()) == [(1, "a")]
    assert rows(write_result.read()) == [(1, "a", 7)]
    assert (
        rows(table.rejects())
        == rows(write_result.read(REJECTS))
        == [(None, "b", 7, "no_id")]
    )


def test_append_run_is_idempotent_per_label(spark, table):
    table.append_run(create_df(spark, (1, "first")), label="run-1")
    rerun_result = table.append_run(create_df(spark, (2, "second")), label="run-1")
    assert (
        rows(table.read())
        == rows(rerun_result.read())
        == rows(table.read_run("run-1"))
        == [(1, "first")]
    )
    with pytest.raises(ValueError):
        table.append_run(create_df(spark), label="../up")


def test_append_run_skips_write_for_empty_input(spark, table):
    assert table.append_run(create_df(spark), work=create_df(spark)).read().isEmpty()
    assert not Path(table.path.removeprefix("file:")).exists()


def test_corrupt_or_externally_written_data_is_not_read_as_empty(
    spark, table, tmp_path
):
    table.append(create_df(spark, (1, "a")))
    for file in Path(table.path.removeprefix("file:")).rglob("part-*.parquet"):
        # Deliberately corrupt the data file to force a read failure.
        file.write_bytes(b"not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()

    spark.createDataFrame([(1, "a")], SCHEMA).write.parquet(
        str(tmp_path / "plain"), partitionBy="name"
    )
    assert rows(Table(spark, str(tmp_path / "plain"), SCHEMA).read()) == [(1, "a")]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialized_context_cleans_up_only_its_own_files(spark):
    persistent_df = scratch.materialize(spark.range(3))
    with scratch.materialized(spark.range(2)) as temp_df:
        files = [Path(file.removeprefix("file://")) for file in temp_df.inputFiles()]
        assert temp_df.count() == 2 and all(map(Path.exists, files))
    assert not any(map(Path.exists, files)) and persistent_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.get_shared_folder(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
