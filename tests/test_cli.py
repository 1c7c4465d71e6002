"""CLI tests that replay recorded responses instead of calling the catalog."""

import re
from pathlib import Path

import pytest

from foliolake.cli import main
from foliolake.plans.listing import discover_queries
from foliolake.sources.lake import Lake
from tests.support.compare import assert_same_rows, rows


def test_individual_stages_match_full_run(spark, awkward_dir, tmp_path, capsys):
    stepwise_root = str(tmp_path / "stepwise")
    full_run_root = str(tmp_path / "at_once")
    source_args = [
        "--searches",
        f"{awkward_dir}/searches.parquet",
        "--replay",
        awkward_dir,
    ]
    main(["ingest", "--lake", stepwise_root, *source_args])
    for day in ("2026-02-27", "2026-02-28"):
        main(
            ["extract", "--lake", stepwise_root, "--date", day, "--extractor", "plain"]
        )
    main(["embed", "--lake", stepwise_root, "--test-model"])
    main(
        [
            "run",
            "--lake",
            full_run_root,
            "--run-id",
            "first",
            "--test-model",
            "--extractor",
            "plain",
            *source_args,
        ]
    )

    stepwise_rows, full_run_rows = (
        rows(Lake(spark, root).gold.read().drop("created_at"))
        for root in (stepwise_root, full_run_root)
    )
    assert_same_rows(stepwise_rows, full_run_rows)
    assert "chk_" in capsys.readouterr().out

    main(["compact", "--lake", full_run_root])
    assert (
        Lake(spark, full_run_root).gold.read().count()
        == len(set(full_run_rows))
        < len(full_run_rows)
    )


def test_strict_mode_writes_rows_but_fails_on_rejects(spark, awkward_dir, tmp_path):
    source_args = [
        "--searches",
        f"{awkward_dir}/searches.parquet",
        "--replay",
        awkward_dir,
    ]
    with pytest.raises(SystemExit, match="--strict"):
        main(["ingest", "--lake", str(tmp_path), "--strict", *source_args])
    assert not Lake(spark, str(tmp_path)).audit.read().isEmpty()


def test_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "gold_preview",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_all_queries_are_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "QUERIES.md").read_text(),
        re.MULTILINE,
    )
    assert documented_queries == list(discover_queries())
