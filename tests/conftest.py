import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foliolake.sources.lake import Lake
from tests.support import awkward

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--snapshots",
        default=f"sf0.01,{EDGE_CASE_DATASET}",
        help=f"Snapshots to run the named queries on: folders in TEST_DATA_DIR, or '{EDGE_CASE_DATASET}' for built rows",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("--snapshots").split(","),
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Use four threads and retry a failed task once.
        SparkSession.builder.master("local[4, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The tests run thousands of tiny jobs, which finish faster with only the C1 JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        )
        .config("spark.driver.memory", "3g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session configs for the duration of one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_batches(settings):
    """Simulate a large table by making each task process only a few rows at a time."""
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_snapshot(tmp_path_factory.mktemp(EDGE_CASE_DATASET))


@pytest.fixture(scope="session")
def given_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data_dir(request):
    if request.param == EDGE_CASE_DATASET:
        return request.getfixturevalue("awkward_dir")
    return str(request.getfixturevalue("given_dir") / request.param)
