"""Working space for intermediate results, in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foliolake.sources.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty temporary folder inside the shared folder."""
    return TemporaryFolder(spark, get_shared_folder(spark))


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``df`` once, write it to shared storage and read it back.

    This truncates the lineage, tolerates executor loss and avoids repeating remote calls. It also
    gives Spark accurate size statistics for deciding whether to use a broadcast join.
    """
    return _write_and_read_back(create_temp_folder(df.sparkSession), df, partition_by)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete its files on exit, so that streaming micro-batches do not accumulate."""
    with create_temp_folder(df.sparkSession) as folder:
        yield _write_and_read_back(folder, df)


class IterationCheckpointer:
    """Materializes the state of each loop iteration, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint the next state. The DataFrame returned by the previous call can no longer be read."""
        previous_folder, self._folder = self._folder, create_temp_folder(
            state.sparkSession
        )
        checkpointed_df = _write_and_read_back(self._folder, state)
        if previous_folder:
            previous_folder.discard()
        return checkpointed_df


def _write_and_read_back(
    folder: TemporaryFolder, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = f"{folder.uri}/rows"
    # Dictionary encoding would slow the write and understate the in-memory size of repetitive rows.
    df.write.option("parquet.enable.dictionary", "false").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
