"""Helpers for starting streaming queries and writing micro-batches to idempotent sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foliolake.sources.keyed import KeyedTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults to unset session configs. A query copies them when it starts."""
    # State grows without bound when there is no watermark, so store it on disk rather than on the heap.
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location (on shared storage) and trigger interval for a streaming query.

    Without an ``interval`` such as '1 minute', the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the writer with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _use_state_store_defaults(spark):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def each_batch(
        self, stream: DataFrame, write_fn: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Call ``write_fn`` with each micro-batch's new or updated rows and a label that is stable across replays."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_fn(batch_df, f"{query_id}-{batch_id}")

        return self.start(
            stream.sparkSession,
            stream.writeStream.outputMode("update").foreachBatch(write_batch),
        )

    def keep_current(self, updates: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert a streaming aggregation into a table keyed by its grouping columns."""
        return self.each_batch(updates, lambda batch_df, _: table.upsert(batch_df))
