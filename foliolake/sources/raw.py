"""Key-based access to raw files, stored as individual objects or packed into a table."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliolake.functions.identifiers import RAW_FOLDER
from foliolake.operators.retry import STORAGE_RETRY, RetryPolicy, map_rows_with_retry
from foliolake.operators.skew import (
    MAX_BROADCAST_BYTES,
    SALT_COLUMN,
    estimate_row_bytes,
    get_task_count,
)
from foliolake.sources import listing
from foliolake.sources.folders import Folder, get_task_file_system
from foliolake.sources.http import CHUNK_BYTES

KEYS_PER_RANGE = 100_000
_LISTING_BATCH_SIZE = 10_000

# Non-retryable errors caused by an invalid key.
INVALID_KEY_ERRORS = (
    ValueError,
    FileExistsError,
    IsADirectoryError,
    NotADirectoryError,
)


class RawFiles(Protocol):
    """Interface for reading raw file content."""

    def read(self, requests: DataFrame, scope: Column | None = None) -> DataFrame:
        """Add content and error columns for each row's storage_path, moving the requests rather than the content.

        Both are null for a missing file. An unreadable file has an error and null content.
        ``scope`` is a predicate that all requested paths are known to satisfy.
        """


@dataclass(frozen=True)
class PackedFiles:
    """Raw files stored as (storage_path, content) rows, which is more efficient for many small files."""

    files: DataFrame
    broadcast_bytes: int = MAX_BROADCAST_BYTES

    def read(self, requests: DataFrame, scope: Column | None = None) -> DataFrame:
        """See `RawFiles.read`. The ``scope`` predicate and the path range are pushed down to the scan.

        Requests larger than ``broadcast_bytes`` use a shuffle join. Rows of a hot path with a nonzero salt
        are redistributed to other tasks, each with a copy of the file.
        """
        path = F.col("storage_path")
        is_salted = (
            F.col(SALT_COLUMN) > 0 if SALT_COLUMN in requests.columns else F.lit(False)
        )
        aggregates = (
            F.sum(estimate_row_bytes(requests)),
            F.min(path),
            F.max(path),
            F.count_if(is_salted),
        )
        size_bytes, min_path, max_path, salted_count = requests.agg(*aggregates).first()
        files = self.files.filter(
            path.between(min_path, max_path) & (F.lit(True) if scope is None else scope)
        )
        matched_df = (
            F.broadcast(requests)
            if (size_bytes or 0) <= self.broadcast_bytes
            else requests
        ).join(files, "storage_path")
        if salted_count:
            salted_df = matched_df.filter(is_salted).repartition(
                salted_count, F.xxhash64(path, SALT_COLUMN)
            )
            matched_df = matched_df.filter(~is_salted).union(salted_df)
        unmatched_df = requests.join(files.select(path), "storage_path", "left_anti")
        return matched_df.unionByName(
            unmatched_df, allowMissingColumns=True
        ).withColumn("error", F.lit(None).cast("string"))


@dataclass(frozen=True)
class RawFolder:
    """Raw files under the URI ``root``, listed, read and written by the executors.

    Spark's ``binaryFile`` source cannot write, skips empty files and names that start with '.' or '_',
    and holds the entire listing on the driver. Tasks therefore open objects by key through Arrow.
    """

    root: str
    retry: RetryPolicy = STORAGE_RETRY

    def land(self, files: DataFrame) -> DataFrame:
        """Atomically write each row's content to its storage_path, overwriting any existing file.

        Returns the rows with ``landing_error`` in place of the content. Null content is not written.
        """
        passthrough_cols = [name for name in files.columns if name != "content"]
        input_df = files.select(
            F.struct(*passthrough_cols).alias("row"), "storage_path", "content"
        )
        arg_cols = ["storage_path", "content"]
        result_df = map_rows_with_retry(
            input_df,
            self._put,
            arg_cols,
            "boolean",
            self.retry,
            INVALID_KEY_ERRORS,
            drop=arg_cols,
        )
        return result_df.select("row.*", F.col("error").alias("landing_error"))

    def read(self, requests: DataFrame, scope: Column | None = None) -> DataFrame:
        """See `RawFiles.read`. Files are opened by key, so ``scope`` is ignored."""
        # Repartition by a hash: a shuffle on the key itself would be merged with the previous one and coalesced.
        partition_hash = F.xxhash64(
            *(
                name
                for name in requests.columns
                if name in ("storage_path", SALT_COLUMN)
            )
        )
        repartitioned_df = requests.repartition(
            get_task_count(requests.sparkSession), partition_hash
        )
        result_df = map_rows_with_retry(
            repartitioned_df, self._get, ["storage_path"], "binary", self.retry
        )
        return result_df.drop("attempts").withColumnRenamed("value", "content")

    def keys(
        self, known_paths: DataFrame, keys_per_range: int = KEYS_PER_RANGE
    ) -> DataFrame:
        """List the storage_path of every raw file, parallelized over key ranges within each daily partition.

        Range boundaries are sampled from the storage_path values in ``known_paths``, such as the audit log, so
        larger partitions get more ranges. Every file falls in exactly one range, even if its path is not known.
        """
        spark = known_paths.sparkSession
        path = F.col("storage_path")
        day_prefixes = [
            f"{RAW_FOLDER}/{name}"
            for name in Folder(spark, f"{self.root}/{RAW_FOLDER}").names()
        ]
        lower_bounds = spark.createDataFrame(
            pa.table({"day": pa.array(day_prefixes, pa.string())})
        ).withColumn("after", F.lit(""))
        if self.connect()[0].type_name in listing.RANGED_STORES:
            split_points = known_paths.filter(
                F.pmod(F.xxhash64(path), F.lit(keys_per_range)) == 0
            )
            day_prefix = F.substring_index(path, "/", RAW_FOLDER.count("/") + 2)
            lower_bounds = lower_bounds.union(
                split_points.filter(day_prefix.isin(day_prefixes))
                .select(day_prefix, path)
                .distinct()
            )
        ranges = lower_bounds.withColumn(
            "until", F.lead("after").over(Window.partitionBy("day").orderBy("after"))
        )

        def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = self._store[0], self._path("")
            for row in (row for batch in batches for row in batch.to_pylist()):
                folder, after, until = (
                    None if key is None else root + key for key in row.values()
                )
                for path_batch in batched(
                    listing.list_paths(filesystem, folder, after, until),
                    _LISTING_BATCH_SIZE,
                ):
                    yield pa.record_batch(
                        {
                            "storage_path": [
                                path.removeprefix(root) for path in path_batch
                            ]
                        }
                    )

        return ranges.repartition(get_task_count(spark), "day", "after").mapInArrow(
            list_ranges, "storage_path string"
        )

    def put(self, key: str, chunks: Iterable[bytes]) -> None:
        """Stream chunks to a file from within a task. The file is visible under its key only once fully written."""
        filesystem = self._store[0]
        target_path = self._path(key)
        temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.draft"
        try:
            self._write(temp_path, chunks)
            filesystem.move(temp_path, target_path)
        except Exception:
            with suppress(OSError, ValueError):
                filesystem.delete_file(temp_path)
            raise

    def parts_of(self, key: str) -> Iterator[bytes]:
        """Read a file in chunks from within a task."""
        with self._store[0].open_input_stream(
            self._path(key), compression=None
        ) as source:
            yield from iter(lambda: source.read(CHUNK_BYTES), b"")

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and root path. Raises if Arrow cannot open the store."""
        return get_task_file_system(self.root)

    @cached_property
    def _store(self) -> tuple[fs.FileSystem, str]:
        """The file system and root path, cached so that each task connects once."""
        return self.connect()

    def _path(self, key: str) -> str:
        if ".." in key.split("/"):
            raise ValueError(f"the key {key!r} would leave the lake folder")
        return f"{self._store[1]}/{key}"

    def _get(self, key: str | None) -> bytes | None:
        if key is None:
            return None
        try:
            with self._store[0].open_input_file(self._path(key)) as source:
                return source.read()
        except (FileNotFoundError, *INVALID_KEY_ERRORS):
            return None

    def _put(self, key: str, content: bytes | None) -> bool:
        if content is not None:
            self.put(key, [content])
        return content is not None

    def _write(self, path: str, chunks: Iterable[bytes]) -> None:
        filesystem = self._store[0]
        try:
            sink = filesystem.open_output_stream(path, compression=None)
        except FileNotFoundError:
            filesystem.create_dir(posixpath.dirname(path))
            sink = filesystem.open_output_stream(path, compression=None)
        with sink:
            for chunk in chunks:
                sink.write(chunk)
