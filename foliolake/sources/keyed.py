"""Upserts into a table that is hash-partitioned by its keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliolake.operators.skew import broadcast_if_small
from foliolake.sources.folders import Folder, TemporaryFolder
from foliolake.sources.tables import (
    BUCKET_PREFIX,
    FILE_FORMATS,
    Table,
    conform_to_schema,
)

DEFAULT_BUCKETS = 8

_OUTPUT = "output"


class KeyedTable:
    """A file-based table that holds only the current rows for each key. Upserts rewrite the affected partitions.

    Set ``buckets`` high enough that a single bucket is quick to rewrite. If the existing layout differs, e.g.
    after a batch job or a change in bucket count, the next upsert repartitions the table. ``split_by`` names a
    column to subpartition by, so that each of its values can be read independently.

    Only a single writer is supported. Updates are atomic per key, and an interrupted upsert is safe to retry.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        buckets: int = DEFAULT_BUCKETS,
        split_by: str | None = None,
    ) -> None:
        if table.format not in FILE_FORMATS:
            raise ValueError(
                f"Upserts need one of the formats {', '.join(FILE_FORMATS)}, not {table.format}"
            )
        self.table = table
        self._keys = list(keys)
        self._split_by = split_by
        schema = StructType.fromDDL(table.schema)
        self._bucket = F.pmod(
            F.xxhash64(*(F.col(key).cast(schema[key].dataType) for key in keys)),
            F.lit(buckets),
        )
        self._bucket_column = f"{BUCKET_PREFIX}{buckets}"
        self._written_here: set[str] = set()

    def read(self, *split_values: str) -> DataFrame:
        """Read the current rows, optionally filtered to the given ``split_by`` values."""
        df, table = self.table.read(), self.table
        if not split_values or not table.folder.exists():
            return df
        partitioned_df = table.spark.read.load(
            table.path, table.format, f"{table.schema}, {_OUTPUT} string"
        )
        return partitioned_df.filter(F.col(_OUTPUT).isin(*split_values)).select(
            df.columns
        )

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Look up the current rows for ``keys``, reading only their partitions. ``keys`` should be cheap to compute."""
        self._prepare()
        candidates = self._read_buckets(
            self.table.folder,
            self._buckets_of(keys) & _list_data_entries(self.table.folder),
        )
        return candidates.join(
            broadcast_if_small(keys.select(self._keys).distinct()),
            self._keys,
            "left_semi",
        )

    def upsert(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        choose: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Replace all rows whose keys appear in ``df`` or ``cleared`` with the rows of ``df``.

        If given, ``choose`` resolves conflicts instead: it receives the union of existing and new rows and
        returns the rows to keep.
        """
        self._prepare()
        table_dir = self.table.folder
        with TemporaryFolder(self.table.spark, self.table.writes.uri) as temp_dir:
            staged_dir = self._write(
                conform_to_schema(df, self.table.schema), temp_dir / "fresh"
            )
            affected_buckets = _list_data_entries(staged_dir) | (
                set() if cleared is None else self._buckets_of(cleared)
            )
            if buckets_to_merge := affected_buckets & _list_data_entries(table_dir):
                existing = self._read_buckets(table_dir, buckets_to_merge)
                updates = self._read_buckets(staged_dir, _list_data_entries(staged_dir))
                merged = (
                    choose(existing.union(updates))
                    if choose
                    else self._overlaid(existing, updates, cleared)
                )
                staged_dir = self._write(merged, temp_dir / "merged")
                for empty_bucket in buckets_to_merge - _list_data_entries(staged_dir):
                    (staged_dir / empty_bucket).make()
            staged_dir.move_to(
                self.table.writes / "upserts" / temp_dir.uri.rpartition("/")[2]
            )
        self._publish(own=True)

    def _overlaid(
        self, existing: DataFrame, updates: DataFrame, cleared: DataFrame | None
    ) -> DataFrame:
        replaced_keys = updates.select(self._keys)
        if cleared is not None:
            replaced_keys = replaced_keys.union(cleared.select(self._keys))
        return updates.unionByName(
            existing.join(
                broadcast_if_small(replaced_keys.distinct()), self._keys, "left_anti"
            )
        )

    def _prepare(self) -> None:
        """Complete any interrupted upsert and repartition the table if its layout differs."""
        self._publish(own=False)
        if any(
            not name.startswith(f"{self._bucket_column}=")
            for name in _list_data_entries(self.table.folder)
        ):
            with TemporaryFolder(self.table.spark, self.table.writes.uri) as temp_dir:
                self.table.swap_in(self._write(self.table.read(), temp_dir / "all"))
            self._written_here = _list_data_entries(self.table.folder)

    def _publish(self, own: bool) -> None:
        """Commit staged partitions. Replaced partitions are deleted if this writer created them, otherwise retired."""
        for upsert_id in (self.table.writes / "upserts").names():
            staged_dir = self.table.writes / "upserts" / upsert_id
            bucket_names = _list_data_entries(staged_dir)
            for name in bucket_names:
                target_dir = self.table.folder / name
                if name in self._written_here:
                    target_dir.remove()
                self.table.retire(target_dir)
                (staged_dir / name).move_to(target_dir)
            if own:
                self._written_here |= bucket_names
                staged_dir.remove()
            self.table.retire(staged_dir)

    def _write(self, df: DataFrame, target: Folder) -> Folder:
        partition_cols = {self._bucket_column: self._bucket} | (
            {_OUTPUT: F.col(self._split_by)} if self._split_by else {}
        )
        rebalanced_df = df.withColumns(partition_cols).hint(
            "rebalance", self._bucket_column
        )
        rebalanced_df.write.save(
            target.uri, self.table.format, partitionBy=list(partition_cols)
        )
        return target

    def _read_buckets(self, folder: Folder, bucket_names: set[str]) -> DataFrame:
        reader = self.table.spark.read.schema(self.table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.load(
            [f"{folder.uri}/{name}" for name in bucket_names], self.table.format
        )

    def _buckets_of(self, keys: DataFrame) -> set[str]:
        return {
            f"{self._bucket_column}={bucket_id}"
            for (bucket_id,) in keys.select(self._bucket).distinct().collect()
        }


def _list_data_entries(folder: Folder) -> set[str]:
    return {name for name in folder.names() if not name.startswith(("_", "."))}
