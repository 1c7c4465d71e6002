"""Tables stored as plain directories in a Spark format: ``spark.read.parquet(path)`` returns the current rows.

A job's output is written to a staging directory first, then published by renaming once it is complete::

    <table>/                        current data
    <table>_rejects/                rejected rows, stored as a separate table
    <table>_writes/done/<label>/    commit marker for a completed run
    <table>_writes/retired/         data archived by each replace; never read again

Renames are atomic on local disks, HDFS and stores with a hierarchical namespace. Elsewhere, use a
transactional format such as 'delta', which is written with Spark's append and overwrite modes.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliolake.sources.folders import Folder, TemporaryFolder

ROWS = "rows"
REJECTS = "rejects"
REASON = "reason"

# Formats in which a table is just a directory of data files.
FILE_FORMATS = ("parquet", "orc")
# Name prefix of a `KeyedTable`'s partition column.
BUCKET_PREFIX = "bucket_of_"

_SECTION = "section"
_REPLACED = "_REPLACED"


def conform_to_schema(
    df: DataFrame, schema: str, also: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns in order, followed by the extra columns in ``also``.

    A null in a required column fails the job, unless the row has a rejection ``reason``.
    """
    is_accepted = f"{REASON} IS NULL" if REASON in also else "true"
    select_exprs = []
    for field in StructType.fromDDL(schema):
        expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = f"IF({expr} IS NULL AND {is_accepted}, raise_error('Required column {field.name} is null'), {expr})"
        select_exprs.append(f"{expr} AS `{field.name}`")
    return df.selectExpr(*select_exprs, *also)


def missing_required_reason(schema: str) -> Column:
    """Return the rejection reason 'no_<column>' for the first required column that is null, if any."""
    required_columns = [
        field.name for field in StructType.fromDDL(schema) if not field.nullable
    ]
    reasons = [F.when(F.col(name).isNull(), f"no_{name}") for name in required_columns]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def validate_label(label: str) -> None:
    """Raise ValueError if the label is not safe to use in a directory name."""
    if not re.fullmatch("[A-Za-z0-9_-]+", label):
        raise ValueError(
            f"A label may hold only letters, digits, '_' and '-': {label!r}"
        )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer recognize it as empty."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Written:
    """The result of a write: (section, path) pairs for reading the output back, including its ``notes`` columns."""

    spark: SparkSession
    schema: StructType
    format: str
    parts: tuple[tuple[str, str], ...] = ()

    def read(self, *sections: str) -> DataFrame:
        """Read the given output sections, defaulting to the accepted rows."""
        selected_sections = sections or (ROWS,)
        paths = [path for section, path in self.parts if section in selected_sections]
        df = (
            self.spark.read.load(paths, self.format, self.schema)
            if paths
            else create_empty_df(self.spark, self.schema)
        )
        return df if REJECTS in selected_sections else df.drop(REASON)

    def __add__(self, other: "Written") -> "Written":
        return replace(self, parts=self.parts + other.parts)


class Table:
    """A table at ``path`` with a declared schema, created on first write.

    Rows in ``base`` are included in reads until the table is first replaced, without being copied into it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        format: str = "parquet",
        base: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.format = format
        self._base = base
        self.folder = Folder(spark, path)
        self.writes = Folder(spark, f"{path}_writes")
        self._file_format = format if format in FILE_FORMATS else FILE_FORMATS[0]

    def read(self) -> DataFrame:
        """Read the current rows with the declared schema. A missing table reads as empty; a corrupt one fails.

        Completed runs that are not fully published are published first, so a restart does not repeat them.
        """
        self._publish_runs()
        folder = self._current_folder()
        if folder is None:
            return (
                create_empty_df(self.spark, self.schema)
                if self._base is None
                else self._base
            )
        if self.format not in FILE_FORMATS:
            return conform_to_schema(
                self.spark.read.load(self.path, self.format), self.schema
            )
        # Files appended to a table partitioned by key bucket are stored alongside the partition directories.
        has_buckets = any(name.startswith(BUCKET_PREFIX) for name in folder.names())
        df = self.spark.read.load(
            folder.uri, self.format, self.schema, recursiveFileLookup=has_buckets
        )
        df = df.select(StructType.fromDDL(self.schema).names)
        return (
            df
            if self._base is None or (folder / _REPLACED).exists()
            else self._base.unionByName(df)
        )

    def stream(self, **options: str | int) -> DataFrame:
        """Read existing and future rows as a stream. After a replace, all rows of the new data are emitted."""
        reader = self.spark.readStream.format(self.format).options(**options)
        if self.format not in FILE_FORMATS:
            return reader.load(self.path)
        # Use a glob so the directory does not have to exist when the stream starts.
        return reader.schema(self.schema).load(f"{self.path}/*.{self.format}")

    def rejects(self) -> DataFrame:
        """Read the rejected rows, including their ``notes`` columns and rejection reason."""
        rejects_table = self._rejects()
        folder = rejects_table._current_folder()
        return (
            self.spark.read.load(folder.uri, rejects_table.format, mergeSchema=True)
            if folder
            else rejects_table.read()
        )

    def append(self, df: DataFrame, **options: str | int) -> None:
        """Conform rows to the declared schema and append them."""
        self._recover()
        conform_to_schema(df, self.schema).write.format(self.format).mode(
            "append"
        ).save(self.path, **options)

    def append_run(
        self,
        df: DataFrame,
        *,
        notes: Sequence[str] = (),
        label: str | None = None,
        work: DataFrame | None = None,
    ) -> Written:
        """Append a job's output, evaluating it once. Rows with a non-null ``reason`` go to the rejects table instead.

        Args:
            notes: extra columns to store alongside the declared ones. `read` omits them.
            label: identifies the run. Each label is written at most once, so reruns are idempotent.
            work: the cheap-to-evaluate input that ``df`` is derived from. If it is empty, nothing is written.
        """
        output_df = self._layout(df, notes, None)
        label = label or uuid.uuid4().hex
        result = Written(self.spark, output_df.drop(_SECTION).schema, self._file_format)
        validate_label(label)
        self._publish_runs()
        if not self.has_run(label):
            if work is not None and work.isEmpty():
                return result
            with TemporaryFolder(self.spark, self.writes.uri) as staging_dir:
                self._write_sections(output_df, staging_dir)
                staging_dir.move_to(self.writes / "ready" / label)
            self._publish_runs()
        return replace(result, parts=self._parts_of(label))

    def has_run(self, label: str) -> bool:
        """Return whether the run with this label is complete and published."""
        return (self.writes / "done" / label).exists()

    def read_run(self, label: str) -> DataFrame:
        """Read the rows a run appended, or no rows for an unknown run. Fails if they have since been replaced."""
        return Written(
            self.spark,
            StructType.fromDDL(self.schema),
            self._file_format,
            self._parts_of(label),
        ).read()

    def replace(
        self,
        df: DataFrame,
        *,
        notes: Sequence[str] = (),
        section: Column | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> Written:
        """Atomically overwrite the table with ``df``, which may be derived from the table itself.

        If ``df`` has a ``reason`` column, rows with a non-null reason overwrite the rejects table in the same way.

        Args:
            section: routes rows whose value is not 'rows' to side outputs, readable only through the result.
            verify: validates the new rows as read back from storage. If it raises, the table is left unchanged.
        """
        self._recover()
        output_df = self._layout(df, notes, section)
        files_before = self._files()
        commit_dir = self.writes / "done" / uuid.uuid4().hex
        schema = output_df.drop(_SECTION).schema
        targets = {ROWS: self} | (
            {REJECTS: self._rejects()} if REASON in df.columns else {}
        )
        with TemporaryFolder(self.spark, self.writes.uri) as staging_dir:
            self._write_sections(output_df, staging_dir)
            for name in targets.keys() - _list_sections(staging_dir).keys():
                create_empty_df(self.spark, schema).write.save(
                    f"{staging_dir.uri}/{_SECTION}={name}", self._file_format
                )
            if verify is not None:
                verify(
                    self.spark.read.load(
                        _list_sections(staging_dir)[ROWS].uri, self._file_format, schema
                    )
                )
            if self._files() != files_before:
                raise RuntimeError(
                    f"{self.path} was written to while its replacement was computed"
                )
            staging_dir.move_to(commit_dir)
        section_paths = [
            (name, targets[name].swap_in(folder) if name in targets else folder.uri)
            for name, folder in _list_sections(commit_dir).items()
        ]
        return Written(self.spark, schema, self._file_format, tuple(section_paths))

    def swap_in(self, source_dir: Folder) -> str:
        """Replace the table's data with a fully written directory, and return the path to read its files from."""
        if self.format not in FILE_FORMATS:
            self._read_files(source_dir).write.format(self.format).mode(
                "overwrite"
            ).save(self.path)
            return source_dir.uri
        self._recover()
        if self._base is not None:
            source_dir.touch(_REPLACED)
        next_dir = self.writes / "next"
        self.retire(next_dir)
        source_dir.move_to(next_dir)
        self.retire(self.folder)
        next_dir.move_to(self.folder)
        return self.path

    def retire(self, folder: Folder) -> None:
        """Archive superseded data, if any. Archived data is never deleted automatically."""
        if folder.exists():
            folder.move_to(self.writes / "retired" / uuid.uuid4().hex)

    def _current_folder(self) -> Folder | None:
        """Return the table directory or, between the two renames of a swap, its pending replacement."""
        return next(
            (
                folder
                for folder in (self.folder, self.writes / "next", self.folder)
                if folder.exists()
            ),
            None,
        )

    def _files(self) -> dict[str, list[str]]:
        """List the table directory and each of its partitions. Every write changes this listing."""
        return {
            name: (self.folder / name).names() if "=" in name else []
            for name in self.folder.names()
        }

    def _recover(self) -> None:
        if (folder := self._current_folder()) not in (None, self.folder):
            folder.move_to(self.folder)

    def _publish_runs(self) -> None:
        """Move the files of completed runs into place. If interrupted, the next call moves the remaining files."""
        for label in (self.writes / "ready").names():
            run_dir = self.writes / "ready" / label
            for name, folder in _list_sections(run_dir).items():
                target = self if name == ROWS else self._rejects()
                if target.format in FILE_FORMATS:
                    target._recover()
                    for file in (
                        file for file in folder.names() if file.startswith("part-")
                    ):
                        (folder / file).move_to(target.folder / f"run-{label}.{file}")
                else:
                    target.append(
                        self._read_files(folder), txnAppId=label, txnVersion=0
                    )
            run_dir.move_to(self.writes / "done" / label)

    def _parts_of(self, label: str) -> tuple[tuple[str, str], ...]:
        table_paths = {REJECTS: self._rejects().path} | (
            {ROWS: self.path} if self.format in FILE_FORMATS else {}
        )
        sections = _list_sections(self.writes / "done" / label).items()
        return tuple(
            (
                name,
                (
                    f"{table_paths[name]}/run-{label}.*"
                    if name in table_paths
                    else folder.uri
                ),
            )
            for name, folder in sections
        )

    def _rejects(self) -> "Table":
        return Table(
            self.spark,
            f"{self.path}_rejects",
            f"{self.schema}, {REASON} string",
            self._file_format,
        )

    def _read_files(self, folder: Folder) -> DataFrame:
        return self.spark.read.load(folder.uri, self._file_format, self.schema)

    def _layout(
        self, df: DataFrame, notes: Sequence[str], section: Column | None
    ) -> DataFrame:
        """Select the columns to write, with a trailing section column if the output can have multiple sections."""
        extra_columns = list(notes)
        if REASON in df.columns:
            extra_columns.append(REASON)
            section = F.when(F.col(REASON).isNotNull(), REJECTS).otherwise(
                ROWS if section is None else section
            )
        if section is not None:
            extra_columns.append(_SECTION)
            df = df.withColumn(_SECTION, section)
        return conform_to_schema(df, self.schema, extra_columns)

    def _write_sections(self, df: DataFrame, staging_dir: Folder) -> None:
        if _SECTION in df.columns:
            df.write.save(
                staging_dir.uri, self._file_format, mode="append", partitionBy=_SECTION
            )
        else:
            df.write.save(f"{staging_dir.uri}/{_SECTION}={ROWS}", self._file_format)


def _list_sections(output_dir: Folder) -> dict[str, Folder]:
    return {
        name.partition("=")[2]: output_dir / name
        for name in output_dir.names()
        if name.startswith(f"{_SECTION}=")
    }
