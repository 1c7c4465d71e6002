"""Lake folder layout and the read-only snapshots used to seed a lake."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake import schemas, scratch
from foliolake.sources.folders import Folder
from foliolake.sources.keyed import DEFAULT_BUCKETS, KeyedTable
from foliolake.sources.raw import RawFolder
from foliolake.sources.tables import Table

# Fact table paths, relative to the lake root.
AUDIT_PATH = "metadata/fact_processing_events"
SILVER_PATH = "silver/fact_arxiv_papers"
GOLD_PATH = "gold/fact_paper_embeddings"

SNAPSHOT_SCHEMAS = {
    "searches": schemas.SEARCHES,
    "feed_replies": schemas.FEED_REPLIES,
    "pdf_replies": schemas.PDF_REPLIES,
    "processing_events": schemas.AUDIT,
    "bronze_files": schemas.RAW_FILES,
    "paper_pages": schemas.PAGES,
    "papers": schemas.SILVER,
    "embedding_replies": schemas.EMBEDDING_REPLIES,
    "paper_embeddings": schemas.GOLD,
    "questions": schemas.QUESTIONS,
    "span_deliveries": schemas.SPAN_DELIVERIES,
    "lake_objects": schemas.LAKE_OBJECTS,
    "embedding_rejects": schemas.EMBEDDING_REJECTS,
    "documents": schemas.DOCUMENTS,
}


@dataclass(frozen=True)
class Snapshot:
    """A read-only folder with one ``<name>.parquet`` file or folder per table in `SNAPSHOT_SCHEMAS`."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read_if_present(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it is missing."""
        return Table(
            self.spark, f"{self.folder}/{name}.parquet", SNAPSHOT_SCHEMAS[name]
        ).read()

    def stream(self, name: str, bytes_per_batch: int = 2**38) -> DataFrame:
        """Read a table as a stream. A large backlog is split into micro-batches, each of which is checkpointed."""
        reader = self.spark.readStream.schema(SNAPSHOT_SCHEMAS[name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # Spark can only stream a single file through a glob pattern, hence the braces.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def branch(self) -> "Lake":
        """Create a temporary lake seeded with this snapshot's audit, silver and gold rows."""
        return Lake(self.spark, scratch.create_temp_folder(self.spark).uri, origin=self)


class Lake:
    """A folder of raw files and tables, and the only state shared between jobs.

    The three fact tables use ``format``, such as 'delta', and can be seeded from the ``origin`` snapshot
    without copying its rows. All other tables use Parquet. ``buckets`` sets the number of hash partitions
    for tables maintained by streaming jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        origin: Snapshot | None = None,
        format: str = "parquet",
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        if not root:
            raise ValueError("A lake needs a root folder")
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.buckets = buckets
        self._origin = origin
        self._format = format

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared folder. It is deleted when the application exits."""
        return cls(spark, scratch.create_temp_folder(spark).uri)

    @cached_property
    def raw(self) -> RawFolder:
        """The bronze layer of downloaded files."""
        return RawFolder(self.root)

    @cached_property
    def audit(self) -> Table:
        """The audit table, with one event per download outcome."""
        return self._fact_table(AUDIT_PATH, "processing_events")

    @cached_property
    def silver(self) -> Table:
        """The silver table, with one row per extracted text."""
        return self._fact_table(SILVER_PATH, "papers")

    @cached_property
    def gold(self) -> Table:
        """The gold table, with one row per embedded chunk."""
        return self._fact_table(GOLD_PATH, "paper_embeddings")

    def table(self, path: str, schema: str) -> Table:
        """Return the Parquet table at a path relative to the lake root."""
        return Table(self.spark, f"{self.root}/{path}", schema)

    def keyed_table(
        self, path: str, schema: str, keys: Sequence[str], split_by: str | None = None
    ) -> KeyedTable:
        """Return a table that a streaming job can upsert into by key."""
        return KeyedTable(self.table(path, schema), keys, self.buckets, split_by)

    def embedding_rejects(self) -> DataFrame:
        """Return paper_id, error and rejected_at for each rejection of a paper by a gold job."""
        gold_rejects = self.gold.rejects()
        error = F.col("detail" if "detail" in gold_rejects.columns else "reason").alias(
            "error"
        )
        rejects = gold_rejects.select(
            "paper_id", error, F.col("created_at").alias("rejected_at")
        )
        return (
            rejects.unionByName(self._origin.read_if_present("embedding_rejects"))
            if self._origin
            else rejects
        )

    def _fact_table(self, path: str, name: str) -> Table:
        base_df = self._origin.read(name) if self._origin else None
        return Table(
            self.spark,
            f"{self.root}/{path}",
            SNAPSHOT_SCHEMAS[name],
            self._format,
            base_df,
        )
