"""End-to-end bronze, silver and gold pipeline, from keyword searches to stored chunk embeddings."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from foliolake import scratch
from foliolake.functions.chunks import Chunking
from foliolake.jobs import bronze, gold, silver
from foliolake.operators.embedding import Embedder
from foliolake.sources.lake import Lake
from foliolake.sources.pdf import Extractor
from foliolake.sources.services import Catalog
from foliolake.sources.tables import validate_label

_SEARCH_COLUMNS = ("search_id", "keyword", "max_results", "requested_at")


def run_pipeline(
    lake: Lake,
    run_id: str,
    searches: DataFrame,
    catalog: Catalog,
    extractor: Extractor,
    embedder: Embedder,
    chunking: Chunking = Chunking(),
    run_at: datetime | None = None,
    installments: int = 1,
    on_error: str = "raise",
) -> None:
    """Ingest, extract and embed the papers matching the searches, regardless of ingestion date.

    Each stage commits under the label ``run_id`` and reads the previous stage's output for that label, so a
    restarted run resumes from its first incomplete stage without affecting rows from other runs.
    All stage settings are validated before the first stage starts. If embedding a paper fails permanently, the
    run raises an error and the gold stage remains incomplete, unless ``on_error`` is 'reject'.
    """
    validate_label(run_id)
    embedder = replace(embedder, on_error=on_error)
    scratch.get_shared_folder(lake.spark)
    lake.raw.connect()
    if missing_columns := [
        name for name in _SEARCH_COLUMNS if name not in searches.columns
    ]:
        raise ValueError(f"The searches lack the columns {', '.join(missing_columns)}")

    if not lake.audit.has_run(run_id):
        bronze.ingest(lake, searches, catalog, run_id)
    if not lake.silver.has_run(run_id):
        silver.extract_day(lake, None, extractor, run_at=run_at, run_id=run_id)
    if not lake.gold.has_run(run_id):
        gold.embed_all(
            lake, embedder, chunking, run_at, run_id, installments=installments
        )
