"""Output file sizing for results that are much smaller than their source texts."""

from pyspark.sql import DataFrame

DOCUMENTS_PER_FILE = 2**19


def compact_partitions(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Repartition a narrow result to avoid writing one small file per input split of ``docs``."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return result_df.repartition(max(docs.count() // DOCUMENTS_PER_FILE, parallelism))
