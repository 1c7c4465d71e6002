"""Utilities for reducing data skew and shuffle size: key salting, size-checked broadcasts and map-side deduplication."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_SALT = 100_000
# Rows per salt value when each row contains, or expands into, a full text.
TEXTS_PER_SALT = 2_000
# Keys are counted by hash bucket to bound the size of the hot-key table. Colliding keys share a salt count.
KEY_HASH_BUCKETS = 2**22

MAX_BROADCAST_BYTES = 2**26

SALT_COLUMN = "_slice"


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost Spark cannot estimate from its input size."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism)


def with_salt(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Add `SALT_COLUMN`, which spreads the rows of each hot key across salt values. All other keys get salt 0.

    Salts must be deterministic across task retries. They are derived from the ``deal_by`` columns if given,
    otherwise from row positions, in which case ``df`` must be read directly from files.
    """
    salt_source = F.xxhash64(*deal_by) if deal_by else F.monotonically_increasing_id()
    return _with_salt_count(df, df, keys, rows_per_slice).withColumn(
        SALT_COLUMN, F.pmod(salt_source, F.col(SALT_COLUMN))
    )


def _with_salt_count(
    df: DataFrame, skewed_df: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> DataFrame:
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_HASH_BUCKETS))
    hot_buckets = (
        skewed_df.groupBy(bucket.alias("_slot"))
        .count()
        .filter(F.col("count") > rows_per_slice)
    )
    salt_counts = F.broadcast(
        hot_buckets.select(
            "_slot", F.ceil(F.col("count") / rows_per_slice).alias(SALT_COLUMN)
        )
    )
    return (
        df.join(salt_counts, bucket == F.col("_slot"), "left")
        .drop("_slot")
        .fillna({SALT_COLUMN: 1})
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_slice: int = ROWS_PER_SALT,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, salting hot keys to spread them across tasks.

    Adaptive query execution does not split a skewed join whose other side is an aggregate on the join key, as
    most lookups are. Instead, ``skewed_df`` is salted with `with_salt`, and the lookup rows of a hot key are
    replicated for each of its salt values. The result is the same as an unsalted join.
    """
    salt_values = F.explode(F.sequence(F.lit(0).cast("long"), F.col(SALT_COLUMN) - 1))
    replicated_df = _with_salt_count(
        lookup_df, skewed_df, keys, rows_per_slice
    ).withColumn(SALT_COLUMN, salt_values)
    return (
        with_salt(skewed_df, keys, rows_per_slice, deal_by)
        .join(replicated_df, [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    variable_width_cols = [
        F.col(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    variable_width_cols += [
        F.to_json(name) for name, dtype in df.dtypes if dtype.endswith(">")
    ]
    return sum(
        (F.nvl(F.octet_length(column), F.lit(0)) for column in variable_width_cols),
        F.lit(16 * len(df.columns)),
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is at most ``max_bytes``.

    Spark only knows the size of a derived table after shuffling both sides of a join, which is too late
    when the other side holds large text columns. Larger tables fall back to a shuffle join. The estimate
    takes an extra pass over ``df``, so it should be materialized or cheap to compute.
    """
    total_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0]
    if total_bytes is None:
        return df.limit(0)
    return F.broadcast(df) if total_bytes <= max_bytes else df


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side partial aggregation. Running this first means a heavily
    duplicated key sends only one row per batch to its shuffle partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)
