"""Helpers that evaluate an expensive expression once instead of letting the optimizer inline it at every use."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters reference without recomputing its expression."""
    return df.withColumn(name, F.explode(F.array(value)))
