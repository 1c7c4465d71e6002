"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from foliolake.plans import (
    bronze,
    gold,
    reports,
    silver,
    spans,
    steps,
    streams,
    upkeep,
    vectors,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions that take (spark, data_dir), keyed by name."""
    return {
        name: function
        for module in (
            bronze,
            silver,
            gold,
            upkeep,
            reports,
            spans,
            streams,
            vectors,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
