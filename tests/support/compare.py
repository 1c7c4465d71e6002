"""Helpers for comparing query results as multisets of rows."""

import math
from collections import Counter
from datetime import datetime

import duckdb

from foliolake.sources.lake import SNAPSHOT_SCHEMAS


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples, with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_records(df):
    return df.toArrow().to_pylist()


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SNAPSHOT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _mask_floats(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_mask_floats, value))
    if isinstance(value, datetime):
        return value.timestamp()
    return float if isinstance(value, float) else value


def _extract_floats(value):
    if isinstance(value, (list, tuple)):
        return [number for item in value for number in _extract_floats(item)]
    return [value] if isinstance(value, float) else []


def assert_same_rows(actual, expected):
    """Assert that rows and duplicate counts match, ignoring order and comparing floats to nine significant digits."""
    actual, expected = list(actual), list(expected)
    actual_counts = Counter(map(_mask_floats, actual))
    expected_counts = Counter(map(_mask_floats, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {str(unexpected[:3])[:900]}\nlacking: {str(missing[:3])[:900]}"

    def sort_rows(records):
        return sorted(
            records, key=lambda row: (repr(_mask_floats(row)), _extract_floats(row))
        )

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        within_tolerance = (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            for a, b in zip(_extract_floats(left), _extract_floats(right))
        )
        assert all(within_tolerance), f"{left} != {right}"
