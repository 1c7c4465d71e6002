"""Check that every named query with reference SQL exactly matches the DuckDB result."""

from importlib.resources import files

import pytest

from foliolake.plans import sql
from foliolake.plans.listing import discover_queries
from tests.support.compare import assert_same_rows, rows, run_sql

QUERIES_WITH_SQL = [
    name for name in discover_queries() if files(sql).joinpath(f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(sql.load_sql(name), data_dir)
    result_df = discover_queries()[name](spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(rows(result_df), zip(*expected.to_pydict().values()))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_snapshot_exercises_reference_sql(awkward_dir, name):
    assert len(run_sql(sql.load_sql(name), awkward_dir)) >= 3
