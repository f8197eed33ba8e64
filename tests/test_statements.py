"""Check that each query with a SQL definition matches DuckDB's result for that SQL."""

from pathlib import Path

import pytest

from flagwright import queries
from flagwright.cli import QUERIES
from flagwright.queries.statements import load_duckdb_sql
from tests.support import assert_matches_sql, data_dir, get_final_plan

SQL_QUERY_NAMES = sorted(
    path.stem
    for path in Path(queries.__file__).with_name("sql").iterdir()
    if path.stem in QUERIES
)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_duckdb(spark, name):
    input_dir = data_dir("sf0.01")
    result = QUERIES[name](spark, input_dir)
    assert_matches_sql(result, load_duckdb_sql(name), input_dir)
    plan = get_final_plan(result)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_duckdb_on_edge_cases(spark, odd_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), load_duckdb_sql(name), odd_tables
    )
