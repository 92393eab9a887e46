"""Check that every query with a SQL equivalent returns exactly the same result as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from catchwork import catalog
from catchwork.statements import has_statement, build_statement
from tests.support import connect_duckdb, normalise_result

QUERIES_WITH_SQL = sorted(filter(has_statement, catalog.queries()))


@pytest.mark.parametrize("name", sorted(catalog.queries().keys() - QUERIES_WITH_SQL))
def test_query_without_sql_returns_same_columns_for_any_input(
    start_query, dataset, name
):
    columns, _ = normalise_result(start_query(name, dataset).result())
    assert columns == normalise_result(start_query(name, "empty").result())[0]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(start_query, datasets, dataset, name):
    expected_columns, expected_rows = normalise_result(
        connect_duckdb(datasets[dataset]).sql(build_statement(name)).to_arrow_table()
    )
    columns, rows = normalise_result(start_query(name, dataset).result())
    assert columns == expected_columns
    assert (list(rows - expected_rows)[:3], list(expected_rows - rows)[:3]) == ([], [])
    assert rows or dataset == "empty"
