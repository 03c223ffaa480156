"""Every named query with a SQL statement returns the statement's rows, on the small and the odd tables."""

import os

import pytest

from compare import assert_same_rows, duckdb_result
from fieldpulse.plans import catalog
from fieldpulse.plans.query_sql import statements

STATEMENTS = statements()


def query_function(name):
    return getattr(catalog, f"{name}_query", None) or getattr(catalog, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    got = query_function(name)(spark, tables)
    expected = duckdb_result(tables, STATEMENTS[name])
    assert_same_rows(got, expected)
