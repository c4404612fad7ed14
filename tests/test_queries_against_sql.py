"""Test that each query matches its reference SQL, where one exists."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from earshot.cli import get_named_queries
from tests.support import assert_matches_sql


def _queries_with_sql():
    for name, query in get_named_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and hasattr(import_module(sql_module), name.upper()):
            yield pytest.param(
                query, getattr(import_module(sql_module), name.upper()), id=name
            )


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)
