"""Check that each snapshot query with reference DuckDB SQL returns the same result as that SQL."""

import sys

import pytest

from siftwell.cli import get_snapshot_queries
from tests.support import assert_matches_sql, data_folder

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in get_snapshot_queries().items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name):
    query, statement = QUERIES_WITH_SQL[name]
    data_dir = data_folder("sf0.01")
    assert_matches_sql(query(spark, data_dir), data_dir, statement)
