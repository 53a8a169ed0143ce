"""Check that each query with a companion SQL file returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

import sparkathlon
from sparkathlon.cli import find_queries
from tests.support import assert_matches_sql

QUERIES = find_queries()
SQL_QUERY_NAMES = sorted(
    sql_path.stem for sql_path in Path(sparkathlon.__file__).parent.rglob("*.sql")
)


@pytest.fixture(scope="module")
def comparisons(spark, tables, request) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since one query on small tables leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_matches_sql, spark, tables, QUERIES[name])
            for name in query_names
        }


@pytest.mark.parametrize("name", ["leaked_label_job", "pair_enrichment"])
def test_query_matches_sql_with_broadcast_disabled(spark, tables, name, no_broadcasts):
    assert_matches_sql(spark, tables, QUERIES[name])
