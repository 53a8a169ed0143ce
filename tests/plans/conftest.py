"""Fixtures for exporting tables to CSV and running queries on test data."""

from __future__ import annotations

from functools import cache

import pytest

from sparkathlon.cli import find_queries
from sparkathlon.sources.delimited import export_splits
from sparkathlon.sources.tables import csv_schema, load_table
from tests.support import write_table

QUERIES = find_queries()


@pytest.fixture(scope="session")
def exported(spark, tables, tmp_path_factory):
    """Return a cached function that exports a table's splits to CSV and returns the directory."""

    @cache
    def export_table(table_name: str) -> str:
        output_dir = str(tmp_path_factory.mktemp(table_name) / "splits")
        export_splits(
            load_table(spark, tables, table_name).select(*csv_schema(table_name).names),
            output_dir,
        )
        return output_dir

    return export_table


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on one table built from rows, which may omit trailing columns."""

    def run_query(query_name: str, table_name: str, columns: str, rows):
        return QUERIES[query_name](
            spark,
            write_table(
                tmp_path, table_name, (dict(zip(columns.split(), row)) for row in rows)
            ),
        )

    return run_query
