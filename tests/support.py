"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkathlon.plans.job import read_reference_sql
from sparkathlon.sources.delimited import export_splits
from sparkathlon.sources.tables import (
    EMBEDDING_SIZE,
    MEASUREMENT_COLUMNS,
    SCHEMAS,
    csv_schema,
    load_table,
)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark config values. The keys are unset on exit, so they must not already be set."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def write_text_file(directory: Path, relative_path: str, content: str) -> str:
    """Write a text file under a directory and return the directory path."""
    (directory / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (directory / relative_path).write_bytes(content.encode())
    return str(directory)


def write_table(directory: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Write rows to Parquet using the named table's schema. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), directory / f"{table_name}.parquet"
    )
    return str(directory)


def with_row_ids(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a zero-based ID to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def write_csv_splits(
    spark: SparkSession, directory: Path, table_name: str, rows: Iterable[dict]
) -> str:
    """Write rows as CSV splits using the named table's schema."""
    df = load_table(spark, write_table(directory, table_name, rows), table_name)
    export_splits(df.select(*csv_schema(table_name).names), str(directory / "splits"))
    return str(directory / "splits")


def read_table(directory: str, table_name: str) -> pd.DataFrame:
    """Read a table into pandas, indexed by its first column."""
    pdf = pd.read_parquet(f"{directory}/{table_name}.parquet")
    return pdf.set_index(pdf.columns[0], drop=False).rename_axis(None)


def to_indexed_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, indexed and sorted by its first column."""
    return df.toPandas().set_index(df.columns[0]).sort_index()


def read_output_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    return [
        line
        for file in sorted(directory.glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def read_output_csv(directory: Path, separator: str = ",") -> list[dict]:
    """Read a directory's CSV part files in filename order using Python's csv module."""
    rows = []
    for file in sorted(directory.glob("part-*")):
        with file.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file, delimiter=separator)
    return rows


def read_output_report(output_dir: Path) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def get_valid_embeddings(pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the rows with a finite, nonzero embedding of the expected size, and those embeddings as float64."""

    def is_valid_embedding(vector) -> bool:
        return (
            vector is not None
            and len(vector) == EMBEDDING_SIZE
            and np.isfinite(vector).all()
            and vector.any()
        )

    valid_pdf = pdf[pdf.embedding.map(is_valid_embedding).astype(bool)].sort_index()
    return valid_pdf, np.stack(valid_pdf.embedding).astype(float)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def standardize_measurements(readings: pd.DataFrame) -> pd.DataFrame:
    """Median-impute missing or infinite measurements, then standardize, using training split statistics for both."""
    values = readings[list(MEASUREMENT_COLUMNS)].replace([np.inf, -np.inf], np.nan)
    is_train = readings.split == "train"
    imputed = values.fillna(values[is_train].median())
    return (imputed - imputed[is_train].mean()) / imputed[is_train].std(ddof=0)


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = labels.reindex(scores.index)
    return (
        np.sign(
            np.subtract.outer(scores[labels == 1].values, scores[labels == 0].values)
        ).mean()
        + 1
    ) / 2


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [
        value for value in row if not isinstance(value, (float, list, tuple))
    ]
    return repr(exact_values), repr(
        [f"{value + 0:.6g}" for value in row if isinstance(value, float)]
    )


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    if isinstance(actual, DataFrame):
        actual = (row.values() for row in actual.toArrow().to_pylist())
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _is_close(row, expected_row)
    ]
    if mismatches or len(actual) != len(expected):
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)}; first (got, wanted): {mismatches[:1]}"[
                :3000
            ]
        )


def assert_matches_sql(
    spark: SparkSession, tables: str, query: Callable[[SparkSession, str], DataFrame]
) -> None:
    """Assert that the query returns the same columns and rows as its reference SQL run in DuckDB."""
    with duckdb.connect() as conn:
        for file in Path(tables).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        expected = conn.sql(read_reference_sql(query))
        result_df = query(spark, tables)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
