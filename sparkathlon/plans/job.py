"""Shared job utilities: the result type, dataset split helpers and the output directory layout."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName
from sparkathlon.runtime import materialize, repartition_by_size, new_scratch_path
from sparkathlon.sources.delimited import (
    export_splits,
    infer_schema,
    read_splits,
    write_csv,
)
from sparkathlon.sources.json_files import write_json
from sparkathlon.sources.tables import csv_schema, load_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output DataFrame and its metrics report."""

    rows: DataFrame
    report: dict = field(default_factory=dict)

    def reported(self, output_dir: str) -> JobResult:
        """Log the report, write it to ``report.json`` in ``output_dir`` and return ``self``."""
        logger.info("report: %s", self.report)
        write_json(self.rows.sparkSession, f"{output_dir}/report.json", self.report)
        return self


Job = Callable[[SparkSession, str, str], JobResult]


def read_contest_splits(
    spark: SparkSession, input_dir: str, table: str, *columns: ColumnOrName
) -> DataFrame:
    """Read and materialize a table's CSV splits for repeated scans, selecting only ``split`` and ``columns`` if given."""
    df = read_splits(spark, input_dir, csv_schema(table))
    return materialize(
        repartition_by_size(df.select("split", *columns) if columns else df)
    )


def plain_name(column: str) -> str:
    """Replace dots in a column name with underscores, since Spark parses dots as struct field access."""
    return column.replace(".", "_")


def read_contest_splits_inferred(
    spark: SparkSession, input_dir: str, exclude: Sequence[str], separator: str
) -> DataFrame:
    """Like :func:`read_contest_splits`, but infer the schema and sanitize the column names."""
    df = read_splits(
        spark, input_dir, infer_schema(spark, input_dir, separator), separator
    ).drop(*exclude)
    return materialize(repartition_by_size(df.toDF(*map(plain_name, df.columns))))


def binary_label(column: str) -> Column:
    """Return the label if it is 0 or 1, otherwise null."""
    return F.when(F.col(column).isin(0, 1), F.col(column))


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(F.col("split").isin(*splits))


def held_out(df: DataFrame) -> DataFrame:
    """Return the validation and test rows, which models generate predictions for."""
    return filter_splits(df, "valid", "test")


def write_predictions(
    df: DataFrame, output_dir: str, *columns: ColumnOrName, separator: str = ","
) -> None:
    """Write ``columns`` of the test split as CSV to ``predictions`` in ``output_dir``."""
    write_csv(
        filter_splits(df, "test").select(*columns),
        f"{output_dir}/predictions",
        separator,
    )


def create_job_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """Return new input and output paths under the shared scratch directory."""
    job_dir = new_scratch_path(spark, name)
    return f"{job_dir}/input", f"{job_dir}/output"


def run_on_csv_splits(
    spark: SparkSession, tables_dir: str, table: str, job: Job
) -> DataFrame:
    """Export a Parquet table as contest CSV splits, run the job on them and return its output DataFrame."""
    input_dir, output_dir = create_job_dirs(spark, table)
    export_splits(
        load_table(spark, tables_dir, table).select(*csv_schema(table).names), input_dir
    )
    return job(spark, input_dir, output_dir).rows


def run_on_unsplit_csv(
    spark: SparkSession, tables_dir: str, table: str, job: Job
) -> DataFrame:
    """Like :func:`run_on_csv_splits`, but export a table without splits to a single CSV directory."""
    input_dir, output_dir = create_job_dirs(spark, table)
    write_csv(load_table(spark, tables_dir, table), input_dir)
    return job(spark, input_dir, output_dir).rows


def run_on_tables(spark: SparkSession, tables_dir: str, job: Job) -> DataFrame:
    """Run a job that reads Parquet tables directly and return its output DataFrame."""
    return job(spark, tables_dir, new_scratch_path(spark, "output")).rows


def read_reference_sql(query: Callable) -> str:
    """Read ``<query name>.sql`` from the query's package: an independent DuckDB definition of its expected result."""
    package = query.__module__.rpartition(".")[0]
    return (
        resources.files(package)
        .joinpath(f"{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )
