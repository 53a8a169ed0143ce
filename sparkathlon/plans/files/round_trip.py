"""Verify that text with special characters round-trips unchanged through every supported file format."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.plans.job import JobResult, run_on_tables
from sparkathlon.runtime import map_concurrently
from sparkathlon.sources.delimited import read_csv, write_csv, write_quoted_csv
from sparkathlon.sources.folders import find_latest_run, next_run_path
from sparkathlon.sources.json_files import (
    read_json_arrays,
    read_json_lines,
    write_json_arrays,
    write_json_lines,
)
from sparkathlon.sources.tables import load_table

FLAT_SCHEMA = (
    "post_id bigint, split string, author_id bigint, title string, body string"
)
NESTED_SCHEMA = "post_id bigint, split string, author_id bigint, content struct<title: string, body: string>"

_TOP_LEVEL_COLUMNS = ("post_id", "split", "author_id")


@dataclass(frozen=True)
class FileFormat:
    """The writer and reader for posts in one file format."""

    write: Callable[[DataFrame, str], None]
    read: Callable[[SparkSession, str], DataFrame]


def _delimited_format(separator: str) -> FileFormat:
    return FileFormat(
        partial(write_csv, separator=separator),
        partial(read_csv, schema=FLAT_SCHEMA, separator=separator),
    )


def _write_nested(posts: DataFrame, folder: str) -> None:
    write_json_arrays(
        posts.select(*_TOP_LEVEL_COLUMNS, F.struct("title", "body").alias("content")),
        folder,
        "post_id",
    )


def _read_nested(spark: SparkSession, folder: str) -> DataFrame:
    return read_json_arrays(spark, folder, NESTED_SCHEMA).select(
        *_TOP_LEVEL_COLUMNS, "content.*"
    )


FILE_FORMATS = {
    "csv": FileFormat(write_quoted_csv, partial(read_csv, schema=FLAT_SCHEMA)),
    "semicolon": _delimited_format(";"),
    "tab": _delimited_format("\t"),
    "json_lines": FileFormat(
        write_json_lines, partial(read_json_lines, schema=FLAT_SCHEMA)
    ),
    "json_array": FileFormat(_write_nested, _read_nested),
    "parquet": FileFormat(
        lambda posts, folder: posts.write.parquet(folder),
        lambda spark, folder: spark.read.schema(FLAT_SCHEMA).parquet(folder),
    ),
}


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read ``posts.parquet``; write one folder per format and read it back. Each run supersedes earlier runs."""
    posts = load_table(spark, input_dir, "posts").select(
        *_TOP_LEVEL_COLUMNS, "title", "body"
    )

    def round_trip(name: str) -> DataFrame:
        folder = f"{output_dir}/{name}"
        FILE_FORMATS[name].write(posts, next_run_path(spark, folder))
        return (
            FILE_FORMATS[name]
            .read(spark, find_latest_run(spark, folder))
            .select(F.lit(name).alias("file_format"), "*")
        )

    return JobResult(
        reduce(DataFrame.unionByName, map_concurrently(spark, round_trip, FILE_FORMATS))
    )


def file_format_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every post after a round trip through each of the six file formats."""
    return run_on_tables(spark, tables_dir, run)
