"""Readers and writers for JSON Lines, JSON array files and single JSON documents."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkathlon.operators.joins import measure_table_bytes
from sparkathlon.sources.folders import read_small_file, write_small_file
from sparkathlon.sources.splitting import (
    SPLIT_BYTES,
    JsonArrayGrammar,
    has_large_file,
    read_records,
)

ARRAY_FILE_BYTES = SPLIT_BYTES // 2


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write one UTF-8 JSON object per line."""
    df.write.json(folder, ignoreNullFields=False)


def read_json_lines(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read one JSON object per line, skipping blank lines and failing on malformed ones."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def write_json_arrays(
    df: DataFrame, folder: str, key: str, file_bytes: int = ARRAY_FILE_BYTES
) -> None:
    """Write one JSON array of records per file. Files are kept small because splitting them requires extra scans.

    Rows are hash-partitioned into files by their unique ``key``.
    """
    num_files = max(
        math.ceil(measure_table_bytes(df) / file_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    json_array = F.concat(
        F.lit("[\n"), F.array_join(F.collect_list(record), ",\n"), F.lit("\n]")
    )
    arrays_df = df.groupBy(F.pmod(F.xxhash64(key), num_files)).agg(
        json_array.alias("value")
    )
    arrays_df.select("value").write.option("maxRecordsPerFile", 1).text(folder)


def read_json_arrays(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read files that each contain one JSON array of records. Large files are split across tasks, even if minified."""
    if (
        has_large_file(spark, path)
        and (records_df := read_records(spark, path, JsonArrayGrammar())) is not None
    ):
        return (
            _parse_records(records_df, schema)
            .select("entry.*", "origin.*")
            .drop("_path")
        )
    return spark.read.schema(schema).json(
        path, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )


def read_numbered_json_array(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Like :func:`read_json_arrays`, but add each record's zero-based array index as ``row_no``."""
    if (records_df := read_records(spark, path, JsonArrayGrammar())) is None:
        raise ValueError(f"{path} is not one whole JSON array")
    return _parse_records(records_df, schema).select("row_no", "entry.*")


def _parse_records(records_df: DataFrame, schema: str | StructType) -> DataFrame:
    return records_df.withColumn(
        "entry", F.from_json("record", schema, {"mode": "FAILFAST"})
    )


def write_json(spark: SparkSession, path: str, document: object) -> None:
    """Write a document, such as a report or model parameters, as a single pretty-printed JSON file."""
    write_small_file(
        spark,
        path,
        json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n",
    )


def read_json(spark: SparkSession, path: str) -> object:
    """Read one small JSON file."""
    return json.loads(read_small_file(spark, path))
