"""Lossless readers and writers for CSV files with a header and any separator.

By default Spark trims values, escapes quotes with a backslash and reads empty strings as null. This module preserves
whitespace and line breaks, doubles quotes, and encodes null as an empty field and an empty string as ``""``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from sparkathlon.functions.text import escape_regex, null_to_empty
from sparkathlon.operators.reshape import with_columns_evaluated_once
from sparkathlon.runtime import new_scratch_path
from sparkathlon.sources.folders import list_dir, exists
from sparkathlon.sources.splitting import CsvGrammar, has_large_file, read_records

SPLIT_FILES = ("train.csv", "valid.csv", "test.csv")

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# The parser returns nullValue for unquoted empty fields. A sentinel absent from the data distinguishes them from "".
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "nullValue": uuid.uuid4().hex,
}

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def write_csv(
    df: DataFrame, folder: str, separator: str = ",", folders_by: Sequence[str] = ()
) -> None:
    """Write CSV part files with headers. Sorted input stays sorted when the files are read in filename order."""
    df.write.options(**_WRITE_OPTIONS).partitionBy(*folders_by).csv(
        folder, sep=separator
    )


def write_quoted_csv(df: DataFrame, folder: str) -> None:
    """Like :func:`write_csv`, but quote every non-null field. Spark's ``quoteAll`` would turn null into ``""``."""

    def format_line(cells: list[Column]) -> Column:
        quoted = (
            F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
            for cell in cells
        )
        return F.concat_ws(",", *(null_to_empty(cell) for cell in quoted))

    header = F.when(
        F.monotonically_increasing_id() % 2**_ROW_BITS == 0,
        format_line([F.lit(name) for name in df.columns]),
    )
    lines_df = df.select(
        F.concat_ws(
            "\n",
            header,
            format_line([F.col(name).cast("string") for name in df.columns]),
        )
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(folder)


def _cell_pattern(separator: str) -> str:
    return f'(?:"(?:[^"]++|"")*+"|(?:(?!{escape_regex(separator)})[^"])*+)'


def _plan_read(
    spark: SparkSession, path: str, separator: str
) -> tuple[DataFrame | None, bool]:
    """Choose a read strategy and return ``(records_df, multiline)``.

    ``records_df`` is set when only :func:`read_records` can split the files. Otherwise it is None, and ``multiline``
    indicates whether Spark should read each file in a single task. That applies when all files are small, or when
    quotes inside unquoted fields make it impossible to find record boundaries by counting quotes.
    """
    if not has_large_file(spark, path):
        return None, True
    pattern = _cell_pattern(separator)
    quoted_df = spark.read.text(path, recursiveFileLookup=True).filter(
        F.col("value").contains('"')
    )
    if quoted_df.filter(
        ~F.col("value").rlike(rf"\A{pattern}(?:{escape_regex(separator)}{pattern})*+\z")
    ).isEmpty():
        return None, False
    return read_records(spark, path, CsvGrammar(separator.encode())), True


def _parse_text_cells(
    records_df: DataFrame,
    names: Sequence[str],
    separator: str,
    footer_prefix: str | None = None,
) -> DataFrame:
    """Parse records into ``row_no`` (excluding the header) and a ``cells`` struct of strings, with partition values."""
    partition_cols = records_df.schema["origin"].dataType.names[1:]
    data_cols = [name for name in names if name not in partition_cols]
    line = F.concat(F.rtrim("record", F.lit("\r")), F.lit(separator))
    pattern = rf"\G({_cell_pattern(separator)}){escape_regex(separator)}"
    tokenized_df = with_columns_evaluated_once(
        records_df, {"raw": F.regexp_extract_all(line, F.lit(pattern))}
    )

    def unquote(raw: Column) -> Column:
        unescaped = F.replace(
            raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(raw.startswith('"'), unescaped).when(raw != "", raw)

    def build_error(message: str) -> Column:
        return F.raise_error(
            F.format_string(f"record %s of %s {message}", "row_no", "origin._path")
        )

    header = F.transform("raw", lambda raw: F.lower(unquote(raw)))
    is_data = F.when(
        (F.col("row_no") == 0)
        & (header == F.lit([name.lower() for name in data_cols])),
        False,
    )
    is_data = is_data.when(
        F.col("row_no") == 0, build_error("is not the schema's header")
    )
    if footer_prefix is not None:
        is_data = is_data.when(
            unquote(F.get("raw", 0)).startswith(footer_prefix), False
        )
    is_data = is_data.when(F.size("raw") == len(data_cols), True).otherwise(
        build_error("has too few or too many cells")
    )
    cells = [
        unquote(F.get("raw", index)).alias(name) for index, name in enumerate(data_cols)
    ]
    cells += [
        F.col("origin")[name].cast("string").alias(name) for name in partition_cols
    ]
    return tokenized_df.filter(is_data).select(
        (F.col("row_no") - 1).alias("row_no"), F.struct(*cells).alias("cells")
    )


def _cast_field(field: StructField) -> Column:
    text = F.col("cells")[field.name]
    cast_error = F.raise_error(
        F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), text)
    )
    return F.coalesce(
        text.try_cast(field.dataType), F.when(text != "", cast_error)
    ).alias(field.name)


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    separator: str = ",",
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files with headers, failing on any header or value that does not match the schema.

    Large files are split across tasks, even with multiline fields. Pass ``line_breaks=False`` to skip the scan that
    detects embedded line breaks.
    """
    struct_type = _to_struct_type(schema)
    records_df, multiline = (
        _plan_read(spark, path, separator) if line_breaks else (None, False)
    )
    if records_df is None:
        reader = spark.read.schema(struct_type).options(**_READ_OPTIONS)
        return reader.csv(path, sep=separator, multiLine=multiline, mode="FAILFAST")
    extra_fields = [
        field
        for field in records_df.schema["origin"].dataType[1:]
        if field.name not in struct_type.names
    ]
    return _parse_text_cells(records_df, struct_type.names, separator).select(
        *map(_cast_field, [*struct_type, *extra_fields])
    )


def read_numbered_csv(
    spark: SparkSession, path: str, schema: str | StructType, separator: str = ","
) -> DataFrame:
    """Like :func:`read_csv`, but add a zero-based ``row_no`` within each file, excluding the header."""
    if (
        records_df := read_records(spark, path, CsvGrammar(separator.encode()))
    ) is None:
        raise ValueError(
            f"{path} has a quote that is not closed, or that stands inside an unquoted cell"
        )
    return _parse_text_cells(
        records_df, _to_struct_type(schema).names, separator
    ).select("row_no", *map(_cast_field, _to_struct_type(schema)))


def read_header(spark: SparkSession, path: str, separator: str = ",") -> list[str]:
    """Return the column names in the CSV header, followed by any partition columns."""
    return spark.read.csv(path, sep=separator, header=True, escape='"').columns


def infer_schema(spark: SparkSession, folder: str, separator: str = ",") -> StructType:
    """Infer a schema for :func:`read_splits`. This requires an extra scan of the training files."""
    train_path = (
        f"{folder}/train.csv"
        if exists(spark, f"{folder}/train.csv")
        else f"{folder}/split=train"
    )
    records_df, multiline = _plan_read(spark, train_path, separator)
    reader = spark.read.options(sep=separator, escape='"', inferSchema=True)
    if records_df is None:
        df = reader.csv(train_path, header=True, multiLine=multiline)
    else:
        # Replace embedded line breaks so Spark can split the files. Affected fields are still inferred as strings.
        folder = new_scratch_path(spark, "lines")
        records_df.filter("row_no > 0").select(
            F.translate(F.rtrim("record", F.lit("\r")), "\r\n", "__")
        ).write.text(folder)
        df = reader.csv(folder).toDF(*read_header(spark, train_path, separator))
    # Widen int to long, since other splits may contain larger values than the training split.
    fields = (
        (
            StructField(field.name, LongType())
            if field.dataType == IntegerType()
            else field
        )
        for field in df.schema
    )
    return StructType(list(fields)).add("split", "string")


def export_splits(df: DataFrame, folder: str, separator: str = ",") -> None:
    """Write contest CSV files with headers, partitioned by ``split``. The train partition is written even if empty."""
    write_csv(df, folder, separator, folders_by=["split"])
    if not exists(df.sparkSession, f"{folder}/split=train"):
        write_csv(df.drop("split").limit(0), f"{folder}/split=train", separator)


def read_splits(
    spark: SparkSession, folder: str, schema: str | StructType, separator: str = ","
) -> DataFrame:
    """Read contest files into one DataFrame, with each row's dataset split in the ``split`` column.

    The folder contains either ``split=<name>`` partitions or a subset of ``SPLIT_FILES``. Columns missing from one of
    those files, such as the label in a test file, are filled with null.
    """
    struct_type = _to_struct_type(schema)
    output_cols = [f"`{name}`" for name in struct_type.names]
    files = [name for name in list_dir(spark, folder) if name in SPLIT_FILES]
    if not files:
        # Spark reads an empty partition value back as null.
        df = read_csv(spark, folder, struct_type, separator).withColumn(
            "split", null_to_empty("split")
        )
        return df.select(*output_cols)

    def read_file(name: str) -> DataFrame:
        header = read_header(spark, f"{folder}/{name}", separator)
        df = read_csv(
            spark,
            f"{folder}/{name}",
            StructType([struct_type[column] for column in header]),
            separator,
        )
        missing_cols = {
            field.name: F.lit(None).cast(field.dataType)
            for field in struct_type
            if field.name not in header
        }
        return df.withColumns(
            missing_cols | {"split": F.lit(name.removesuffix(".csv"))}
        ).select(*output_cols)

    return reduce(DataFrame.unionByName, map(read_file, files))


def read_csv_with_footer(
    spark: SparkSession,
    path: str,
    schema: str,
    columns: list[str],
    footer_prefix: str,
    separator: str = "\t",
) -> DataFrame:
    """Read only ``columns`` from wide CSV files, dropping the footer whose first field starts with ``footer_prefix``.

    Fields are read as strings and cast after the footer is filtered out, so other malformed values still fail.
    """
    struct_type = StructType.fromDDL(schema)
    records_df, multiline = _plan_read(spark, path, separator)
    if records_df is not None:
        df = _parse_text_cells(records_df, struct_type.names, separator, footer_prefix)
        return df.select(*(_cast_field(struct_type[name]) for name in columns))
    string_schema = ", ".join(f"`{name}` string" for name in struct_type.names)
    raw_df = (
        spark.read.schema(string_schema)
        .options(**_READ_OPTIONS)
        .csv(path, sep=separator, multiLine=multiline)
    )
    df = raw_df.filter(~null_to_empty(struct_type.names[0]).startswith(footer_prefix))
    return df.select(
        *(F.col(name).cast(struct_type[name].dataType) for name in columns)
    )
