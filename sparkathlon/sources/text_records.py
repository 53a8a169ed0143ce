"""Readers and writers for text files of space-separated numbers, where a line's position determines its meaning.

The directory readers parse each file in a single task and validate its counts against its header. The file number comes
from the ``file_no=<n>`` partition directory, which orders the files, or otherwise from a hash of the path. Use
:func:`scan_sectioned_file` to read a single file of any size in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.operators.reshape import name_at_index, with_columns_evaluated_once
from sparkathlon.runtime import materialize

ROWS_PER_FILE = 20_000
SECTIONS = ("header", "train", "query", "labels")


def write_lines(
    df: DataFrame, folder: str, line_col: ColumnOrName, order_by: Sequence[ColumnOrName]
) -> None:
    """Write one value per line, globally sorted when the part files are read in name order."""
    df.orderBy(*order_by).select(as_column(line_col).cast("string")).write.text(folder)


def _write_files(files_df: DataFrame, folder: str) -> None:
    files_df.select("file_no", "value").write.partitionBy("file_no").text(folder)


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``file_no``, header ``counts`` and ``lines``, excluding trailing blank lines."""
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    file_no = F.regexp_extract(
        "_metadata.file_path", r"/file_no=([0-9]+)/[^/]*\z", 1
    ).try_cast("bigint")
    files_df = files_df.select(
        F.coalesce(file_no, F.xxhash64("_metadata.file_path")).alias("file_no"), "value"
    )
    files_df = with_columns_evaluated_once(
        files_df, {"lines": F.split(F.rtrim("value", F.lit(" \r\n")), "\r?\n")}
    )
    return files_df.select(
        "file_no", "lines", _parse_cells(F.col("lines")[0], "int").alias("counts")
    )


def _parse_cells(line_col: ColumnOrName, cell_type: str) -> Column:
    return F.split(F.trim(line_col), " +").cast(f"array<{cell_type}>")


def _value_or_raise(value: Column, condition: Column, message: str) -> Column:
    return F.when(condition, value).otherwise(
        F.raise_error(F.format_string(f"file %s: {message}", "file_no"))
    )


def write_point_files(points_df: DataFrame, folder: str) -> None:
    """Write one file per ``file_no``, with a row count header followed by 'population x y' lines."""
    lines = F.collect_list(F.concat_ws(" ", "population", "x", "y"))
    _write_files(
        points_df.groupBy("file_no").agg(
            F.concat_ws("\n", F.count("*"), lines).alias("value")
        ),
        folder,
    )


def read_point_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files with a row count header followed by 'population x y' lines. A population may span multiple files."""
    lines = F.slice("lines", 2, F.size("lines"))
    validated = _value_or_raise(
        lines,
        F.size(lines) == F.col("counts")[0],
        "the number of points differs from the header",
    )
    points_df = _read_files(spark, folder).select(F.explode(validated).alias("line"))
    cells_df = points_df.select(_parse_cells("line", "string").alias("cells"))
    return cells_df.selectExpr(
        "bigint(cells[0]) AS population",
        "double(cells[1]) AS x",
        "double(cells[2]) AS y",
    )


def write_sectioned_files(df: DataFrame, folder: str, num_dims: int) -> None:
    """Write vectors with ``file_no``, ``is_query``, ``row_no`` (0-based per section) and an optional ``class``.

    Each file has a header of four counts (train rows, query rows, dimensions, labels) and three sections, each
    preceded by a blank line: train vectors, query vectors, and 'index class' lines.
    """

    def collect_section(condition: Column, line: Column) -> Column:
        entries = F.collect_list(
            F.when(condition, F.struct("row_no", line.alias("line")))
        )
        return F.array_prepend(F.sort_array(entries)["line"], "")

    is_query = F.col("is_query")
    vector = F.array_join(F.col("vector").cast("array<string>"), " ")
    is_labelled = ~is_query & F.isnotnull("class")
    label = F.concat_ws(" ", "row_no", "class")
    header = F.concat_ws(
        " ",
        F.count_if(~is_query),
        F.count_if(is_query),
        F.lit(num_dims),
        F.count_if(is_labelled),
    )
    sections = (
        collect_section(~is_query, vector),
        collect_section(is_query, vector),
        collect_section(is_labelled, label),
    )
    _write_files(
        df.groupBy("file_no").agg(F.concat_ws("\n", header, *sections).alias("value")),
        folder,
    )


def read_sectioned_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows written by :func:`write_sectioned_files`, joining labels to vectors by position in each file."""
    num_train, num_queries, num_dims, num_labels = (
        F.col("counts")[i] for i in range(4)
    )
    sections = {
        "train": (F.lit(2), num_train),
        "query": (num_train + 3, num_queries),
        "label": (num_train + num_queries + 4, num_labels),
    }
    slices = {
        name: F.slice("lines", start + 1, count)
        for name, (start, count) in sections.items()
    }
    matches_header = (
        F.size(F.array_remove("lines", "")) == 1 + num_train + num_queries + num_labels
    )
    for name, (_, count) in sections.items():
        matches_header &= F.size(F.array_remove(slices[name], "")) == count
    structs = F.array(
        *(
            F.struct(F.lit(name).alias("section"), part.alias("part"))
            for name, part in slices.items()
        )
    )
    structs = _value_or_raise(
        structs, matches_header, "the sizes of the sections differ from the header"
    )
    lines_df = _read_files(spark, folder).select(
        "file_no", num_dims.alias("size"), F.inline(structs)
    )
    lines_df = lines_df.select(
        "file_no", "size", "section", F.posexplode("part").alias("row_no", "line")
    )

    is_label = F.col("section") == "label"
    values = F.col("values")
    vector = _value_or_raise(
        values,
        F.size(values) == F.col("size"),
        "a vector's length differs from the header",
    )
    vectors_df = (
        lines_df.filter(~is_label)
        .withColumn("values", _parse_cells("line", "double"))
        .select(
            "file_no",
            (F.col("section") == "query").alias("is_query"),
            "row_no",
            vector.alias("vector"),
        )
    )
    labels_df = (
        lines_df.filter(is_label)
        .withColumn("values", _parse_cells("line", "int"))
        .select(
            "file_no",
            F.lit(False).alias("is_query"),
            values[0].alias("row_no"),
            values[1].alias("class"),
        )
    )
    return vectors_df.join(
        labels_df.hint("merge"), ["file_no", "is_query", "row_no"], "left"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single text file in parallel and return each ``line`` with its 1-based ``line_no``."""
    lines_df = spark.read.text(path).select(
        F.col("value").alias("line"),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("arrival"),
    )
    return with_row_number(
        materialize(lines_df), "line_no", ["file_block_start", "arrival"]
    ).select("line_no", "line")


def scan_sectioned_file(spark: SparkSession, path: str) -> DataFrame:
    """Parse a file's non-blank lines into ``line_no``, ``section``, ``row_no`` (0-based per section) and ``numbers``.

    The ``SECTIONS`` are separated by single blank lines. Raises ``ValueError`` if they do not match the header.
    """
    lines_df = materialize(read_numbered_lines(spark, path))
    is_blank = F.trim("line") == ""
    separators = [
        row.line_no
        for row in lines_df.filter(is_blank).orderBy("line_no").take(len(SECTIONS) - 1)
    ]
    preceding_separators = F.filter(
        F.lit([0, *separators]), lambda separator: separator < F.col("line_no")
    )
    parsed_df = lines_df.filter(~is_blank).select(
        "line_no",
        name_at_index(SECTIONS, F.size(preceding_separators) - 1).alias("section"),
        (F.col("line_no") - F.array_max(preceding_separators) - 1).alias("row_no"),
        _parse_cells("line", "double").alias("numbers"),
    )
    header = parsed_df.filter("line_no = 1").first()
    if header is None or len(header.numbers) != 4:
        raise ValueError(f"{path} does not start with a header of four counts")
    num_train, num_queries, num_dims, num_labels = header.numbers
    expected = zip(
        SECTIONS, (1, num_train, num_queries, num_labels), (4, num_dims, num_dims, 2)
    )
    actual = (
        parsed_df.groupBy("section")
        .agg(F.count("*"), F.min(F.size("numbers")), F.max(F.size("numbers")))
        .collect()
    )
    if set(map(tuple, actual)) != {
        (name, count, width, width) for name, count, width in expected if count
    }:
        raise ValueError(f"the sections of {path} differ from the header")
    return parsed_df
