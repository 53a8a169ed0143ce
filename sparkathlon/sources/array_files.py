"""Read NumPy ``.npy`` files as DataFrames, and join DataFrames from separate files by row position."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sparkathlon.operators.batches import to_arrow
from sparkathlon.runtime import as_table, map_concurrently
from sparkathlon.sources.folders import read_first_bytes, size_in_bytes

HEADER_BYTES = 2**14
BLOCK_BYTES = 2**20
BYTES_PER_TASK = 2**27

_FIXED_LENGTH_INPUT_CLASSES = (
    "org.apache.hadoop.mapreduce.lib.input.FixedLengthInputFormat",
    "org.apache.hadoop.io.LongWritable",
    "org.apache.hadoop.io.BytesWritable",
)


def read_array_file(spark: SparkSession, path: str, name: str = "values") -> DataFrame:
    """Read a ``.npy`` file as one row per index of its first axis, with a zero-based ``row_no`` and an array column.

    Shape and dtype come from the header. Remaining axes are flattened, and dtypes Spark does not support are widened.
    The file is read in parallel. Raise ValueError if it is column-major or its size does not match the header.
    """
    header = io.BytesIO(read_first_bytes(spark, path, HEADER_BYTES))
    read_header = (
        npy.read_array_header_1_0
        if npy.read_magic(header) == (1, 0)
        else npy.read_array_header_2_0
    )
    shape, fortran_order, dtype = read_header(header)
    width = math.prod(shape[1:])
    size = size_in_bytes(spark, path)
    row_bytes = width * dtype.itemsize
    if not shape or not width or fortran_order or dtype.kind not in "biuf":
        raise ValueError(f"{path} does not hold numbers row by row")
    if size != header.tell() + shape[0] * row_bytes:
        raise ValueError(f"the length of {path} differs from the header")
    target_dtype = np.promote_types(
        dtype, {"u": np.int8, "f": np.float32}.get(dtype.kind, dtype)
    )

    chunks_df = _read_row_chunks(spark, path, size, header.tell(), row_bytes)
    has_full_rows = F.length("data") >= row_bytes
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "data")))["data"]
    reassembled_df = chunks_df.where(~has_full_rows).groupBy(
        F.col("start") - F.col("start") % row_bytes
    )
    reassembled_df = reassembled_df.agg(
        F.aggregate(sorted_fragments, F.lit(b""), lambda acc, x: F.concat(acc, x))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            rows = (
                np.frombuffer(chunk["data"], dtype)
                .astype(target_dtype)
                .reshape(-1, width)
            )
            yield pa.record_batch(
                {
                    "row_no": chunk["start"] // row_bytes + np.arange(len(rows)),
                    name: to_arrow(rows),
                }
            )

    element_type = from_arrow_type(pa.from_numpy_dtype(target_dtype)).simpleString()
    return (
        chunks_df.where(has_full_rows)
        .union(reassembled_df)
        .mapInArrow(decode, f"row_no bigint, `{name}` array<{element_type}>")
    )


def _read_row_chunks(
    spark: SparkSession, path: str, size: int, header_bytes: int, row_bytes: int
) -> DataFrame:
    """Read the bytes after the header as ``data`` chunks with their ``start`` offsets.

    Each chunk contains either complete rows or a row fragment at a split boundary.
    """
    task_bytes = min(
        math.ceil(size / spark.sparkContext.defaultParallelism), BYTES_PER_TASK
    )
    # Spark has no DataFrame reader for byte ranges. Hadoop's FixedLengthInputFormat can read any file, provided the
    # record length divides the file size.
    lengths = np.arange(1, min(BLOCK_BYTES, task_bytes) + 1)
    options = {
        "fixedlengthinputformat.record.length": str(lengths[size % lengths == 0][-1]),
        "mapreduce.input.fileinputformat.split.maxsize": str(task_bytes),
    }
    blocks = spark.sparkContext.newAPIHadoopFile(
        path, *_FIXED_LENGTH_INPUT_CLASSES, conf=options
    )
    return blocks.mapPartitions(
        partial(_split_at_row_boundaries, header_bytes, row_bytes)
    ).toDF("start bigint, data binary")


def _split_at_row_boundaries(
    header_bytes: int, row_bytes: int, blocks: Iterable[tuple[int, bytes]]
) -> Iterator[tuple[int, bytes]]:
    buffer, end = bytearray(), 0

    def flush(length: int) -> Iterator[tuple[int, bytes]]:
        if chunk := bytes(buffer[:length]):
            yield end - len(buffer), chunk
        del buffer[:length]

    def flush_rows() -> Iterator[tuple[int, bytes]]:
        yield from flush((len(buffer) - end) % row_bytes)
        yield from flush(len(buffer) // row_bytes * row_bytes)

    for offset, block in blocks:
        buffer += block[max(header_bytes - offset, 0) :]
        end = offset + len(block) - header_bytes
        if len(buffer) >= BLOCK_BYTES + row_bytes:
            yield from flush_rows()
    yield from flush_rows()
    yield from flush(len(buffer))


def zip_by_position(*dfs: DataFrame) -> DataFrame:
    """Join DataFrames on their zero-based ``row_no``. Raise ValueError if their row counts differ."""
    materialized_dfs = map_concurrently(dfs[0].sparkSession, as_table, dfs)
    if len({*(counts := [df.count() for df in materialized_dfs])}) > 1:
        raise ValueError(f"the files hold different numbers of records: {counts}")
    return reduce(
        lambda left, right: left.join(right.hint("merge"), "row_no"), materialized_dfs
    )
