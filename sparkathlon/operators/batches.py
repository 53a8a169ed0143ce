"""Helpers for processing vector columns as NumPy matrices, one Arrow batch at a time."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName

Summary = TypeVar("Summary")

MERGE_FAN_IN = 64
MAX_SUMMARY_KEYS = 20_000
MAX_CHUNK_CELLS = 2**21


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null vectors of equal length to a float64 matrix with one row per vector.

    Dense vectors are arrays; sparse vectors are structs of ``size``, ``indices`` and ``values``.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not pa.types.is_struct(vectors.type):
        return (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64)
            .reshape(len(vectors), -1)
        )
    size, indices, values = (
        pc.struct_field(vectors, name) for name in ("size", "indices", "values")
    )
    matrix = np.zeros((len(vectors), size[0].as_py()))
    row_indices = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
    matrix[row_indices, indices.flatten().to_numpy()] = values.flatten().to_numpy()
    return matrix


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a 1-D array to an Arrow array of scalars, or a matrix to a list array with one list per row."""
    if values.ndim == 1:
        return pa.array(values)
    num_rows, width = values.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, pa.array(values.ravel())
    )


def _sparse_width(column: pa.Array) -> int:
    """Return the dimension of a sparse vector column, or 1 for any other column."""
    is_sparse = pa.types.is_struct(column.type) and "indices" in column.type.names
    return (pc.max(pc.struct_field(column, "size")).as_py() or 1) if is_sparse else 1


def split_sparse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the memory needed to densify their sparse vectors. Empty batches are skipped."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in row_chunks(len(batch), max(map(_sparse_width, batch.columns)))
        )


def deterministic_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` so that equal rows give identical results at any position, which preserves ties."""
    return np.einsum("ij,jk->ik", rows, matrix)


def map_vectors(
    func: Callable[[np.ndarray], np.ndarray], vector: ColumnOrName, return_type: str
) -> Column:
    """Apply a matrix function that returns one scalar or vector per row to a vector column, propagating nulls."""

    def apply(vectors: pa.Array) -> pa.Array:
        if vectors.null_count == len(vectors):
            return pa.nulls(len(vectors))
        chunks = split_sparse_batches(
            [pa.record_batch({"vector": vectors.drop_null()})]
        )
        results = to_arrow(
            np.concatenate([func(to_matrix(chunk["vector"])) for chunk in chunks])
        )
        if not vectors.null_count:
            return results
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return F.arrow_udf(apply, return_type)(vector)


def row_chunks(rows: int, width: int, max_cells: int = MAX_CHUNK_CELLS) -> list[slice]:
    """Return row slices small enough for each chunk's ``width``-column matrix to fit in task memory."""
    chunk_size = max(max_cells // max(width, 1), 1)
    return [slice(start, start + chunk_size) for start in range(0, rows, chunk_size)]


def group_indices_by_key(keys: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Return each distinct key in a batch paired with its row indices."""
    encoded = pc.dictionary_encode(keys, null_encoding="encode")
    codes = encoded.indices.to_numpy()
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(encoded.dictionary.to_pylist(), row_indices)


def merge_by_key(
    merge_fn: Callable[[Summary, Summary], Summary],
) -> Callable[[dict, dict], dict]:
    """Return a function that merges two dicts of summaries by key and raises above ``MAX_SUMMARY_KEYS`` keys."""

    def merge_dicts(left: dict, right: dict) -> dict:
        for key, summary in right.items():
            left[key] = merge_fn(left[key], summary) if key in left else summary
        if len(left) > MAX_SUMMARY_KEYS:
            raise ValueError(
                f"one model per group is meant for at most {MAX_SUMMARY_KEYS} groups"
            )
        return left

    return merge_dicts


def add_parts(left: tuple, right: tuple) -> tuple:
    """Add two tuples of partial sums element-wise."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def reduce_batches(
    df: DataFrame,
    summarise_fn: Callable[[pa.RecordBatch], Summary],
    merge_fn: Callable[[Summary, Summary], Summary],
    fan_in: int = MERGE_FAN_IN,
) -> Summary | None:
    """Reduce a DataFrame to one summary whose size is independent of the row count, or None if it is empty.

    Each task merges the summaries of its batches. The partial results are combined by tree reduction, so no single
    process receives more than ``fan_in`` of them. ``df`` should be a plain scan or already materialized.
    """

    def merge_and_serialize(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        merged = None
        for summary in summaries:
            merged = summary if merged is None else merge_fn(merged, summary)
        if merged is not None:
            yield pa.record_batch({"summary": [cloudpickle.dumps(merged)]})

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(map(summarise_fn, split_sparse_batches(batches)))

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            pickle.loads(payload.as_py())
            for batch in batches
            for payload in batch["summary"]
        )

    partial_df = df.mapInArrow(summarise_partition, "summary binary")
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        partial_df = partial_df.repartition(num_partitions).mapInArrow(
            merge_summaries, "summary binary"
        )
    summaries = [pickle.loads(row.summary) for row in partial_df.collect()]
    return reduce(merge_fn, summaries) if summaries else None
