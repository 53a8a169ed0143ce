"""Custom aggregations with map-side combine, for any number of groups of any size.

Spark's built-in Python aggregations shuffle all rows of a group to one task. Here each task first reduces a group to
one mergeable summary, and the result remains a DataFrame. Spark sorts the rows, spilling to disk if needed, so a
worker processes one group at a time.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise
from typing import Generic

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkathlon.operators.batches import Summary

# Approximate upper bound on the number of summaries a task merges per group.
MERGE_FAN_IN = 4_096
GROUPS_PER_BATCH = 1_024


@dataclass(frozen=True)
class Aggregate(Generic[Summary]):
    """A custom aggregation over mergeable summaries.

    ``summarise`` reduces a batch of a group's rows to a summary, ``merge`` combines two summaries in any order, and
    ``finish`` converts the final summary to values matching ``schema``. Summaries should be small, plain data such as
    tuples of arrays.
    """

    summarise: Callable[[pa.RecordBatch], Summary]
    merge: Callable[[Summary, Summary], Summary]
    finish: Callable[[Summary], Sequence]
    schema: str


def aggregate_groups(
    df: DataFrame, keys: Sequence[str], aggregate: Aggregate, fan_in: int = MERGE_FAN_IN
) -> DataFrame:
    """Return one row per group with its ``keys`` and the aggregate's columns. Keys must be atomic types and may be null."""

    def merge_summaries(batch: pa.RecordBatch) -> object:
        return reduce(aggregate.merge, map(pickle.loads, batch["_summary"].to_pylist()))

    def apply_stage(
        input_df: DataFrame, summarise: Callable, finish: Callable, schema: str
    ) -> DataFrame:
        value_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(value_schema)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for groups in batched(
                _summarise_groups(batches, keys, summarise, aggregate.merge),
                GROUPS_PER_BATCH,
            ):
                key_rows, summaries = zip(*groups)
                values = pa.record_batch(
                    [*map(list, zip(*map(finish, summaries)))], arrow_schema
                )
                yield pa.record_batch(
                    [*pa.concat_batches(key_rows).columns, *values.columns],
                    [*keys, *value_schema.names],
                )

        return input_df.sortWithinPartitions(*keys).mapInArrow(
            aggregate_partition, StructType([*df.select(*keys).schema, *value_schema])
        )

    partial_output_args = (lambda summary: [pickle.dumps(summary)]), "_summary binary"
    partial_df = apply_stage(df, aggregate.summarise, *partial_output_args)
    num_buckets = df.rdd.getNumPartitions()
    while (num_buckets := math.ceil(num_buckets / fan_in)) > 1:
        salted_df = partial_df.withColumn(
            "_lane", F.spark_partition_id() % num_buckets
        ).repartition(*keys, "_lane")
        partial_df = apply_stage(salted_df, merge_summaries, *partial_output_args)
    return apply_stage(
        partial_df.repartition(*keys),
        merge_summaries,
        aggregate.finish,
        aggregate.schema,
    )


def _summarise_groups(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    summarise: Callable,
    merge: Callable,
) -> Iterator[tuple[pa.RecordBatch, object]]:
    """Yield (key row, summary) for each run of consecutive rows with equal keys. A run may span multiple batches."""
    current_key = summary = None
    for batch in filter(len, batches):
        key_rows = batch.select(keys)
        boundaries = _find_key_boundaries(
            pa.concat_batches(
                [key_rows[:1] if current_key is None else current_key, key_rows]
            )
        ).tolist()
        for index, (start, end) in enumerate(pairwise([0, *boundaries, len(batch)])):
            if index:
                yield current_key, summary
                current_key = None
            if start < end:
                partial = summarise(batch[start:end])
                current_key, summary = key_rows[start : start + 1], (
                    partial if current_key is None else merge(summary, partial)
                )
    if current_key is not None:
        yield current_key, summary


def _find_key_boundaries(key_rows: pa.RecordBatch) -> np.ndarray:
    """Return the indices of rows whose key differs from the next row's."""
    codes = [
        pc.dictionary_encode(column, null_encoding="encode").indices.to_numpy()
        for column in key_rows.columns
    ]
    return np.flatnonzero(np.diff(codes).any(axis=0))
