"""Keyed state for skewed streams, where a hot key may account for a third of all messages.

Spark shuffles all rows for a key to the task that holds its state. To limit skew, each task first pre-aggregates its
rows to the few the state needs, like a map-side combine. Each batch reads and writes state only for its own keys.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(time_col: str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, avoiding time zone shifts and pandas timestamp limits."""
    return F.expr(f"(`{time_col}` - {_EPOCH}) div {_MICROSECOND}")


def from_micros(micros_col: str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. Inverse of :func:`to_micros`."""
    return F.expr(f"{_EPOCH} + {_MICROSECOND} * `{micros_col}`")


def with_keyed_state(
    stream_df: DataFrame,
    key: str,
    combine: Callable[[np.ndarray], np.ndarray],
    emit: Callable[[Sequence[tuple], Sequence[tuple]], list[tuple]],
    schema: str,
) -> DataFrame:
    """Aggregate rows into per-key state with ``combine`` and output the result of ``emit`` for each batch.

    All input columns must be numeric and non-null. ``combine`` takes and returns a NumPy record array that may contain
    multiple keys, and must produce the same result whether applied at once or incrementally. ``emit`` receives one
    key's state records before and after a batch, and returns rows matching ``schema``.
    """
    input_cols = stream_df.columns
    output_cols = StructType.fromDDL(schema).names

    def to_records(table: pa.RecordBatch | pd.DataFrame) -> np.ndarray:
        return np.asarray(
            np.rec.fromarrays(
                [table[name].to_numpy() for name in input_cols], names=input_cols
            )
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for combined in (combine(to_records(batch)) for batch in batches if len(batch)):
            yield pa.record_batch({name: combined[name] for name in input_cols})

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        acc = [pickle.loads(state.get[0])] if state.exists else []
        previous_records = acc[0].tolist() if acc else []
        for pdf in pdfs:
            acc = [combine(np.concatenate([*acc, to_records(pdf)]))]
        state.update((pickle.dumps(acc[0]),))
        if rows := emit(previous_records, acc[0].tolist()):
            yield pd.DataFrame(rows, columns=output_cols)

    grouped = stream_df.mapInArrow(
        pre_aggregate, stream_df.schema.toNullable()
    ).groupBy(key)
    return grouped.applyInPandasWithState(
        update_state, schema, "records binary", "update", GroupStateTimeout.NoTimeout
    )
