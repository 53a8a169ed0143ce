"""DataFrame helpers for the corpus operators: pass-through columns, materialization and joins."""

from __future__ import annotations

import pickle
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.operators.joins import (
    get_broadcast_limit,
    measure_table_bytes,
    salted_join,
)
from sparkathlon.runtime import as_table
from sparkathlon.sources.folders import size_in_bytes

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Executors holding batches of full documents have little memory left for a broadcast hash table.
BROADCAST_BYTES = 16 * 2**20
SMALL_FILE_BYTES = 16 * 2**20

ROW_COL = "row"
DOCUMENT_KEY_COLS = ["doc_id", "version"]


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string and replace nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLS`` columns: the ID, and a text hash that distinguishes rows sharing an ID."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("version"),
    ]


def pack_row() -> Column:
    """Pack all input columns into the ``ROW_COL`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias(ROW_COL)


def unpack_row(df: DataFrame, new_columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Expand the ``ROW_COL`` struct and append ``new_columns``, replacing existing columns of the same name."""
    columns = {
        name.lower(): F.col(ROW_COL)[name].alias(name)
        for name in df.schema[ROW_COL].dataType.names
    }
    return df.select(
        *(
            columns
            | {
                name: as_column(value).alias(name)
                for name, value in new_columns.items()
            }
        ).values()
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, cleaning up shuffle files that are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return as_table(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def attach(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with few rows per key. Broadcast it if a scan shows it is small; otherwise salt hot keys."""
    join_keys = [on] if isinstance(on, str) else list(on)
    if measure_table_bytes(table) <= min(get_broadcast_limit(table), BROADCAST_BYTES):
        return rows.join(F.broadcast(table), join_keys, how)
    return salted_join(rows, table, join_keys, how)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger inputs have enough partitions already."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if 0 < len(files) <= num_cores // 2 and all(
        size_in_bytes(spark, unquote(file)) <= SMALL_FILE_BYTES for file in files
    ):
        return df.repartition(num_cores)
    return df
