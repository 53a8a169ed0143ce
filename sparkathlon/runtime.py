"""Helpers for checkpointing, partitioning and concurrent job submission.

All intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so they survive
executor loss.
"""

from __future__ import annotations

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

MAX_CONCURRENT_JOBS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="sparkathlon-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use this instead of :func:`materialize` for state in iterative joins.

    A checkpoint keeps the optimizer's size estimate. Joins multiply estimates, so their number of digits would double
    with every iteration, until planning took longer than execution. A Parquet table reports its actual size.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Return the task count for a wide stage: the larger of the shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` to one partition per core for expensive per-row work.

    Inputs that already have at least that many partitions are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= cores
        else df.repartition(cores, partition_key)
    )


def repartition_by_size(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` by data size if it has fewer partitions than cores.

    Intended for scans of a few files that may be large but are not splittable.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.hint("rebalance")


def choose_num_partitions(
    spark: SparkSession, num_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a partition count of one per core, adjusted to target ``min_rows`` to ``max_rows`` rows per partition."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / min_rows)
    )
    return max(usable_cores, math.ceil(num_rows / max_rows), 1)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from fitted parameters or summary statistics, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Submitting independent Spark jobs concurrently keeps cores busy during small stages.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps with :func:`map_concurrently` and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
