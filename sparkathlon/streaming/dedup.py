"""Streaming deduplication of position messages.

Most duplicates arrive soon after the original and are dropped using streaming state with a TTL. The remaining rows are
checked against a persistent index of all ids seen so far. This keeps the state bounded and the result exact.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.plans.job import JobResult
from sparkathlon.runtime import create_local_df
from sparkathlon.sources.folders import list_dir, find_latest_run, next_run_path
from sparkathlon.streaming.feeds import (
    FILES_PER_BATCH,
    run_foreach_batch,
    read_parquet_stream,
    run_on_replay,
)
from sparkathlon.streaming.upserts import UpsertTable

DEDUP_WINDOW_SECONDS = 600.0
# Ranges of 2 ** KEY_RANGE_BITS consecutive ids are assigned round-robin to buckets, the index's partition directories.
NUM_INDEX_BUCKETS = 64
KEY_RANGE_BITS = 20


def deduplicate_within_window(
    stream_df: DataFrame, key: str, memory_seconds: float
) -> DataFrame:
    """Drop rows whose key was already seen in the same batch or within the last ``memory_seconds``.

    The watermark uses batch start time rather than event time, so no row is dropped as late. This assumes only that
    the cluster clock never moves back by ``memory_seconds`` or more.
    """
    if memory_seconds <= 0:
        raise ValueError("the memory must be longer than 0 seconds")
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    timestamped_df = timestamped_df.withWatermark(
        "_batch_time", f"{math.ceil(1000 * memory_seconds)} milliseconds"
    )
    return timestamped_df.dropDuplicatesWithinWatermark([key]).drop("_batch_time")


def _drop_indexed_keys(rows: DataFrame, index: UpsertTable, batch_id: int) -> DataFrame:
    """Drop rows whose key was indexed by an earlier batch, scanning only the matching buckets and key ranges."""
    (key,) = index.key
    key_ranges = rows.groupBy(index.period).agg(F.min(key), F.max(key)).collect()
    index_df = index.history(
        before=batch_id, periods=[bucket for bucket, *_ in key_ranges]
    )
    range_filters = (
        F.isnull(key) if low is None else F.col(key).between(low, high)
        for _, low, high in key_ranges
    )
    seen_keys_df = index_df.filter(reduce(or_, range_filters, F.lit(False))).select(
        F.col(key).alias("_known")
    )
    # The join key is unique on both sides, so the join is not skewed.
    return rows.join(
        seen_keys_df.hint("merge"), F.col(key).eqNullSafe(F.col("_known")), "left_anti"
    )


def append_deduplicated(
    stream_df: DataFrame,
    key: str,
    output_dir: str,
    name: str,
    memory_seconds: float = DEDUP_WINDOW_SECONDS,
) -> DataFrame:
    """Append the first row for each integer ``key`` to the Parquet directory ``name`` and return its full contents.

    Null is treated as a key of its own. Each batch writes its subdirectory once and checks only index entries from
    earlier batches, so retrying it after a crash neither loses nor duplicates rows.
    """
    spark = stream_df.sparkSession
    sink_dir = f"{output_dir}/{name}"
    bucket = F.pmod(
        F.shiftright(F.col(key).cast("long"), KEY_RANGE_BITS), F.lit(NUM_INDEX_BUCKETS)
    )
    schema = f"{key} {stream_df.schema[key].dataType.simpleString()}"
    index = UpsertTable(
        spark,
        f"{output_dir}/index",
        schema,
        [key],
        period=F.coalesce(bucket, F.lit(NUM_INDEX_BUCKETS)),
    )

    def read_output(*paths: str) -> DataFrame:
        return (
            spark.read.schema(stream_df.schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], stream_df.schema)
        )

    def append_batch(rows: DataFrame, batch_id: int) -> None:
        if (path := find_latest_run(spark, f"{sink_dir}/{batch_id:010d}")) is None:
            _drop_indexed_keys(rows, index, batch_id).write.parquet(
                path := next_run_path(spark, f"{sink_dir}/{batch_id:010d}")
            )
        index.upsert(batch_id, read_output(path).select(key))

    run_foreach_batch(
        deduplicate_within_window(stream_df, key, memory_seconds),
        output_dir,
        append_batch,
    )
    return read_output(
        *filter(
            None,
            (
                find_latest_run(spark, f"{sink_dir}/{batch_dir}")
                for batch_dir in list_dir(spark, sink_dir)
            ),
        )
    )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    memory_seconds: float = DEDUP_WINDOW_SECONDS,
) -> JobResult:
    """Stream the position files, appending deduplicated messages to ``pings`` and their ids to ``index``."""
    pings_df = read_parquet_stream(
        spark, input_dir, "vehicle_positions", files_per_batch
    )
    return JobResult(
        append_deduplicated(pings_df, "ping_id", output_dir, "pings", memory_seconds)
    )


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each position message once, unchanged, no matter how many batches apart its duplicates arrive."""
    return run_on_replay(spark, tables_dir, "vehicle_positions", "received_at", run)
