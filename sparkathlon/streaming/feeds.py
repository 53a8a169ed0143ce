"""Helpers for reading a directory as a stream and running a streaming query over all available data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sparkathlon.plans.job import JobResult, create_job_dirs
from sparkathlon.runtime import materialize, choose_num_partitions
from sparkathlon.sources.tables import SCHEMAS, load_table

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3
ROWS_PER_FILE = (50_000, 2_000_000)


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files from a directory using the table's schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def deduplicate_pings(pings_df: DataFrame) -> DataFrame:
    """Deduplicate by ``ping_id``. The state holds one id per message and is not affected by vehicle skew."""
    return pings_df.dropDuplicates(["ping_id"])


def _run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_parquet(stream_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Append the stream to a Parquet directory with exactly-once semantics and return its full contents."""
    sink_dir = f"{output_dir}/{name}"
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", sink_dir), output_dir
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(sink_dir)


def run_foreach_batch(
    stream_df: DataFrame, output_dir: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with each batch's new or updated rows and the batch id. The handler must be idempotent."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: handler(materialize(df), batch_id)
    )
    _run_available_now(writer, output_dir)


def run_on_replay(
    spark: SparkSession,
    tables_dir: str,
    table_name: str,
    arrival_col: str,
    run_job: Callable[..., JobResult],
    **options,
) -> DataFrame:
    """Range-partition a Parquet table into files by ``arrival_col`` and replay them through a job in a few batches."""
    input_dir, output_dir = create_job_dirs(spark, table_name)
    source_df = load_table(spark, tables_dir, table_name)
    files_per_batch = choose_num_partitions(
        spark, math.ceil(source_df.count() / REPLAY_BATCHES), *ROWS_PER_FILE
    )
    source_df.repartitionByRange(
        files_per_batch * REPLAY_BATCHES, arrival_col
    ).write.parquet(input_dir)
    return run_job(
        spark, input_dir, output_dir, files_per_batch=files_per_batch, **options
    ).rows
