"""Hourly counts of position messages. Late messages update the count for their event-time hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import finite_or_null
from sparkathlon.functions.times import hour_start
from sparkathlon.plans.job import JobResult
from sparkathlon.streaming.feeds import (
    FILES_PER_BATCH,
    deduplicate_pings,
    run_foreach_batch,
    read_parquet_stream,
    run_on_replay,
)
from sparkathlon.streaming.upserts import UpsertTable

UNKNOWN_TYPE = -1
HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp_ntz, vehicle_type int, pings bigint, mean_speed double"
)


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Stream the position files and upsert hourly aggregates into the ``hours`` table."""
    table = UpsertTable(
        spark,
        f"{output_dir}/hours",
        HOURLY_COUNTS_SCHEMA,
        ["hour_start", "vehicle_type"],
    )
    pings_df = read_parquet_stream(
        spark, input_dir, "vehicle_positions", files_per_batch
    ).filter(F.isnotnull("recorded_at"))
    pings_df = pings_df.select(
        "ping_id",
        hour_start("recorded_at").alias("hour_start"),
        F.coalesce("vehicle_type", F.lit(UNKNOWN_TYPE)).alias("vehicle_type"),
        finite_or_null("speed_kmh").alias("speed"),
    )
    hourly_groups = deduplicate_pings(pings_df).groupBy(*table.key)
    counts_df = hourly_groups.agg(
        F.count("*").alias("pings"), F.avg("speed").alias("mean_speed")
    )
    run_foreach_batch(
        counts_df,
        output_dir,
        lambda updates_df, batch_id: table.upsert(batch_id, updates_df),
    )
    return JobResult(table.current())


def stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the final ping count and mean speed per event-time hour and vehicle type."""
    return run_on_replay(spark, tables_dir, "vehicle_positions", "received_at", run)
