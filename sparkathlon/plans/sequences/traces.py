"""Queries on each vehicle's time-ordered pings. The data is heavily skewed to one id that unconfigured units share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite
from sparkathlon.operators.ordering import with_running_totals
from sparkathlon.operators.sequences import merge_intervals
from sparkathlon.runtime import materialize
from sparkathlon.sources.tables import load_table

LEAST_DAYS, LEAST_PINGS = 3, 10


def running_speed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each vehicle's pings and compute inclusive forward and reverse cumulative speed sums and the running mean."""
    pings = load_table(spark, tables_dir, "vehicle_positions")
    pings = pings.filter(F.isnotnull("recorded_at") & is_finite("speed_kmh"))
    totals = with_running_totals(
        materialize(
            pings.select("ping_id", "vehicle_id", "recorded_at", "speed_kmh").distinct()
        ),
        order_by=["recorded_at", "ping_id"],
        group_by=["vehicle_id"],
        so_far={"step_no": F.lit(1), "running_sum": "speed_kmh"},
        remaining={"remaining_sum": "speed_kmh"},
    )
    running_mean = (F.col("running_sum") / F.col("step_no")).alias("running_mean")
    return totals.select(
        "ping_id", "vehicle_id", "step_no", "running_sum", "remaining_sum", running_mean
    )


def activity_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find runs of consecutive active days for vehicles with enough history. Pings are aggregated before windowing."""
    daily_activity = (
        load_table(spark, tables_dir, "vehicle_positions")
        .filter(F.isnotnull("recorded_at"))
        .groupBy("vehicle_id", F.to_date("recorded_at").alias("first_day"))
        .agg(F.count_distinct("ping_id").alias("pings"))
        .withColumns({"last_day": F.col("first_day"), "day_count": F.lit(1)})
    )
    runs = merge_intervals(
        daily_activity,
        "vehicle_id",
        "first_day",
        "last_day",
        gap=1,
        sums=["day_count", "pings"],
    )
    vehicle_window = Window.partitionBy("vehicle_id")
    has_history = (F.sum("day_count").over(vehicle_window) >= LEAST_DAYS) & (
        F.sum("pings").over(vehicle_window) >= LEAST_PINGS
    )
    eligible_runs = runs.withColumn("has_history", has_history).filter("has_history")
    return eligible_runs.select(
        "vehicle_id", "first_day", "last_day", F.col("day_count").cast("int"), "pings"
    )
