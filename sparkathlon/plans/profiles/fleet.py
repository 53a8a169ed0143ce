"""Profiling queries for vehicle positions, the largest table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import finite_or_null, is_finite
from sparkathlon.operators.quantiles import compute_group_quantiles
from sparkathlon.runtime import materialize
from sparkathlon.sources.tables import load_table

SPEED_QUANTILES = [0.25, 0.5, 0.75, 0.99]
# 2**14 HyperLogLog registers give a standard error below 1%; the quantile sketch's rank error is at most 0.1%.
SKETCH_BITS, QUANTILE_ACCURACY = 14, 1_000


def monthly_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise moving vehicles by month and type: ping and vehicle counts, and mean, exact median and max speed."""
    keys = ["month_no", "vehicle_type"]
    moving = materialize(
        load_table(spark, tables_dir, "vehicle_positions")
        .dropna(subset=["vehicle_type", "recorded_at"])
        .filter(is_finite("speed_kmh") & (F.col("speed_kmh") > 0))
        .select(
            "ping_id",
            F.month("recorded_at").alias("month_no"),
            "vehicle_type",
            "vehicle_id",
            "speed_kmh",
        )
        .distinct()
    )
    summary = moving.groupBy(*keys).agg(
        F.count("*").alias("pings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.avg("speed_kmh").alias("mean_speed"),
        F.max("speed_kmh").alias("top_speed"),
    )
    month_name = F.monthname(F.make_date(F.lit(2000), "month_no", F.lit(1))).alias(
        "month_name"
    )
    with_medians = summary.join(
        compute_group_quantiles(moving, keys, "speed_kmh", {"median_speed": 0.5}), keys
    )
    return with_medians.select(
        *keys,
        month_name,
        "pings",
        "vehicles",
        "mean_speed",
        "median_speed",
        "top_speed",
    )


def approx_trace_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct pings, distinct vehicles and speed quantiles per vehicle type. Only sketches are shuffled."""
    pings = load_table(spark, tables_dir, "vehicle_positions").filter(
        F.isnotnull("vehicle_type")
    )
    return pings.groupBy("vehicle_type").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ping_id", SKETCH_BITS)).alias(
            "approx_pings"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", SKETCH_BITS)).alias(
            "approx_vehicles"
        ),
        F.percentile_approx(
            finite_or_null("speed_kmh"), SPEED_QUANTILES, QUANTILE_ACCURACY
        ).alias("speed_quantiles"),
    )
