"""Locate the depots where vehicles of a given type park overnight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.vectors import vector_to_text
from sparkathlon.plans.clustering.transit_zone import assign_ping_zones
from sparkathlon.plans.job import JobResult, run_on_tables
from sparkathlon.runtime import materialize
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.tables import load_table

NIGHT_HOURS = (3, 5)


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    vehicle_type: int = 10,
    depots: int = 3,
) -> JobResult:
    """Read ``vehicle_positions.parquet`` and write the depot coordinates to ``answers``."""
    pings = load_table(spark, input_dir, "vehicle_positions")
    night_pings = pings.filter(
        (F.col("vehicle_type") == vehicle_type)
        & F.hour("recorded_at").between(*NIGHT_HOURS)
    )
    gps_fixes, centroids = assign_ping_zones(night_pings, depots)
    centroid = centroids[F.col("depot")]
    depots_df = materialize(
        gps_fixes.groupBy(F.col("zone").alias("depot"))
        .agg(
            F.count("*").alias("fixes"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
        .select(
            "depot",
            centroid[0].alias("latitude"),
            centroid[1].alias("longitude"),
            "fixes",
            "vehicles",
        )
    )
    position = vector_to_text(F.array("latitude", "longitude"), " ")
    write_answers(
        f"{output_dir}/answers", build_row_answers(depots_df, "depot", {1: position})
    )
    return JobResult(depots_df)


def night_depot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three depots, numbered south to north, with their night-time GPS fix and vehicle counts."""
    return run_on_tables(spark, tables_dir, run)
