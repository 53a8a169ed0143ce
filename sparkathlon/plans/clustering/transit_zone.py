"""Identify the towns a fleet operates in by clustering its GPS pings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import constant
from sparkathlon.functions.numeric import is_finite
from sparkathlon.learning.kmeans import assign_cluster, fit_kmeans
from sparkathlon.operators.joins import with_group_totals
from sparkathlon.plans.job import JobResult, create_job_dirs
from sparkathlon.runtime import materialize
from sparkathlon.sources.answers import (
    GLOBAL,
    build_row_answers,
    build_summary_answers,
    write_answers,
)
from sparkathlon.sources.delimited import read_csv, write_csv
from sparkathlon.sources.tables import SCHEMAS, load_table

NUM_ZONES = 3


def assign_ping_zones(pings: DataFrame, num_zones: int) -> tuple[DataFrame, Column]:
    """Deduplicate the pings with a valid GPS fix and assign each a k-means ``zone``, numbered south to north.

    Return those pings and the zone centroids as an array column.
    """
    has_fix = is_finite("latitude", "longitude") & (
        (F.col("latitude") != 0) | (F.col("longitude") != 0)
    )
    gps_fixes = materialize(
        pings.filter(has_fix)
        .select("ping_id", "vehicle_id", "latitude", "longitude")
        .distinct()
    )
    position = F.array("latitude", "longitude")
    centroids = sorted(fit_kmeans(gps_fixes, "ping_id", position, num_zones).tolist())
    return gps_fixes.withColumn(
        "zone", assign_cluster(position, np.array(centroids))
    ), constant(centroids, "array<array<double>>")


def summarise_vehicle_zones(pings: DataFrame) -> DataFrame:
    """Summarise the zones visited by each vehicle.

    Each row holds the zone and centroid of the vehicle's first GPS fix, all zones it visited, and the number of
    vehicles that visited the same set of zones.
    """
    gps_fixes, centroids = assign_ping_zones(pings, NUM_ZONES)
    visited_zones = F.array_compact(
        F.array(
            *(F.max(F.when(F.col("zone") == zone, zone)) for zone in range(NUM_ZONES))
        )
    )
    vehicles = gps_fixes.groupBy("vehicle_id").agg(
        F.count("*").alias("fixes"),
        F.min_by("zone", "ping_id").alias("zone"),
        visited_zones.alias("zones"),
    )
    centroid = centroids[F.col("zone")]
    return with_group_totals(
        materialize(vehicles), ["zones"], F.count("*").alias("vehicles_alike")
    ).select(
        "vehicle_id",
        "fixes",
        "zone",
        centroid[0].alias("centre_latitude"),
        centroid[1].alias("centre_longitude"),
        "zones",
        "vehicles_alike",
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the GPS trace from CSV and write the vehicle count, type count and each vehicle's zone to ``answers``."""
    raw_df = read_csv(spark, input_dir, SCHEMAS["vehicle_positions"], line_breaks=False)
    pings = materialize(
        raw_df.select("ping_id", "vehicle_id", "vehicle_type", "latitude", "longitude")
    )
    vehicle_count, type_count = pings.agg(
        F.count_distinct("vehicle_id"), F.count_distinct("vehicle_type")
    ).first()
    vehicle_zones = summarise_vehicle_zones(pings)
    summary_answers = build_summary_answers(
        spark, [(1, GLOBAL, vehicle_count), (2, GLOBAL, type_count)]
    )
    write_answers(
        f"{output_dir}/answers",
        summary_answers,
        build_row_answers(vehicle_zones, "vehicle_id", {3: "zone"}),
    )
    return JobResult(
        vehicle_zones, {"vehicles": vehicle_count, "vehicle_types": type_count}
    ).reported(output_dir)


def transit_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all GPS fixes into three zones and return each vehicle's zone."""
    input_dir, output_dir = create_job_dirs(spark, "zones")
    write_csv(load_table(spark, tables_dir, "vehicle_positions"), input_dir)
    return run(spark, input_dir, output_dir).rows
