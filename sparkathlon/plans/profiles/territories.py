"""Compute the geographic area covered by each vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.operators.hulls import convex_hulls_by_group
from sparkathlon.sources.tables import load_table

KM_PER_DEGREE = 111.195


def vehicle_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the convex hull's (longitude, latitude) vertices and area for each vehicle with a position fix.

    The area uses an equirectangular projection at the hull's mid-latitude. Duplicate pings have no effect.
    """
    positions = load_table(spark, tables_dir, "vehicle_positions").filter(
        "latitude != 0 OR longitude != 0"
    )
    latitudes = F.transform("corners", lambda vertex: vertex[1])
    mid_latitude = (F.array_min(latitudes) + F.array_max(latitudes)) / 2
    area = F.col("area") * KM_PER_DEGREE**2 * F.abs(F.cos(F.radians(mid_latitude)))
    hulls = convex_hulls_by_group(positions, ["vehicle_id"], "longitude", "latitude")
    return hulls.select("vehicle_id", "corners", area.alias("area_km2"))
