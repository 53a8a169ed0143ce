"""Build the full Ward dendrogram of the sensor readings, which can be cut into any number of clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkathlon.learning.hierarchy import build_dendrogram
from sparkathlon.plans.clustering.measurement_space import get_complete_readings
from sparkathlon.sources.tables import load_table


def linkage_merge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the Ward linkage table of the complete readings: both cluster IDs, the height and the size per merge."""
    readings = get_complete_readings(load_table(spark, tables_dir, "sensor_readings"))
    return build_dendrogram(readings, "reading_id", "vector").merges
