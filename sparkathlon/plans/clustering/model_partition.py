"""Assign each reading to one of two latent linear models of its energy using a mixture of regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite, quadratic_terms
from sparkathlon.learning.mixture import RegressionMixture
from sparkathlon.sources.tables import load_table

WEATHER_COLUMNS = ["temp_c", "humidity", "pressure_hpa"]


def two_model_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each complete reading's position-model probability and more likely energy source (position or weather)."""
    readings = load_table(spark, tables_dir, "sensor_readings")
    readings = readings.filter(
        is_finite("sensor_x", "sensor_y", *WEATHER_COLUMNS, "flux_energy")
    )
    feature_sets = [quadratic_terms("sensor_x", "sensor_y"), WEATHER_COLUMNS]
    targets = ["flux_energy"]
    mixture = RegressionMixture.fit(readings, feature_sets, targets)
    position_probability = mixture.memberships(mixture.vector(feature_sets, targets))[
        0
    ].alias("position_probability")
    source = F.when(F.col("position_probability") >= 0.5, "position").otherwise(
        "weather"
    )
    return readings.select("reading_id", position_probability).withColumn(
        "source", source
    )
