"""Soft clustering of sensor readings with a Gaussian mixture model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkathlon.functions.vectors import argmax
from sparkathlon.learning.mixture import GaussianMixture
from sparkathlon.plans.clustering.measurement_space import read_scaled_readings
from sparkathlon.plans.job import JobResult, filter_splits, run_on_csv_splits
from sparkathlon.runtime import materialize
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.tables import MEASUREMENT_COLUMNS


def run(
    spark: SparkSession, input_dir: str, output_dir: str, components: int = 3
) -> JobResult:
    """Read the sensor CSV splits and write each reading's most likely component to ``answers``."""
    readings = read_scaled_readings(spark, input_dir)
    mixture = GaussianMixture.fit(
        filter_splits(readings, "train"),
        "reading_id",
        "vector",
        len(MEASUREMENT_COLUMNS),
        components,
    )
    result_df = materialize(
        readings.withColumn("memberships", mixture.memberships("vector")).select(
            "reading_id",
            "split",
            "memberships",
            argmax("memberships").alias("component"),
            mixture.log_density("vector").alias("log_density"),
        )
    )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(result_df, "reading_id", {1: "component"}),
    )
    return JobResult(result_df)


def mixture_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each reading's membership probabilities for three Gaussians, most likely component and log density."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
