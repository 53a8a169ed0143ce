"""Hierarchical clustering of sensor readings into three compact clusters nested within two parent clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkathlon.learning.hierarchy import with_ward_clusters
from sparkathlon.plans.clustering.measurement_space import read_scaled_readings
from sparkathlon.plans.job import JobResult, filter_splits, run_on_csv_splits
from sparkathlon.sources.answers import build_row_answers, write_answers

CLUSTER_COUNTS = {"cluster_of_two": 2, "cluster_of_three": 3}


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the sensor CSV splits and write each test reading's cluster (k=3) to ``answers``."""
    readings = read_scaled_readings(spark, input_dir).select(
        "reading_id", "split", "vector"
    )
    clustered_df = with_ward_clusters(readings, "reading_id", "vector", CLUSTER_COUNTS)
    answers = build_row_answers(
        filter_splits(clustered_df, "test"), "reading_id", {1: "cluster_of_three"}
    )
    write_answers(f"{output_dir}/answers", answers)
    return JobResult(clustered_df.select("reading_id", *CLUSTER_COUNTS))


def nested_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each reading's cluster at the top two levels of the Ward hierarchy."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
