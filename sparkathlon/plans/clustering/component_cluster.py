"""Cluster sensor readings into operating conditions using their first two principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.vectors import vector_to_columns
from sparkathlon.learning.kmeans import assign_cluster, fit_kmeans
from sparkathlon.plans.clustering.measurement_space import (
    fit_pca_2d,
    read_scaled_readings,
)
from sparkathlon.plans.job import (
    JobResult,
    filter_splits,
    run_on_csv_splits,
    write_predictions,
)
from sparkathlon.runtime import materialize


def run(
    spark: SparkSession, input_dir: str, output_dir: str, clusters: int = 4
) -> JobResult:
    """Read the sensor reading CSV splits and write ``predictions``. PCA and k-means are fit on training rows only."""
    readings = read_scaled_readings(spark, input_dir)
    pca = fit_pca_2d(readings)
    points = materialize(
        readings.select("reading_id", "split", pca.project("vector").alias("point"))
    )
    centroids = fit_kmeans(
        filter_splits(points, "train"), "reading_id", "point", clusters
    )
    clustered = points.select(
        "reading_id",
        "split",
        *vector_to_columns("point", ["pc1", "pc2"]),
        F.lit(pca.explained_share).cast("double").alias("explained_share"),
        assign_cluster("point", centroids).alias("cluster"),
    )
    write_predictions(clustered, output_dir, "reading_id", "cluster")
    return JobResult(clustered)


def component_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each reading's 2D PCA coordinates and its assignment to one of four k-means clusters."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
