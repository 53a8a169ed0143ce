"""Cluster sensor positions with DBSCAN and flag noise points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import flag, is_finite
from sparkathlon.learning.density import dbscan
from sparkathlon.operators.scaling import Standardiser
from sparkathlon.plans.job import JobResult, read_contest_splits, run_on_csv_splits
from sparkathlon.runtime import materialize
from sparkathlon.sources.answers import build_row_answers, write_answers

POSITION_COLUMNS = ("sensor_x", "sensor_y")


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    radius: float = 0.16,
    least_neighbours: int = 5,
) -> JobResult:
    """Cluster the sensor reading CSV splits and write ``answers``. ``radius`` is in standard deviations of position."""
    points = read_contest_splits(
        spark, input_dir, "sensor_readings", "reading_id", *POSITION_COLUMNS
    ).filter(is_finite(*POSITION_COLUMNS))
    scaler = Standardiser.fit(points, POSITION_COLUMNS)
    clusters = dbscan(
        points,
        "reading_id",
        *map(scaler.scaled, POSITION_COLUMNS),
        radius,
        least_neighbours,
    )
    result_df = materialize(
        clusters.select(
            "reading_id",
            "is_core",
            F.isnull("cluster_id").alias("is_noise"),
            "cluster_id",
        )
    )
    answers = build_row_answers(
        result_df, "reading_id", {1: flag(F.col("is_noise")), 2: "cluster_id"}
    )
    write_answers(f"{output_dir}/answers", answers)
    return JobResult(result_df)


def density_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the exact DBSCAN cluster and point type (core, border or noise) of each reading with a valid position."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
