"""Measure how far sensor readings in the rare failure class deviate from normal readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import format_decimal, is_finite
from sparkathlon.operators.moments import Moments, collect_grouped_moments, mahalanobis
from sparkathlon.plans.job import JobResult, filter_splits, run_on_csv_splits
from sparkathlon.runtime import materialize
from sparkathlon.sources.answers import GLOBAL, build_row_answers, write_answers
from sparkathlon.sources.delimited import read_splits
from sparkathlon.sources.tables import MEASUREMENT_COLUMNS, SCHEMAS

MONITORED_COLUMN = "vibration"


def describe_failures(train: DataFrame) -> DataFrame:
    """Summarise failures in one row: their count, vibration relative to normal readings, and within-class spread."""
    complete = train.filter(
        is_finite(*MEASUREMENT_COLUMNS) & F.col("failure").isin(0, 1)
    )
    readings = materialize(
        complete.select(
            "failure", MONITORED_COLUMN, F.array(*MEASUREMENT_COLUMNS).alias("vector")
        )
    )
    class_moments = collect_grouped_moments(readings, "failure", "vector")
    failure_moments = class_moments.get(1, Moments.empty(len(MEASUREMENT_COLUMNS)))
    normal_mean = F.lit(
        float(class_moments[0].mean[MEASUREMENT_COLUMNS.index(MONITORED_COLUMN)])
        if 0 in class_moments
        else None
    )
    distance = (
        mahalanobis("vector", failure_moments)
        if failure_moments.count > 1
        else F.lit(None).cast("double")
    )
    return (
        readings.filter(F.col("failure") == 1)
        .withColumn("distance", distance)
        .agg(
            F.count("*").alias("failed_rows"),
            F.count_if(F.col(MONITORED_COLUMN) > normal_mean).alias("above_sound_mean"),
            F.abs(F.avg(MONITORED_COLUMN) - normal_mean).alias("mean_gap"),
            F.avg("distance").alias("mean_distance"),
        )
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the training CSV split of the sensor readings and write ``answers``."""
    train = filter_splits(
        read_splits(spark, input_dir, SCHEMAS["sensor_readings"]), "train"
    )
    stats = materialize(describe_failures(train))
    answers = {1: "above_sound_mean", 2: format_decimal("mean_distance", 2)}
    write_answers(
        f"{output_dir}/answers", build_row_answers(stats, F.lit(GLOBAL), answers)
    )
    return JobResult(stats)


def rare_class_outlier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the training failures' count, vibration relative to the normal mean, and mean Mahalanobis distance."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
