"""Robust regression of the energy surface over sensor positions, tolerating many outliers caused by jamming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite, quadratic_terms, total
from sparkathlon.learning.robust import fit_robust_surface
from sparkathlon.operators.statistics import compute_column_stats
from sparkathlon.plans.job import (
    JobResult,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
    write_predictions,
)

SURFACE_COLUMNS = ("sensor_x", "sensor_y", "flux_energy")
# Maximum absolute residual for an inlier, in sample standard deviations of the energy.
INLIER_DEVIATIONS = 0.275


def fit_energy_surface(
    train_df: DataFrame, terms: list[Column], threshold: float
) -> tuple[list[float], Column]:
    """Fit a robust regression on ``terms`` and return its weights and prediction expression."""
    finite_df = train_df.filter(is_finite(*SURFACE_COLUMNS))
    weights = fit_robust_surface(
        finite_df, "reading_id", terms, "flux_energy", threshold
    )
    return weights, total(term * weight for term, weight in zip(terms, weights))


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the sensor reading CSV splits and write ``predictions`` and ``report.json``."""
    readings_df = read_contest_splits(
        spark, input_dir, "sensor_readings", "reading_id", *SURFACE_COLUMNS
    )
    readings_df = readings_df.filter(is_finite(*SURFACE_COLUMNS))
    train_df = filter_splits(readings_df, "train")
    threshold = INLIER_DEVIATIONS * (
        compute_column_stats(train_df, ["flux_energy"])[0].sample_deviation or 0.0
    )
    weights, predicted_energy = fit_energy_surface(
        train_df, [F.lit(1.0), *quadratic_terms("sensor_x", "sensor_y")], threshold
    )
    result_df = readings_df.select(
        "reading_id",
        "split",
        F.lit(threshold).alias("threshold"),
        F.lit(weights).alias("weights"),
        predicted_energy.alias("predicted"),
        (F.abs(F.col("flux_energy") - predicted_energy) <= threshold).alias("inlier"),
    )
    write_predictions(result_df, output_dir, "reading_id", "predicted")
    return JobResult(result_df, {"threshold": threshold, "weights": weights}).reported(
        output_dir
    )


def robust_surface_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the quadratic surface prediction and inlier flag for each reading with a finite position and energy."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
