"""Regression of flux energy on sensor position with a small multilayer perceptron (MLP)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import finite_or_null
from sparkathlon.learning.network import fit_mlp
from sparkathlon.operators.metrics import mean_squared_error
from sparkathlon.operators.scaling import Standardiser
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
    write_predictions,
)
from sparkathlon.runtime import materialize

POSITION_COLUMNS = ("sensor_x", "sensor_y")


def run(
    spark: SparkSession, input_dir: str, output_dir: str, units: int = 100
) -> JobResult:
    """Read the sensor reading CSV splits and write ``predictions`` and ``report.json``."""
    readings_df = read_contest_splits(
        spark,
        input_dir,
        "sensor_readings",
        "reading_id",
        *POSITION_COLUMNS,
        "flux_energy",
    )
    train_df = filter_splits(readings_df, "train")
    features = Standardiser.fit_with_medians(train_df, POSITION_COLUMNS).vector()
    model = fit_mlp(train_df, features, len(POSITION_COLUMNS), "flux_energy", units)
    scored_df = materialize(
        held_out(readings_df).withColumn("predicted", model.predict(features))
    )
    write_predictions(scored_df, output_dir, "reading_id", "predicted")
    rmse_df = filter_splits(scored_df, "valid").agg(
        F.sqrt(mean_squared_error(finite_or_null("flux_energy"), "predicted"))
    )
    result_df = scored_df.select("reading_id", "split", "predicted")
    return JobResult(result_df, {"valid_rmse": rmse_df.first()[0]}).reported(output_dir)


def neural_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each validation or test reading's energy from its position, using an MLP with 100 hidden units."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
