"""Forecast each vehicle's daily mean speed from earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite
from sparkathlon.learning.boosting import BoostingParams
from sparkathlon.learning.features import category_tokens
from sparkathlon.learning.tabular import fit_predict_boosted
from sparkathlon.plans.job import JobResult, filter_splits, run_on_unsplit_csv
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.delimited import read_csv
from sparkathlon.sources.tables import SCHEMAS

VEHICLE_DAY_KEY = ("vehicle_id", "service_date")


def aggregate_daily_speeds(pings: DataFrame) -> DataFrame:
    """Compute ``mean_kmh`` per vehicle and day from deduplicated pings with a positive speed."""
    moving = pings.filter(
        is_finite("speed_kmh") & (F.col("speed_kmh") > 0) & F.isnotnull("recorded_at")
    )
    dated = moving.select(
        "ping_id",
        "vehicle_id",
        F.col("recorded_at").cast("date").alias("service_date"),
        "speed_kmh",
    )
    return (
        dated.distinct()
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(F.avg("speed_kmh").alias("mean_kmh"))
    )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    valid_from: str = "2025-02-01",
    test_from: str = "2025-03-01",
) -> JobResult:
    """Read vehicle positions from CSV and write ``answers`` for the test days and ``report.json``."""
    date = F.col("service_date")
    split = (
        F.when(date < valid_from, "train")
        .when(date < test_from, "valid")
        .otherwise("test")
    )
    daily_speeds = aggregate_daily_speeds(
        read_csv(spark, input_dir, SCHEMAS["vehicle_positions"], line_breaks=False)
    )
    row_id = F.concat_ws("_", *VEHICLE_DAY_KEY)
    numeric_features = [F.weekday(date), F.unix_date(date)]
    token_features = [category_tokens(["vehicle_id"])]
    params = BoostingParams("absolute", depth=2)
    fit = fit_predict_boosted(
        daily_speeds.withColumn("split", split),
        row_id,
        "mean_kmh",
        params,
        numeric_features,
        token_features,
    )
    predictions = fit.rows.select(
        *VEHICLE_DAY_KEY, "split", "mean_kmh", F.col("predicted").alias("predicted_kmh")
    )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(
            filter_splits(predictions, "test"), row_id, {1: "predicted_kmh"}
        ),
    )
    report = {
        "trees": len(fit.model.trees),
        "valid_mean_absolute_error": fit.model.valid_error,
    }
    return JobResult(predictions, report).reported(output_dir)


def speed_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return actual and forecast mean speed per validation or test vehicle-day, using date and vehicle features."""
    return run_on_unsplit_csv(spark, tables_dir, "vehicle_positions", run)
