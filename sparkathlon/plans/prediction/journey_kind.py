"""Vehicle type classification from daily journey features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import finite_or_null, is_finite
from sparkathlon.functions.times import seconds_between
from sparkathlon.functions.vectors import vector_to_columns
from sparkathlon.learning.boosting import BoostingParams
from sparkathlon.learning.tabular import fit_predict_boosted
from sparkathlon.plans.job import JobResult, run_on_unsplit_csv, write_predictions
from sparkathlon.runtime import materialize
from sparkathlon.sources.delimited import read_csv
from sparkathlon.sources.tables import SCHEMAS

POSITION_COLUMNS = ("latitude", "longitude")
JOURNEY_KEY = ("vehicle_id", "journey_date")


def aggregate_daily_journeys(pings_df: DataFrame) -> DataFrame:
    """Aggregate valid GPS fixes by vehicle and day into the first and last fix, mean speed, vehicle type and split."""
    has_fix = is_finite(*POSITION_COLUMNS) & (
        (F.col("latitude") != 0) | (F.col("longitude") != 0)
    )
    fixes_df = (
        pings_df.filter(has_fix & F.isnotnull("recorded_at"))
        .drop("received_at")
        .distinct()
    )
    fix_struct = F.struct("recorded_at", "ping_id", *POSITION_COLUMNS)
    journeys_df = fixes_df.groupBy(
        "vehicle_id", F.col("recorded_at").cast("date").alias("journey_date")
    ).agg(
        F.min(fix_struct).alias("first"),
        F.max(fix_struct).alias("last"),
        F.avg(finite_or_null("speed_kmh")).alias("mean_kmh"),
        F.min("vehicle_type").alias("vehicle_type"),
    )
    bucket = F.pmod("vehicle_id", F.lit(7))
    return journeys_df.withColumn(
        "split",
        F.when(bucket == 5, "valid").when(bucket == 6, "test").otherwise("train"),
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read vehicle positions from CSV and write ``predictions`` for the test journeys and ``report.json``."""
    journeys_df = materialize(
        aggregate_daily_journeys(
            read_csv(spark, input_dir, SCHEMAS["vehicle_positions"], line_breaks=False)
        )
    )
    feature_cols = [
        *(
            extract_fn("first.recorded_at")
            for extract_fn in (F.hour, F.minute, F.month, F.dayofyear)
        ),
        seconds_between("first.recorded_at", "last.recorded_at"),
        *(
            f"{endpoint}.{axis}"
            for endpoint in ("first", "last")
            for axis in POSITION_COLUMNS
        ),
        *(F.col(f"last.{axis}") - F.col(f"first.{axis}") for axis in POSITION_COLUMNS),
        "mean_kmh",
    ]
    fit_result = fit_predict_boosted(
        journeys_df,
        F.struct(*JOURNEY_KEY),
        "vehicle_type",
        BoostingParams("softmax", depth=4),
        feature_cols,
    )
    result_df = fit_result.rows.select(
        *JOURNEY_KEY,
        "split",
        "probabilities",
        F.col("predicted").alias("predicted_type"),
    )
    probability_cols = vector_to_columns(
        "probabilities", [f"type_{label}" for label in fit_result.classes]
    )
    write_predictions(
        result_df, output_dir, *JOURNEY_KEY, "predicted_type", *probability_cols
    )
    accuracy = (
        None
        if fit_result.model.valid_error is None
        else 1 - fit_result.model.valid_error
    )
    return JobResult(
        result_df, {"trees": len(fit_result.model.trees), "valid_accuracy": accuracy}
    ).reported(output_dir)


def journey_kind_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the boosted-tree class probabilities and predicted vehicle type for each validation or test journey."""
    return run_on_unsplit_csv(spark, tables_dir, "vehicle_positions", run)
