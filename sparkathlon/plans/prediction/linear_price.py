"""Baseline price model: ordinary least squares on four numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.learning.linear import LinearModel
from sparkathlon.operators.metrics import mean_squared_error
from sparkathlon.operators.moments import vector_moments
from sparkathlon.operators.quantiles import compute_medians
from sparkathlon.plans.features.listings import has_valid_price
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
    write_predictions,
)
from sparkathlon.sources.tables import LISTING_NUMERIC_COLUMNS


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the listing CSV splits and write ``predictions`` and ``report.json``.

    Null features are imputed with the training medians.
    """
    listings_df = read_contest_splits(
        spark,
        input_dir,
        "car_listings",
        "listing_id",
        *LISTING_NUMERIC_COLUMNS,
        "price",
    )
    train_df = filter_splits(listings_df, "train")
    feature_cols = [
        F.coalesce(name, F.lit(median or 0.0))
        for name, median in compute_medians(train_df, LISTING_NUMERIC_COLUMNS).items()
    ]
    model = LinearModel.solve(
        vector_moments(
            train_df.filter(has_valid_price()),
            F.array(*feature_cols, "price"),
            len(feature_cols) + 1,
        )
    )

    scored_df = held_out(listings_df).withColumn(
        "predicted_price", model.expression(feature_cols)
    )
    write_predictions(scored_df, output_dir, "listing_id", "predicted_price")
    valid_df = filter_splits(scored_df, "valid").filter(has_valid_price())
    rmse = valid_df.agg(F.sqrt(mean_squared_error("price", "predicted_price"))).first()[
        0
    ]
    result_df = scored_df.select(
        "listing_id",
        "split",
        "predicted_price",
        F.lit(rmse).cast("double").alias("valid_rmse"),
    )
    return JobResult(result_df, {"valid_rmse": rmse}).reported(output_dir)


def linear_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the OLS price prediction for each validation or test listing, along with the validation RMSE."""
    return run_on_csv_splits(spark, tables_dir, "car_listings", run)
