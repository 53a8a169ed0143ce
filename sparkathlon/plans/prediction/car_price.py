"""Predict used-car prices from the cleaned text and numeric fields of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.text import split_delimited
from sparkathlon.learning.features import FeatureEncoder, category_tokens, list_tokens
from sparkathlon.learning.linear import fit_lad_regression
from sparkathlon.learning.tuning import clipped_exp
from sparkathlon.plans.features.listings import (
    ADVERT_COLUMNS,
    LISTING_CATEGORIES,
    clean_listings,
    has_valid_price,
)
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
    write_predictions,
)
from sparkathlon.runtime import materialize
from sparkathlon.sources.tables import LISTING_NUMERIC_COLUMNS

NUMERIC_FEATURES = (
    *LISTING_NUMERIC_COLUMNS,
    "log_power",
    "mot_month",
    "mot_year",
    "litres",
    "electric",
    "door_count",
)
CATEGORICAL_FEATURES = ("make", "town", *LISTING_CATEGORIES)
RIDGE_PENALTY = 3.0


def build_quality_report(listings: DataFrame) -> dict:
    """Count abnormal listings per split, and nulls per input column in the train and test splits."""
    null_flags = F.array(*(F.isnull(name) for name in ADVERT_COLUMNS))
    flagged = clean_listings(
        filter_splits(listings, "train", "valid", "test").withColumn(
            "nulls", null_flags
        )
    )
    null_counts = (
        F.count_if(F.col("nulls")[index]).alias(name)
        for index, name in enumerate(ADVERT_COLUMNS)
    )
    split_counts = flagged.groupBy("split").agg(
        F.count_if("abnormal").alias("abnormal"), *null_counts
    )
    counts_by_split = {row.split: row for row in split_counts.collect()}
    compared_splits = [split for split in ("train", "test") if split in counts_by_split]
    return {
        "abnormal_listings": {
            split: counts_by_split[split].abnormal for split in sorted(counts_by_split)
        },
        "nulls": {
            name: {split: counts_by_split[split][name] for split in compared_splits}
            for name in ADVERT_COLUMNS
        },
    }


def predict_prices(listings: DataFrame) -> DataFrame:
    """Fit a least absolute deviations (LAD) regression on log price and predict prices for the held-out listings."""
    cleaned = clean_listings(listings).withColumn("log_power", F.log("power_hp"))
    train = filter_splits(cleaned, "train").filter(has_valid_price())
    tokens = F.concat(
        category_tokens(CATEGORICAL_FEATURES),
        list_tokens("extra", split_delimited("extras")),
    )
    encoder = FeatureEncoder.fit(train, NUMERIC_FEATURES, tokens)
    model = fit_lad_regression(encoder.encode(train), F.log("price"), RIDGE_PENALTY)
    price = clipped_exp(model.of_features())
    return encoder.encode(held_out(cleaned)).select(
        "listing_id", "split", price.alias("predicted_price")
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the car listing CSV splits; write ``predictions`` and ``report.json``."""
    listings = read_contest_splits(spark, input_dir, "car_listings")
    predictions = materialize(predict_prices(listings))
    write_predictions(predictions, output_dir, "listing_id", "predicted_price")
    return JobResult(predictions, build_quality_report(listings)).reported(output_dir)


def car_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a positive price for every validation and test listing, including malformed ones."""
    return run_on_csv_splits(spark, tables_dir, "car_listings", run)
