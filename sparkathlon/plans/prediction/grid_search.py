"""Hyperparameter grid search for a price model, using five-fold cross-validation."""

from __future__ import annotations

import math
import statistics

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from sparkathlon.learning.features import (
    MAX_DENSE_FEATURES,
    FEATURES_COL,
    FeatureEncoder,
    category_tokens,
)
from sparkathlon.learning.tuning import FoldMoments, RidgeParams
from sparkathlon.operators.metrics import mean_absolute_error
from sparkathlon.operators.sampling import assign_contiguous_folds
from sparkathlon.plans.features.listings import has_valid_price
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
    write_predictions,
)
from sparkathlon.runtime import materialize, run_concurrently, create_local_df
from sparkathlon.sources.tables import LISTING_NUMERIC_COLUMNS

CATEGORICAL_FEATURES = ("fuel_type", "body_type", "gearbox")
NUM_FOLDS = 5
PARAM_GRID = tuple(
    RidgeParams(reg_param, log_target)
    for reg_param in (0.1, 10.0, 1000.0)
    for log_target in (False, True)
)

_RESULT_SCHEMA = "setting string, fold_errors array<double>, mean_error double, is_best boolean, valid_error double"


def _mean_error(fold_errors: list[float | None]) -> float | None:
    non_null_errors = [error for error in fold_errors if error is not None]
    return statistics.fmean(non_null_errors) if non_null_errors else None


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the listing CSV splits, refit with the best parameters and write ``predictions`` and ``report.json``."""
    listings_df = read_contest_splits(
        spark,
        input_dir,
        "car_listings",
        "listing_id",
        *LISTING_NUMERIC_COLUMNS,
        *CATEGORICAL_FEATURES,
        "price",
    )
    train_df = filter_splits(listings_df, "train").filter(has_valid_price())
    encoder, folds_df = run_concurrently(
        spark,
        lambda: FeatureEncoder.fit(
            train_df,
            LISTING_NUMERIC_COLUMNS,
            category_tokens(CATEGORICAL_FEATURES),
            MAX_DENSE_FEATURES,
        ),
        lambda: assign_contiguous_folds(train_df, ["listing_id"], NUM_FOLDS),
    )
    features = vector_to_array(FEATURES_COL)
    examples_df = materialize(
        encoder.encode(folds_df).select("fold", features.alias("inputs"), "price")
    )
    moments = FoldMoments.of(
        examples_df, "inputs", "price", len(encoder.sources()), NUM_FOLDS
    )
    fold_errors = dict(
        zip(PARAM_GRID, moments.fold_errors(examples_df, "inputs", "price", PARAM_GRID))
    )
    mean_errors = {params: _mean_error(fold_errors[params]) for params in PARAM_GRID}
    best_params = min(
        PARAM_GRID,
        key=lambda params: (
            math.inf if mean_errors[params] is None else mean_errors[params],
            str(params),
        ),
    )

    prediction = moments.estimate(best_params, features).alias("predicted_price")
    scored_df = materialize(
        encoder.encode(held_out(listings_df)).select(
            "listing_id", "split", "price", prediction
        )
    )
    write_predictions(scored_df, output_dir, "listing_id", "predicted_price")
    valid_df = filter_splits(scored_df, "valid").filter(has_valid_price())
    valid_mae = valid_df.agg(mean_absolute_error("price", "predicted_price")).first()[0]
    rows = (
        (
            str(params),
            fold_errors[params],
            mean_errors[params],
            params == best_params,
            valid_mae if params == best_params else None,
        )
        for params in PARAM_GRID
    )
    report = {"best_setting": str(best_params), "valid_error": valid_mae}
    return JobResult(create_local_df(spark, rows, _RESULT_SCHEMA), report).reported(
        output_dir
    )


def grid_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five fold errors for each parameter set, plus the validation MAE of the refitted best model."""
    return run_on_csv_splits(spark, tables_dir, "car_listings", run)
