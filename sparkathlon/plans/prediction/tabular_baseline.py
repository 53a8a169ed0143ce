"""Baseline model for any tabular contest. Given a key and a target, it derives features from the column types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from sparkathlon.functions.hashing import seeded_fraction
from sparkathlon.functions.numeric import finite_or_null, log_scale, inverse_log_scale
from sparkathlon.functions.text import word_tokens
from sparkathlon.functions.vectors import vector_to_columns
from sparkathlon.learning.boosting import BoostingParams
from sparkathlon.learning.features import category_tokens
from sparkathlon.learning.tabular import fit_predict_boosted, calendar_features
from sparkathlon.operators import metrics
from sparkathlon.operators.reshape import columns_of_type
from sparkathlon.plans.job import (
    JobResult,
    filter_splits,
    create_job_dirs,
    plain_name,
    read_contest_splits_inferred,
    write_predictions,
)
from sparkathlon.sources.delimited import export_splits, write_csv
from sparkathlon.sources.tables import load_table

TASK_LOSSES = {
    "classify": "softmax",
    "regress": "squared",
    "regress-absolute": "absolute",
    "regress-log": "absolute",
}
VALIDATION_FRACTION = 0.2

_KEY, _TARGET = "_key", "_target"


def ensure_validation_split(df: DataFrame, key: str) -> DataFrame:
    """Move a seeded fraction of the training rows to the validation split, unless one already exists."""
    if not filter_splits(df, "valid").isEmpty():
        return df
    is_held_out = (F.col("split") == "train") & (
        seeded_fraction(key) < VALIDATION_FRACTION
    )
    return df.withColumn(
        "split", F.when(is_held_out, "valid").otherwise(F.col("split"))
    )


def build_features_by_type(
    df: DataFrame, texts: Sequence[str]
) -> tuple[list[Column], list[Column]]:
    """Return numeric features (including date parts) and token features (categories and the words of ``texts``)."""
    datetime_cols = columns_of_type(df, DateType, TimestampType, TimestampNTZType)
    numeric_features = [*map(F.col, columns_of_type(df, NumericType, BooleanType))]
    numeric_features += [
        part for name in datetime_cols for part in calendar_features(name)
    ]
    categorical_cols = columns_of_type(df.drop(*texts), StringType)
    return numeric_features, [
        *(category_tokens([name]) for name in categorical_cols),
        *map(word_tokens, texts),
    ]


def _compute_error_metrics(validation_df: DataFrame) -> dict:
    errors = validation_df.filter(finite_or_null(_TARGET).isNotNull()).agg(
        metrics.mean_absolute_error(_TARGET, "predicted").alias("mean_absolute_error"),
        F.sqrt(metrics.mean_squared_error(_TARGET, "predicted")).alias("rmse"),
        metrics.r_squared(_TARGET, "predicted").alias("r2"),
    )
    return errors.first().asDict()


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    key: str,
    target: str,
    task: str = "classify",
    texts: Sequence[str] = (),
    exclude: Sequence[str] = (),
    trees: int = 300,
    depth: int = 5,
    separator: str = ",",
) -> JobResult:
    """Fit boosted trees on CSV splits with any schema and write ``predictions`` and ``report.json``.

    ``task`` is classify, regress, regress-absolute or regress-log; use regress-log for a skewed, non-negative
    target. Classification also writes class ``probabilities``. The validation split selects the number of trees.
    """
    if task not in TASK_LOSSES:
        raise ValueError(f"unknown task {task!r}; choose from {', '.join(TASK_LOSSES)}")
    df = read_contest_splits_inferred(spark, input_dir, exclude, separator)
    renames = {plain_name(key): _KEY, plain_name(target): _TARGET}
    if missing_cols := sorted(renames.keys() - set(df.columns)):
        raise ValueError(f"the train files have no columns {missing_cols}")
    df = ensure_validation_split(df.withColumnsRenamed(renames), _KEY)
    features = build_features_by_type(
        df.drop(_KEY, _TARGET, "split"), [plain_name(name) for name in texts]
    )
    label = log_scale(_TARGET) if task == "regress-log" else _TARGET
    fit = fit_predict_boosted(
        df, _KEY, label, BoostingParams(TASK_LOSSES[task], trees, depth), *features
    )
    scored = (
        fit.rows.withColumn("predicted", inverse_log_scale("predicted"))
        if task == "regress-log"
        else fit.rows
    )

    validation_df = filter_splits(scored, "valid")
    output_cols = [F.col(_KEY).alias(key), "split", "predicted"]
    write_predictions(
        scored,
        output_dir,
        output_cols[0],
        F.col("predicted").alias(target),
        separator=separator,
    )
    if task == "classify":
        probability_cols = vector_to_columns(
            "probabilities", [f"{target}_{name}" for name in fit.classes]
        )
        write_csv(
            filter_splits(scored, "test").select(output_cols[0], *probability_cols),
            f"{output_dir}/probabilities",
            separator,
        )
        output_cols.append("probabilities")
    validation_metrics = (
        metrics.classification_summary(validation_df, _TARGET, "predicted")
        if task == "classify"
        else _compute_error_metrics(validation_df)
    )
    return JobResult(
        scored.select(*output_cols),
        {"trees": len(fit.model.trees), "valid": validation_metrics},
    ).reported(output_dir)


def tabular_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the guide price of each validation or test listing by running the baseline on its raw columns."""
    input_dir, output_dir = create_job_dirs(spark, "baseline")
    export_splits(load_table(spark, tables_dir, "car_listings"), input_dir)
    options = {
        "task": "regress-log",
        "texts": ["title", "extras"],
        "exclude": ["price", "place"],
    }
    return run(
        spark, input_dir, output_dir, "listing_id", "guide_price", **options
    ).rows
