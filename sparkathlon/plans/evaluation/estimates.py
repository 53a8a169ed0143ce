"""Evaluate the predictions included in the source tables: third-party lead scores, guide prices and model responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite
from sparkathlon.functions.text import edit_error_rate, null_to_empty
from sparkathlon.operators import metrics
from sparkathlon.plans.features.listings import has_valid_price
from sparkathlon.runtime import spread
from sparkathlon.sources.tables import load_table

# Fraction of contacts the campaign aims to call back.
TARGET_FRACTION = 0.42628


def score_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lead score's ROC AUC, log loss and threshold for the target positive rate, per split."""
    contacts = load_table(spark, tables_dir, "bank_contacts")
    eval_cols = ("deposit", "lead_score")
    contacts = contacts.filter(
        F.col("deposit").isin(0, 1) & F.col("lead_score").between(0, 1)
    )
    return (
        contacts.groupBy("split")
        .agg(
            F.count("*").alias("contacts"),
            metrics.log_loss(*eval_cols).alias("log_loss"),
        )
        .join(metrics.roc_auc(contacts, *eval_cols, ["split"]), "split")
        .join(
            metrics.find_threshold_for_positive_rate(
                contacts, *eval_cols, TARGET_FRACTION, ["split"]
            ),
            "split",
        )
        .select(
            "split", "contacts", "auc", "log_loss", "threshold", "positive_share", "mcc"
        )
    )


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare guide prices with actual prices per split, using five regression metrics and a tolerance-based score."""
    listings = load_table(spark, tables_dir, "car_listings").filter(
        has_valid_price() & is_finite("guide_price")
    )
    eval_cols = ("price", "guide_price")
    return listings.groupBy("split").agg(
        F.count("*").alias("listings"),
        metrics.mean_absolute_error(*eval_cols).alias("mae"),
        metrics.mean_squared_error(*eval_cols).alias("mse"),
        F.sqrt(metrics.mean_squared_error(*eval_cols)).alias("rmse"),
        metrics.r_squared(*eval_cols).alias("r2"),
        metrics.correlation_blend(*eval_cols).alias("blend"),
        metrics.tolerance_points(*eval_cols, unit=1000).alias("points"),
    )


def character_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the model's mean character error rate per format, with length and last-character match rates."""
    samples = spread(
        load_table(spark, tables_dir, "format_samples").filter(
            F.col("target_text") != ""
        ),
        "sample_id",
    )
    target = F.col("target_text")
    prediction = null_to_empty("model_text")
    return samples.groupBy("format_name").agg(
        F.count("*").alias("samples"),
        F.avg(edit_error_rate(target, prediction)).alias("mean_error_rate"),
        metrics.accuracy(F.length(target), F.length(prediction)).alias(
            "equal_length_share"
        ),
        metrics.accuracy(
            F.substring(target, -1, 1), F.substring(prediction, -1, 1)
        ).alias("same_end_share"),
        F.min(F.length(target)).alias("shortest"),
        F.max(F.length(target)).alias("longest"),
    )
