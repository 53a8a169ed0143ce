"""Stratified k-fold cross-validation of a deposit classifier, predicting with the best model at a high threshold."""

from __future__ import annotations

import statistics

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import finite_or_null, flag
from sparkathlon.learning.features import to_feature_vector
from sparkathlon.learning.supervised import Classifier, fit_classifier, logistic
from sparkathlon.operators.metrics import accuracy
from sparkathlon.operators.sampling import assign_contiguous_folds
from sparkathlon.operators.scaling import Standardiser
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
    write_predictions,
)
from sparkathlon.runtime import map_concurrently, materialize, run_concurrently
from sparkathlon.sources.tables import CONTACT_NUMERIC_COLUMNS

NUM_FOLDS = 5
STRICT_THRESHOLD = 0.91


def cross_validate(examples_df: DataFrame) -> list[tuple[Classifier, float]]:
    """Return, for each ``fold``, the model trained on the other folds and its accuracy on the held-out fold."""

    def evaluate_fold(fold: int) -> tuple[Classifier, float]:
        model = fit_classifier(
            examples_df.filter(F.col("fold") != fold),
            "contact_id",
            "deposit",
            logistic(),
        )
        scored_df = model.with_chance_of(
            examples_df.filter(F.col("fold") == fold), "probability"
        )
        return (
            model,
            scored_df.agg(
                accuracy("deposit", flag(F.col("probability") >= 0.5))
            ).first()[0]
            or 0.0,
        )

    return map_concurrently(examples_df.sparkSession, evaluate_fold, range(NUM_FOLDS))


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the bank contact CSV splits and write ``predictions`` and ``report.json``."""
    contacts_df = read_contest_splits(
        spark,
        input_dir,
        "bank_contacts",
        "contact_id",
        *CONTACT_NUMERIC_COLUMNS,
        "deposit",
    )
    train_df = filter_splits(contacts_df, "train")
    labelled_df = train_df.filter(F.col("deposit").isin(0, 1))
    scaler, folds_df = run_concurrently(
        spark,
        lambda: Standardiser.fit_with_medians(train_df, CONTACT_NUMERIC_COLUMNS),
        lambda: materialize(
            assign_contiguous_folds(labelled_df, ["contact_id"], NUM_FOLDS, ["deposit"])
        ),
    )
    missing_indicators = F.array(
        *(
            finite_or_null(name).isNull().cast("double")
            for name in CONTACT_NUMERIC_COLUMNS
        )
    )
    features = to_feature_vector(
        F.concat(scaler.vector(), missing_indicators), 2 * len(CONTACT_NUMERIC_COLUMNS)
    )

    models, accuracies = zip(*cross_validate(folds_df.select("*", features)))
    report = {
        "fold_accuracy": list(accuracies),
        "mean_accuracy": statistics.fmean(accuracies),
        "accuracy_deviation": statistics.pstdev(accuracies),
        "best_fold": accuracies.index(max(accuracies)),
    }
    scored_df = models[report["best_fold"]].with_chance_of(
        held_out(contacts_df).select("*", features), "probability"
    )
    scored_df = scored_df.withColumns(
        {name: F.lit(value) for name, value in report.items()}
    )
    prediction = flag(F.col("probability") >= STRICT_THRESHOLD).alias("predicted")
    scored_df = materialize(
        scored_df.select("contact_id", "split", *report, "probability", prediction)
    )
    write_predictions(scored_df, output_dir, "contact_id", "predicted")
    return JobResult(scored_df, report).reported(output_dir)


def fold_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the best fold model's probability and thresholded prediction for each validation or test contact.

    Every row also includes the five fold accuracies.
    """
    return run_on_csv_splits(spark, tables_dir, "bank_contacts", run)
