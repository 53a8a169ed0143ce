"""Label all rows by clustering them and identifying the positive cluster from a single labelled anchor row."""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite, quadratic_terms, recode
from sparkathlon.functions.vectors import vector_to_columns
from sparkathlon.learning.features import to_feature_vector
from sparkathlon.learning.spectral import spectral_bisection
from sparkathlon.learning.supervised import fit_classifier
from sparkathlon.plans.clustering.measurement_space import (
    fit_pca_2d,
    read_scaled_readings,
)
from sparkathlon.plans.job import JobResult, held_out, filter_splits, run_on_csv_splits
from sparkathlon.runtime import materialize
from sparkathlon.sources.delimited import write_csv
from sparkathlon.sources.tables import MEASUREMENT_COLUMNS

ANCHOR_HAZARD = "FIRE"
# Codes that identify each held-out split in the output file.
SPLIT_CODES = {"valid": "A", "test": "B"}


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the sensor reading CSV splits and write the validation and test labels to ``predictions``.

    Spectral bisection splits the training rows into two clusters, and the one containing the anchor is labelled 1.
    A linear SVM trained on quadratic features then predicts the labels of the remaining rows.
    """
    readings = read_scaled_readings(spark, input_dir, "hazard")
    is_candidate = (
        (F.col("hazard") == ANCHOR_HAZARD) & is_finite(*MEASUREMENT_COLUMNS)
    ).alias("may_anchor")
    pca_cols = vector_to_columns(fit_pca_2d(readings).project("vector"), ["x", "y"])
    points = materialize(
        readings.select("reading_id", "split", is_candidate, *pca_cols)
    )

    cluster = spectral_bisection(
        filter_splits(points, "train"), "reading_id", F.array("x", "y")
    )
    points = materialize(points.withColumn("half", cluster))
    candidates = filter_splits(points, "train").filter("may_anchor")
    anchor_id, anchor_cluster = candidates.agg(
        F.min("reading_id"), F.min_by("half", "reading_id")
    ).first()
    label = F.when(F.col("half") == (anchor_cluster or 0), 1).otherwise(-1)
    features = quadratic_terms("x", "y")
    examples = points.select("*", to_feature_vector(F.array(*features), len(features)))
    model = fit_classifier(
        filter_splits(examples, "train"),
        "reading_id",
        label,
        LinearSVC(regParam=1e-3, maxIter=15),
    )
    labelled = materialize(
        model.with_prediction(examples, "predicted").select(
            "reading_id",
            "split",
            F.col("reading_id").eqNullSafe(anchor_id).alias("is_anchor"),
            F.when(F.col("split") == "train", label)
            .otherwise(F.col("predicted"))
            .alias("side"),
        )
    )
    predictions = held_out(labelled).select(
        "reading_id", recode("split", SPLIT_CODES).alias("ranking"), "side"
    )
    write_csv(predictions, f"{output_dir}/predictions")
    return JobResult(labelled)


def anchored_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each reading's ``side``: 1 if it clusters with the first complete fire reading, otherwise -1."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
