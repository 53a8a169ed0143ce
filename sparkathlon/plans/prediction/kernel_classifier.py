"""Kernel SVM for detecting overheating, which lies between the other hazards and so is not linearly separable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import flag, recode
from sparkathlon.learning.kernels import NUM_LANDMARKS, fit_kernel_classifier
from sparkathlon.plans.clustering.anchored_cluster import SPLIT_CODES
from sparkathlon.plans.clustering.measurement_space import read_scaled_readings
from sparkathlon.plans.job import JobResult, held_out, filter_splits, run_on_csv_splits
from sparkathlon.runtime import materialize
from sparkathlon.sources.delimited import write_csv
from sparkathlon.sources.tables import MEASUREMENT_COLUMNS


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    hazard: str = "OVERHEAT",
    landmarks: int = NUM_LANDMARKS,
) -> JobResult:
    """Read the sensor reading CSV splits and write validation and test ``predictions``: 1 for ``hazard``, else -1."""
    readings_df = read_scaled_readings(spark, input_dir, "hazard")
    train_df = filter_splits(readings_df, "train").filter(F.isnotnull("hazard"))
    signed_label = 2 * flag(F.col("hazard") == hazard) - 1
    model = fit_kernel_classifier(
        train_df,
        "reading_id",
        "vector",
        signed_label,
        1 / len(MEASUREMENT_COLUMNS),
        landmarks=landmarks,
    )
    scored_df = materialize(
        held_out(readings_df).select(
            "reading_id", "split", model.score("vector").alias("score")
        )
    )
    result_df = scored_df.withColumn(
        "predicted", F.when(F.col("score") > 0, 1).otherwise(-1)
    )
    submission_df = result_df.select(
        "reading_id", recode("split", SPLIT_CODES).alias("ranking"), "predicted"
    )
    write_csv(submission_df, f"{output_dir}/predictions")
    return JobResult(result_df)


def kernel_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the RBF-kernel SVM's overheating score and predicted label for each validation or test reading."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
