"""Evaluate the hazard state shown on each sensor's panel against the true hazard label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import constant
from sparkathlon.learning.assignment import best_relabelling
from sparkathlon.operators.metrics import adjusted_rand, class_scores, confusion_counts
from sparkathlon.plans.job import JobResult, run_on_tables
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.delimited import write_csv
from sparkathlon.sources.tables import load_table


def _load_panel_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(
        confusion_counts(
            load_table(spark, tables_dir, "sensor_readings"), "hazard", "panel_state"
        )
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read ``sensor_readings.parquet`` and write the counts per true and predicted label to ``confusion``."""
    confusion_df = _load_panel_confusion_counts(spark, input_dir)
    write_csv(confusion_df, f"{output_dir}/confusion")
    return JobResult(class_scores(confusion_df))


def class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the panel's precision, recall, F1 and IoU per hazard class, with micro, macro and weighted averages."""
    return run_on_tables(spark, tables_dir, run)


def cluster_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the panel states as unlabelled clusters.

    Return each state's optimally assigned hazard, the accuracy under that assignment and the adjusted Rand index.
    """
    confusion_df = _load_panel_confusion_counts(spark, tables_dir)
    relabelling, adjusted_rand_index = run_concurrently(
        spark,
        lambda: best_relabelling(confusion_df),
        lambda: adjusted_rand(confusion_df),
    )
    hazard_by_state, correct_count = relabelling
    clusters = confusion_df.groupBy(F.col("predicted").alias("panel_state")).agg(
        F.sum("rows").alias("readings")
    )
    return clusters.withColumns(
        {
            "assigned_hazard": F.try_element_at(
                constant(hazard_by_state, "map<string,string>"), "panel_state"
            ),
            "best_accuracy": correct_count / confusion_df.agg(F.sum("rows")).scalar(),
            "adjusted_rand": F.lit(adjusted_rand_index),
        }
    )
