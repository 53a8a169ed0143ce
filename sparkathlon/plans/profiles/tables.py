"""Profiling queries for the sensor reading, bank contact, post and clip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import band
from sparkathlon.operators import profiling
from sparkathlon.operators.statistics import histograms, pairwise_correlations
from sparkathlon.sources.tables import JOINT_COLUMNS, MEASUREMENT_COLUMNS, load_table

HISTOGRAM_BINS = 30
AGE_BAND_BOUNDARIES = (30, 60)
AGE_BANDS = ("Young", "Adult", "Senior")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count missing and distinct values in each column of the sensor readings, per split."""
    profile = profiling.column_profile(
        load_table(spark, tables_dir, "sensor_readings"), "split"
    )
    return profile.withColumn(
        "split_nan_total", F.sum("nan_count").over(Window.partitionBy("split"))
    )


def class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute box plot statistics for each measurement, per hazard class and overall."""
    summary = profiling.box_summary(
        load_table(spark, tables_dir, "sensor_readings"), "hazard", MEASUREMENT_COLUMNS
    )
    return summary.withColumnRenamed("column_name", "measurement")


def measurement_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram per measurement and hazard class, using 30 equal-width bins shared by all classes."""
    labelled = load_table(spark, tables_dir, "sensor_readings").filter(
        F.isnotnull("hazard")
    )
    counts = histograms(labelled, MEASUREMENT_COLUMNS, HISTOGRAM_BINS, ["hazard"])
    return counts.withColumnRenamed("column_name", "measurement")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute covariance and correlation for each pair of measurements, over the rows where both are present."""
    return pairwise_correlations(
        load_table(spark, tables_dir, "sensor_readings"), MEASUREMENT_COLUMNS
    )


def outcome_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate the deposit outcome by job, education and age band, with a total for each factor."""
    factors = {
        "job": "job",
        "education": "education",
        "age_band": band("age", AGE_BAND_BOUNDARIES, AGE_BANDS),
    }
    return profiling.outcome_crosstab(
        load_table(spark, tables_dir, "bank_contacts"), "deposit", factors
    )


def split_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each held-out split's author and text overlap with the training posts, to detect data leakage."""
    posts = load_table(spark, tables_dir, "posts")
    author_overlap = profiling.overlap_with(posts, "split", "train", "author_id").alias(
        "authors"
    )
    body_overlap = profiling.overlap_with(posts, "split", "train", "body").alias(
        "bodies"
    )
    return author_overlap.join(body_overlap, "split").selectExpr(
        "split",
        "bodies.rows AS post_count",
        "authors.values AS authors",
        "authors.shared_values AS shared_authors",
        "authors.values - authors.shared_values AS new_authors",
        "bodies.shared_rows AS seen_bodies",
        "bodies.shared_rows / bodies.rows AS seen_share",
    )


def clip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute seven statistics per clip and joint, giving fixed-size features for variable-length clips."""
    frames = (
        load_table(spark, tables_dir, "clip_frames")
        .select("clip_id", "frame_number", *JOINT_COLUMNS)
        .distinct()
    )
    profile = profiling.sequence_profile(
        frames, "clip_id", "frame_number", JOINT_COLUMNS
    )
    return profile.withColumnRenamed("column_name", "joint")
