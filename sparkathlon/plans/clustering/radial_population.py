"""Classify point clouds as inner or outer by their mean squared radius."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import flag
from sparkathlon.operators.quantiles import quantiles
from sparkathlon.plans.job import JobResult
from sparkathlon.runtime import materialize
from sparkathlon.sources.text_records import read_point_files, write_lines

# Relative tolerance: summation order can give identical populations different means, but their class must match.
ROUNDING_TOLERANCE = 1e-12


def classify_populations(points: DataFrame) -> DataFrame:
    """Compute each ``population``'s mean squared distance from the origin and assign class 1 if above the median."""
    mean_square_radius = F.avg(F.col("x") * F.col("x") + F.col("y") * F.col("y")).alias(
        "mean_square_radius"
    )
    populations = materialize(
        points.groupBy("population").agg(
            F.count("*").alias("points"), mean_square_radius
        )
    )
    (median,) = quantiles(populations, "mean_square_radius", [0.5])
    return populations.withColumn(
        "outer_class",
        flag(F.col("mean_square_radius") > F.lit(median) * (1 + ROUNDING_TOLERANCE)),
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the point files and write one class per line to ``classes``, ordered by population."""
    populations = classify_populations(read_point_files(spark, input_dir))
    write_lines(populations, f"{output_dir}/classes", "outer_class", ["population"])
    return JobResult(populations)
