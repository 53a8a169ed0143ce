"""Audit the data completeness of a table of car listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import flag, total
from sparkathlon.operators.profiling import missing_cells, missing_count
from sparkathlon.operators.statistics import get_nth_ranked_value
from sparkathlon.plans.job import JobResult
from sparkathlon.runtime import materialize
from sparkathlon.sources.answers import (
    ANSWER_SCHEMA,
    GLOBAL,
    fill_template,
    build_row_answers,
    write_answers,
)
from sparkathlon.sources.delimited import read_csv
from sparkathlon.sources.tables import SCHEMAS


def compute_audit_answers(df: DataFrame) -> DataFrame:
    """Compute the audit answers in long format.

    They cover the row count, the number of columns with missing values, the most frequent model year, the listing
    count per fuel type, each listing's completeness percentage, its mean, and the percentage of listings at its maximum.
    """
    num_cols = len(df.columns)
    completeness = F.round(
        100 * (num_cols - missing_count(df, df.columns)) / num_cols, 2
    ).alias("filled")
    missing_flags = F.array(*missing_cells(df, df.columns)).alias("gaps")
    listings = materialize(
        df.select("listing_id", "model_year", "fuel_type", completeness, missing_flags)
    )

    stats = listings.agg(
        F.count("*").alias("listings"),
        total(flag(F.bool_or(F.col("gaps")[index])) for index in range(num_cols)).alias(
            "gappy_columns"
        ),
        F.avg("filled").alias("mean_filled"),
    )
    mode_year = F.lit(get_nth_ranked_value(listings, "model_year", F.count("*")))
    pct_at_max = (
        listings.groupBy("filled")
        .count()
        .agg(100 * F.max_by("count", "filled") / F.sum("count"))
        .scalar()
    )
    global_answers = {
        1: "listings",
        2: "gappy_columns",
        3: mode_year,
        6: "mean_filled",
        7: pct_at_max,
    }
    fuel_counts = listings.filter(F.isnotnull("fuel_type")).groupBy("fuel_type").count()
    return (
        build_row_answers(stats, F.lit(GLOBAL), global_answers, "double")
        .unionByName(
            build_row_answers(fuel_counts, "fuel_type", {4: "count"}, "double")
        )
        .unionByName(build_row_answers(listings, "listing_id", {5: "filled"}, "double"))
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the ``register`` and ``template`` CSV directories and write the populated template to ``answers``."""
    listings = read_csv(spark, f"{input_dir}/register", SCHEMAS["car_listings"])
    answers = fill_template(
        read_csv(spark, f"{input_dir}/template", ANSWER_SCHEMA),
        compute_audit_answers(listings),
    )
    is_integer = F.col("subtaskID") <= 4
    formatted = F.when(
        is_integer, F.col("answer").cast("bigint").cast("string")
    ).otherwise(F.col("answer").cast("string"))
    write_answers(f"{output_dir}/answers", answers.withColumn("answer", formatted))
    return JobResult(answers.toDF("subtask_id", "datapoint_id", "answer"))
