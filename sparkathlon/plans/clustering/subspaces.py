"""Find the readings with the smallest residuals from a three-dimensional subspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import constant
from sparkathlon.functions.numeric import flag, is_finite
from sparkathlon.learning.robust import fit_robust_subspace
from sparkathlon.operators.moments import PrincipalComponents, vector_moments
from sparkathlon.operators.ordering import top_n_rows
from sparkathlon.plans.clustering.measurement_space import get_complete_readings
from sparkathlon.plans.job import JobResult, run_on_unsplit_csv
from sparkathlon.runtime import materialize
from sparkathlon.sources.delimited import read_csv, write_csv
from sparkathlon.sources.tables import (
    CHANNELS,
    MEASUREMENT_COLUMNS,
    SCHEMAS,
    load_table,
)

SUBSPACE_RANK = 3
NUM_CLOSEST_ROWS = 20
# Distance from the source's subspace that can be attributed to receiver noise.
NOISE_TOLERANCE = 0.001


def _get_closest_readings(
    readings: DataFrame, subspace: PrincipalComponents
) -> DataFrame:
    residuals = readings.select(
        "reading_id", subspace.residual("vector").alias("residual")
    )
    return top_n_rows(residuals, NUM_CLOSEST_ROWS, ["residual", "reading_id"]).select(
        "reading_id", "place", "residual"
    )


def subspace_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 complete readings closest to the span of the first three principal components."""
    readings = get_complete_readings(load_table(spark, tables_dir, "sensor_readings"))
    return _get_closest_readings(
        readings,
        PrincipalComponents.of(
            vector_moments(readings, "vector", len(MEASUREMENT_COLUMNS)), SUBSPACE_RANK
        ),
    )


def find_source_subspace(readings: DataFrame) -> DataFrame:
    """Return 20 receiver readings that share a three-dimensional subspace, with its ``origin`` and ``directions``.

    Readings are deduplicated by value, keeping the smallest ID, because any number of identical readings from a dead
    receiver would trivially share a subspace.
    """
    by_vector = readings.filter(is_finite(*CHANNELS)).groupBy(
        F.array(*CHANNELS).alias("vector")
    )
    deduplicated_df = materialize(
        by_vector.agg(F.min("reading_id").alias("reading_id"))
    )
    subspace = fit_robust_subspace(
        deduplicated_df,
        "reading_id",
        "vector",
        len(CHANNELS),
        SUBSPACE_RANK,
        NUM_CLOSEST_ROWS,
        tolerance=NOISE_TOLERANCE,
    )
    origin = constant(subspace.mean.tolist(), "array<double>")
    directions = constant(subspace.axes.T.tolist(), "array<array<double>>")
    return _get_closest_readings(deduplicated_df, subspace).withColumns(
        {"origin": origin, "directions": directions}
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the receiver readings from CSV and write ``answers``: 1 for the 20 subspace inliers, 0 otherwise."""
    readings = read_csv(
        spark, input_dir, SCHEMAS["channel_readings"], line_breaks=False
    )
    inliers = materialize(find_source_subspace(readings))
    is_inlier = F.col("reading_id").isin([row.reading_id for row in inliers.collect()])
    write_csv(
        readings.select("reading_id", flag(is_inlier).alias("answer")),
        f"{output_dir}/answers",
    )
    return JobResult(inliers)


def hidden_subspace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 receiver readings closest to a robustly fitted subspace, which the other rows need not fit."""
    return run_on_unsplit_csv(spark, tables_dir, "channel_readings", run)


def hidden_channel_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 readings from one source and their residuals, reading the table directly without staging files."""
    return find_source_subspace(load_table(spark, tables_dir, "channel_readings")).drop(
        "origin", "directions"
    )
