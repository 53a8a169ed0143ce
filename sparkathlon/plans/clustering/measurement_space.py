"""Feature space for clustering sensor readings: the eight measurements, imputed and scaled with training statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkathlon.functions.numeric import is_finite
from sparkathlon.operators.moments import PrincipalComponents, vector_moments
from sparkathlon.operators.scaling import Standardiser
from sparkathlon.plans.job import filter_splits, read_contest_splits
from sparkathlon.sources.tables import MEASUREMENT_COLUMNS


def read_scaled_readings(
    spark: SparkSession, input_dir: str, *extra_cols: str
) -> DataFrame:
    """Read the sensor CSV splits and add a standardised ``vector``, imputing missing values with training medians."""
    readings = read_contest_splits(
        spark,
        input_dir,
        "sensor_readings",
        "reading_id",
        *MEASUREMENT_COLUMNS,
        *extra_cols,
    )
    scaler = Standardiser.fit_with_medians(
        filter_splits(readings, "train"), MEASUREMENT_COLUMNS
    )
    return readings.withColumn("vector", scaler.vector())


def get_complete_readings(readings: DataFrame) -> DataFrame:
    """Return the ID and standardised ``vector`` of each reading whose measurements are all finite.

    Readings from all splits are included, and the scaler is fitted on those same rows.
    """
    complete_df = readings.filter(is_finite(*MEASUREMENT_COLUMNS))
    return complete_df.select(
        "reading_id",
        Standardiser.fit(complete_df, MEASUREMENT_COLUMNS).vector().alias("vector"),
    )


def fit_pca_2d(readings: DataFrame) -> PrincipalComponents:
    """Fit the first two principal components on the training split."""
    return PrincipalComponents.of(
        vector_moments(
            filter_splits(readings, "train"), "vector", len(MEASUREMENT_COLUMNS)
        ),
        2,
    )
