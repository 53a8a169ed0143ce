"""Track the daily drift of sensor cluster centroids and forecast their positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite
from sparkathlon.functions.times import parse_timestamp
from sparkathlon.functions.vectors import vector_to_text
from sparkathlon.learning.kmeans import fit_centres_table
from sparkathlon.operators.joins import with_group_totals
from sparkathlon.plans.job import JobResult, run_on_csv_splits
from sparkathlon.runtime import materialize
from sparkathlon.sources.answers import (
    GLOBAL,
    build_row_answers,
    build_summary_answers,
    write_answers,
)
from sparkathlon.sources.delimited import read_splits
from sparkathlon.sources.tables import SCHEMAS

NUM_TRACKS = 5
FORECAST_DAY = 500


def _rank_daily_centres(daily_centroids: DataFrame) -> DataFrame:
    """Explode the centroids into one row per day and track, with ``day_no`` as the offset from the first day."""
    sorted_by_x = F.sort_array("centres")
    sorted_y_values = F.sort_array(F.transform("centres", lambda centroid: centroid[1]))
    day_no = F.datediff("group", F.lit(daily_centroids.agg(F.min("group")).first()[0]))
    return daily_centroids.select(
        "*", F.posexplode(sorted_by_x).alias("track", "centre")
    ).select(
        F.col("group").alias("logged_day"),
        day_no.alias("day_no"),
        "track",
        F.col("centre")[0].alias("ranked_x"),
        F.col("centre")[1].alias("centre_y"),
        sorted_y_values[F.col("track")].alias("ranked_y"),
    )


def with_linear_trends(centroids: DataFrame) -> DataFrame:
    """Add each track's least-squares trend, evaluated at ``day_no`` and at the forecast day.

    The x and y axes are tracked independently, matching values across days by rank.
    """
    means = (
        F.avg(name).alias(f"mean_{name}") for name in ("day_no", "ranked_x", "ranked_y")
    )
    slopes = (
        F.zeroifnull(F.regr_slope(f"ranked_{axis}", "day_no")).alias(f"slope_{axis}")
        for axis in "xy"
    )
    centroids = with_group_totals(centroids, ["track"], *means, *slopes)

    def predict_coordinate(axis: str, day: Column | int) -> Column:
        return F.col(f"mean_ranked_{axis}") + F.col(f"slope_{axis}") * (
            day - F.col("mean_day_no")
        )

    prediction_days = {"trend": F.col("day_no"), "forecast": FORECAST_DAY}
    prediction_cols = (
        predict_coordinate(axis, day).alias(f"{name}_{axis}")
        for name, day in prediction_days.items()
        for axis in "xy"
    )
    return centroids.select(
        "logged_day",
        "track",
        F.col("ranked_x").alias("centre_x"),
        "centre_y",
        *prediction_cols,
        "day_no",
    )


def _position_answers(
    tracks: DataFrame, subtask: int, day: Column, col_prefix: str
) -> DataFrame:
    position = vector_to_text(
        F.array(f"{col_prefix}_x", f"{col_prefix}_y"), "|", decimals=3
    )
    return build_row_answers(
        tracks, F.concat_ws("|", day, "track"), {subtask: position}
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the sensor CSV splits and write the day count, daily centroids and forecasts to ``answers``."""
    points = (
        read_splits(spark, input_dir, SCHEMAS["sensor_readings"])
        .withColumn("day", F.to_date(parse_timestamp("logged_at")))
        .filter(is_finite("sensor_x", "sensor_y") & F.isnotnull("day"))
    )
    daily_centroids = fit_centres_table(
        points, "reading_id", F.array("sensor_x", "sensor_y"), "day", NUM_TRACKS
    )
    time_steps = daily_centroids.count()
    tracks = materialize(
        with_linear_trends(
            _rank_daily_centres(daily_centroids.filter(F.size("centres") == NUM_TRACKS))
        )
    )
    write_answers(
        f"{output_dir}/answers",
        build_summary_answers(spark, [(1, GLOBAL, time_steps)]),
        _position_answers(tracks, 2, F.col("logged_day"), "centre"),
        _position_answers(
            tracks.filter(F.col("day_no") == 0), 3, F.lit(FORECAST_DAY), "forecast"
        ),
    )
    return JobResult(tracks.drop("day_no"), {"time_steps": time_steps}).reported(
        output_dir
    )


def moving_centres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five k-means centroids of each day, one row per track, with the track's trend and forecast."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
