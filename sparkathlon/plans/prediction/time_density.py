"""Predict failures from a wide sensor log, using the number of readings in the same time bin as a feature."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.times import parse_timestamp, seconds_since
from sparkathlon.learning.features import FeatureEncoder
from sparkathlon.learning.supervised import fit_classifier, logistic
from sparkathlon.operators.joins import with_group_totals
from sparkathlon.operators.reshape import to_single_precision
from sparkathlon.operators.statistics import with_bin_counts
from sparkathlon.plans.job import (
    JobResult,
    binary_label,
    held_out,
    filter_splits,
    write_predictions,
)
from sparkathlon.runtime import materialize
from sparkathlon.sources.delimited import read_csv_with_footer
from sparkathlon.sources.tables import MEASUREMENT_COLUMNS, SCHEMAS

TIME_BINS = 1_000


def run(
    spark: SparkSession, input_dir: str, output_dir: str, footer_start: str = "("
) -> JobResult:
    """Read tab-separated logs, each ending in a footer such as '(120 rows)', and write ``predictions``."""
    required_cols = [
        "reading_id",
        "split",
        "logged_at",
        *MEASUREMENT_COLUMNS,
        "failure",
    ]
    sensor_log = to_single_precision(
        read_csv_with_footer(
            spark, input_dir, SCHEMAS["sensor_readings"], required_cols, footer_start
        )
    )
    binning_cols = {
        "logged_at": seconds_since(parse_timestamp("logged_at")),
        "pool": F.col("split") == "test",
    }
    readings = with_bin_counts(
        materialize(sensor_log.withColumns(binning_cols)),
        "neighbours",
        "logged_at",
        TIME_BINS,
        "pool",
    )
    # The test pool is smaller, so center the log counts within each pool to make them comparable.
    readings = with_group_totals(
        materialize(readings), ["pool"], F.avg(F.log("neighbours")).alias("usual")
    )
    readings = readings.withColumn("crowding", F.log("neighbours") - F.col("usual"))

    train = filter_splits(readings, "train")
    encoder = FeatureEncoder.fit(train, ["crowding", *MEASUREMENT_COLUMNS])
    model = fit_classifier(
        encoder.encode(train), "reading_id", binary_label("failure"), logistic()
    )
    scored = model.with_chance_of(encoder.encode(held_out(readings)), "probability")
    probability = F.bround("probability", 4).alias("probability")
    scored = materialize(
        scored.select("reading_id", "split", "neighbours", probability)
    )
    write_predictions(scored, output_dir, "reading_id", "probability")
    return JobResult(scored)
