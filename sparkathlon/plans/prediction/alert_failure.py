"""Predict machine failure and an anomaly score from alert titles, logs, time of day and measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import cyclical_encode, finite_or_null, flag
from sparkathlon.functions.text import word_tokens
from sparkathlon.functions.times import MINUTES_PER_DAY, minute_of_day, parse_timestamp
from sparkathlon.learning.features import FeatureEncoder, list_tokens
from sparkathlon.learning.supervised import (
    fit_classifier,
    fit_regressor,
    logistic,
    ridge_regressor,
)
from sparkathlon.operators.metrics import (
    binary_confusion_counts,
    f_score,
    mean_absolute_error,
)
from sparkathlon.plans.features.readings import clean_log, clean_title
from sparkathlon.plans.job import (
    JobResult,
    binary_label,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
)
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.tables import MEASUREMENT_COLUMNS

LABEL_COLUMNS = ("failure", "anomaly_score")


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the sensor reading CSV splits; write ``answers`` and ``report.json``."""
    day_sin, day_cos = cyclical_encode(
        minute_of_day(parse_timestamp("logged_at")), MINUTES_PER_DAY
    )
    tokens = F.concat(
        list_tokens("title", word_tokens(clean_title())),
        list_tokens("log", word_tokens(clean_log())),
    )
    features = (
        day_sin.alias("day_sin"),
        day_cos.alias("day_cos"),
        F.array_distinct(tokens).alias("words"),
    )
    readings = read_contest_splits(
        spark,
        input_dir,
        "sensor_readings",
        "reading_id",
        *MEASUREMENT_COLUMNS,
        *features,
        *LABEL_COLUMNS,
    )

    train = filter_splits(readings, "train")
    encoder = FeatureEncoder.fit(
        train, [*MEASUREMENT_COLUMNS, "day_sin", "day_cos"], F.col("words")
    )
    encoded_train = encoder.encode(train)
    failure_model, anomaly_model = run_concurrently(
        spark,
        lambda: fit_classifier(
            encoded_train,
            "reading_id",
            binary_label("failure"),
            logistic(penalty=5e-3, steps=20),
        ),
        lambda: fit_regressor(
            encoded_train,
            "reading_id",
            "anomaly_score",
            ridge_regressor(1e-3),
            "predicted_score",
        ),
    )
    scored = anomaly_model.transform(
        failure_model.with_chance_of(
            encoder.encode(held_out(readings)), "failure_probability"
        )
    )
    predicted_failure = flag(F.col("failure_probability") >= 0.5).alias(
        "predicted_failure"
    )
    prediction_columns = ("failure_probability", predicted_failure, "predicted_score")
    scored = materialize(
        scored.select("reading_id", "split", *prediction_columns, *LABEL_COLUMNS)
    )

    answers = build_row_answers(
        filter_splits(scored, "test"),
        "reading_id",
        {1: "predicted_failure", 2: "predicted_score"},
    )
    write_answers(f"{output_dir}/answers", answers)
    valid_metrics = filter_splits(scored, "valid").agg(
        f_score(*binary_confusion_counts("failure", "predicted_failure")[:3]).alias(
            "f1"
        ),
        mean_absolute_error(finite_or_null("anomaly_score"), "predicted_score").alias(
            "mean_absolute_error"
        ),
    )
    return JobResult(
        scored.drop(*LABEL_COLUMNS), {"valid": valid_metrics.first().asDict()}
    ).reported(output_dir)


def alert_failure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the failure probability, label (threshold 0.5) and anomaly score for each validation and test reading."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
