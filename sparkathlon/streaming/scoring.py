"""Streaming scoring of sensor readings with a saved linear model and alarm rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkathlon.functions.numeric import finite_or_null, flag, rule_score, total
from sparkathlon.learning.linear import StoredModel
from sparkathlon.plans.audits.plane_denoise import CARBON_MONOXIDE_MODEL
from sparkathlon.plans.job import JobResult
from sparkathlon.runtime import new_scratch_path
from sparkathlon.streaming.feeds import (
    FILES_PER_BATCH,
    append_to_parquet,
    read_parquet_stream,
    run_on_replay,
)

# Each rule is (measurement column, threshold, points added when the threshold is exceeded).
ALARM_RULES = (("temp_c", 45, 1), ("gas_raw", 550, 1), ("flame_ir", 400, 2))
ALARM_POINTS_THRESHOLD = 2


def score_readings(readings_df: DataFrame, model: StoredModel) -> DataFrame:
    """Compute the score, rule points and alarm flag for batch or streaming readings. Missing values contribute zero."""
    rule_points = rule_score(
        *(
            (finite_or_null(name) > threshold, points)
            for name, threshold, points in ALARM_RULES
        )
    )
    return readings_df.select(
        "reading_id",
        model.score().alias("score"),
        rule_points.alias("rule_points"),
        total(flag(finite_or_null(name).isNull()) for name in model.inputs).alias(
            "missing_inputs"
        ),
        (rule_points >= ALARM_POINTS_THRESHOLD).alias("alarm"),
    )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_file: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Stream sensor readings, score them with the JSON model in ``model_file`` and append the results to ``scores``."""
    readings_df = read_parquet_stream(
        spark, input_dir, "sensor_readings", files_per_batch
    )
    return JobResult(
        append_to_parquet(
            score_readings(readings_df, StoredModel.load(spark, model_file)),
            output_dir,
            "scores",
        )
    )


def stream_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each reading's carbon monoxide score, rule points and alarm flag."""
    model_file = f"{new_scratch_path(spark, 'model')}/model.json"
    CARBON_MONOXIDE_MODEL.save(spark, model_file)
    return run_on_replay(
        spark, tables_dir, "sensor_readings", "reading_id", run, model_file=model_file
    )
