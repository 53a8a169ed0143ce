"""Multi-target regression that predicts three sensor measurements from the other five."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.vectors import vector_to_text
from sparkathlon.learning.features import FeatureEncoder
from sparkathlon.learning.supervised import fit_regressor, forest_regressor
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
)
from sparkathlon.runtime import map_concurrently, materialize
from sparkathlon.sources.answers import build_row_answers, write_answers

FEATURE_COLUMNS = ("temp_c", "humidity", "gas_raw", "pressure_hpa", "vibration")
TARGET_COLUMNS = ("smoke_ppm", "co_ppm", "flame_ir")


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read the sensor reading CSV splits and write ``answers``.

    Each target's model is trained on the rows where that target is present.
    """
    readings_df = read_contest_splits(
        spark,
        input_dir,
        "sensor_readings",
        "reading_id",
        *FEATURE_COLUMNS,
        *TARGET_COLUMNS,
    )
    encoder = FeatureEncoder.fit(filter_splits(readings_df, "train"), FEATURE_COLUMNS)
    readings_df = encoder.encode(readings_df)

    def fit_target_model(target: str) -> PipelineModel:
        estimator = forest_regressor(trees=10, depth=6)
        return fit_regressor(
            filter_splits(readings_df, "train"),
            "reading_id",
            target,
            estimator,
            f"estimated_{target}",
        )

    scored_df = held_out(readings_df)
    for model in map_concurrently(spark, fit_target_model, TARGET_COLUMNS):
        scored_df = model.transform(scored_df)
    predictions = F.array(*(f"estimated_{target}" for target in TARGET_COLUMNS))
    scored_df = scored_df.select("reading_id", "split", predictions.alias("predicted"))
    scored_df = materialize(
        scored_df.withColumn("answer", vector_to_text("predicted", ";"))
    )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(
            filter_splits(scored_df, "test"), "reading_id", {1: "answer"}
        ),
    )
    return JobResult(scored_df)


def multi_target_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return predicted smoke, CO and flame for each validation or test reading, as an array and a delimited string."""
    return run_on_csv_splits(spark, tables_dir, "sensor_readings", run)
