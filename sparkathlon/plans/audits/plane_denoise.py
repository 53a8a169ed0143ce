"""Denoise readings by projecting each onto the hyperplane where a stored linear model predicts its known target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import is_finite
from sparkathlon.functions.vectors import vector_to_text
from sparkathlon.learning.linear import StoredModel
from sparkathlon.plans.job import JobResult, create_job_dirs
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.tables import load_table

# Sensor calibration model that predicts carbon monoxide from four other measurements.
CARBON_MONOXIDE_MODEL = StoredModel(
    inputs=["temp_c", "gas_raw", "smoke_ppm", "flame_ir"],
    means=[33, 415, 90, 190],
    variances=[400, 40000, 6400, 25600],
    weights=[1, 4.5, 9, 3],
    intercept=23,
)
TARGET = "co_ppm"
TOLERANCE = 1e-9


def run(
    spark: SparkSession, input_dir: str, output_dir: str, model_file: str
) -> JobResult:
    """Read ``sensor_readings.parquet`` and the model's JSON file, and write ``answers``."""
    model = StoredModel.load(spark, model_file)
    readings = load_table(spark, input_dir, "sensor_readings").filter(
        is_finite(*model.inputs, TARGET)
    )
    denoised = readings.withColumns(
        {"score": model.score(), "cleaned": model.nearest_point_scoring(TARGET)}
    )

    denoised_score = model.score(
        [F.col("cleaned")[index] for index in range(len(model.inputs))]
    )
    max_error = TOLERANCE * (1 + F.abs(TARGET) + F.abs("score"))
    if mismatch_count := denoised.filter(
        F.abs(denoised_score - F.col(TARGET)) > max_error
    ).count():
        raise ArithmeticError(
            f"{mismatch_count} cleaned points do not score their target"
        )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(denoised, "reading_id", {1: vector_to_text("cleaned", ",")}),
    )
    return JobResult(denoised.select("reading_id", "score", "cleaned"))


def plane_denoise_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each complete reading's model score and the nearest input vector whose score equals the target."""
    model_dir, output_dir = create_job_dirs(spark, "denoise")
    CARBON_MONOXIDE_MODEL.save(spark, f"{model_dir}/model.json")
    return run(spark, tables_dir, output_dir, f"{model_dir}/model.json").rows
