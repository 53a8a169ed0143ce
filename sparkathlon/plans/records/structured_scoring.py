"""Score model replies, giving equal weight to validity in the requested format and to field accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.json_text import parse_object_fields
from sparkathlon.functions.record_reading import field_match_rate, with_parsed_records
from sparkathlon.operators.profiling import TOTAL_LABEL
from sparkathlon.operators.reshape import with_columns_evaluated_once
from sparkathlon.plans.job import JobResult, create_job_dirs
from sparkathlon.runtime import materialize, run_concurrently, spread
from sparkathlon.sources.json_files import read_json_lines, write_json_lines
from sparkathlon.sources.tables import load_table

REPLY_SCHEMA = "sample_id bigint, model_text string"
TRUTH_SCHEMA = "sample_id bigint, format_name string, field_json string"
VALIDITY_POINTS = 0.5


def score_samples(samples: DataFrame) -> DataFrame:
    """Compute ``is_valid``, ``field_accuracy`` and ``score`` for each sample's reply."""
    replies = with_parsed_records(samples, "parsed", "model_text", "format_name")
    parsed = with_columns_evaluated_once(
        replies, {"wanted": parse_object_fields("field_json")}
    )
    is_valid = F.isnotnull("parsed")
    with_accuracy = with_columns_evaluated_once(
        parsed, {"field_accuracy": field_match_rate("wanted", "parsed")}
    )
    score = F.when(
        is_valid, VALIDITY_POINTS + (1 - VALIDITY_POINTS) * F.col("field_accuracy")
    ).otherwise(0.0)
    return with_accuracy.select(
        "sample_id",
        "format_name",
        is_valid.alias("is_valid"),
        "field_accuracy",
        score.alias("score"),
    )


def summarise_scores(scores: DataFrame) -> DataFrame:
    """Aggregate the sample count, valid sample count and mean score, per format and overall."""
    summary = scores.rollup("format_name").agg(
        (F.grouping("format_name") == 1).alias("is_total"),
        F.count("*").alias("samples"),
        F.count_if("is_valid").alias("valid_samples"),
        F.avg("score").alias("mean_score"),
    )
    format_label = F.when(F.col("is_total"), TOTAL_LABEL).otherwise(
        F.col("format_name")
    )
    return summary.select(
        "is_total",
        format_label.alias("format_name"),
        "samples",
        "valid_samples",
        "mean_score",
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read ``replies`` and ``truths`` and write ``samples`` and ``summary``, all as JSON Lines."""
    replies = read_json_lines(spark, f"{input_dir}/replies", REPLY_SCHEMA)
    ground_truth = read_json_lines(spark, f"{input_dir}/truths", TRUTH_SCHEMA)
    reply_count, truth_count = run_concurrently(
        spark, replies.count, ground_truth.count
    )
    if reply_count != truth_count:
        raise ValueError(f"there are {reply_count} replies for {truth_count} truths")
    samples = materialize(
        spread(ground_truth, "sample_id").join(replies, "sample_id", "left")
    )
    scores = materialize(score_samples(samples))
    summary = summarise_scores(scores)
    run_concurrently(
        spark,
        lambda: write_json_lines(scores, f"{output_dir}/samples"),
        lambda: write_json_lines(
            summary.withColumn("mean_score", F.bround("mean_score", 4)),
            f"{output_dir}/summary",
        ),
    )
    return JobResult(summary)


def structured_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the model's valid reply count and mean score, per format and overall."""
    input_dir, output_dir = create_job_dirs(spark, "scoring")
    samples = load_table(spark, tables_dir, "format_samples")
    run_concurrently(
        spark,
        lambda: write_json_lines(
            samples.select("sample_id", "model_text"), f"{input_dir}/replies"
        ),
        lambda: write_json_lines(
            samples.select("sample_id", "format_name", "field_json"),
            f"{input_dir}/truths",
        ),
    )
    return run(spark, input_dir, output_dir).rows
