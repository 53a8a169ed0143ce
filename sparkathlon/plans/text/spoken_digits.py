"""Convert transcripts of spoken numbers to digit strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.text import null_to_empty, words_to_digits
from sparkathlon.plans.job import JobResult, filter_splits, run_on_tables
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.tables import load_table


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read ``search_queries.parquet``; write ``answers``, each wrapped in ``|`` to preserve leading zeros."""
    queries = load_table(spark, input_dir, "search_queries").withColumn(
        "digits", words_to_digits("query_text")
    )
    rows = queries.select(
        "query_id",
        "split",
        F.concat(F.lit("|"), "digits", F.lit("|")).alias("answer"),
        null_to_empty("digits").rlike(r"\A[0-9]++\z").alias("is_number"),
    )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(filter_splits(rows, "test"), "query_id", {1: "answer"}),
    )
    return JobResult(rows.drop("split"))


def spoken_digits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each query's text to digits and flag whether the result is entirely numeric."""
    return run_on_tables(spark, tables_dir, run)
