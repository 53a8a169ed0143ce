"""Spelling correction trained on pairs of misspelled and correct texts."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sparkathlon.learning.spelling import hamming_distance, correct_spelling
from sparkathlon.plans.job import JobResult, held_out, filter_splits, write_predictions
from sparkathlon.runtime import materialize, spread
from sparkathlon.sources.delimited import read_splits

TEXT_SCHEMA = "post_id bigint, misspelled string, correct string, split string"


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read CSV splits of ``misspelled`` and ``correct`` texts; write ``predictions`` and a report.

    The test split has no ``correct`` text.
    """
    texts = materialize(spread(read_splits(spark, input_dir, TEXT_SCHEMA), "post_id"))
    corrected = materialize(
        correct_spelling(
            filter_splits(texts, "train").dropna(), held_out(texts), "post_id"
        )
    )
    write_predictions(corrected, output_dir, "post_id", "corrected")
    error_rate = F.try_divide(
        F.sum(hamming_distance("corrected", "correct")), F.sum(F.length("correct"))
    )
    report = {
        "valid_character_error_rate": filter_splits(corrected, "valid")
        .dropna()
        .agg(error_rate)
        .first()[0]
    }
    return JobResult(
        corrected.select("post_id", "split", "misspelled", "corrected"), report
    ).reported(output_dir)
