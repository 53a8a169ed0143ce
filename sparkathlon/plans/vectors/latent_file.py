"""Classify latent vectors from sectioned text files with partially labelled training rows."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sparkathlon.learning.features import to_feature_vector
from sparkathlon.learning.supervised import fit_classifier, logistic
from sparkathlon.plans.job import JobResult
from sparkathlon.runtime import materialize
from sparkathlon.sources.text_records import read_sectioned_files, write_lines

QUERY_ORDER = ("file_no", "row_no")


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read sectioned files; write ``classes`` with one predicted class per line, ordered by file and query row."""
    rows = materialize(read_sectioned_files(spark, input_dir))
    dim = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    examples = rows.select(
        "*",
        F.struct(*QUERY_ORDER).alias("position"),
        to_feature_vector(F.col("vector"), dim),
    )
    model = fit_classifier(
        examples.filter(~F.col("is_query")), "position", "class", logistic()
    )
    predictions = model.with_prediction(examples.filter("is_query"), "predicted_class")
    predictions = materialize(predictions.select(*QUERY_ORDER, "predicted_class"))
    write_lines(predictions, f"{output_dir}/classes", "predicted_class", QUERY_ORDER)
    return JobResult(predictions)
