"""One-vs-rest ridge topic classifier on L2-normalized embeddings, with all topics fitted from a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.vectors import argmax, l2_normalize
from sparkathlon.learning.linear import LinearModel
from sparkathlon.operators.encoding import one_hot, collect_sorted_levels
from sparkathlon.operators.metrics import accuracy
from sparkathlon.operators.moments import Moments, collect_grouped_moments
from sparkathlon.operators.reshape import name_at_index
from sparkathlon.plans.job import (
    JobResult,
    filter_splits,
    run_on_tables,
    write_predictions,
)
from sparkathlon.plans.vectors.embeddings import known_topic, filter_usable_embeddings
from sparkathlon.runtime import materialize
from sparkathlon.sources.tables import EMBEDDING_SIZE, load_table

MAX_TOPICS = 2_000


def run(
    spark: SparkSession, input_dir: str, output_dir: str, ridge: float = 1.0
) -> JobResult:
    """Read ``posts.parquet``; write ``predictions`` and a report.

    Test predictions use a model fitted on the training and validation splits. The reported validation accuracy uses
    a model fitted on the training split only.
    """
    posts = filter_usable_embeddings(load_table(spark, input_dir, "posts"))
    posts = posts.select(
        "post_id",
        "split",
        l2_normalize("embedding").alias("vector"),
        known_topic().alias("topic"),
    )
    labelled = filter_splits(posts, "train", "valid").filter(F.isnotnull("topic"))
    topics = collect_sorted_levels(labelled, "topic", MAX_TOPICS)
    targets = F.transform(
        one_hot("topic", topics), lambda indicator: 2.0 * indicator - 1
    )
    split_moments = collect_grouped_moments(
        labelled, "split", F.concat("vector", targets)
    )
    train, valid = (
        split_moments.get(split, Moments.empty(EMBEDDING_SIZE + len(topics)))
        for split in ("train", "valid")
    )

    def fit_and_predict(df: DataFrame, moments: Moments) -> DataFrame:
        scored = df.withColumn(
            "fitted", LinearModel.solve(moments, len(topics), ridge).predict("vector")
        )
        prediction_cols = name_at_index(topics, argmax("fitted")).alias(
            "predicted_topic"
        ), F.array_max("fitted").alias("margin")
        return scored.select("post_id", "split", "topic", *prediction_cols)

    rows = materialize(
        fit_and_predict(filter_splits(posts, "test"), train.merge(valid))
    )
    write_predictions(rows, output_dir, "post_id", "predicted_topic")
    valid_accuracy = fit_and_predict(filter_splits(labelled, "valid"), train).agg(
        accuracy("topic", "predicted_topic")
    )
    return JobResult(
        rows.drop("split", "topic"), {"valid_accuracy": valid_accuracy.first()[0]}
    ).reported(output_dir)


def ridge_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the highest-scoring topic and its score for each test post with a usable embedding."""
    return run_on_tables(spark, tables_dir, run)
