"""Classify posts by topic from their embeddings, using balanced class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkathlon.functions.vectors import l2_normalize
from sparkathlon.learning.features import to_feature_vector
from sparkathlon.learning.supervised import fit_classifier, logistic
from sparkathlon.operators.metrics import classification_summary
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    create_job_dirs,
    write_predictions,
)
from sparkathlon.plans.vectors.embeddings import (
    has_usable_embedding,
    known_topic,
    filter_usable_embeddings,
)
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.delimited import export_splits, read_splits
from sparkathlon.sources.tables import EMBEDDING_SIZE, load_table

SEPARATOR = ";"


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read ``labels`` (semicolon-separated splits) and ``vectors`` (Parquet); write ``predictions`` and a report."""
    labels = read_splits(
        spark,
        f"{input_dir}/labels",
        "post_id bigint, topic string, split string",
        SEPARATOR,
    )
    vectors = spark.read.schema("post_id bigint, embedding array<float>").parquet(
        f"{input_dir}/vectors"
    )
    posts = materialize(
        labels.withColumn("topic", known_topic()).join(vectors, "post_id", "left")
    )
    examples = filter_usable_embeddings(posts).select(
        "*", to_feature_vector(l2_normalize("embedding"), EMBEDDING_SIZE)
    )
    model = fit_classifier(
        filter_splits(examples, "train"), "post_id", "topic", logistic(), balanced=True
    )

    scored = materialize(
        model.with_probabilities(held_out(examples), "probabilities")
        .withColumn("predicted_topic", model.most_likely("probabilities"))
        .unionByName(
            held_out(posts).filter(~has_usable_embedding()), allowMissingColumns=True
        )
        .select("post_id", "split", "probabilities", "predicted_topic", "topic")
    )
    write_predictions(
        scored, output_dir, "post_id", "predicted_topic", separator=SEPARATOR
    )
    report = {
        "valid": classification_summary(
            filter_splits(scored, "valid"), "topic", "predicted_topic"
        )
    }
    return JobResult(scored.drop("topic"), report).reported(output_dir)


def topic_vector_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each held-out post's topic probabilities and predicted topic, or nulls if its embedding is unusable."""
    input_dir, output_dir = create_job_dirs(spark, "topics")
    posts = load_table(spark, tables_dir, "posts")
    run_concurrently(
        spark,
        lambda: export_splits(
            posts.select("post_id", "topic", "split"), f"{input_dir}/labels", SEPARATOR
        ),
        lambda: posts.select("post_id", "embedding").write.parquet(
            f"{input_dir}/vectors"
        ),
    )
    return run(spark, input_dir, output_dir).rows
