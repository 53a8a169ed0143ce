"""Classify posts by topic using TF-IDF weighted unigrams and bigrams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.text import word_tokens
from sparkathlon.learning.features import FEATURES_COL
from sparkathlon.learning.supervised import fit_classifier
from sparkathlon.operators.metrics import classification_summary
from sparkathlon.operators.tfidf import TfidfResult
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    read_contest_splits,
    run_on_csv_splits,
    write_predictions,
)
from sparkathlon.plans.vectors.embeddings import known_topic
from sparkathlon.runtime import materialize, spread


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    vocabulary_size: int = 20_000,
    stop_words: Sequence[str] = (),
) -> JobResult:
    """Read the posts' CSV splits; write ``predictions`` and ``report.json``.

    The model is complement naive Bayes (Rennie et al., 2003), which is linear in the TF-IDF weights, is robust to
    class imbalance, and trains in a single pass.
    """
    posts = read_contest_splits(
        spark, input_dir, "posts", "post_id", "body", known_topic().alias("topic")
    )
    is_labelled_train = (F.col("split") == "train") & F.isnotnull("topic")
    tokens = word_tokens("body", stop_words)
    keep_cols = ["post_id", "split", "topic"]
    tfidf = TfidfResult.of(
        spread(posts, "post_id"),
        tokens,
        vocabulary_size,
        keep_cols,
        is_labelled_train,
        with_pairs=True,
    )
    examples = tfidf.rows.withColumnRenamed("weights", FEATURES_COL)
    estimator = NaiveBayes(modelType="complement", smoothing=0.3)
    model = fit_classifier(
        examples.filter(is_labelled_train), "post_id", "topic", estimator
    )
    scored = model.with_prediction(held_out(examples), "predicted_topic")
    scored = materialize(scored.select("post_id", "split", "predicted_topic", "topic"))
    write_predictions(scored, output_dir, "post_id", "predicted_topic")
    report = {
        "valid": classification_summary(
            filter_splits(scored, "valid"), "topic", "predicted_topic"
        )
    }
    return JobResult(scored.drop("topic"), report).reported(output_dir)


def topic_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the topic of each validation or test post using only its body."""
    return run_on_csv_splits(spark, tables_dir, "posts", run)
