"""Predict the relevance grade of post pairs from their embeddings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.numeric import flag
from sparkathlon.learning.features import to_feature_vector
from sparkathlon.learning.matching import Metric
from sparkathlon.learning.supervised import fit_classifier, logistic
from sparkathlon.operators.batches import map_vectors
from sparkathlon.operators.joins import lookup_both_sides
from sparkathlon.operators.metrics import classification_summary
from sparkathlon.plans.job import (
    JobResult,
    held_out,
    filter_splits,
    create_job_dirs,
    write_predictions,
)
from sparkathlon.plans.vectors.embeddings import has_usable_embedding
from sparkathlon.runtime import materialize
from sparkathlon.sources.delimited import export_splits, read_splits
from sparkathlon.sources.folders import (
    exists,
    find_latest_run,
    listing_fingerprint,
    next_run_path,
    write_small_file,
)
from sparkathlon.sources.tables import RELEVANCE_GRADES, SCHEMAS, load_table

NUM_SIMILARITY_FEATURES = 4


def _similarity_features(both: np.ndarray) -> np.ndarray:
    """Return each vector pair's cosine similarity, its square, and the mean and max absolute difference.

    Each row of ``both`` holds two concatenated vectors, which are L2-normalized before comparison.
    """
    left, right = map(Metric.COSINE.points, np.hsplit(both, 2))
    cosines = np.einsum("ij,ij->i", left, right)
    abs_diffs = np.abs(left - right)
    return np.column_stack(
        [cosines, cosines**2, abs_diffs.mean(axis=1), abs_diffs.max(axis=1)]
    )


def enrich_pairs(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``same_author`` and similarity features (``likeness``, null unless both posts have a usable embedding)."""
    lookup = posts.select(
        "post_id",
        "author_id",
        F.when(has_usable_embedding(), F.col("embedding")).alias("vector"),
    )
    return lookup_both_sides(pairs, materialize(lookup), "post_id", "left").select(
        *pairs.columns,
        flag(F.col("left_author_id") == F.col("right_author_id")).alias("same_author"),
        map_vectors(
            _similarity_features,
            F.concat("left_vector", "right_vector"),
            "array<double>",
        ).alias("likeness"),
    )


def run(
    spark: SparkSession, input_dir: str, output_dir: str, posts_dir: str, cache_dir: str
) -> JobResult:
    """Read the pairs' CSV splits and ``posts.parquet`` in ``posts_dir``; write ``predictions`` and ``report.json``.

    The enriched pairs are cached in ``cache_dir`` and reused on later runs unless the input files have changed.
    """
    cache_path = find_latest_run(spark, cache_dir)
    if cache_path is None or exists(spark, input_dir):
        marker = "_inputs" + listing_fingerprint(
            spark, input_dir, f"{posts_dir}/posts.parquet"
        )
        if cache_path is None or not exists(spark, f"{cache_path}/{marker}"):
            cache_path = next_run_path(spark, cache_dir)
            pairs = read_splits(spark, input_dir, SCHEMAS["post_pairs"])
            enrich_pairs(pairs, load_table(spark, posts_dir, "posts")).write.parquet(
                cache_path
            )
            write_small_file(spark, f"{cache_path}/{marker}", "")
    pairs = spark.read.parquet(cache_path)
    pairs = pairs.withColumn(
        "grade", F.when(F.col("relevance").isin(*RELEVANCE_GRADES), F.col("relevance"))
    )

    examples = pairs.filter(F.isnotnull("likeness")).select(
        "*", to_feature_vector(F.col("likeness"), NUM_SIMILARITY_FEATURES)
    )
    model = fit_classifier(
        filter_splits(examples, "train"),
        "pair_id",
        "grade",
        logistic(standardise=True),
        balanced=True,
    )
    scored = materialize(
        model.with_prediction(held_out(examples), "predicted")
        .unionByName(
            held_out(pairs).filter(F.isnull("likeness")), allowMissingColumns=True
        )
        .select("pair_id", "split", "same_author", "predicted", "grade")
    )
    write_predictions(scored, output_dir, "pair_id", "predicted")
    report = {
        "valid": classification_summary(
            filter_splits(scored, "valid"), "grade", "predicted"
        )
    }
    return JobResult(scored.drop("grade"), report).reported(output_dir)


def pair_relevance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each held-out pair's same-author flag and, if both embeddings are usable, its predicted grade."""
    input_dir, output_dir = create_job_dirs(spark, "relevance")
    export_splits(load_table(spark, tables_dir, "post_pairs"), input_dir)
    return run(spark, input_dir, output_dir, tables_dir, f"{output_dir}/enriched").rows
