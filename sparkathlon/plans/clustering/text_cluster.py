"""Cluster free-text posts by their TF-IDF vectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.text import word_tokens
from sparkathlon.learning.kmeans import assign_cluster, fit_kmeans
from sparkathlon.operators.tfidf import TfidfResult
from sparkathlon.plans.job import JobResult, filter_splits, run_on_tables
from sparkathlon.runtime import materialize, spread
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.tables import load_table

REASSIGNMENT_TOLERANCE = 0.008
MIN_STDDEV = 1e-12


def with_unit_variance(posts: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Divide the sparse vectors by each term's population standard deviation and add them as a plain struct column.

    The vectors are not centred, since that would make them dense without changing their pairwise distances.
    """
    if (row_count := posts.count()) < 2:
        return posts.withColumn(output_col, F.unwrap_udt(input_col))
    stddevs = posts.agg(Summarizer.std(F.col(input_col))).first()[
        0
    ].toArray() * np.sqrt((row_count - 1) / row_count)
    scale_factors = 1 / np.where(stddevs > MIN_STDDEV, stddevs, 1.0)
    scaled_df = ElementwiseProduct(
        scalingVec=scale_factors, inputCol=input_col, outputCol=output_col
    ).transform(posts)
    return scaled_df.withColumn(output_col, F.unwrap_udt(output_col))


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    clusters: int = 4,
    vocabulary_size: int = 1_000,
) -> JobResult:
    """Read ``posts.parquet``, write the test posts' clusters to ``answers`` and the cluster sizes to ``report.json``."""
    posts = spread(
        load_table(spark, input_dir, "posts").select("post_id", "split", "body"),
        "post_id",
    )
    tfidf = TfidfResult.of(
        posts, word_tokens("body"), vocabulary_size, keep=["post_id", "split"]
    )
    points = with_unit_variance(tfidf.rows, "weights", "point")
    centroids = fit_kmeans(
        points,
        "post_id",
        "point",
        clusters,
        moved_share=REASSIGNMENT_TOLERANCE,
        restarts=1,
    )
    term_count = F.size("point.indices").alias("kept_tokens")
    result_df = materialize(
        points.select(
            "post_id",
            "split",
            term_count,
            assign_cluster("point", centroids).alias("cluster"),
        )
    )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(filter_splits(result_df, "test"), "post_id", {1: "cluster"}),
    )
    cluster_sizes = dict(sorted(result_df.groupBy("cluster").count().collect()))
    return JobResult(
        result_df.drop("split"), {"cluster_sizes": cluster_sizes}
    ).reported(output_dir)


def text_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each post's k-means cluster (k=4), using scaled TF-IDF weights of the 1,000 most frequent terms."""
    return run_on_tables(spark, tables_dir, run)
