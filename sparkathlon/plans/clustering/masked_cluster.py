"""Cluster post embeddings twice: a coarse pass masks a suspect cluster and a fine pass assigns topics to the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.learning.kmeans import assign_cluster, fit_kmeans
from sparkathlon.plans.job import JobResult, run_on_tables
from sparkathlon.plans.vectors.embeddings import filter_usable_embeddings
from sparkathlon.runtime import map_concurrently, materialize
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.tables import load_table

CLUSTER_COUNTS = {"coarse": 2, "fine": 4}
REASSIGNMENT_TOLERANCE = 0.005
UNASSIGNED_CLUSTER = -1


def size_ranked_cluster_id(posts: DataFrame, num_clusters: int) -> Column:
    """Return each post's k-means cluster ID, numbering clusters by descending size, then by lowest post ID."""
    centroids = fit_kmeans(
        posts, "post_id", "embedding", num_clusters, moved_share=REASSIGNMENT_TOLERANCE
    )
    by_cluster = posts.withColumn(
        "place", assign_cluster("embedding", centroids)
    ).groupBy("place")
    ranked_clusters = sorted(
        by_cluster.agg(-F.count("*"), F.min("post_id")).collect(),
        key=lambda row: row[1:],
    )
    return assign_cluster(
        "embedding", centroids[[row.place for row in ranked_clusters]]
    )


def run(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Read ``posts.parquet`` and write each post's coarse cluster and final label to ``answers``."""
    posts = materialize(
        filter_usable_embeddings(load_table(spark, input_dir, "posts")).select(
            "post_id", "embedding"
        )
    )
    cluster_cols = map_concurrently(
        spark,
        lambda name: size_ranked_cluster_id(posts, CLUSTER_COUNTS[name]).alias(name),
        CLUSTER_COUNTS,
    )
    answer = F.when(F.col("coarse") == 1, UNASSIGNED_CLUSTER).otherwise(F.col("fine"))
    result_df = materialize(
        posts.select("post_id", *cluster_cols).withColumn("answer", answer)
    )
    write_answers(
        f"{output_dir}/answers",
        build_row_answers(result_df, "post_id", {1: "coarse", 2: "answer"}),
    )
    return JobResult(result_df)


def masked_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each usable post's coarse (k=2) and fine (k=4) cluster.

    The answer is the fine cluster, or -1 for posts in the smaller coarse cluster.
    """
    return run_on_tables(spark, tables_dir, run)
