"""Cluster unlabelled posts by author."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.vectors import is_finite_nonzero_vector, vector_to_columns
from sparkathlon.learning.hierarchy import agglomerative_cluster
from sparkathlon.operators.reshape import columns_with_prefix
from sparkathlon.operators.scaling import vector_z_scores
from sparkathlon.plans.job import JobResult, filter_splits, create_job_dirs
from sparkathlon.plans.vectors.embeddings import filter_usable_embeddings
from sparkathlon.runtime import materialize, run_concurrently
from sparkathlon.sources.answers import build_row_answers, write_answers
from sparkathlon.sources.delimited import export_splits, read_header, read_splits
from sparkathlon.sources.tables import EMBEDDING_SIZE, load_table

FEATURE_PREFIX = "f_"
# Use slightly fewer clusters than expected authors, since some authors have too few posts to form a cluster.
CLUSTERS_PER_AUTHOR = Fraction(9, 10)


def read_feature_files(spark: SparkSession, input_dir: str) -> tuple[DataFrame, int]:
    """Return the posts whose feature columns form a finite, nonzero ``vector``, and the number of features."""

    def to_column_ddl(name: str) -> str:
        is_id = name in ("post_id", "author_id")
        return f"`{name}` {'double' if name.startswith(FEATURE_PREFIX) else 'bigint' if is_id else 'string'}"

    column_names = dict.fromkeys([*read_header(spark, input_dir), "split"])
    posts = read_splits(spark, input_dir, ", ".join(map(to_column_ddl, column_names)))
    features = columns_with_prefix(posts, FEATURE_PREFIX)
    posts = materialize(
        posts.select(
            "post_id", "author_id", "split", F.array(*features).alias("vector")
        )
    )
    return posts.filter(is_finite_nonzero_vector("vector", len(features))), len(
        features
    )


def estimate_cluster_count(labelled: DataFrame, unlabelled: DataFrame) -> int:
    """Estimate the number of clusters, assuming unknown authors average as many posts as known authors."""
    num_posts, num_authors = labelled.agg(
        F.count("*"), F.count_distinct("author_id")
    ).first()
    expected_authors = max(
        round(Fraction(unlabelled.count() * num_authors, num_posts or 1)), 2
    )
    return int(expected_authors * CLUSTERS_PER_AUTHOR)


def select_discriminative_dimensions(
    labelled: DataFrame, num_features: int, k: int
) -> list[int]:
    """Return the indices of the ``k`` dimensions with the highest ratio of between-author to total variance."""
    exploded = labelled.select(
        "author_id", F.posexplode("vector").alias("place", "value")
    )
    by_author = exploded.groupBy("place", "author_id").agg(
        F.count("*").alias("posts"),
        F.sum("value").alias("sum"),
        F.sum(F.col("value") ** 2).alias("squares"),
    )
    correction = F.sum("sum") ** 2 / F.sum("posts")
    variance_ratio = F.try_divide(
        F.sum(F.col("sum") ** 2 / F.col("posts")) - correction,
        F.sum("squares") - correction,
    )
    ratios = dict(by_author.groupBy("place").agg(variance_ratio).collect())
    return sorted(
        sorted(range(num_features), key=lambda index: -(ratios.get(index) or 0.0))[:k]
    )


def run(
    spark: SparkSession, input_dir: str, output_dir: str, kept_dimensions: int = 29
) -> JobResult:
    """Read CSV splits with ``post_id``, ``author_id`` and ``f_*`` feature columns, and write ``answers``."""
    posts, num_features = read_feature_files(spark, input_dir)
    posts = posts.withColumn(
        "vector", vector_z_scores(filter_splits(posts, "train"), "vector", num_features)
    )
    labelled = filter_splits(posts, "train").filter(F.isnotnull("author_id"))
    unlabelled = filter_splits(posts, "test").drop("author_id")
    num_clusters, selected_dims = run_concurrently(
        spark,
        lambda: estimate_cluster_count(labelled, unlabelled),
        lambda: select_discriminative_dimensions(
            labelled, num_features, kept_dimensions
        ),
    )
    report = {"cluster_count": num_clusters, "kept_dimensions": selected_dims}
    clusters = agglomerative_cluster(
        unlabelled,
        "post_id",
        F.filter("vector", lambda _, i: i.isin(selected_dims)),
        num_clusters,
    )
    result = materialize(
        clusters.select(
            "post_id", *(F.lit(report[name]).alias(name) for name in report), "cluster"
        )
    )
    write_answers(
        f"{output_dir}/answers", build_row_answers(result, "post_id", {1: "cluster"})
    )
    return JobResult(result, report).reported(output_dir)


def author_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cluster of each test post with a usable embedding, plus the cluster count and selected dimensions."""
    input_dir, output_dir = create_job_dirs(spark, "authors")
    features = vector_to_columns(
        "embedding", [f"{FEATURE_PREFIX}{index}" for index in range(EMBEDDING_SIZE)]
    )
    posts = filter_usable_embeddings(load_table(spark, tables_dir, "posts"))
    export_splits(posts.select("post_id", "author_id", *features, "split"), input_dir)
    return run(spark, input_dir, output_dir).rows
