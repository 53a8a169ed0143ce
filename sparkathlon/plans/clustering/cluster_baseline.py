"""Baseline clustering for any unlabelled table, using all numeric columns other than the key as features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sparkathlon.functions.vectors import argmax
from sparkathlon.learning.hierarchy import with_ward_clusters
from sparkathlon.learning.kmeans import assign_cluster, fit_kmeans
from sparkathlon.learning.mixture import GaussianMixture
from sparkathlon.operators.moments import PrincipalComponents, vector_moments
from sparkathlon.operators.reshape import columns_of_type
from sparkathlon.operators.scaling import Standardiser
from sparkathlon.plans.job import (
    JobResult,
    filter_splits,
    create_job_dirs,
    plain_name,
    read_contest_splits_inferred,
    write_predictions,
)
from sparkathlon.runtime import materialize
from sparkathlon.sources.delimited import export_splits
from sparkathlon.sources.tables import load_table

METHODS = ("kmeans", "mixture", "ward")
REASSIGNMENT_TOLERANCE = 0.001


def _build_feature_vector(
    train: DataFrame, numeric_cols: Sequence[str], components: int
) -> tuple[Column, int]:
    """Return the feature vector expression and its size. The vector is constant if there are no numeric columns."""
    if not numeric_cols:
        return F.array(F.lit(0.0)), 1
    vector = Standardiser.fit_with_medians(train, numeric_cols).vector()
    if not components:
        return vector, len(numeric_cols)
    size = min(components, len(numeric_cols))
    return (
        PrincipalComponents.of(
            vector_moments(train, vector, len(numeric_cols)), size
        ).project(vector),
        size,
    )


def with_clusters(
    points: DataFrame, key: str, size: int, clusters: int, method: str
) -> DataFrame:
    """Add each ``vector``'s ``cluster``. K-means and Gaussian mixtures fit on training rows, Ward linkage on all."""
    train = filter_splits(points, "train")
    if method == "ward":
        return with_ward_clusters(points, key, "vector", {"cluster": clusters})
    if method == "mixture":
        mixture = GaussianMixture.fit(train, key, "vector", size, clusters)
        return points.withColumn("cluster", argmax(mixture.memberships("vector")))
    centroids = fit_kmeans(
        train, key, "vector", clusters, moved_share=REASSIGNMENT_TOLERANCE
    )
    return points.withColumn("cluster", assign_cluster("vector", centroids))


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    key: str,
    clusters: int,
    method: str = "kmeans",
    components: int = 0,
    exclude: Sequence[str] = (),
    separator: str = ",",
) -> JobResult:
    """Read CSV splits with an inferred schema; write test cluster assignments to ``predictions``, and ``report.json``.

    ``method`` is kmeans, mixture or ward. Numeric columns are imputed with training medians, standardised and reduced
    by PCA to at most ``components`` dimensions (0 disables PCA). A table without numeric columns yields one cluster.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; choose from {METHODS}")
    df = read_contest_splits_inferred(spark, input_dir, exclude, separator)
    id_col = plain_name(key)
    numeric_cols = columns_of_type(df.drop(id_col), NumericType)
    vector, size = _build_feature_vector(
        filter_splits(df, "train"), numeric_cols, components
    )
    points = materialize(df.select(id_col, "split", vector.alias("vector")))
    clustered = materialize(
        with_clusters(points, id_col, size, clusters, method).drop("vector")
    )
    write_predictions(
        clustered, output_dir, F.col(id_col).alias(key), "cluster", separator=separator
    )
    cluster_sizes = dict(sorted(clustered.groupBy("cluster").count().collect()))
    return JobResult(
        clustered, {"columns": numeric_cols, "cluster_sizes": cluster_sizes}
    ).reported(output_dir)


def cluster_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each car listing to one of four k-means clusters based on year, mileage, power and seats."""
    input_dir, output_dir = create_job_dirs(spark, "groups")
    export_splits(load_table(spark, tables_dir, "car_listings"), input_dir)
    return run(
        spark,
        input_dir,
        output_dir,
        "listing_id",
        clusters=4,
        exclude=["guide_price", "price"],
    ).rows
