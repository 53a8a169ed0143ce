"""Tests for k-means, DBSCAN and agglomerative clustering on data with known ground truth."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest

from sparkathlon.learning import kmeans
from sparkathlon.learning.density import dbscan
from sparkathlon.learning.hierarchy import agglomerative_cluster, with_ward_clusters
from sparkathlon.learning.kmeans import (
    fit_centres_table,
    fit_kmeans,
    fit_kmeans_by_group,
)
from sparkathlon.runtime import create_local_df
from tests.brute_force import brute_force_dbscan
from tests.support import assert_same_rows, to_indexed_pandas


def make_vector_df(spark, vectors):
    return create_local_df(
        spark,
        enumerate(np.asarray(vectors).tolist()),
        "id bigint, vector array<double>",
    )


def test_kmeans_finds_small_distant_cluster(spark):
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=(count, 2)) + offset
        for count, offset in ((20_000, 0), (10_000, 30), (2, 5000))
    ]
    points_df = make_vector_df(spark, np.vstack(clusters))
    for input_df in (points_df, points_df.repartition(3)):
        centres = fit_kmeans(input_df, "id", "vector", 3)
        assert np.sort(centres, axis=0) == pytest.approx(
            np.array([cluster.mean(axis=0) for cluster in clusters])
        )


def test_kmeans_returns_no_more_centres_than_distinct_points(spark):
    points_df = spark.range(600).selectExpr(
        "id", "id % 3 + 1 AS kinds", "array(0.1D * (id div 3 % kinds)) AS vector"
    )
    centres = fit_kmeans_by_group(points_df, "id", "vector", "kinds", 3)
    assert {group: sorted(centres[group].ravel()) for group in centres} == {
        1: [0],
        2: [0, 0.1],
        3: [0, 0.1, 0.2],
    }
    assert len(fit_kmeans(points_df.limit(0), "id", "vector", 3)) == 0


def test_centres_table_handles_small_and_oversized_groups(spark):
    group_expr = "CASE WHEN id < 1000 THEN 0 WHEN id < 2990 THEN id div 10 END AS day"
    points_df = spark.range(3000).selectExpr(
        "id", group_expr, "array(id % 2 * 1e6 + id) AS vector"
    )
    models_df = fit_centres_table(points_df, "id", "vector", "day", 2, task_rows=100)
    actual_df = models_df.selectExpr("group", "sort_array(flatten(centres))")
    small_group_centres = [
        (day, [10 * day + 4, 1e6 + 10 * day + 5]) for day in range(100, 299)
    ]
    assert_same_rows(actual_df, [(0, [499, 1e6 + 500]), *small_group_centres])


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    coords = np.linspace(0, 6, 200)
    unit_normal = np.array([1, -1]) / np.sqrt(2)
    # Three dense diagonal lines: one adjacent pair is just within the radius and the other is just beyond it.
    lines = [
        np.column_stack([coords, coords]) + 30 + offset * unit_normal
        for offset in (0, 0.9999, 2.0)
    ]
    points = np.vstack(
        [
            rng.uniform(-12, 12, (900, 2)),
            *lines,
            np.full((300, 2), -20.0),
            np.full((4, 2), 20.0),
        ]
    )
    points_df = create_local_df(
        spark,
        ((i, *point) for i, point in enumerate(points)),
        "id bigint, x double, y double",
    )
    assert_same_rows(
        dbscan(points_df, "id", "x", "y", 1.0, 5),
        brute_force_dbscan(range(len(points)), points, 1.0, 5),
    )


def test_ward_merges_lowest_cost_pair_first(spark):
    points_df = make_vector_df(
        spark, [[0.0], [1.0], [3.0], [6.0]] + [[0.0], [1.0]] * 99
    )
    labels = to_indexed_pandas(
        with_ward_clusters(points_df, "id", "vector", {"cluster": 3})
    ).cluster
    # The merge costs of the adjacent pairs are 50, 3.96 and 4.5.
    assert labels[1] == labels[2] and len(set(labels)) == 3


def test_agglomerative_clustering_recovers_true_clusters(spark):
    rng = np.random.default_rng(2)
    true_labels = np.repeat(np.arange(40), 6)
    vectors = rng.normal(size=(40, 16))[true_labels] + 0.05 * rng.normal(size=(240, 16))
    vectors[1:6] = vectors[0]
    clusters = to_indexed_pandas(
        agglomerative_cluster(
            make_vector_df(spark, vectors), "id", "vector", 40, task_clusters=200
        )
    ).cluster
    assert set(clusters) == set(range(40))
    assert (clusters.groupby(true_labels).nunique() == 1).all()


def test_distributed_agglomerative_clustering_returns_requested_cluster_count(spark):
    points_df = make_vector_df(spark, np.random.default_rng(3).normal(size=(700, 8)))
    assert set(
        to_indexed_pandas(
            agglomerative_cluster(points_df, "id", "vector", 401, task_clusters=600)
        ).cluster
    ) == set(range(401))


def test_kmeans_converges_on_uniform_points_in_few_scans(spark):
    points_df = spark.range(200_000).selectExpr(
        "id", "array(hash(id) / 2e9, hash(id, 1) / 2e9) AS vector"
    )
    with patch.object(kmeans, "_scan", wraps=kmeans._scan) as scan_spy:
        centres = fit_kmeans(points_df, "id", "vector", 5)
    vectors = np.stack(points_df.toPandas().vector)
    labels = kmeans.nearest_centres(vectors, centres)
    assert scan_spy.call_count <= 15
    assert centres == pytest.approx(
        np.array([vectors[labels == label].mean(axis=0) for label in range(5)]),
        abs=1e-9,
    )


def test_single_task_and_distributed_kmeans_return_same_centres(spark):
    # Uniform data has many local optima, so even a small difference between the code paths would change the result.
    vectors = np.random.default_rng(0).uniform(size=(9_000, 2)).tolist()
    rows = ((i, i % 3 // 2, vector) for i, vector in enumerate(vectors))
    points_df = create_local_df(
        spark, rows, "id bigint, kind int, vector array<double>"
    ).repartition(5)
    single_task, distributed = (
        dict(fit_centres_table(points_df, "id", "vector", "kind", 5, n).collect())
        for n in (6_000, 9)
    )
    assert set(single_task) == set(distributed) == {0, 1}
    for group, centres in single_task.items():
        assert np.array(centres) == pytest.approx(
            np.array(distributed[group]), abs=1e-9
        )
