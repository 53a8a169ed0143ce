"""Tests for dendrogram construction against brute-force agglomerative clustering."""

from __future__ import annotations

import numpy as np
import pytest

from sparkathlon.learning.hierarchy import build_dendrogram
from sparkathlon.runtime import create_local_df
from tests.brute_force import agglomerative_merges
from tests.support import assert_same_rows, to_indexed_pandas


def make_vector_df(spark, vectors):
    return create_local_df(
        spark,
        enumerate(np.asarray(vectors).tolist()),
        "id bigint, vector array<double>",
    )


def test_partially_distributed_ward_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3_000, 4)) + 4 * rng.integers(2, size=(3_000, 1))
    points[5::30] = points[7]
    dendrogram = build_dendrogram(
        make_vector_df(spark, points), "id", "vector", task_clusters=1_500
    )
    assert_same_rows(dendrogram.merges, agglomerative_merges(points, "ward"))


def test_breaks_ties_and_numbers_clusters_by_smallest_id(spark):
    dendrogram = build_dendrogram(
        make_vector_df(spark, [[2.0], [50], [1], [0], [50], [3]]),
        "id",
        "vector",
        task_clusters=4,
    )
    assert sorted(
        dendrogram.merges.select("height", "left_id", "right_id", "members").collect()
    )[:2] == [
        (1, 0, 2, 2),
        (pytest.approx(3**0.5), 0, 3, 3),
    ]
    assert to_indexed_pandas(dendrogram.cut(3)).cluster.tolist() == [0, 1, 0, 0, 1, 2]


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_than_two_distinct_rows_have_no_merges(spark, count):
    dendrogram = build_dendrogram(
        make_vector_df(spark, [[1.0]] * count), "id", "vector"
    )
    assert (
        dendrogram.merges.isEmpty()
        and to_indexed_pandas(dendrogram.cut(2)).cluster.tolist() == [0] * count
    )
