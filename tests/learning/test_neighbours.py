"""Tests for nearest-neighbour search against brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest
from sparkathlon.learning.approximate import find_approximate_neighbours
from sparkathlon.runtime import create_local_df
from tests.support import assert_same_rows


def make_vector_df(spark, vectors):
    return create_local_df(
        spark,
        enumerate(np.asarray(vectors).tolist()),
        "id bigint, vector array<double>",
    )


def adapt_to_metric(vectors, metric):
    """For linkage metrics, convert the last two components to a cluster size and dispersion."""
    return (
        np.column_stack([vectors[:, :-2], np.ceil(vectors[:, -2:] ** 2)])
        if metric.is_linkage
        else vectors
    )


@pytest.fixture(scope="module")
def vectors():
    """Return clustered (queries, items). A third of the items and some queries are duplicates of one vector."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 6)) * 3
    items, queries = (
        centres[rng.integers(12, size=n)] + rng.normal(size=(n, 6)) for n in (1500, 200)
    )
    items[1::3], queries[:20] = items[1], items[1]
    return queries, items


def test_approximate_search_matches_duplicate_vectors(spark):
    neighbours_df = find_approximate_neighbours(
        make_vector_df(spark, [[1.0, 0.0]] * 4 + [[0.0, 2.0]])
    ).rows
    assert_same_rows(
        neighbours_df, [(0, 1, 1.0), (1, 0, 1.0), (2, 0, 1.0), (3, 0, 1.0), (4, 0, 0.0)]
    )
