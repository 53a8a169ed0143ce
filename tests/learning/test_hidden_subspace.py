"""Tests that neighbourhood search recovers subspaces with too few inliers for random sampling to find."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from sparkathlon.learning import robust
from sparkathlon.runtime import create_local_df


def make_planted_subspace_vectors(
    num_rows: int, rank: int = 3, noise: float = 0.0
) -> np.ndarray:
    """Generate 8-dimensional vectors, the first 20 of which lie in a common subspace."""
    rng = np.random.default_rng(0)
    inliers = rng.normal(size=(20, rank)) @ rng.normal(size=(rank, 8)) / np.sqrt(rank)
    vectors = np.vstack([inliers, rng.normal(size=(num_rows - 20, 8))])
    return vectors + noise * rng.normal(size=vectors.shape)


def make_vector_df(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    return create_local_df(
        spark, enumerate(vectors.tolist()), "key bigint, row array<double>"
    )


def compute_residuals(
    spark: SparkSession, vectors: np.ndarray, **options
) -> np.ndarray:
    subspace = robust.fit_robust_subspace(
        make_vector_df(spark, vectors), "key", "row", 8, rank=3, count=20, **options
    )
    centred = vectors - subspace.mean
    return np.linalg.norm(centred - centred @ subspace.axes @ subspace.axes.T, axis=1)


@pytest.mark.parametrize(
    "rows, region_rows", [(2_000, 32_768), (20_000, 32_768), (20_000, 5_000)]
)
def test_recovers_noisy_inliers_with_one_or_multiple_regions(spark, rows, region_rows):
    residuals = compute_residuals(
        spark,
        make_planted_subspace_vectors(rows, noise=1e-4),
        tolerance=1e-3,
        region_rows=region_rows,
    )
    assert residuals[:20].max() < 1e-3 < residuals[20:].min()


def test_skips_neighbourhood_search_when_random_sampling_succeeds(spark):
    with patch.object(robust, "_neighbourhood_hypotheses") as search_mock:
        assert (
            compute_residuals(spark, make_planted_subspace_vectors(200), trials=2_000)[
                :20
            ].max()
            < 1e-9
        )
    assert not search_mock.called


def test_failed_search_is_logged_and_returns_best_fit_found(spark, caplog):
    vectors = np.random.default_rng(1).normal(size=(300, 8))
    baseline, with_search = (
        np.sort(compute_residuals(spark, vectors, trials=600, sweeps=sweeps))[:20]
        for sweeps in ((), (4,))
    )
    assert with_search @ with_search <= baseline @ baseline + 1e-9
    assert "a closer one may exist" in caplog.text


def test_lsh_region_sizes_stay_bounded_with_many_duplicates(spark):
    vectors = make_planted_subspace_vectors(3_000)
    vectors[::3] = 0
    regions_df = robust._with_lsh_regions(make_vector_df(spark, vectors), 250, seed=0)
    assert dict(regions_df.groupBy("region").count().collect()) == dict.fromkeys(
        range(12), 250
    )


@pytest.mark.parametrize("rank", [1, 2, 4])
def test_neighbourhood_search_finds_inliers_at_any_rank(rank):
    points = make_planted_subspace_vectors(300, rank)
    residuals, members = robust._search_neighbourhoods(points, points, rank, draws=32)
    assert residuals[0] < 1e-12 and np.isin(members[0, :, 0], points[:20, 0]).all()
    assert robust._search_neighbourhoods(points[:2], points[:2], rank, draws=32)[
        1
    ].shape == (1, rank + 2, 8)
