"""Test quantiles, moments and rank correlations against NumPy and pandas."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkathlon.operators import batches, quantiles
from sparkathlon.operators.moments import (
    PrincipalComponents,
    mahalanobis,
    vector_moments,
)
from sparkathlon.operators.scaling import Standardiser, sample_z_score, min_max_scale
from sparkathlon.operators.statistics import (
    compute_column_stats,
    get_nth_ranked_value,
    pairwise_correlations,
    spearman_correlations,
)
from tests.support import assert_same_rows

QUANTILE_LEVELS = [0.0, 0.33, 0.5, 1.0]


@pytest.fixture(scope="module")
def numbers(spark):
    return spark.range(0, 9000, 1, 7).selectExpr(
        "hash(id) / 1e6 AS smooth",
        "IF(id % 3 = 0, 5D, hash(id, 1) % 10 + hash(id) / 1e9) AS tied",
        "double(sign(hash(id) + 5e8) + id % 2) AS coarse",
        "element_at(array(NULL, double('NaN'), double('inf'), id), int(id % 4) + 1) AS gappy",
        "0.1D AS constant",
        "double(NULL) AS empty",
    )


@pytest.fixture(
    params=[{}, {"MAX_BRACKET_VALUES": 0}, {"BRACKET_MARGIN": 0.0}],
    ids=["bracket fits a task", "bracket stays distributed", "bracket misses"],
)
def any_bracket(request, monkeypatch):
    for name, value in request.param.items():
        monkeypatch.setattr(quantiles, name, value)


def test_group_quantiles_are_exact(numbers, any_bracket):
    df = numbers.selectExpr("IF(coarse < 0, int(smooth / 20), NULL) AS name", "tied")
    groups = df.toPandas().groupby("name", dropna=False).tied
    expected = (
        (None if np.isnan(name) else int(name), *values.quantile(QUANTILE_LEVELS))
        for name, values in groups
    )
    assert_same_rows(
        quantiles.compute_group_quantiles(
            df, ["name"], "tied", dict(zip("abcd", QUANTILE_LEVELS))
        ),
        expected,
    )


def test_column_quantiles_are_exact(numbers, any_bracket):
    *column_quantiles, null_column_quantiles = quantiles.compute_column_quantiles(
        numbers, numbers.columns, QUANTILE_LEVELS
    )
    for values, actual in zip(numbers.toPandas().to_numpy().T, column_quantiles):
        assert actual == pytest.approx(
            np.quantile(values[np.isfinite(values)], QUANTILE_LEVELS), rel=1e-12
        )
    assert null_column_quantiles == [None] * len(QUANTILE_LEVELS)


def test_spearman_uses_average_ranks(numbers):
    expected = numbers.toPandas()[["smooth", "tied", "coarse"]].rank().corr()["coarse"]
    actual = spearman_correlations(numbers, ["smooth", "tied", "constant"], "coarse")
    assert actual == pytest.approx(
        {"smooth": expected.smooth, "tied": expected.tied, "constant": None}
    )


def test_tree_aggregated_moments_match_numpy(numbers, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_FAN_IN", 2)
    df = numbers.select(
        F.array(F.col("smooth") + 1e9, "tied", "constant").alias("vector")
    )
    matrix = np.stack(df.toPandas().vector)
    moments = vector_moments(df, "vector", 3)
    assert moments.count == len(matrix)
    assert moments.covariance() == pytest.approx(np.cov(matrix.T), rel=1e-11, abs=1e-6)
    assert moments.covariance()[2, 2] == 0

    centred = matrix - matrix.mean(axis=0)
    expected = np.sqrt(
        (centred @ np.linalg.inv(np.cov(matrix.T) + 1e-6 * np.eye(3)) * centred).sum(
            axis=1
        )
    )
    assert df.select(
        mahalanobis("vector", moments)
    ).toPandas().to_numpy().ravel() == pytest.approx(expected)
    axes = PrincipalComponents.of(moments, 2).axes
    assert axes.max(axis=0) == pytest.approx(np.abs(axes).max(axis=0))


def test_scaling_handles_constant_and_all_null_columns(numbers):
    constant_stats, empty_stats = compute_column_stats(numbers, ["constant", "empty"])
    scaler = Standardiser.fit_with_medians(numbers, ["constant", "empty"])
    scaled_df = numbers.select(
        scaler.vector(),
        min_max_scale("constant", constant_stats),
        sample_z_score("empty", empty_stats),
    )
    assert_same_rows(scaled_df.distinct(), [([0.0, 0.0], 0.0, None)])


def test_correlations_return_all_pairs_for_empty_input(numbers):
    pairs_df = pairwise_correlations(numbers.limit(0), ["smooth", "tied"])
    assert_same_rows(
        pairs_df,
        [(a, b, 0, None, None) for a in ("smooth", "tied") for b in ("smooth", "tied")],
    )


def test_nth_ranked_value_skips_nulls_and_breaks_ties_by_value(spark):
    df = spark.sql("VALUES ('b'), ('a'), (NULL), (NULL) AS t(name)")
    assert [
        get_nth_ranked_value(df, "name", F.count("*"), rank) for rank in (1, 2, 3)
    ] == ["a", "b", None]
