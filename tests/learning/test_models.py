"""Tests for state values, robust fitting, assignments and estimator behaviour on degenerate training sets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkathlon.learning.boosting import BoostingParams
from sparkathlon.learning.features import (
    MAX_SPARSE_FEATURES,
    FeatureEncoder,
    to_feature_vector,
    category_tokens,
)
from sparkathlon.learning.linear import LinearModel, StoredModel, fit_lad_regression
from sparkathlon.learning.robust import fit_robust_subspace, fit_robust_surface
from sparkathlon.learning.supervised import (
    fit_classifier,
    fit_regressor,
    logistic,
    ridge_regressor,
)
from sparkathlon.learning.tabular import fit_predict_boosted
from sparkathlon.learning.values import compute_optimal_values
from sparkathlon.operators.moments import Moments
from sparkathlon.runtime import create_local_df
from sparkathlon.sources.tables import SCHEMAS
from tests.brute_force import optimal_q_values
from tests.support import assert_same_rows, to_indexed_pandas


def test_state_values_converge_across_blocks(spark):
    rng = np.random.default_rng(0)
    transitions = [
        (state, action, rng.normal(), state + int(step))
        for state in range(30)
        for action in range(1 + state % 3)
        for step in rng.integers(0, 9, 4)
    ]
    edge_cases = [
        (40, 0, 1.0, 40),
        (29, 3, -9.0, 0),
        (5, 3, None, 6),
        (5, 3, float("nan"), 6),
        (41, 0, 1.0, None),
    ]
    transitions_df = create_local_df(
        spark, transitions + edge_cases, SCHEMAS["state_transitions"]
    )
    solution = compute_optimal_values(transitions_df, 0.99, 1e-3, block_edges=(70, 70))
    q_values = optimal_q_values(transitions_df.toPandas(), 0.99)
    assert solution.rounds > 2
    actual = solution.rows.collect()
    assert {row.state_id for row in actual} == {
        40,
        *range(30),
        *(transition[3] for transition in transitions),
    }
    for state, value, num_actions, best_action in actual:
        state_q = q_values.get(state, q_values[:0])
        assert (value, num_actions) == (
            pytest.approx(max(state_q, default=0.0), abs=1e-3),
            len(state_q),
        )
        assert (
            best_action is None
            if state_q.empty
            else state_q[best_action] == pytest.approx(value, abs=1e-3)
        )


def test_cross_block_cycle_converges_in_few_iterations(spark, no_broadcasts):
    transitions_df = create_local_df(
        spark, [(0, 0, 1.0, 1), (1, 0, 1.0, 0)], SCHEMAS["state_transitions"]
    )
    solution = compute_optimal_values(transitions_df, 0.99, 1e-3, block_edges=(1, 1))
    assert solution.rounds <= 8
    assert [row.state_value for row in solution.rows.collect()] == pytest.approx(
        [100] * 2, abs=1e-3
    )


def test_random_mdp_without_terminal_states_converges_across_four_blocks(spark):
    rng = np.random.default_rng(1)
    next_states = rng.integers(2_000, size=(2_000, 3, 10))
    rewards = rng.normal(size=(2_000, 3, 10))
    transitions = (
        (*idx[:2], rewards[idx], next_states[idx])
        for idx in np.ndindex(next_states.shape)
    )
    solution = compute_optimal_values(
        create_local_df(spark, transitions, SCHEMAS["state_transitions"]),
        0.99,
        1e-3,
        (15_000, 15_000),
    )
    expected = np.zeros(2_000)
    for _ in range(2_000):
        expected = (rewards + 0.99 * expected[next_states]).mean(axis=2).max(axis=1)
    assert solution.rounds <= 30 and to_indexed_pandas(
        solution.rows
    ).state_value.values == pytest.approx(expected, abs=1e-3)


def test_robust_surface_ignores_outliers(spark):
    df = (
        spark.range(3000)
        .selectExpr("id", "hash(id) / 1e8 AS x")
        .selectExpr(
            "*",
            "IF(id % 5 < 2, 500 + abs(hash(id, 1)) % 900, 3 - 2 * x + 0.5 * x * x) AS y",
        )
    )
    terms = [F.lit(1.0), F.col("x"), F.col("x") ** 2]
    assert fit_robust_surface(df, "id", terms, "y", 1.0) == pytest.approx([3, -2, 0.5])
    assert fit_robust_surface(df.limit(0), "id", terms, "y", 1.0) == [0, 0, 0]


def test_robust_subspace_recovers_planted_plane(spark):
    rng = np.random.default_rng(3)
    inliers = rng.normal(size=(25, 2)) @ rng.normal(size=(2, 6)) + 1
    vectors = np.vstack([inliers, 2 * rng.normal(size=(75, 6))])
    df = create_local_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    subspace = fit_robust_subspace(df, "id", "vector", 6, rank=2, count=20)
    residuals = to_indexed_pandas(
        df.select("id", subspace.residual("vector").alias("residual"))
    ).residual
    assert residuals[:25].max() < 1e-6 < residuals[25:].min()


def test_robust_subspace_recovers_twenty_inliers_in_a_thousand_rows(spark):
    rng = np.random.default_rng(0)
    inliers = rng.normal(size=(20, 3)) @ rng.normal(size=(3, 8)) / np.sqrt(3)
    vectors = np.vstack([inliers, rng.normal(size=(980, 8))])
    df = create_local_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    subspace = fit_robust_subspace(df, "id", "vector", 8, rank=3, count=20)
    residuals = to_indexed_pandas(
        df.select("id", subspace.residual("vector").alias("residual"))
    ).residual
    assert residuals[:20].max() < 1e-6 < residuals[20:].min()


def test_lad_regression_fits_conditional_median(spark):
    df = spark.range(1000).selectExpr(
        "array(id / 100) AS vector", "id / 50 + IF(id % 5 = 0, 30, 0) AS y"
    )
    model = fit_lad_regression(
        df.select(to_feature_vector(F.col("vector"), 1), "y"), "y", ridge=0.0
    )
    assert (model.weights.item(), model.intercepts.item()) == pytest.approx(
        (2, 0), abs=0.2
    )


def test_constant_features_get_zero_weight_and_duplicates_share_weight():
    x = np.linspace(0, 1, 50)
    model = LinearModel.solve(
        Moments.of(np.column_stack([x, x, np.full(50, 0.1), 4 * x + 1]))
    )
    assert [*model.weights.ravel(), *model.intercepts] == pytest.approx([2, 2, 0, 1])


def test_stored_model_rejects_invalid_params():
    with pytest.raises(ValueError, match="positive"):
        StoredModel(["x"], [0], [0], [1], 0)
    with pytest.raises(ValueError, match="each input"):
        StoredModel(["x", "y"], [0], [1], [1], 0)


@pytest.mark.parametrize("count, label, chance", [(0, None, 0.0), (5, 1, 1.0)])
def test_estimators_handle_empty_or_single_class_training_set(
    spark, count, label, chance
):
    df = spark.range(5).selectExpr(
        "id", "double(NULL) AS x", "string(NULL) AS kind", "1 AS y"
    )
    encoder = FeatureEncoder.fit(df.limit(count), ["x"], category_tokens(["kind"]))
    train_df = encoder.encode(df.limit(count))
    test_df = encoder.encode(df.limit(1))
    classifier = fit_classifier(train_df, "id", "y", logistic())
    test_df = fit_regressor(
        train_df, "id", "y", ridge_regressor(), "estimate"
    ).transform(test_df)
    scored_df = classifier.with_chance_of(
        classifier.with_prediction(test_df, "label"), "chance"
    )
    assert_same_rows(
        scored_df.select("label", "chance", "estimate"), [(label, chance, chance)]
    )


@pytest.fixture
def rare_levels(spark):
    """Return a dataset where 5,000 rare categories determine the label and 600 more frequent ones are noise."""
    rare_df = spark.range(30_000).selectExpr(
        "id", "id % 5000 AS level", "int(hash(id % 5000) > 0) AS y"
    )
    frequent_df = spark.range(-9_000, 0).selectExpr(
        "id", "id % 600 - 1 AS level", "int(hash(id) > 0) AS y"
    )
    return rare_df.union(frequent_df).selectExpr(
        "*", "0.0D AS x", "IF(id < 25000, 'train', 'valid') AS split"
    )


@pytest.mark.parametrize("places, least", [(MAX_SPARSE_FEATURES, 0.99), (4_096, 0.9)])
def test_linear_model_learns_from_rare_categories(rare_levels, places, least):
    train_df = rare_levels.where("split = 'train'")
    encoder = FeatureEncoder.fit(train_df, ["x"], category_tokens(["level"]), places)
    model = fit_classifier(encoder.encode(train_df), "id", "y", logistic(penalty=1e-5))
    scored_df = model.with_prediction(
        encoder.encode(rare_levels.where("split = 'valid'")), "guess"
    )
    assert scored_df.selectExpr("avg(int(guess = y))").first()[0] > least


def test_boosted_trees_learn_from_rare_categories(rare_levels):
    params = BoostingParams("softmax", depth=2, wave=5)
    result = fit_predict_boosted(
        rare_levels, "id", "y", params, ["x"], [category_tokens(["level"])]
    )
    assert (
        result.rows.selectExpr("avg(int(predicted != y))").first()[0]
        == result.model.valid_error
        < 0.01
    )
    assert len(result.model.trees) < 30
