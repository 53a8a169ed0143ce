"""Tests that state values are independent of state ids and that edges are shuffled only once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkathlon.learning import values
from sparkathlon.learning.features import to_feature_vector
from sparkathlon.learning.supervised import fit_classifier, logistic
from sparkathlon.learning.values import compute_optimal_values
from sparkathlon.runtime import create_local_df
from sparkathlon.sources.tables import SCHEMAS
from tests.support import to_indexed_pandas


def solve(spark, transitions, block_edges: int) -> values.StateValues:
    return compute_optimal_values(
        create_local_df(spark, transitions, SCHEMAS["state_transitions"]),
        0.99,
        1e-3,
        (block_edges,) * 2,
    )


def test_permuting_state_ids_preserves_values_and_iteration_count(spark):
    rng = np.random.default_rng(0)
    next_states = np.clip(
        np.arange(600)[:, None, None] + rng.integers(-3, 5, size=(600, 2, 6)), 0, 600
    )
    rewards = rng.normal(size=next_states.shape)
    expected = np.zeros(601)
    for _ in range(2_000):
        expected[:600] = (
            (rewards + 0.99 * expected[next_states]).mean(axis=2).max(axis=1)
        )
    iteration_counts = set()
    for ids in (np.arange(601), rng.permutation(601)):
        transitions = (
            (ids[idx[0]], idx[1], rewards[idx], ids[next_states[idx]])
            for idx in np.ndindex(next_states.shape)
        )
        solution = solve(spark, transitions, 1_400)
        assert to_indexed_pandas(solution.rows).state_value.values[
            ids
        ] == pytest.approx(expected, abs=1e-3)
        iteration_counts.add(solution.rounds)
    assert len(iteration_counts) == 1


def test_hub_edges_are_balanced_across_blocks_and_only_messages_are_shuffled(
    spark, monkeypatch
):
    hub = 2**62 + 1
    # Half of the hub's transitions reach a spoke with reward 2; returning has reward -1: v = 2 + 0.99 * (0.99 * v - 1).
    transitions = [
        (hub, spoke % 2 - 1, 2.0 * (spoke % 2), spoke) for spoke in range(400)
    ]
    transitions += [(spoke, 7, -1.0, hub) for spoke in range(400)]
    block_sizes = []
    plans = []
    original_round = values._round

    def round_spy(blocks_df, *args):
        block_sizes[:] = block_sizes or [
            len(row.content) for row in blocks_df.collect()
        ]
        plans.append(
            (result_df := original_round(blocks_df, *args))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        return result_df

    monkeypatch.setattr(values, "_round", round_spy)
    actual = {
        state: rest for state, *rest in solve(spark, transitions, 100).rows.collect()
    }
    hub_value = (2 - 0.99) / (1 - 0.99**2)
    assert actual.pop(hub) == [pytest.approx(hub_value, abs=1e-3), 2, 0]
    assert actual == {
        spoke: [pytest.approx(0.99 * hub_value - 1, abs=1e-3), 1, 7]
        for spoke in range(400)
    }
    assert len(block_sizes) >= 4 and max(block_sizes) < 1.5 * np.median(block_sizes)
    assert all(
        plan.index("InMemoryTableScan") < plan.index("Exchange") for plan in plans
    )


def test_returns_no_states_without_valid_transitions(spark):
    assert solve(spark, [(1, 0, None, 2)], 10).rows.isEmpty()


def test_classifier_predicts_after_computing_state_values_in_same_session(spark):
    solve(spark, [(0, 0, 1.0, 1)], 100)
    df = spark.range(8).select("id", to_feature_vector(F.array(F.col("id") - 3.5), 1))
    model = fit_classifier(df, "id", F.col("id") > 3, logistic(steps=3))
    assert [row.guess for row in model.with_prediction(df, "guess").collect()] == [
        False
    ] * 4 + [True] * 4
