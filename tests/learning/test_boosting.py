"""Tests for boosted trees: rare segments, split selection and data collected to the driver."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest

from sparkathlon.learning import boosting
from sparkathlon.learning.boosting import BoostingParams, fit_boosted_trees
from sparkathlon.runtime import create_local_df


def test_finds_splits_for_rare_segment_and_top_percentile(spark):
    features = "array(double(id), double(id * 7919 % 1000003)) AS inputs"
    label = "1000 * int(inputs[0] >= 999950) + 100 * int(inputs[1] >= 990000) AS label"
    train_df = (
        spark.range(10**6)
        .selectExpr("id", features)
        .selectExpr("*", label, "false AS is_valid")
    )
    with patch.object(boosting, "_scan", wraps=boosting._scan) as scan_spy:
        model = fit_boosted_trees(
            train_df,
            "id",
            BoostingParams("squared", trees=8, depth=2, rate=0.9, wave=4),
        )
    tail_ids = np.arange(999_000, 10**6)
    predictions = model.margins(np.column_stack([tail_ids, tail_ids * 7919 % 1000003]))
    assert predictions[-50:].min() > 750 and predictions[:-100].max() < 105
    assert model.margins(
        np.array([[0, 996_000], [0, 984_000]])
    ).ravel() == pytest.approx([100, 0], abs=5)
    assert len(model.trees) == 8 and scan_spy.call_count == 5


def test_multi_output_stump_matches_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", (50, 50))
    rng = np.random.default_rng(0)
    features = np.where(
        rng.random((200, 4)) < 0.2, np.nan, rng.integers(0, 12, (200, 4))
    )
    labels = (
        rng.normal(size=(200, 2)) + np.isnan(features[:, 1:3]) + (features[:, :2] > 7)
    )
    rows = [
        *zip(range(200), features.tolist(), labels.tolist()),
        (-1, [0.0] * 4, [9e9, None]),
        (-2, [0.0] * 4, None),
    ]
    train_df = create_local_df(
        spark, rows, "id long, inputs array<double>, label array<double>"
    )
    params = BoostingParams("squared", trees=1, depth=1, rate=1.0, leaf_penalty=1e-9)
    model = fit_boosted_trees(
        train_df.selectExpr("*", "false AS is_valid"), "id", params, outputs=2
    )
    masks = (
        features[:, [i]] > threshold for i in range(4) for threshold in range(-1, 11)
    )
    stumps = (
        np.where(
            mask, labels[mask[:, 0]].mean(axis=0), labels[~mask[:, 0]].mean(axis=0)
        )
        for mask in masks
    )
    assert model.margins(features) == pytest.approx(
        min(stumps, key=lambda stump: ((stump - labels) ** 2).sum())
    )


def test_tree_batch_does_not_overshoot_on_duplicate_features(spark):
    train_df = spark.range(400).selectExpr(
        "id", "array_repeat(double(id % 2), 8) AS inputs", "id % 2 AS label"
    )
    params = BoostingParams("squared", trees=8, depth=1, rate=0.9, wave=8)
    model = fit_boosted_trees(
        train_df.selectExpr("*", "false AS is_valid"), "id", params
    )
    assert model.margins(np.array([[0.0] * 8, [1.0] * 8])).ravel() == pytest.approx(
        [0, 1], abs=1e-4
    )


@pytest.mark.parametrize(
    "options", [{"loss": "hinge"}, {"loss": "squared", "depth": 0}]
)
def test_rejects_invalid_params(options):
    with pytest.raises(ValueError):
        BoostingParams(**options)


def test_shallow_trees_share_histogram_passes_and_lookups():
    rng = np.random.default_rng(0)
    bins = rng.integers(5, size=(200, 4))
    weights = rng.normal(size=(200, 1))
    trees = [
        boosting.ObliviousTree((i % 4,), (i % 3,), rng.normal(size=(2, 1)))
        for i in range(10)
    ]
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        histograms = boosting._build_histograms(bins, weights, np.full(4, 5), trees)
    one_hot_bins = np.eye(5)[bins].reshape(200, -1)
    expected = [
        weights[:, 0] * (tree.leaves(bins) == leaf) @ one_hot_bins
        for tree in trees
        for leaf in range(2)
    ]
    assert bincount_spy.call_count == 1 and histograms[0] == pytest.approx(
        np.array(expected)
    )
    model = boosting.BoostedTrees("squared", np.ones(1), tuple(trees))
    assert model.margins(bins) == pytest.approx(
        1 + sum(tree.outputs(bins) for tree in trees)
    )
