"""Test sampling and estimation queries by checking output properties rather than exact rows."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from sparkathlon.plans.evaluation.class_metrics import cluster_agreement
from sparkathlon.plans.profiles.fleet import SPEED_QUANTILES, approx_trace_profile
from sparkathlon.plans.sampling.seeded import balanced_resample, negative_pairs
from sparkathlon.sources.tables import RELEVANCE_GRADES
from tests.brute_force import adjusted_rand_index
from tests.support import to_indexed_pandas, read_table


def test_approximate_trace_profile(spark, tables):
    result = to_indexed_pandas(approx_trace_profile(spark, tables))
    for vehicle_type, pings in read_table(tables, "vehicle_positions").groupby(
        "vehicle_type"
    ):
        row = result.loc[vehicle_type]
        speeds = pings.speed_kmh[np.isfinite(pings.speed_kmh)]
        assert row.row_count == len(pings)
        assert row.approx_pings == pytest.approx(pings.ping_id.nunique(), rel=0.05)
        assert row.approx_vehicles == pytest.approx(
            pings.vehicle_id.nunique(), rel=0.05
        )
        for level, estimate in zip(SPEED_QUANTILES, row.speed_quantiles):
            assert (
                (speeds < estimate).mean() - 0.01
                <= level
                <= (speeds <= estimate).mean() + 0.01
            )


def test_cluster_agreement(spark, tables):
    readings = read_table(tables, "sensor_readings").dropna(
        subset=["hazard", "panel_state"]
    )
    result = to_indexed_pandas(cluster_agreement(spark, tables))
    counts = pd.crosstab(readings.panel_state, readings.hazard)
    candidate_assignments = permutations(counts.index, len(counts.columns))
    max_matches = max(
        sum(counts.loc[pair] for pair in zip(states, counts.columns))
        for states in candidate_assignments
    )
    assigned = result.assigned_hazard.dropna()
    assert (
        sorted(assigned) == list(counts.columns)
        and sum(counts.loc[pair] for pair in assigned.items()) == max_matches
    )
    assert list(result.readings) == list(counts.sum(axis=1))
    assert result.best_accuracy.iloc[0] == pytest.approx(max_matches / len(readings))
    assert result.adjusted_rand.iloc[0] == pytest.approx(
        adjusted_rand_index(readings.hazard, readings.panel_state)
    )


def test_balanced_resample(spark, tables):
    pairs = read_table(tables, "post_pairs").loc[
        lambda df: (df.split == "train") & df.relevance.isin(RELEVANCE_GRADES)
    ]
    result = to_indexed_pandas(balanced_resample(spark, tables))
    assert list(result.index) == list(range(len(pairs))) and list(
        pairs.relevance[result.pair_id]
    ) == list(result.relevance)
    assert Counter(result.relevance) == pytest.approx(
        dict.fromkeys(RELEVANCE_GRADES, len(pairs) / 4), abs=2.5 * len(pairs) ** 0.5
    )


def test_negative_pairs(spark, tables):
    post_ids = set(read_table(tables, "posts").index)
    pairs = read_table(tables, "post_pairs").query(
        "split == 'train' and relevance in ('relevant', 'relevant_plus')"
    )
    valid_pairs = [
        pair
        for pair in zip(pairs.left_post_id, pairs.right_post_id)
        if len(post_ids & set(pair)) == 2
    ]
    positives = {*valid_pairs, *(pair[::-1] for pair in valid_pairs)}
    rows = negative_pairs(spark, tables).collect()
    negatives = {row[:2] for row in rows if not row.is_positive}
    assert {
        row[:2] for row in rows if row.is_positive
    } == positives and not negatives & positives
    assert len(rows) == 2 * len(negatives) == 2 * len(positives)
    assert all(len(post_ids & set(pair)) == 2 for pair in negatives)
    assert (np.array(list(negatives)) < np.median(list(post_ids))).mean(
        axis=0
    ) == pytest.approx(0.5, abs=0.1)
