"""Test fold assignment, sampling and negative pair generation."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from sparkathlon.operators import sampling
from tests.support import assert_same_rows


def test_contiguous_folds_put_larger_folds_first(spark):
    sizes = (1, 3, 5, 13, 104)
    df = spark.createDataFrame(
        [(size, index) for size in sizes for index in range(size)],
        "size int, place int",
    )
    expected = [
        (size, int(index), fold)
        for size in sizes
        for fold, indices in enumerate(np.array_split(range(size), 5))
        for index in indices
    ]
    assert_same_rows(
        sampling.assign_contiguous_folds(df, ["place"], 5, ["size"]), expected
    )


def test_large_fixed_size_sample_selects_smallest_hashes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_TOP_ROWS", 10)
    expected = sorted(
        range(2000), key=lambda key: hashlib.md5(f"{key}7".encode()).hexdigest()
    )[:150]
    assert_same_rows(
        sampling.sample_fixed_size(spark.range(2000), "id", 150, seed=7), zip(expected)
    )


@pytest.mark.parametrize("spare", [6, 0], ids=["filter suffices", "filter falls short"])
def test_stratified_sample_selects_smallest_hashes_per_class(spark, monkeypatch, spare):
    monkeypatch.setattr(sampling, "SPARE_DEVIATIONS", spare)
    sorted_keys = sorted(
        range(900), key=lambda key: hashlib.md5(f"{key}42".encode()).hexdigest()
    )
    classes = [
        [key for key in sorted_keys if math.isqrt(key) == label] for label in range(30)
    ]
    expected = (
        key for members in classes for key in members[: math.ceil(len(members) / 10)]
    )
    df = spark.range(900).selectExpr("id", "nullif(int(sqrt(id)), 29) AS label")
    assert_same_rows(
        sampling.stratified_sample(df, "id", "label", 0.1).select("id"), zip(expected)
    )


def test_resample_balances_classes_and_is_independent_of_partitioning(spark):
    class_sizes = {"lone": 1, "rare": 199, "common": 2800}
    df = spark.range(3005).selectExpr(
        "id",
        "CASE WHEN id < 1 THEN 'lone' WHEN id < 200 THEN 'rare' WHEN id < 3000 THEN 'common' END AS label",
    )
    sampled_rows = sampling.balanced_resample(df, "id", "label").collect()
    assert sorted(row.draw_no for row in sampled_rows) == list(range(3000))
    for label, num_draws in Counter(row.label for row in sampled_rows).items():
        size = class_sizes[label]
        num_distinct = len({row.id for row in sampled_rows if row.label == label})
        assert num_draws == pytest.approx(1000, abs=2.5 * math.sqrt(3000))
        assert num_distinct == pytest.approx(
            size * (1 - (1 - 1 / size) ** num_draws), abs=2 * math.sqrt(size)
        )
    assert_same_rows(
        sampling.balanced_resample(df.repartition(3), "id", "label"), sampled_rows
    )


@pytest.mark.parametrize("items, positive_count", [(4, 9), (25, 200), (1, 0)])
def test_negative_pairs_among_dense_positives(spark, items, positive_count):
    all_pairs = list(permutations(range(items), 2))
    positives = spark.createDataFrame(
        all_pairs[:positive_count], "left_id bigint, right_id bigint"
    )
    negatives = [
        tuple(row)
        for row in sampling.negative_pairs(
            positives, spark.range(items), "id"
        ).collect()
    ]
    assert (
        len(negatives)
        == len(set(negatives))
        == min(positive_count, len(all_pairs) - positive_count)
    )
    assert set(negatives) <= set(all_pairs[positive_count:])
