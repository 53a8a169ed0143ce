"""Test nulls, ties and boundaries in profiles, metrics and samples, using synthetic rows and hand-computed results."""

from __future__ import annotations

import hashlib
import math

from sparkathlon.sources.tables import JOINT_COLUMNS, MEASUREMENT_COLUMNS
from tests.support import assert_same_rows, with_row_ids


def seeded_hash(key: int) -> str:
    return hashlib.md5(f"{key}42".encode()).hexdigest()


def test_class_profile_distinguishes_hazard_named_all_from_total(answer):
    rows = with_row_ids(
        [("All", 0.0), ("All", 4.0), ("All", math.nan), ("fire", 8.0), (None, 100.0)]
    )
    expected = [
        (False, "All", "temp_c", 75.0, 2, 2.0, math.sqrt(8), 0.0, 1.0, 2.0, 3.0, 4.0),
        (False, "fire", "temp_c", 25.0, 1, 8.0, None, 8.0, 8.0, 8.0, 8.0, 8.0),
        (True, "All", "temp_c", 100.0, 3, 4.0, 4.0, 0.0, 2.0, 4.0, 6.0, 8.0),
    ]
    expected += [
        (*row[:2], name, row[3], 0, *[None] * 7)
        for row in expected
        for name in MEASUREMENT_COLUMNS[1:]
    ]
    assert_same_rows(
        answer("class_profile", "sensor_readings", "reading_id hazard temp_c", rows),
        expected,
    )


def test_histograms_share_bin_edges_and_include_maximum_in_last_bin(answer):
    rows = with_row_ids(
        [
            ("a", 0.0),
            ("a", 1.5),
            ("a", 2.0),
            ("b", 58.0),
            ("b", 60.0),
            ("b", math.inf),
            (None, 900.0),
        ]
    )
    expected = [
        ("a", "temp_c", 0, 0.0, 2.0, 2),
        ("a", "temp_c", 1, 2.0, 4.0, 1),
        ("b", "temp_c", 29, 58.0, 60.0, 2),
    ]
    assert_same_rows(
        answer(
            "measurement_histograms",
            "sensor_readings",
            "reading_id hazard temp_c",
            rows,
        ),
        expected,
    )


def test_clip_profile_skips_missing_values_and_deduplicates_frames(answer):
    rows = [(1, 3, 5.0), (1, 3, 5.0), (1, 1, math.nan), (1, 2, 9.0), (1, 4, None)]
    expected = [(1, "hand_x", 2, 7.0, math.sqrt(8), 5.0, 9.0, 9.0, 5.0)]
    expected += [(1, joint, 0, *[None] * 6) for joint in JOINT_COLUMNS[1:]]
    assert_same_rows(
        answer("clip_profile", "clip_frames", "clip_id frame_number hand_x", rows),
        expected,
    )


def test_column_profile_normalizes_negative_zero_and_counts_nan_separately(answer):
    rows = [
        ("train", 0.0, math.nan, ""),
        ("train", -0.0, None, "a"),
        ("train", math.nan, None, "A"),
        ("train",),
    ]
    result_df = answer(
        "column_profile",
        "sensor_readings",
        "reading_id split temp_c humidity hazard",
        with_row_ids(rows),
    )
    counts_by_column = {"temp_c": (1, 1, 1), "humidity": (3, 1, 0), "hazard": (1, 0, 3)}
    expected = [
        ("train", name, 4, *counts, 2) for name, counts in counts_by_column.items()
    ]
    assert_same_rows(
        result_df.filter(result_df.column_name.isin(*counts_by_column, "split")),
        expected,
    )


def test_crosstab_totals_include_null_categories_and_age_bands_include_lower_bound(
    answer,
):
    rows = with_row_ids(
        [("All", 29, 1), ("All", 30, 0), (None, 60, 1), ("x", 59, 2), ("x",)]
    )
    expected = [
        *(
            (factor, True, "All", 2, 1, 2 / 3)
            for factor in ("job", "education", "age_band")
        ),
        ("job", False, "All", 1, 1, 0.5),
        ("age_band", False, "Young", 1, 0, 1.0),
        ("age_band", False, "Adult", 0, 1, 0.0),
        ("age_band", False, "Senior", 1, 0, 1.0),
    ]
    assert_same_rows(
        answer("outcome_crosstab", "bank_contacts", "contact_id job age deposit", rows),
        expected,
    )


def test_regression_metrics_use_null_r2_for_constant_target_and_absolute_correlation(
    answer,
):
    train = [
        ("train", 10_000.0, guide_price)
        for guide_price in (11_999.0, 8_000.0, 13_000.0, 14_000.0, math.nan)
    ]
    rows = with_row_ids(
        [*train, ("valid", 1.0, 3.0), ("valid", 3.0, 1.0), ("test", 0.0, 5.0)]
    )
    mse = (1_999**2 + 2_000**2 + 3_000**2 + 4_000**2) / 4
    expected = [
        ("train", 4, 2_749.75, mse, math.sqrt(mse), None, 0.0, 1.75),
        ("valid", 2, 2.0, 4.0, 2.0, -3.0, 50.0, 2.0),
    ]
    assert_same_rows(
        answer(
            "regression_metrics",
            "car_listings",
            "listing_id split price guide_price",
            rows,
        ),
        expected,
    )


def test_stratified_holdout_size_rounds_up_per_class(answer):
    keys = sorted(range(12), key=seeded_hash)
    rows = [
        *((key, key, "a") for key in keys[:11]),
        (keys[11], keys[11], "b"),
        (12, 12, None),
    ]
    holdout_indices = [0, 1, 11]
    folds = [0, 1, 2, 3, 4, 0, 1, 2, 3, 4, 0, 0]
    expected = [
        (key, i, i < 3, i in holdout_indices, folds[i], seeded_hash(key) < "3")
        for i, key in enumerate(keys)
    ]
    assert_same_rows(
        answer("seeded_splits", "post_pairs", "pair_id left_post_id relevance", rows),
        expected,
    )


def test_sampling_deduplicates_rows_and_treats_null_as_a_class(answer):
    keys = sorted(range(1_000), key=seeded_hash)
    low_hash_key, *high_hash_keys = keys[0], *keys[-11:]
    rows = [(low_hash_key, 5, 3), *((key, 5, None) for key in high_hash_keys)]
    expected = [
        *(("fixed_size", key, 0, *rest) for key, *rest in rows),
        *(("per_class", key, 0, *rest) for key, *rest in rows[:3]),
        *(("by_chance", low_hash_key, copy_index, 5, 3) for copy_index in range(3)),
    ]
    assert_same_rows(
        answer(
            "seeded_samples",
            "vehicle_positions",
            "ping_id vehicle_id vehicle_type",
            rows * 2,
        ),
        expected,
    )
