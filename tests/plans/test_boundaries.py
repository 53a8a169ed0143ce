"""Test nulls, ties and boundary values in individual queries, using synthetic rows and hand-computed results."""

from __future__ import annotations

import math
from datetime import date, datetime

from tests.support import assert_same_rows, with_row_ids


def test_activity_runs_require_three_days_and_ten_distinct_pings(answer):
    ping_days = {1: [1] * 8 + [2, 4], 2: [1] * 7 + [2, 3], 3: [1] * 9 + [2]}
    rows = with_row_ids(
        [
            *(
                (key, datetime(2025, 1, day, 23, 59))
                for key in ping_days
                for day in ping_days[key]
            ),
            (2, None),
        ]
    )
    result_df = answer(
        "activity_runs", "vehicle_positions", "ping_id vehicle_id recorded_at", rows * 2
    )
    jan_1, jan_2, jan_4 = (date(2025, 1, day) for day in (1, 2, 4))
    assert_same_rows(result_df, [(1, jan_1, jan_2, 2, 9), (1, jan_4, jan_4, 1, 1)])


def test_running_totals_break_ties_by_id_and_skip_invalid_pings(answer):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    rows = with_row_ids(
        [
            (7, late, 6.0),
            (7, early, 1.0),
            (7, early, 2.0),
            (7, None, 5.0),
            (7, late, math.inf),
            (7, late),
        ]
    )
    result_df = answer(
        "running_speed_totals",
        "vehicle_positions",
        "ping_id vehicle_id recorded_at speed_kmh",
        rows * 2,
    )
    assert_same_rows(
        result_df,
        [(1, 7, 1, 1.0, 9.0, 1.0), (2, 7, 2, 3.0, 8.0, 1.5), (0, 7, 3, 9.0, 6.0, 3.0)],
    )


def test_monthly_speeds_aggregate_across_years_and_exclude_stationary_vehicles(answer):
    march_2024 = datetime(2024, 3, 1)
    march_2025 = datetime(2025, 3, 31, 23, 59)
    moving_pings = [
        (1, 0, march_2024, 1.0),
        (1, 0, march_2024, 1.0),
        (2, 0, march_2025, 4.0),
        (2, 0, march_2025, 10.0),
    ]
    rows = with_row_ids(
        [
            *moving_pings,
            (3, 0, march_2025, 0.0),
            (3, 0, march_2025, math.nan),
            (3, None, march_2025, 5.0),
            (3, 0, None, 5.0),
        ]
    )
    columns = "ping_id vehicle_id vehicle_type recorded_at speed_kmh"
    result_df = answer(
        "monthly_speed_profile", "vehicle_positions", columns, [*rows, rows[3]]
    )
    assert_same_rows(result_df, [(3, 0, "Mar", 4, 2, 4.0, 2.5, 10.0)])


def test_transition_summary_counts_duplicates_and_skips_invalid_rows(answer):
    rows = [
        (1, 0, 1.0, 2),
        (1, 0, 1.0, 2),
        (1, 0, 4.0, 2),
        (1, 0, -1.0, 1),
        (1, 3, 0.0, 2),
        (5, 0, 2.0, 1),
    ]
    rows += [(0, 0, math.nan, 1), (1, 0, 9.0, None), (1, 0, None, 2)]
    result_df = answer(
        "transition_summary",
        "state_transitions",
        "current_state action_no reward next_state",
        rows,
    )
    state_1_edges = [
        (0, 2, 3, 0.75, 2.0, 4.0),
        (0, 1, 1, 0.25, -1.0, -1.0),
        (3, 2, 1, 1.0, 0.0, 0.0),
    ]
    assert_same_rows(
        result_df,
        [
            *((1, *edge, 5, 0) for edge in state_1_edges),
            (5, 0, 1, 1, 1.0, 2.0, 2.0, 1, 5),
        ],
    )


def test_price_ranking_breaks_ties_by_id_and_quartile_threshold_is_exclusive(answer):
    rows = with_row_ids(
        [
            (2.0, "van"),
            (2.0, "van"),
            (9.0, None),
            (3.0, "Van"),
            (1.0, "suv"),
            (math.nan, "van"),
            (),
        ]
    )
    result_df = answer(
        "price_ranking", "car_listings", "listing_id guide_price body_type", rows
    )
    expected = [
        (3, 0, True, False),
        (4, 1, False, False),
        (1, 2, False, True),
        (2, 3, True, False),
        (5, 4, True, False),
    ]
    assert_same_rows(result_df, with_row_ids(expected))


def test_spoken_digits_keep_leading_zeros_and_skip_text_with_numerals(answer):
    cases = {
        "Zero, FOUR.": ("|04|", True),
        "one-two nine": ("|None9|", False),
        "One 2": ("|one2|", False),
        " ?! ": ("||", False),
        None: (None, False),
    }
    rows = with_row_ids((text, "test") for text in cases)
    result_df = answer(
        "spoken_digits_job", "search_queries", "query_id query_text split", rows
    )
    assert_same_rows(result_df, with_row_ids(cases.values()))


def test_log_cleanup_ignores_nesting_and_truncates_at_unclosed_bracket(answer):
    rows = with_row_ids(
        [("srv_1  SRV_2\tDown", "A[x[y]B]\nC [open"), ("srv_9", "[a\nb]"), ()]
    )
    result_df = answer(
        "log_text_cleanup", "sensor_readings", "reading_id alert_title system_log", rows
    )
    assert_same_rows(
        result_df, with_row_ids([("srv_2 down", "ab] c "), ("", ""), (None, None)])
    )


def test_calendar_features_map_leap_day_to_spring_and_invalid_timestamps_to_null(
    answer,
):
    timestamps = [
        "2012-02-29 06:00:30",
        "2011-02-29 06:00:00",
        "2012-2-9 06:00:00",
        "2012-02-29 24:00:00",
        None,
    ]
    result_df = answer(
        "calendar_features",
        "sensor_readings",
        "reading_id logged_at",
        enumerate(timestamps),
    )
    seconds = (2 * 365 + 59) * 86_400 + 6 * 3_600 + 30
    leap_day = (
        datetime(2012, 2, 29, 6, 0, 30),
        [2012, 2, 29, 60, 6, 0, 30],
        seconds,
        0,
        "spring",
        1.0,
        0.0,
    )
    assert_same_rows(result_df, with_row_ids([leap_day, *[(None,) * 7] * 4]))


def test_keyword_segmentation_is_case_sensitive_and_chunks_by_code_point(answer):
    rows = enumerate(["aerr😀", "ERR", None])
    result_df = answer(
        "keyword_segmentation", "sensor_readings", "reading_id resonance_str", rows
    )
    lowercase_row = (
        "a err 😀",
        False,
        ["a e r r 😀", "ae rr 😀", "aer r😀", "aerr 😀"],
    )
    assert_same_rows(
        result_df,
        with_row_ids(
            [
                lowercase_row,
                ("ERR", True, ["E R R", "ER R", "ERR", "ERR"]),
                ("", True, [""] * 4),
            ]
        ),
    )


def test_split_overlap_matches_empty_bodies_but_not_nulls(answer):
    train_rows = [
        ("train", 1, ""),
        ("train", 1, ""),
        ("train", None, None),
        ("train", 3, "a"),
    ]
    rows = with_row_ids(
        [
            *train_rows,
            ("test", 1, ""),
            ("test", 1, "A"),
            ("test", 2, "a "),
            ("test", None, None),
        ]
    )
    result_df = answer("split_overlap", "posts", "post_id split author_id body", rows)
    assert_same_rows(result_df, [("test", 4, 2, 1, 1, 1, 0.25)])


def test_replies_are_truncated_at_stop_sequences_even_mid_word(answer):
    replies = [
        ("json", " {a}} x"),
        ("JSON", "{a} x"),
        ("yaml", "a: 1\n<|user|>"),
        ("xml", "causer</record>"),
        ("csv",),
    ]
    result_df = answer(
        "reply_stop_cut",
        "format_samples",
        "sample_id format_name model_text",
        with_row_ids(replies),
    )
    assert_same_rows(
        result_df,
        with_row_ids(
            [("{a}", 4), ("{a} x", 0), ("a: 1\n<|", 6), ("ca", 13), (None, None)]
        ),
    )


def test_box_centres_use_default_for_zero_weight_and_are_clipped(answer):
    predictions = [
        ("[[0,0,4,2],[10,10,6,12]]", "[0.75,0.25]"),
        ("[]", "[]"),
        ("[[0,700,1,702]]", "[1]"),
    ]
    predictions += [("[[0,0,1,1]]", "[]"), ()]
    result_df = answer(
        "weighted_box_centre",
        "image_detections",
        "image_id pred_boxes pred_scores",
        with_row_ids(predictions),
    )
    expected = [
        (3.5, 3.5, 3, 3, 8.0, 16.0),
        (320.0, 320.0, 320, 320, 0.0, 0.0),
        (0.5, 701.0, 1, 640, 2.0, 6.0),
    ]
    assert_same_rows(result_df, with_row_ids(expected))
