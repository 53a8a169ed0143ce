"""Test nulls, ties and boundary values in feature and text queries, using synthetic rows and hand-computed results."""

from __future__ import annotations

import math

from tests.support import assert_same_rows, with_row_ids

# Sample standard deviation of [0, 4], plus an epsilon to avoid division by zero.
DEVIATION = math.sqrt(8) + 1e-6


def test_category_codes_require_31_train_rows_and_break_ties_by_code_point(answer):
    counts = {"b": 31, "a": 62, "B": 31, "c": 30, None: 40}
    rows = with_row_ids(
        [
            *(("train", job) for job, count in counts.items() for _ in range(count)),
            ("valid", "c"),
        ]
    )
    expected = [
        ("B", 31, 0, 2, 1, 4 / 3, 1.2),
        ("a", 62, 1, 1, 0, 2 / 3, 0.6),
        ("b", 31, 2, 0, 2, 4 / 3, 1.2),
    ]
    assert_same_rows(
        answer("category_codes", "bank_contacts", "contact_id split job", rows),
        expected,
    )


def test_character_encoding_orders_by_code_point_and_truncates_to_47(answer):
    words = enumerate(["bAｚ", None, "😀" * 47, "b" * 48])
    expected = with_row_ids(
        [
            ([3, 2, 4] + [0] * 44, False),
            ([0] * 47, False),
            ([5] * 47, False),
            ([3] * 47, True),
        ]
    )
    assert_same_rows(
        answer("character_encoding", "word_readings", "datapoint_id word", words),
        expected,
    )


def test_contact_rules_at_thresholds_and_around_midnight(answer):
    columns = "contact_id call_time campaign_calls earlier_calls duration_s contact_kind balance age housing"
    rows = [
        ("23:55", 1, None, 300, "unknown", 1500.0, 60, True),
        ("23:55", 1, 1, 360, "Unknown", None, 59, True),
        ("00:00", None, None, -1, None, 1500.5),
        ("24:00", 2, 0),
    ]
    expected = [
        (1, 300.0, "cellular", 0, False, 1435, "hour_24", "hour_24"),
        (2, 180.0, "Unknown", 3, True, 1435, "hour_24", "hour_1"),
        (0, None, None, 1, False, 0, "hour_0", "hour_24"),
        (2, None, None, 0, False, None, None, None),
    ]
    assert_same_rows(
        answer("contact_rule_features", "bank_contacts", columns, with_row_ids(rows)),
        with_row_ids(expected),
    )


def test_scaling_fits_on_train_but_offsets_age_using_all_splits(answer):
    rows = with_row_ids(
        [
            ("train", 0.0, 0, 30),
            ("train", 4.0, 4),
            ("train", math.nan, -1, 40),
            ("test", 6.0, None, 20),
        ]
    )
    expected = [
        (-1.0, -2 / DEVIATION, 0.0, 0.0, 0.0, 10),
        (1.0, 2 / DEVIATION, 1.0, math.log10(401), 2.0, None),
        (None, None, None, None, None, 20),
        (2.0, 4 / DEVIATION, 1.5, None, None, 0),
    ]
    result_df = answer(
        "feature_scaling",
        "bank_contacts",
        "contact_id split balance duration_s age",
        rows,
    )
    assert_same_rows(result_df, with_row_ids(expected))


def test_indicators_distinguish_exact_and_substring_matches_and_ignore_unseen_categories(
    answer,
):
    rows = [
        ("train", "Van", "Alarm, Alarm,,Rear Camera"),
        ("train", "sedan"),
        ("test", "coupe", " Camera "),
    ]
    rows = with_row_ids([*rows, ("train", None, " , ")])
    expected = [
        ([0], [1, 0, 1], [1, 1, 1], 1 / 3),
        ([1], [0, 0, 0], [0, 0, 0], None),
        ([0], [0, 1, 0], [0, 1, 0], 1.0),
        ([0], [0, 0, 0], [0, 0, 0], None),
    ]
    result_df = answer(
        "indicator_encoding", "car_listings", "listing_id split body_type extras", rows
    )
    assert_same_rows(result_df, with_row_ids(expected))


def test_listing_cleanup_parses_strictly_and_flags_eight_nulls_as_abnormal(answer):
    columns = "listing_id title place mot_till engine_size doors colour seats drive"
    rows = [
        (
            "\u00a0Kia Rio",
            " Ada ,North, x",
            "13/2025",
            "1,6L",
            "4 - 5 doors",
            "red",
            5,
            "front",
        ),
        (" ", "Ada", "1/2025", "Electric", "6 doors", None, 5, "front"),
        ("Kia", ",", "01/2025\n", "1.6L\n", "5 doors", "", 5, "front"),
    ]
    expected = [
        ("Kia", " Ada ", 13, 2025, 1.6, 0, 4.5, "red", 7, False),
        (None, "Ada", None, None, 0.0, 1, 6.0, "NOINFO", 8, True),
        ("Kia", "", None, None, 0.0, 0, None, "", 7, True),
    ]
    assert_same_rows(
        answer("listing_cleanup", "car_listings", columns, with_row_ids(rows)),
        with_row_ids(expected),
    )


def test_imputation_uses_joint_mode_instead_of_per_column_mode(answer):
    columns = "listing_id split power_hp mileage_km colour fuel_type body_type gearbox"
    rows = [
        ("train", 100, 1, "red", "petrol", "van", "auto"),
        ("train", 101, 2, "Red", "diesel", "van", "manual"),
        ("train", None, 6, None, "petrol", None, "auto"),
        ("test", 900, None, "red"),
    ]
    expected = [
        (100.0, 1.0, "red", "petrol", "van", "auto", [0] * 6),
        (101.0, 2.0, "Red", "diesel", "van", "manual", [0] * 6),
        (100.5, 6.0, "Red", "petrol", "van", "auto", [1, 0, 1, 0, 1, 0]),
        (900.0, 3.0, "red", "diesel", "van", "manual", [0, 1, 0, 1, 1, 1]),
    ]
    assert_same_rows(
        answer("listing_imputation", "car_listings", columns, with_row_ids(rows)),
        with_row_ids(expected),
    )


def test_malformed_operations_are_skipped_without_reindexing(answer):
    programs = enumerate(
        ["OP2 -4 0;;op2 1; OP2 ;OP10 1234567890;OP10\t2;OP2 1.5", None]
    )
    expected = [
        (0, 0, "OP2_2", 2, [-4.0, 0.0, -0.25, 0.0], [0, 2]),
        (0, 3, "OP2_0", 1, [], [0, 2]),
        (0, 5, "OP10_1", 0, [2.0, 0.5], [1]),
    ]
    assert_same_rows(
        answer(
            "program_feature_job",
            "sensor_readings",
            "reading_id control_program",
            programs,
        ),
        expected,
    )


def test_quantile_cutoff_weights_groups_equally_and_keeps_values_at_threshold(answer):
    groups = {
        ("train", 1): [0.0, 8.0],
        ("train", 2): [5.0],
        ("valid", 1): [10.0, 20.0, 30.0, 40.0, 50.0, math.nan],
    }
    rows = with_row_ids(
        (*group, "text", time) for group, times in groups.items() for time in times
    )
    columns = "datapoint_id split participant_id text_name reading_ms"
    expected = [
        (2.0, 0.0),
        (2.0, 8.0),
        (5.0, 5.0),
        *((20.0, time) for time in (0.0, 20.0, 30.0, 40.0, 50.0)),
    ]
    result_df = answer("reading_quantile_cut", "word_readings", columns, rows)
    assert_same_rows(result_df, with_row_ids((0.25, *row) for row in expected))


def test_word_shapes_skip_trailing_punctuation_unless_standalone(answer):
    rows = [
        ("train", "t_02_3", "Ăia."),
        ("train", "t_1_x"),
        ("test", "7_8", "www1"),
        ("test", "t_1_1234567890", "!"),
    ]
    expected = [
        (2, 3, 4, 0, 1, True, True, True, True, False, 2 / DEVIATION),
        (None, None, 0, 0, 0, False, False, False, False, False, -2 / DEVIATION),
        (7, 8, 4, 1, 0, False, False, False, False, True, 2 / DEVIATION),
        (None, None, 1, 0, 1, True, False, False, False, False, -1 / DEVIATION),
    ]
    result_df = answer(
        "word_shape_features",
        "word_readings",
        "datapoint_id split word_id word",
        with_row_ids(rows),
    )
    assert_same_rows(result_df, with_row_ids(expected))


def test_pattern_extraction_uses_first_valid_choice_and_keeps_duplicate_points(answer):
    body = "answer: A Answer: E Answer:\n C (1, -2)( 3,4)(1, -2)(1234567890123456789,1) 🍰🔥🔥"
    result_df = answer(
        "pattern_extraction", "posts", "post_id body", enumerate([body, None])
    )
    assert_same_rows(
        result_df, [(0, 2, [[1, -2], [1, -2]], f"{body} hot easy"), (1, None, [], "")]
    )


def test_sentence_boundaries_require_whitespace_and_blank_bodies_have_no_sentences(
    answer,
):
    bodies = enumerate([" Ăla e... #1 a.b? Da.c ", "Ăla", "ăla!", " ", None])
    expected = [
        (23, 5, 1, 1, 7, 1, "Ăla e...", "Da.c", "Ăla", 2 / 3),
        (3, 1, 0, 0, 0, 1, "Ăla", "Ăla", "Ăla", 2 / 3),
        (4, 1, 0, 0, 1, 1, "ăla!", "ăla!", "ăla!", 1 / 3),
        (1, 0, 0, 0, 0, 0, None, None, None, None),
    ]
    assert_same_rows(
        answer("text_statistics", "posts", "post_id body", bodies),
        with_row_ids(expected),
    )


def test_chat_examples_keep_empty_targets_and_mask_all_labels_for_overlong_prompts(
    answer,
):
    # The chat turns are synthetic test data.
    rows = with_row_ids(
        [
            ("csv", "{}", " 😀", ""),
            ("csv", "{}", "x" * 1024, "a"),
            ("csv", "{}", "p", None),
        ]
    )
    columns = "sample_id format_name field_json prompt_text target_text"
    result_df = answer("chat_example_job", "format_samples", columns, rows)
    prefix = "<|system|>\nOutput ONLY valid CSV\n<|user|>\n"
    short_input_ids = list(map(ord, f"{prefix} 😀\n<|assistant|>\n<|end|>\n"))
    expected = [
        (0, short_input_ids, 59, [-100] * 59 + short_input_ids[-8:]),
        (1, list(map(ord, prefix + "x" * 982)), 1024, [-100] * 1024),
    ]
    assert_same_rows(result_df.drop("messages"), expected)


def test_annotations_with_incomplete_boxes_are_skipped_without_reindexing(answer):
    annotation_json = '[{"category_id": 7}, {"bbox": [1, 2, 3, 4], "category_id": 9}, {"bbox": [1, 2, 3], "category_id": 9}]'
    rows = with_row_ids(
        [
            ("train", annotation_json),
            ("valid", annotation_json),
            ("train", annotation_json[:-1]),
            ("train", None),
        ]
    )
    result_df = answer(
        "annotation_boxes", "image_detections", "image_id split annotation", rows
    )
    assert_same_rows(result_df.drop("class_index"), [(0, 1, 9, [1.0, 2.0, 4.0, 6.0])])
