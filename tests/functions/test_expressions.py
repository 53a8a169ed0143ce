"""Edge-case tests for column expressions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sparkathlon.functions import boxes, numeric, text, times, vectors


def assert_values(spark, *cases):
    columns, expected = zip(*cases)
    actual = (
        spark.range(1)
        .select(*(column.alias(f"case_{i}") for i, column in enumerate(columns)))
        .first()
    )
    assert list(actual) == list(expected)


def test_numeric_expressions(spark):
    null_double = lit(None).cast("double")
    assert_values(
        spark,
        (numeric.band(lit(5), [5], "ab"), "b"),
        (numeric.band(lit(5), [5], "ab", limit_in_lower=True), "a"),
        (numeric.band(null_double, [5], "ab"), None),
        (numeric.equal_width_bin(lit(10), lit(0), lit(10), 10), 9),
        (numeric.equal_width_bin(lit(3), lit(3), lit(3), 10), 0),
        (numeric.equal_width_bin(null_double, lit(0), lit(1), 10), None),
        (numeric.inverse_log_scale(numeric.log_scale(lit(0.37))), pytest.approx(0.37)),
        (numeric.format_decimal(lit(-1e-9), 3), "0.000"),
        (numeric.format_decimal(lit(-1e20), 1), "-100000000000000000000.0"),
        (numeric.logistic(lit(-1e6)), 0.0),
    )


def test_vector_and_bounding_box_expressions(spark):
    box = lit([1.0, 2.0, 5.0, 4.0])
    assert_values(
        spark,
        (vectors.l2_normalize(lit([0.0, 0.0])), [0.0, 0.0]),
        (vectors.cosine(lit([3.0, 4.0]), lit([6.0, 8.0])), 1.0),
        (vectors.cosine(lit([3.0, 4.0]), lit([0.0, 0.0])), None),
        (vectors.softmax(lit([1e300, 1e300, -1e300])), [0.5, 0.5, 0.0]),
        (vectors.is_finite_nonzero_vector(lit([1.0, None]), 2), False),
        (vectors.is_finite_nonzero_vector(lit([1.0, math.nan]), 2), False),
        (vectors.bits_to_signed_int(lit([True, False, False, True])), -7),
        (vectors.text_to_vector(lit("|1.5|x|"), "|"), [1.5, None]),
        (vectors.mask_prefix(lit([1, 2]), lit(5), -100), [-100, -100]),
        (boxes.xywh_to_xyxy(boxes.xyxy_to_xywh(box)), [1.0, 2.0, 5.0, 4.0]),
        (boxes.iou(box, lit([3.0, 2.0, 9.0, 4.0])), 0.25),
        (boxes.iou(box, lit([5.0, 4.0, 1.0, 2.0])), 0.0),
    )


def test_text_and_time_expressions(spark):
    assert_values(
        spark,
        (text.characters(lit("a🔥")), ["a", "🔥"]),
        (
            text.split_at_keywords(lit("xaab\nab.a"), ["a", "ab", "."]),
            ["x", "a", "ab", "\n", "ab", ".", "a"],
        ),
        (text.strip_punctuation(lit("a-b"), " "), "a b"),
        (text.append_bigrams(text.word_tokens(lit("a"))), []),
        (
            text.append_bigrams(text.word_tokens(lit("Cat of Éire"), ["of"])),
            ["cat", "éire", "cat éire"],
        ),
        (text.parse_id_suffix(text.format_id(lit(1234567), "doc_")), 1234567),
        (text.format_id(lit(12), "doc_"), "doc_00012"),
        (F.length(text.trim_whitespace(lit("a" + " " * 200_000 + "b "))), 200_002),
        (
            times.season_of_day(times.parse_timestamp(lit("2025-12-31 23:59:59"))),
            "winter",
        ),
        (times.hour_bucket(lit(1441)), "hour_1"),
    )
