"""Test closed-form range and pairwise sums against brute-force computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sparkathlon.operators.encoding import character_ids
from sparkathlon.operators.sequences import (
    with_capped_attention,
    merge_intervals,
    pairwise_ranking_loss,
    with_range_spread,
)
from tests.support import assert_same_rows


def test_range_spread_is_exact_beyond_64_bits(spark):
    values = [random.Random(seed).randint(-(10**12), 10**12) for seed in range(300)]
    ranges = [(1, 1), (1, 300), (300, 300), (17, 203)]
    result_df = with_range_spread(
        spark.createDataFrame(
            list(enumerate(values, 1)), "position bigint, value bigint"
        ),
        spark.createDataFrame(ranges, "first_position bigint, last_position bigint"),
    )
    slices = {bounds: values[bounds[0] - 1 : bounds[1]] for bounds in ranges}
    expected = {
        bounds: len(segment) * sum(x * x for x in segment) - sum(segment) ** 2
        for bounds, segment in slices.items()
    }
    assert {row[:2]: row.spread for row in result_df.collect()} == expected


def test_capped_attention_matches_pairwise_sum(spark):
    rng = random.Random(1)
    magnitudes = [0, 1, 3, 10, 33, 34, 100, 101, 2**62]
    cap = 100
    tokens = [
        (token_id, rng.choice(magnitudes), rng.choice(magnitudes), rng.randint(-9, 9))
        for token_id in range(200)
    ]
    result_df = with_capped_attention(
        spark.createDataFrame(tokens, "id int, q bigint, k bigint, v int"), cap
    )
    expected = {
        token_id: sum(min(q * k, cap) * v for _, _, k, v in tokens)
        for token_id, q, _, _ in tokens
    }
    assert {row.id: row.attention for row in result_df.collect()} == expected


def test_ranking_loss_is_exactly_zero_for_non_decreasing_scores(spark):
    df = spark.range(500).selectExpr(
        "sign(id) AS key", "id AS step", "0.1D * (id div 3) AS score"
    )
    assert sorted(pairwise_ranking_loss(df, "key", "step", "score").collect()) == [
        (0, 0, None),
        (1, 499 * 498, 0.0),
    ]


def test_merge_intervals_handles_nested_intervals(spark):
    intervals_df = spark.sql(
        "VALUES (0, 1, 20, 1), (0, 2, 3, 1), (0, 22, 22, 1), (0, 25, 26, 1) AS t(key, low, high, n)"
    )
    assert_same_rows(
        merge_intervals(intervals_df, "key", "low", "high", 2, ["n"]),
        [(0, 1, 22, 3), (0, 25, 26, 1)],
    )


def test_character_ids_skip_surrogate_code_points(spark):
    alphabet = "".join(map(chr, range(0x10000, 0x10000 + 60_000)))
    indices = [0, 0xD7FE, 0xD7FF, 59_999]
    text = F.lit("".join(alphabet[i] for i in indices))
    assert spark.range(1).select(
        character_ids(text, alphabet).alias("ids")
    ).first().ids == [i + 1 for i in indices]
