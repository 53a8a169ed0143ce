"""Test that parallel mutual-best matching gives the same result as sequential greedy matching."""

from __future__ import annotations

from unittest.mock import patch

from sparkathlon.operators import pairing
from sparkathlon.operators.pairing import match_pairs_greedily
from tests.brute_force import greedy_matching
from tests.support import assert_same_rows


def test_matching_handles_hot_key_and_tied_scores(spark):
    columns = (
        "IF(id % 3 = 0, 0, id % 101) AS a",
        "id div 4 AS b",
        "hash(id) % 5 AS score",
    )
    pairs = (
        spark.range(600)
        .selectExpr(*columns)
        .groupBy("a", "b")
        .max("score")
        .toDF("a", "b", "score")
    )
    assert_same_rows(
        match_pairs_greedily(pairs, "a", "b", "score", task_pairs=60),
        greedy_matching(pairs.collect()),
    )


def test_chain_of_increasing_scores_converges_in_few_iterations(spark):
    chain = spark.range(20_100).selectExpr(
        "id div 2 AS a", "(id + 1) div 2 AS b", "id AS score"
    )
    expected = chain.filter("score % 2 = 1").collect()
    with patch.object(
        pairing, "first_per_group", wraps=pairing.first_per_group
    ) as first_per_group_spy:
        assert_same_rows(
            match_pairs_greedily(chain, "a", "b", "score", task_pairs=12_000), expected
        )
    assert first_per_group_spy.call_count == 2 * 2


def test_disjoint_chains_converge_in_one_iteration(spark):
    columns = "id div 2 AS a", "(id + 1) div 2 + id div 50 AS b", "id AS score"
    chains = spark.range(200).selectExpr(*columns)
    with patch.object(
        pairing, "first_per_group", wraps=pairing.first_per_group
    ) as first_per_group_spy:
        assert_same_rows(
            match_pairs_greedily(chains, "a", "b", "score", task_pairs=60),
            greedy_matching(chains.collect()),
        )
    assert first_per_group_spy.call_count == 2
