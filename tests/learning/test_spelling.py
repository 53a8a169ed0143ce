"""Tests that spelling correction finds the most likely vocabulary word regardless of typo position."""

from __future__ import annotations

from functools import partial
from itertools import product
from unittest.mock import patch

from sparkathlon.learning import spelling
from sparkathlon.learning.spelling import correct_spelling
from sparkathlon.operators.joins import tiled_join
from sparkathlon.runtime import create_local_df


def test_corrects_any_number_of_typos_while_word_remains_most_likely(spark):
    # The typos are synthetic.
    correct_text = "understand internationalisation"
    train_pairs = [(correct_text, correct_text)] * 50 + [
        ("undxxstand internatiqnalisation", correct_text)
    ] * 50
    expected = {
        "undxrstaqd": "understand",
        "xndexstaxd": "understand",
        "xnterxatioxalisxtiox": "internationalisation",
        "unzzzzzzzz": "unzzzzzzzz",
    }
    train_df = create_local_df(spark, train_pairs, "misspelled string, correct string")
    corrected_df = correct_spelling(
        train_df,
        create_local_df(spark, enumerate(expected), "id long, misspelled string"),
        "id",
    )
    assert {row.misspelled: row.corrected for row in corrected_df.collect()} == expected


def test_corrects_words_with_common_prefix_across_join_tiles(spark):
    # The words and their typos are synthetic.
    words = [f"international{a * 3}{b * 3}" for a, b in product("abcdef", repeat=2)]
    train_pairs = [("xnterxatioxal" + word[13:], word) for word in words] + [
        ("x" + word[1:], word) for word in words
    ]
    train_df = create_local_df(spark, train_pairs, "misspelled string, correct string")
    with patch.object(spelling, "tiled_join", partial(tiled_join, side=8)):
        corrected_df = correct_spelling(
            train_df, train_df.selectExpr("misspelled AS id", "misspelled"), "id"
        )
    assert {row.misspelled: row.corrected for row in corrected_df.collect()} == dict(
        train_pairs
    )
