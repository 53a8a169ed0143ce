"""Test prefix hashes against direct string comparisons."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkathlon.llm.fingerprints import (
    PrefixHashes,
    common_prefix_length,
    spans_equal,
    with_fingerprints,
)
from tests.llm.corpora import prose, table
from tests.support import assert_same_rows

TEXTS = st.text("ab\x00\U0010ffff", max_size=12)


def likeness(left: str, right: str) -> float:
    common_length = len(commonprefix([left, right])) + len(
        commonprefix([left[::-1], right[::-1]])
    )
    return (
        min(common_length, len(left), len(right)) / max(len(left), len(right))
        if left or right
        else 1.0
    )


@settings(deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS, TEXTS, TEXTS), min_size=1, max_size=5))
def test_extensions_and_digests_match_string_comparison(cases):
    left_texts = [a + b for a, b, _, _ in cases]
    right_texts = [c + d for _, _, c, d in cases]
    left = PrefixHashes(pa.array(left_texts))
    right = PrefixHashes(pa.array(right_texts))
    left_starts, right_starts = np.array([(len(a), len(c)) for a, _, c, _ in cases]).T
    expected_extensions = [len(commonprefix([b, d])) for _, b, _, d in cases]
    assert (
        left.extension(left_starts, right, right_starts).tolist() == expected_extensions
    )
    assert left.likeness(right).tolist() == list(map(likeness, left_texts, right_texts))
    texts = left_texts + right_texts
    digests = left.digests() + right.digests()
    assert len(set(texts)) == len(set(digests)) == len(set(zip(texts, digests)))


def test_edge_case_and_long_texts(spark):
    long_text = prose(1, 150_000)
    pairs = [
        (long_text, long_text[:400_000] + "#" + long_text[400_001:]),
        (long_text, long_text),
        (None, ""),
        ("", "x"),
        *[("aa", "aaa")] * 2,
    ]
    rows = with_fingerprints(
        table(spark, pairs, "text string, other string"), {"other": "other"}
    ).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        assert (
            row.near_other == likeness(row.text or "", row.other)
            and row.found == "extra"
        )
        assert (row.fingerprint == row.other_fingerprint) == (
            (row.text or "") == row.other
        )
    assert with_fingerprints(table(spark, [])).collect() == []


def test_span_equality_and_common_prefix_length_columns(spark):
    cases = [
        (1, 2, 3, True, 3),
        (1, 2, 4, False, 3),
        (0, 0, 0, True, 0),
        (9, 0, 1, False, 0),
        (-1, 2, 1, False, 0),
    ]
    cases += [(None, 2, 1, None, None)]
    input_df = table(
        spark,
        [("xé😀cd", "yyé😀c", *case[:3]) for case in cases],
        "a string, b string, i int, j int, n int",
    )
    result_df = input_df.select(
        "i",
        "j",
        "n",
        spans_equal(*"aibjn").alias("same"),
        common_prefix_length(*"aibj"),
    )
    assert_same_rows(result_df, cases)
