"""Test substring deduplication against a brute-force index of all word n-grams."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sparkathlon.llm import queries, substring_dedup
from sparkathlon.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import prose, read_test_table, get_test_tables_dir, table, words
from tests.support import assert_same_rows


def brute_force_dedup(rows: list[tuple], window: int) -> list[list[str]]:
    def get_ngrams(text: str | None) -> list[tuple]:
        tokens = words(text)
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in get_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    deduplicated = []
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        duplicate_indices = {
            start + offset for start in starts for offset in range(window)
        }
        deduplicated.append(
            [
                word
                for index, word in enumerate(words(text))
                if index not in duplicate_indices
            ]
        )
    return deduplicated


@given(
    st.lists(st.text("ab", max_size=12), max_size=4),
    st.text("abc", max_size=15),
    st.integers(0, 4),
)
def test_matching_statistics_use_only_earlier_documents(passages, text, doc_id):
    expected = [
        max(
            size
            for size in range(end + 1)
            if text[end - size : end] in " ".join(passages[:doc_id])
        )
        for end in range(1, len(text) + 1)
    ]
    assert (
        SuffixAutomaton.of(enumerate(passages)).matching_statistics(text, doc_id)
        == expected
    )


def test_query_matches_reference_on_stored_documents(spark):
    rows = list(
        read_test_table("documents")[["doc_id", "text"]].itertuples(index=False)
    )
    expected = [
        (
            doc_id,
            len(words(text)),
            len(words(text)) - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for (doc_id, text), retained in zip(rows, brute_force_dedup(rows, 50))
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(
        queries.substring_dedup(spark, get_test_tables_dir()).drop("removed_spans"),
        expected,
    )


def test_overlapping_repeats_and_edge_cases_across_replicated_shards(
    spark, no_broadcasts, monkeypatch
):
    # With a three-word vocabulary, the first document containing an anchor rarely contains the whole window.
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("xyz", k=rng.randint(5, 90))))
        for doc_id in range(-40, 80)
    ]
    long_text = prose(1, 30_000)
    rows += [
        (100, long_text),
        (101, f"start\t{long_text[5_000:120_000]}\x0bend"),
        (102, None),
        (103, ""),
        (104, " \n "),
    ]
    rows += [
        (None, long_text),
        rows[50],
        (rows[60][0], rows[3][1]),
        (105, "same " * 500),
        (106, "same " * 9),
    ]
    monkeypatch.setattr(substring_dedup, "TASK_WORDS", 300)
    input_df = table(spark, rows)
    result = substring_dedup.remove_repeated_spans(
        input_df, min_words=8, shard_words=400, broadcast_shards=2
    )
    assert result.columns == [*input_df.columns, "removed_spans", "n_removed"]
    actual = [
        (
            row.doc_id,
            " ".join(words(row.text)),
            row.text is None,
            row.n_removed,
            row.spans,
        )
        for row in result.collect()
    ]
    expected = [
        (
            doc_id,
            " ".join(retained),
            text is None,
            len(words(text)) - len(retained),
            "extra",
        )
        for (doc_id, text), retained in zip(rows, brute_force_dedup(rows, 8))
    ]
    assert_same_rows(actual, expected)


def test_span_removal_preserves_other_whitespace(spark):
    rows = [(1, "a b c d"), (2, " one\n\ntwo a  b\nc three\t b c ")]
    cleaned = (
        substring_dedup.remove_repeated_spans(table(spark, rows), min_words=3)
        .filter("doc_id = 2")
        .first()
    )
    assert (cleaned.text, cleaned.removed_spans) == (
        " one\n\ntwo three\t b c ",
        [(2, 5)],
    )


def test_accepts_empty_input_and_rejects_zero_min_words(spark):
    assert substring_dedup.remove_repeated_spans(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        substring_dedup.remove_repeated_spans(table(spark, []), min_words=0)
