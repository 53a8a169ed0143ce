"""Test collocation mining against brute-force n-gram counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from sparkathlon.llm import collocations, queries
from sparkathlon.llm.collocations import frequent_phrases, mine_collocations
from sparkathlon.runtime import create_local_df
from tests.llm.corpora import prose, read_test_table, get_test_tables_dir, table
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def count_phrases(
    rows: list[tuple], min_count: int, max_words: int = 5
) -> dict[str, dict[tuple, int]]:
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            spans = (
                (start, start + size)
                for start in range(len(words))
                for size in range(max_words + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(
                words[start:end] for start, end in spans if end <= len(words)
            )
    return {
        lang: {words: n for words, n in counts.items() if n >= min_count}
        for lang, counts in counts_by_lang.items()
    }


def expected(
    rows: list[tuple], min_count: int, top_k: int, covered_percent: int = 100
) -> list[tuple]:
    result = []
    for lang, counts in count_phrases(rows, min_count).items():
        subphrase_pairs = (
            (phrase, phrase[i:j])
            for phrase in counts
            for i in range(len(phrase))
            for j in range(i + 2, len(phrase) + 1)
        )
        covered = {
            subphrase
            for phrase, subphrase in subphrase_pairs
            if subphrase != phrase
            and 100 * counts[phrase] >= covered_percent * counts[subphrase]
        }
        scored = []
        for words in (
            words for words in counts if len(words) > 1 and words not in covered
        ):
            splits = (
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            )
            score, k, *split_counts = min(
                (1000 * counts[words] * counts[()] // (x * y), k, x, y)
                for k, x, y in splits
            )
            scored.append(
                (" ".join(words), counts[words], *split_counts, counts[()], score, k)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        ]
    return result


def make_edge_case_rows() -> list[tuple]:
    # Generate texts from a small vocabulary so that phrases repeat, overlap and tie.
    rng = random.Random(3)
    vocabulary = ["a", "A", "b", "É", "é", "😀", "\uffff", "c\xa0d", "x\x1cy"]
    separators = [*" " * 12, "\t", "  ", *".,;:!?\n\x0b\r"]
    texts = [
        "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(60)
        ).strip()
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        " . ",
        "la " * 500,
        "new york" + " new York" * 3,
        prose(1, 20_000),
    ]
    rows = [
        (doc_id, text, ["en", "", None, "und"][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    rows += [(99, "one and the same row", "en")] * 4 + [
        (99, "one and the same row", "de")
    ] * 3
    return [
        *rows,
        (None, "no id here", "fr"),
        (None, "No id, no id", "fr"),
        (100, "alone", "es"),
    ]


def test_stored_documents_match_reference(spark):
    expected_rows = expected(
        list(
            read_test_table("documents")[["doc_id", "text", "lang"]].itertuples(
                index=False
            )
        ),
        100,
        2_000,
    )
    result_df = queries.phrase_collocations(spark, get_test_tables_dir())
    assert (
        expected_rows
        and result_df.columns[:8] == "lang rank phrase a l r n score".split()
    )
    assert_same_rows(result_df, expected_rows)


def test_edge_case_rows_with_ties_at_top_k_cutoff(spark):
    assert_same_rows(
        mine_collocations(
            table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA), 3, top=40
        ),
        expected(make_edge_case_rows(), 3, 40),
    )


def test_matches_reference_without_broadcast_joins(spark, no_broadcasts):
    result_df = mine_collocations(
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA), 2, covered_percent=60
    )
    assert_same_rows(result_df, expected(make_edge_case_rows(), 2, 2_000, 60))


@pytest.mark.parametrize(("bits", "max_words"), [(3, 2), (11, 4)])
def test_hash_collisions_do_not_affect_counts(spark, bits, max_words):
    counts_by_lang = count_phrases(make_edge_case_rows(), 4, max_words)
    expected_rows = [
        (lang, " ".join(words), len(words), n)
        for lang, counts in counts_by_lang.items()
        for words, n in counts.items()
    ]
    assert_same_rows(
        frequent_phrases(
            table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA), 4, max_words, bits
        ),
        expected_rows,
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**13 + 1
    left_count = 3 * 10**13 + 3
    right_count = 10**14 + 1
    total_words = 3 * 10**14 + 2
    counts = [
        ("en", "", 0, total_words),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
        ("en", "x y", 2, phrase_count),
    ]
    phrases_df = create_local_df(
        spark, counts, "lang string, phrase string, words int, count long"
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: phrases_df)
    assert_same_rows(
        mine_collocations(phrases_df),
        [("en", 1, "x y", phrase_count, left_count, right_count, total_words, 999, 1)],
    )


def test_empty_input(spark):
    assert mine_collocations(table(spark, [], DOCUMENTS_SCHEMA)).collect() == []
