"""Test integer-encoded unigram and bigram counting against explicit string bigrams."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from sparkathlon.functions.text import append_bigrams, word_tokens
from sparkathlon.operators import tfidf
from sparkathlon.operators.tfidf import TfidfResult
from sparkathlon.runtime import create_local_df
from tests.support import assert_same_rows


def make_documents_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


@pytest.fixture(scope="module")
def texts():
    """Generate synthetic Zipf-distributed texts with a few common words and many rare ones."""
    rng = np.random.default_rng(0)
    return [
        " ".join(f"é{word}" for word in rng.zipf(1.4, size))
        for size in rng.integers(0, 30, 200)
    ]


@pytest.mark.parametrize("size", [25, 1_500])
def test_tfidf_weights_match_string_bigrams(spark, texts, size):
    documents_df = make_documents_df(spark, [*texts, None, "", "?"])
    tokens = word_tokens("text")
    actual = TfidfResult.of(
        documents_df, tokens, size, ["doc_id"], "doc_id % 3 > 0", with_pairs=True
    )
    expected = TfidfResult.of(
        documents_df, append_bigrams(tokens), size, ["doc_id"], "doc_id % 3 > 0"
    )
    assert (
        actual.vocabulary == expected.vocabulary
        and actual.rows.count() == len(texts) + 3
    )
    assert_same_rows(actual.per_term(), expected.per_term().collect())


def test_bigrams_with_rare_words_are_pruned(spark, texts, monkeypatch):
    monkeypatch.setattr(
        tfidf, "top_terms", lambda *_: pytest.fail("all pairs were counted")
    )
    counts = Counter(
        term
        for text in texts
        for term in [*text.split(), *map(" ".join, pairwise(text.split()))]
    )
    expected = sorted(counts, key=lambda term: (-counts[term], term))[:25]
    assert (
        tfidf.top_unigrams_and_bigrams(make_documents_df(spark, texts), "text", 25)
        == expected
    )


def test_vocabulary_tie_break_keeps_bigram_without_its_second_word(spark):
    documents_df = make_documents_df(spark, ["aa zz", "bb", "cc"])
    result_df = TfidfResult.of(
        documents_df, word_tokens("text"), 2, ["doc_id"], with_pairs=True
    ).per_term()
    assert_same_rows(result_df, [(0, "aa", 1, 0.5**0.5), (0, "aa zz", 1, 0.5**0.5)])


@pytest.mark.parametrize("wordless", [[], [None, "", "?"]])
def test_texts_without_tokens_have_no_terms(spark, wordless):
    result = TfidfResult.of(
        make_documents_df(spark, wordless),
        word_tokens("text"),
        5,
        ["doc_id"],
        with_pairs=True,
    )
    assert result.rows.count() == len(wordless) and result.per_term().isEmpty()
