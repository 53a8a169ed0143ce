"""Test token chunking against direct tokenizer output, and bin packing against exhaustive search."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkathlon.llm import queries
from sparkathlon.llm.bin_patterns import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from sparkathlon.llm.packing import assemble_sequences, pack_pieces
from sparkathlon.llm.tokenizing import tokenize_to_pieces
from tests.llm.corpora import prose, read_test_table, get_test_tables_dir, table
from tests.support import assert_same_rows

CAPACITY = 30
ITEMS = st.lists(st.integers(1, CAPACITY) | st.integers(6, 15), max_size=10)


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_chunks(
    rows: list[tuple], tokenizer_path: str, chunk_size: int
) -> list[tuple]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (
            doc_id,
            start // chunk_size,
            start,
            len(chunk := token_ids[start : start + chunk_size]),
            chunk.tobytes(),
        )
        for (doc_id, _), token_ids in zip(
            rows, (np.array([*encoding.ids, 0], "<u4") for encoding in encodings)
        )
        for start in range(0, len(token_ids), chunk_size)
    ]


@cache
def fewest_bins(items: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not items:
        return len(rooms)
    candidates = [
        (*rooms[:i], residual - items[0], *rooms[i + 1 :])
        for i, residual in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_bins(items[1:], tuple(sorted(residuals)))
        for residuals in candidates
        if min(residuals) >= 0
    )


@settings(deadline=None, max_examples=300)
@given(ITEMS)
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_patterns, remaining_counts = reduce_by_dominance(Counter(items), CAPACITY)
    remaining_items = tuple(sorted(Counter(remaining_counts).elements(), reverse=True))
    assert sum(pattern.bins for pattern in fixed_patterns) + fewest_bins(
        remaining_items
    ) == fewest_bins(tuple(sorted(items, reverse=True)))


@given(ITEMS, st.integers(1, 5))
def test_histogram_best_fit_matches_per_item_best_fit(items, copies):
    expected_residuals = []
    for item in sorted(items * copies, reverse=True):
        best_residual = min(
            (residual for residual in expected_residuals if residual >= item),
            default=None,
        )
        expected_residuals.append(
            (
                CAPACITY
                if best_residual is None
                else expected_residuals.pop(expected_residuals.index(best_residual))
            )
            - item
        )
    patterns = best_fit_decreasing(Counter(items * copies), CAPACITY)
    actual_residuals = [
        CAPACITY - sum(map(math.prod, runs))
        for runs, num_bins in patterns
        for _ in range(num_bins)
    ]
    assert sorted(actual_residuals) == sorted(expected_residuals)


def test_pattern_count_is_bounded_for_large_histogram():
    histogram = {length: 10**9 // (length + 50) for length in range(1, 2049)}
    packed_counts = Counter()
    for runs, num_bins in (patterns := pack_histogram(histogram, 2048)):
        assert sum(map(math.prod, runs)) <= 2048
        for length, count in runs:
            packed_counts[length] += count * num_bins
    assert packed_counts == histogram and len(patterns) < 3 * 2048


def test_packs_stored_documents_near_optimally(spark):
    packed_pdf = (
        queries.best_fit_packing(spark, get_test_tables_dir())
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    expected_rows = expected_chunks(
        list(read_test_table("documents")[["doc_id", "text"]].itertuples(index=False)),
        tokenizer_file(),
        2048,
    )
    assert_same_rows(
        packed_pdf.values[:, :5].tolist(),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_rows],
    )
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        packed_pdf.offset == end_offsets - packed_pdf.length
    ).all() and end_offsets.max() <= 2048
    assert packed_pdf.sequence_id.nunique() <= 1.005 * math.ceil(
        packed_pdf.length.sum() / 2048
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip_through_packed_sequences(spark, name):
    texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        "It's ΟΔΟΣ e ́é x\x1c\x0by<|endoftext|>z 😀",
        prose(1, 20_000),
    ]
    rows = [*enumerate(texts), *[(9, "the same row")] * 40, (None, "no id")]
    packed_df = pack_pieces(
        tokenize_to_pieces(table(spark, rows), tokenizer_file(name), 64), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual_chunks = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert_same_rows(actual_chunks, expected_chunks(rows, tokenizer_file(name), 64))
    assert sum(map(len, sequences.values())) == sum(
        len(chunk[4]) for chunk in actual_chunks
    )


def test_null_zero_and_oversized_lengths(spark):
    packed_df = pack_pieces(
        table(spark, [(None, 1), (0, 1), (5, 1)], "length int, offset int"), 10
    )
    assert_same_rows(
        packed_df.select("length", "sequence_id", "offset"),
        [(None, None, None), (0, None, None), (5, 0, 0)],
    )
    with pytest.raises(ValueError):
        pack_pieces(table(spark, [(11,)], "length int"), 10)


def test_empty_input(spark):
    assert queries.build_packing_manifest(table(spark, [])).collect() == []
