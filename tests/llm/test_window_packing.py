"""Test the least-squares fit against exhaustive search, and packed sequences against the tokenizer's output."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkathlon.llm import queries
from sparkathlon.llm.length_mixtures import (
    enumerate_combinations,
    fit_repeat_counts,
    solve_length_mixture,
)
from sparkathlon.llm.packing import assemble_sequences
from sparkathlon.llm.window_packing import pack_windows, plan_slots
from tests.llm.corpora import (
    prose,
    read_test_table,
    get_test_tables_dir,
    table,
    tokenizer_path,
)

WINDOW = 9
HISTOGRAMS = st.dictionaries(st.integers(1, WINDOW), st.integers(1, 40))


def encode_texts(texts: dict) -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER_FILE))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


def check_contiguous_and_get_sizes(
    chunks: pd.DataFrame, group_col: str, offset_col: str
) -> pd.Series:
    chunks = chunks.sort_values([group_col, offset_col])
    assert (chunks.length > 0).all() and (
        chunks[offset_col] == chunks.groupby(group_col).length.cumsum() - chunks.length
    ).all()
    return chunks.groupby(group_col).length.sum()


@given(st.sets(st.integers(1, 20)), st.integers(1, 4))
def test_enumerates_each_exact_fit_combination_once(lengths, depth):
    expected = [
        row[::-1]
        for row in combinations_with_replacement([0, *sorted(lengths)], depth)
        if sum(row) == 20
    ]
    assert sorted(
        map(tuple, enumerate_combinations(np.array(sorted(lengths), int), 20, depth))
    ) == sorted(expected)


@settings(deadline=None, max_examples=40)
@given(HISTOGRAMS)
def test_fit_loss_matches_exhaustive_search(histogram):
    counts = np.array([histogram.get(length, 0) for length in range(WINDOW + 1)], float)
    sqrt_weights = np.sqrt(np.arange(WINDOW + 1) / WINDOW)
    rows = enumerate_combinations(np.flatnonzero(counts), WINDOW)
    matrix = sqrt_weights[:, None] * (rows == np.arange(WINDOW + 1)[:, None, None]).sum(
        axis=2
    )
    best_loss = ((sqrt_weights * counts) ** 2).sum()
    for support in (
        subset
        for size in range(1, len(rows) + 1)
        for subset in combinations(range(len(rows)), size)
    ):
        repeats = np.linalg.lstsq(matrix[:, support], sqrt_weights * counts)[0]
        if (repeats >= 0).all():
            best_loss = min(
                best_loss,
                ((matrix[:, support] @ repeats - sqrt_weights * counts) ** 2).sum(),
            )
    repeats = fit_repeat_counts(rows, counts, sqrt_weights**2)
    assert (repeats >= 0).all() and (
        (matrix @ repeats - sqrt_weights * counts) ** 2
    ).sum() <= best_loss + 0.05


@given(HISTOGRAMS, st.booleans())
def test_slots_have_no_overlaps_or_gaps(histogram, cut_residuals):
    slots = plan_slots(histogram, WINDOW, cut_residuals=cut_residuals)
    assert {length: runs[-1][1] for length, runs in slots.items()} == histogram
    spans = sorted(
        (position + index // per_window * WINDOW + index % per_window * length, length)
        for length, runs in slots.items()
        for first, end, position, per_window in runs
        for index in range(end - first)
    )
    for (start, length), previous in zip(spans, [(0, 0), *spans]):
        assert start == sum(previous) or (
            not cut_residuals and start == math.ceil(sum(previous) / WINDOW) * WINDOW
        )
        assert cut_residuals or start % WINDOW + length <= WINDOW


def test_fit_leaves_small_residual_on_large_histogram():
    histogram = {
        length: int(10**9 * math.exp(-length / 1_500)) for length in range(1, 2049)
    }
    patterns, residual = solve_length_mixture(histogram, 2048)
    packed = Counter(residual)
    for runs, num_windows in patterns:
        assert (
            sum(map(math.prod, runs)) == 2048
            and sum(per_window for _, per_window in runs) <= 3
        )
        packed.update({length: per_window * num_windows for length, per_window in runs})
    assert packed == histogram
    assert sum(map(math.prod, residual.items())) < 0.005 * sum(
        map(math.prod, histogram.items())
    )


def test_query_packs_stored_documents_into_contiguous_sequences(spark):
    manifest = queries.least_squares_packing(spark, get_test_tables_dir()).toPandas()
    ids = encode_texts(read_test_table("documents").set_index("doc_id").text.to_dict())
    assert (
        list(manifest)
        == "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    )
    assert check_contiguous_and_get_sizes(manifest, "doc_id", "start").to_dict() == {
        doc_id: len(tokens) for doc_id, tokens in ids.items()
    }
    for row in manifest.itertuples():
        tokens = ids[row.doc_id]
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(tokens[row.start : row.start + row.length]),
            len(tokens),
        )
    sizes = check_contiguous_and_get_sizes(manifest, "sequence_id", "offset")
    assert (
        sizes.index.tolist() == list(range(len(sizes)))
        and (sizes.iloc[:-1] == 2048).all()
        and sizes.max() == 2048
    )
    assert len(manifest) < 1.05 * sum(
        math.ceil(len(tokens) / 2048) for tokens in ids.values()
    )


@pytest.mark.parametrize("cut_residuals", [True, False])
def test_edge_case_texts_round_trip_through_packing(spark, cut_residuals):
    texts = [
        None,
        "",
        " \n",
        " a" * 63,
        " a" * 64,
        "It's ΟΔΟΣ x\x1c\x0by <|endoftext|>z 😀",
        prose(1, 20_000),
    ]
    rows = [*enumerate(texts), *[(9, "the same row, " * 6)] * 40, (None, "no id")]
    path = tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    packed_df = pack_windows(
        table(spark, rows), path, 1, window=64, cut_residuals=cut_residuals
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    ids = encode_texts(dict(rows))
    actual = Counter(
        (row.doc_id, row.start + index, sequences[row.sequence_id][row.offset + index])
        for row in chunks
        for index in range(row.length)
    )
    assert actual == Counter(
        (doc_id, *token) for doc_id, _ in rows for token in enumerate(ids[doc_id])
    )
    assert (
        actual.total() == sum(map(len, sequences.values()))
        and max(map(len, sequences.values())) == 64
    )
    assert (
        any(row.start % 64 for row in chunks)
        == (len(sequences) == math.ceil(actual.total() / 64))
        == cut_residuals
    )
    repacked_df = pack_windows(
        table(spark, rows[::-1]).repartition(5),
        path,
        1,
        window=64,
        cut_residuals=cut_residuals,
    )
    assert Counter(repacked_df.collect()) == Counter(chunks)


def test_empty_input_returns_no_rows(spark):
    assert queries.build_window_manifest(table(spark, [])).collect() == []
