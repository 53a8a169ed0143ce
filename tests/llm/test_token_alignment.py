"""Test token alignment against a byte-by-byte reference alignment of whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkathlon.llm import queries
from sparkathlon.llm.token_alignment import (
    align_tokenizers,
    parse_group_ids,
    label_groups,
    count_token_links,
)
from sparkathlon.operators.joins import BROADCAST_BYTES_KEY
from tests.llm.corpora import (
    prose,
    read_test_table,
    get_test_tables_dir,
    table,
    tokenizer_path,
)
from tests.support import assert_same_rows, settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  a  b ",
    "a▁b c",
    "<|endoftext|> <s> <0x41>",
    "ΟΔΟΣ 中文 😀\r\n\tfin.",
    "\x00�",
]
EDGE_CASE_ROWS = [*enumerate([*EDGE_CASE_TEXTS, prose(1, 20_000), "ab" * 3_000])]
EDGE_CASE_ROWS += [(20, "the same row")] * 3 + [(20, "not"), (None, "x")]


def files() -> list[str]:
    return [
        tokenizer_path(queries.BYTE_TOKENIZER_FILE),
        tokenizer_path(queries.PIECE_TOKENIZER_FILE),
    ]


def reference_alignment(texts: list[str | None]) -> list[tuple[list, list]]:
    """Return the aligned (a, b) token ID groups and the linked token ID pairs for each text."""
    tokenizer_a = Tokenizer.from_file(files()[0])
    tokenizer_b = SentencePieceProcessor(model_file=files()[1])
    tokenizer_a.encode_special_tokens = True
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    a_bytes = {
        token: bytes(
            ord(char) if ord(char) < 256 else remapped_bytes[ord(char) - 256]
            for char in entry
        )
        for entry, token in tokenizer_a.get_vocab().items()
    }
    b_bytes = {
        token: tokenizer_b.id_to_piece(token).replace("▁", " ").encode()
        for token in range(tokenizer_b.vocab_size())
    }
    b_bytes |= {
        tokenizer_b.piece_to_id(f"<0x{byte:02X}>"): bytes([byte]) for byte in range(256)
    }

    def align_text(text: str) -> tuple[list, list]:
        ids = tokenizer_a.encode(
            " " + text, add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        sides = [
            [bytes_by_id[token] for token in token_ids]
            for token_ids, bytes_by_id in zip(ids, (a_bytes, b_bytes))
        ]
        if any(b"".join(side) != (" " + text).encode() for side in sides):
            return [], []
        byte_to_token = [
            [index for index, token in enumerate(side) for _ in token] for side in sides
        ]
        links = list(dict.fromkeys(zip(*byte_to_token)))
        groups = []
        for link, previous_link in zip(links, [(-1, -1), *links]):
            advanced_sides = [
                side for side in (0, 1) if link[side] != previous_link[side]
            ]
            groups += [([], [])] * (len(advanced_sides) == 2)
            for side in advanced_sides:
                groups[-1][side].append(ids[side][link[side]])
        return groups, [(ids[0][a], ids[1][b]) for a, b in links]

    return [align_text(text or "") for text in texts]


def pair_counts(
    alignments: list[tuple[list, list]],
) -> dict[tuple[int, int], tuple[int, bool]]:
    counts = Counter(pair for _, links in alignments for pair in links)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    return {
        pair: (count, count == max_counts[pair[1]]) for pair, count in counts.items()
    }


def expected(rows: list[tuple]) -> list[tuple]:
    alignments = reference_alignment([text for _, text in rows])
    counts = pair_counts(alignments)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            *(sum(counts[pair][stat_index] for pair in links) for stat_index in (1, 0)),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for (doc_id, _), (groups, links) in zip(rows, alignments)
    ]


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_group_label_counts_preceding_shared_boundaries(a_ends, b_ends):
    sides = [sorted(ends | {61}) for ends in (a_ends, b_ends)]
    for ends, labels in zip(sides, label_groups(*map(np.array, sides))):
        assert labels.tolist() == list(
            accumulate((end in a_ends & b_ends for end in ends[:-1]), initial=0)
        )


def test_long_chain_of_overlapping_tokens_forms_one_group():
    labels = label_groups(
        np.arange(2, 10**6 + 1, 2), np.append(np.arange(1, 10**6, 2), 10**6)
    )
    assert not any(side.any() for side in labels)


def test_query_matches_reference_on_stored_documents(spark):
    rows = expected(
        list(read_test_table("documents")[["doc_id", "text"]].itertuples(index=False))
    )
    expected_rows = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in rows
    ]
    result = queries.tokenizer_alignment(spark, get_test_tables_dir())
    assert (
        result.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert_same_rows(result, expected_rows)


@pytest.mark.parametrize("broadcast_bytes", [2**24, 3_000, 0])
def test_aligns_edge_case_rows_at_any_broadcast_threshold(spark, broadcast_bytes):
    with settings(spark, {BROADCAST_BYTES_KEY: str(broadcast_bytes)}):
        assert_same_rows(
            align_tokenizers(table(spark, EDGE_CASE_ROWS), *files()),
            expected(EDGE_CASE_ROWS),
        )


def test_parsed_groups_and_link_counts_match_reference(spark):
    documents = table(spark, enumerate(EDGE_CASE_TEXTS))
    alignments = reference_alignment(EDGE_CASE_TEXTS)
    assert [bool(groups) for groups, _ in alignments[:5]] == [
        False,
        False,
        True,
        True,
        False,
    ]
    parsed_df = align_tokenizers(documents, *files()).select(
        "doc_id", parse_group_ids("groups")
    )
    assert [list(map(tuple, row[1])) for row in sorted(parsed_df.collect())] == [
        groups for groups, _ in alignments
    ]
    expected_rows = [pair + stats for pair, stats in pair_counts(alignments).items()]
    assert_same_rows(count_token_links(documents, *files()), expected_rows)


def test_handles_empty_input_and_null_text(spark):
    assert queries.compute_alignment_digests(table(spark, [])).collect() == []
    assert_same_rows(
        queries.compute_alignment_digests(table(spark, [(1, None)])),
        [(1, 0, 0, 0, 0, 0, 0, "")],
    )
