"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
import xxhash

from sparkathlon.llm import queries
from sparkathlon.llm.pigeonhole import (
    BitPartition,
    allocate_thresholds,
    group_bits,
    plan_search,
)
from sparkathlon.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from sparkathlon.operators.components import find_local_components
from tests.llm.corpora import prose, read_test_table, get_test_tables_dir, table, words
from tests.support import assert_same_rows


def reference_simhash(text: str | None) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingles = (
        [
            b" ".join(tokens[start : start + 4])
            for start in range(max(len(tokens) - 3, 1))
        ]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def min_label_per_component(fingerprints: np.ndarray, labels: np.ndarray) -> np.ndarray:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels


def test_query_matches_reference_on_stored_documents(spark):
    documents = read_test_table("documents")
    fingerprints = [reference_simhash(text) for text in documents.text]
    components = min_label_per_component(
        np.array(fingerprints, np.uint64), documents.doc_id.values
    ).tolist()
    expected = zip(
        documents.doc_id.tolist(),
        (f"{value:016x}" for value in fingerprints),
        components,
    )
    assert_same_rows(queries.simhash_near_dedup(spark, get_test_tables_dir()), expected)


UNEQUAL_BIT_PARTITIONS = [
    BitPartition(tuple(range(0, 64, 2)), 2),
    BitPartition(tuple(range(1, 64, 2)), 1),
]


@pytest.mark.parametrize(
    "plan", [None, UNEQUAL_BIT_PARTITIONS], ids=["planned", "unequal"]
)
def test_hamming_edges_preserve_connectivity_of_chains_and_dense_cluster(spark, plan):
    rng = np.random.default_rng(0)

    def random_mask(count: int, bits: int) -> int:
        return sum(2 ** int(bit) for bit in rng.choice(bits, count, replace=False))

    chain = np.bitwise_xor.accumulate(
        np.array(
            [random_mask(rng.choice([3, 4, 4, 5]), 64) for _ in range(400)], np.uint64
        )
    )
    cluster = np.array(
        [0xF0F0F0F0F0F0F0F0 ^ random_mask(3, 24) for _ in range(800)], np.uint64
    )
    values = np.unique(np.concatenate([chain, cluster]).view(np.int64))
    edges = find_hamming_edges(
        table(spark, zip(values.tolist()), "fingerprint long"), 4, plan, tile_size=32
    ).toPandas()
    roots = find_local_components(np.hstack([edges.values.T, [values, values]]))[1]
    assert (roots == min_label_per_component(values.view(np.uint64), values)).all()
    assert len(edges) < 10 * len(values)


def test_allocated_thresholds_minimize_cost_of_exact_search():
    costs = list(np.random.default_rng(0).exponential(size=(3, 5)).cumsum(axis=1))
    feasible = (
        thresholds
        for thresholds in product(range(-1, 5), repeat=3)
        if sum(thresholds) == 4 - 3 + 1
    )
    optimal = min(
        feasible,
        key=lambda thresholds: sum(
            part[t] for part, t in zip(costs, thresholds) if t >= 0
        ),
    )
    assert tuple(allocate_thresholds(costs, 4)[1]) == optimal


def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    corr = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4).astype(float)
    assert {frozenset(bit % 4 for bit in group) for group in group_bits(corr, 4)} == {
        frozenset([k]) for k in range(4)
    }
    values = np.random.default_rng(0).integers(2**47, size=20_000) << 16
    values[::2] |= 2**16 - 1
    plan = plan_search(table(spark, zip(values.tolist()), "fingerprint long"), 4)
    assert (
        sum(part.threshold + 1 for part in plan) == 5
        and len({part.threshold for part in plan}) > 1
    )
    assert all(not set(part.bits) <= set(range(16)) for part in plan)


def test_groups_edge_case_rows(spark, no_broadcasts):
    long_text = prose(1, 50_000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, None),
        (8, " \t"),
        (9, "Two WORDS"),
        (9, "Two WORDS"),
    ]
    rows += [(10, "two\nwords"), (11, "É"), (11, "é"), (None, "alone in its group")]
    groups = find_near_duplicate_groups(table(spark, rows)).collect()
    expected = zip(rows, [3, 3, 3, 7, 7, 9, 9, 9, 11, 11, None])
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups],
        [
            (doc_id, reference_simhash(text), component)
            for (doc_id, text), component in expected
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b"),
        (3, "A b"),
        (3, "A b"),
        (None, "a  b"),
        (7, None),
        (8, ""),
        (None, "alone"),
        (None, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(input_df := table(spark, rows))
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, "A b"), (7, None), (None, "alone")],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
