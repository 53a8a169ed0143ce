"""Planning of Hamming distance search on 64-bit fingerprints by the generalized pigeonhole principle (Qin et al., 2018).

The bits are split into ``m`` partitions, each with a threshold of at least -1, and the thresholds sum to
``distance - m + 1``. Two fingerprints within ``distance`` must be within the threshold in at least one partition, since
otherwise they would differ in at least ``distance + 1`` bits. Every plan is therefore exact; the statistics collected
here only reduce its cost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkathlon.operators.batches import add_parts, reduce_batches

FINGERPRINT_BITS = 64
# Distance distributions are exact within each piece of a partition; the pieces are assumed to be independent.
PIECE_BITS = 8
# Each probe shuffles one row, which costs as much as verifying this many candidates.
PROBE_COST = 10


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions and the maximum Hamming distance a candidate may have on them."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        """The partition's bitmask as a signed 64-bit integer."""
        return _to_signed_mask(self.bits)

    @property
    def flips(self) -> list[int]:
        """All XOR masks that flip up to ``threshold`` of the partition's bits, as signed 64-bit integers."""
        return [
            _to_signed_mask(bits)
            for num_flips in range(self.threshold + 1)
            for bits in combinations(self.bits, num_flips)
        ]


def _to_signed_mask(bits: tuple[int, ...]) -> int:
    return sum(-(2**bit) if bit == FINGERPRINT_BITS - 1 else 2**bit for bit in bits)


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    as_bytes = (
        batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
    )
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def plan_search(fingerprints: DataFrame, distance: int) -> list[BitPartition]:
    """Choose the bit partitions to probe, minimizing estimated cost for a table of distinct ``fingerprint`` values."""
    fingerprints = fingerprints.select("fingerprint")

    def compute_moments(batch: pa.RecordBatch) -> tuple:
        bits = _unpack_bits(batch).astype(np.float64)
        return len(bits), bits.T @ bits

    count, gram_matrix = reduce_batches(fingerprints, compute_moments, add_parts) or (
        0,
        None,
    )
    if count < 2:
        return [BitPartition(tuple(range(FINGERPRINT_BITS)), 0)]
    means = np.diag(gram_matrix) / count
    covariance = gram_matrix / count - np.outer(means, means)
    std_devs = np.sqrt(np.diag(covariance)) + 1e-9
    correlation = covariance / np.outer(std_devs, std_devs)
    groupings = [
        group_bits(correlation, num_partitions)
        for num_partitions in range(1, min(distance + 2, FINGERPRINT_BITS) + 1)
    ]
    pieces = sorted(
        {
            piece
            for grouping in groupings
            for bits in grouping
            for piece in _pieces(bits)
        }
    )

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        bits = _unpack_bits(batch)
        values = (
            np.packbits(bits[:, piece], axis=1, bitorder="little")[:, 0]
            for piece in pieces
        )
        return np.stack(
            [np.bincount(column, minlength=2**PIECE_BITS) for column in values]
        )

    frequencies = dict(
        zip(pieces, reduce_batches(fingerprints, compute_histograms, np.add) / count)
    )
    plans = []
    for grouping in groupings:
        cost, thresholds = allocate_thresholds(
            [_estimate_costs(bits, frequencies, count, distance) for bits in grouping],
            distance,
        )
        plans.append(
            (
                cost,
                [
                    BitPartition(*partition)
                    for partition in zip(grouping, thresholds)
                    if partition[1] >= 0
                ],
            )
        )
    return min(plans, key=lambda plan: plan[0])[1]


def group_bits(correlation: np.ndarray, num_partitions: int) -> list[tuple[int, ...]]:
    """Split the bits into nearly equal partitions, greedily adding the unassigned bit most correlated with each.

    This concentrates redundant bits in a few partitions, which can then be given low thresholds or skipped.
    """
    abs_correlation = np.abs(correlation - np.diag(np.diag(correlation)))
    unassigned = list(range(len(abs_correlation)))
    groups = []
    for remaining in range(num_partitions, 0, -1):
        size = len(unassigned) // remaining
        group = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(
    costs: list[np.ndarray], distance: int
) -> tuple[float, list[int]]:
    """Return the minimum total cost and the thresholds that achieve it.

    ``costs[partition][t]`` is the cost of threshold ``t``, and threshold -1 costs nothing. Dynamic programming
    distributes ``distance + 1`` units across the partitions; each threshold is the partition's units minus one.
    """
    best = {0: (0.0, [])}
    for partition_costs in costs:
        cost_by_units = [0.0, *partition_costs]
        best = {
            total_units: min(
                (
                    cost + cost_by_units[total_units - prev_units],
                    [*thresholds, total_units - prev_units - 1],
                )
                for prev_units, (cost, thresholds) in best.items()
                if prev_units <= total_units
            )
            for total_units in range(distance + 2)
        }
    return best[distance + 1]


def _pieces(bits: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [
        bits[start : start + PIECE_BITS] for start in range(0, len(bits), PIECE_BITS)
    ]


def _estimate_costs(
    bits: tuple[int, ...],
    frequencies: dict[tuple[int, ...], np.ndarray],
    count: int,
    distance: int,
) -> np.ndarray:
    """Estimate a partition's probe and verification cost per fingerprint, for each threshold up to ``distance``."""
    values = np.arange(2**PIECE_BITS)
    hamming_distances = np.bitwise_count(values[:, None] ^ values).ravel()
    distance_pmfs = [
        np.bincount(
            hamming_distances, np.outer(frequencies[piece], frequencies[piece]).ravel()
        )
        for piece in _pieces(bits)
    ]
    candidates = (
        count
        * np.pad(reduce(np.convolve, distance_pmfs), (0, distance))[: distance + 1]
    )
    probes = np.array(
        [math.comb(len(bits), num_flips) for num_flips in range(distance + 1)], float
    )
    return np.cumsum(candidates + PROBE_COST * probes)
