"""Sequence packing by non-negative least squares on the histogram of lengths (Krell et al., 2021).

A *combination* is a small multiset of lengths that fills the context window exactly. The repeat count of each
combination is fitted so that the total usage of each length matches the histogram. The cost depends on the window
size, not on the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

from sparkathlon.llm.bin_patterns import PackingPattern
from sparkathlon.llm.words import concat_ranges

MAX_PACKING_DEPTH = 3
MAX_COMBINATIONS = 2**24
MAX_ACTIVE_SET_STEPS = 60
DESCENT_STEPS = 200
# The fit has converged when no combination's gain (negative gradient) exceeds this, in units of full-weight pieces.
TOLERANCE = 0.01


def enumerate_combinations(
    lengths: np.ndarray, window: int, depth: int = MAX_PACKING_DEPTH
) -> np.ndarray:
    """Return every combination of up to ``depth`` lengths that fills the window exactly.

    ``lengths`` must be in ascending order. Each output row is in descending order and padded with zeros.
    """
    candidates = np.append(0, lengths)
    rows = np.zeros((1, 0), np.int64)
    for slots_left in range(depth, 0, -1):
        remaining = window - rows.sum(axis=1)
        max_length = np.minimum(remaining, rows.min(axis=1, initial=window))
        starts = np.searchsorted(candidates, -(-remaining // slots_left))
        counts = np.maximum(
            np.searchsorted(candidates, max_length, side="right") - starts, 0
        )
        if counts.sum() > MAX_COMBINATIONS:
            raise ValueError(
                f"a window of {window} has too many combinations of {depth} lengths; lower the depth"
            )
        rows = np.column_stack(
            [np.repeat(rows, counts, axis=0), candidates[concat_ranges(starts, counts)]]
        )
    return rows


def _count_length_usage(
    member_lengths: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, num_bins) for lengths in member_lengths)


def _run_projected_gradient(
    member_lengths: np.ndarray,
    repeats: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Refine the repeat counts of a fixed set of combinations by projected gradient descent with momentum restarts."""
    curvatures = (
        weights
        * _count_length_usage(member_lengths, np.ones_like(repeats), len(counts))
    )[member_lengths].sum(axis=0)
    lookahead, momentum_steps = repeats, 0
    for _ in range(DESCENT_STEPS):
        gains = (
            weights
            * (counts - _count_length_usage(member_lengths, lookahead, len(counts)))
        )[member_lengths].sum(axis=0)
        updated = np.maximum(lookahead + gains / curvatures, 0)
        momentum_steps = (
            momentum_steps + 1
            if ((updated - lookahead) * curvatures * (updated - repeats)).sum() > 0
            else 0
        )
        lookahead = updated + momentum_steps / (momentum_steps + 3) * (
            updated - repeats
        )
        repeats = updated
    return repeats


def fit_repeat_counts(
    combinations: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the weighted squared error against the per-length ``counts``.

    Uses an active-set method: the combinations with the highest gain enter the set, at most one per longest length,
    and those that drop to zero leave it. This keeps the solution sparse, so little is lost by rounding it.
    """
    member_lengths = np.ascontiguousarray(combinations.T)
    repeats = np.zeros(len(combinations))
    group_starts = np.flatnonzero(np.diff(member_lengths[0], prepend=-1))
    for _ in range(MAX_ACTIVE_SET_STEPS if len(repeats) else 0):
        active = np.flatnonzero(repeats)
        gains = (
            weights
            * (
                counts
                - _count_length_usage(
                    member_lengths[:, active], repeats[active], len(counts)
                )
            )
        )[member_lengths].sum(axis=0)
        if max(gains.max(), -gains[active].min(initial=0)) < TOLERANCE:
            break
        group_max = np.repeat(
            np.maximum.reduceat(gains, group_starts),
            np.diff(group_starts, append=len(gains)),
        )
        entering = np.flatnonzero((gains == group_max) & (gains > gains.max() / 2))
        active = np.union1d(
            active, entering[np.diff(member_lengths[0, entering], prepend=-1) != 0]
        )
        repeats[active] = _run_projected_gradient(
            member_lengths[:, active], repeats[active], counts, weights
        )
    return repeats


def solve_length_mixture(
    histogram: Mapping[int, int], window: int, depth: int = MAX_PACKING_DEPTH
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return packing patterns that fill the window exactly, and the histogram of the leftover pieces.

    No length is used more often than it occurs in the histogram. Residuals are weighted by length, since short pieces
    are easy to pack afterwards. Repeat counts are rounded down, then rounded up where enough pieces remain, largest
    fractional part first.
    """
    if any(not 0 < length <= window for length in histogram):
        raise ValueError(f"lengths must be from 1 to {window}")
    available = +Counter(histogram)
    counts = np.array([available[length] for length in range(window + 1)], float)
    combinations = enumerate_combinations(np.flatnonzero(counts), window, depth)
    repeats = fit_repeat_counts(combinations, counts, np.arange(window + 1) / window)
    active = np.flatnonzero(repeats)[::-1]
    requests = [(index, int(repeats[index])) for index in active]
    requests += [
        (index, 1)
        for index in active[np.argsort(-(repeats[active] % 1), kind="stable")]
    ]
    allocated = Counter()
    for index, num_requested in requests:
        runs = tuple(Counter(filter(None, combinations[index].tolist())).items())
        num_windows = min(
            num_requested,
            *(available[length] // per_window for length, per_window in runs),
        )
        available.subtract(
            {length: num_windows * per_window for length, per_window in runs}
        )
        allocated[runs] += num_windows
    return [PackingPattern(*entry) for entry in (+allocated).items()], dict(+available)
