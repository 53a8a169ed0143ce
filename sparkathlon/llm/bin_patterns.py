"""Bin packing on a histogram of lengths: Martello and Toth's reduction (1990), then best-fit decreasing for the rest.

Items of equal length are interchangeable, so a packing is a list of patterns, each with a bin count. The running time
depends on the capacity rather than the number of items, so a corpus of any size can be packed as a single instance.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import chain, islice, repeat
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout shared by ``bins`` identical bins. ``runs`` lists each bin's items in order as (length, count) pairs."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that contain exactly the given number of items of each length."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


class _RemainingItems:
    """A multiset of the items not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def change(self, length: int, delta: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += delta
        if not self.counts[length]:
            self.lengths.pop(bisect_left(self.lengths, length))

    def largest(self, free_space: int, beside: int = 0) -> int:
        """Return the largest length that fits ``free_space``, excluding one item of length ``beside``, or 0 if none."""
        index = bisect_right(self.lengths, free_space)
        if index and self.lengths[index - 1] == beside and self.counts[beside] == 1:
            index -= 1
        return self.lengths[index - 1] if index else 0

    def fit_together(self, count: int, free_space: int, longer_than: int = 0) -> bool:
        """Return whether some ``count`` items, each longer than ``longer_than``, fit together in ``free_space``."""
        start = bisect_right(self.lengths, longer_than)
        copies = (
            repeat(length, min(self.counts[length], count))
            for length in self.lengths[start : start + count]
        )
        shortest = list(islice(chain.from_iterable(copies), count))
        return len(shortest) == count and sum(shortest) <= free_space


def _find_dominant_filling(
    remaining: _RemainingItems, free_space: int
) -> list[int] | None:
    """Return up to two items that dominate every other way to fill ``free_space``, or None if there is no such set.

    Filling A dominates filling B if B's items can be partitioned into groups that each fit in place of one item of A.
    Any packing that uses B can then be converted by swaps into one that uses A, without adding a bin.
    """
    first = remaining.largest(free_space)
    if not first:
        return []
    if first == free_space or not remaining.fit_together(2, free_space):
        return [first]
    if remaining.fit_together(3, free_space):
        return None
    if second := remaining.largest(free_space - first, beside=first):
        return (
            None
            if remaining.fit_together(2, free_space, longer_than=second)
            else [first, second]
        )
    short_lengths = remaining.lengths[
        : bisect_right(remaining.lengths, free_space // 2)
    ]
    return (
        None
        if any(
            x + remaining.largest(free_space - x, beside=x) > first
            for x in short_lengths
        )
        else [first]
    )


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return bins of up to three items that belong to some optimal packing, and a histogram of the remaining items.

    A dominant filling stays dominant as items are removed, so each is applied as often as the remaining items allow.
    """
    remaining = _RemainingItems(histogram)
    fixed_patterns = []
    while True:
        previous_count = len(fixed_patterns)
        for length in remaining.lengths[::-1]:
            while remaining.counts[length]:
                remaining.change(length, -1)
                filling = _find_dominant_filling(remaining, capacity - length)
                remaining.change(length, 1)
                if filling is None:
                    break
                runs = Counter([length, *filling])
                num_bins = min(
                    remaining.counts[item_length] // count
                    for item_length, count in runs.items()
                )
                for item_length, count in runs.items():
                    remaining.change(item_length, -num_bins * count)
                fixed_patterns.append(PackingPattern(tuple(runs.items()), num_bins))
        if len(fixed_patterns) == previous_count:
            return fixed_patterns, dict(+remaining.counts)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each item, longest first, to the fullest bin it fits in. Identical bins are filled in bulk."""
    open_bins: list[tuple[int, PackingPattern]] = []
    for length, num_items in sorted(histogram.items(), reverse=True):
        while num_items:
            index = bisect_left(open_bins, (length,))
            free_space, (runs, num_bins) = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (capacity, PackingPattern((), num_items))
            )
            # The chosen bin remains the best fit until no more items of this length fit in it.
            items_per_bin = min(free_space // length, num_items)
            num_filled = min(num_bins, num_items // items_per_bin)
            insort(
                open_bins,
                (
                    free_space - items_per_bin * length,
                    PackingPattern((*runs, (length, items_per_bin)), num_filled),
                ),
            )
            if runs and num_filled < num_bins:
                insort(
                    open_bins, (free_space, PackingPattern(runs, num_bins - num_filled))
                )
            num_items -= num_filled * items_per_bin
    return [pattern for _, pattern in open_bins]
