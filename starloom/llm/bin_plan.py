"""Bin packing on a histogram of item lengths.

Items of equal length are interchangeable, as are bins with the same contents, so the planner
assigns them in bulk. Running time and plan size depend on the capacity rather than the number of
items, and the packing is identical to placing the items one at a time.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns ``n_items`` equal-length items, starting at ``first_item``, to consecutive bins, ``per_bin`` each."""

    length: int
    first_item: int
    n_items: int
    first_bin: int
    per_bin: int
    first_offset: int


class _BinGroup(NamedTuple):
    """Consecutive bins with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign every item in a length-to-count histogram to a bin.

    A bin holds at most two items longer than a third of its capacity, so these are matched greedily:
    the longest remaining item is paired with the longest one that fits. The rest use best-fit
    decreasing: each goes into the fullest bin that can hold it, or into a new bin if none can.
    """
    plan = _Plan(histogram, capacity)
    lengths = sorted(length for length, count in histogram.items() if count)
    plan.match_large([length for length in lengths if 3 * length > capacity])
    for length in reversed(lengths):
        plan.best_fit(length)
    return plan.placements


class _Plan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = Counter(histogram)
        self._capacity = capacity
        self._n_bins = 0
        self._open: list[_BinGroup] = []

    def match_large(self, sorted_lengths: list[int]) -> None:
        while sorted_lengths:
            longest = sorted_lengths[-1]
            n_candidates = bisect_right(sorted_lengths, self._capacity - longest)
            contents = Counter(
                [longest, sorted_lengths[n_candidates - 1]]
                if n_candidates
                else [longest]
            )
            bins = self._new_bins(
                min(
                    self._left[length] // per_bin
                    for length, per_bin in contents.items()
                )
            )
            if not bins.count:
                # Only one item of this length remains, and it cannot be paired with itself.
                contents, bins = Counter(sorted_lengths[:-3:-1]), self._new_bins(1)
            for length, per_bin in contents.items():
                bins = self._put(length, per_bin, bins)
                if not self._left[length]:
                    sorted_lengths.remove(length)
            self._keep_open(bins)

    def best_fit(self, length: int) -> None:
        while remaining := self._left[length]:
            best_index = bisect_left(self._open, (length,))
            if best_index < len(self._open):
                bins = self._open.pop(best_index)
            else:
                bins = self._new_bins(-(-remaining // (self._capacity // length)))
            # A bin remains the best fit until it cannot hold another item of this length.
            per_bin = min(bins.gap // length, remaining)
            bins_used = min(bins.count, remaining // per_bin)
            self._keep_open(self._put(length, per_bin, bins._replace(count=bins_used)))
            self._keep_open(
                _BinGroup(bins.gap, bins.first + bins_used, bins.count - bins_used)
            )

    def _new_bins(self, count: int) -> _BinGroup:
        self._n_bins += count
        return _BinGroup(self._capacity, self._n_bins - count, count)

    def _put(self, length: int, per_bin: int, bins: _BinGroup) -> _BinGroup:
        n_placed = self._histogram[length] - self._left[length]
        n_items = per_bin * bins.count
        self.placements.append(
            Placement(
                length,
                n_placed,
                n_items,
                bins.first,
                per_bin,
                self._capacity - bins.gap,
            )
        )
        self._left[length] -= n_items
        return bins._replace(gap=bins.gap - per_bin * length)

    def _keep_open(self, bins: _BinGroup) -> None:
        if bins.gap and bins.count:
            insort(self._open, bins)
