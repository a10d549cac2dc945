"""Bin packing on a histogram of lengths: pair the large items, then best-fit the small ones.

Items of equal length are interchangeable, so bins are handled in runs with identical contents.
Each length adds at most a few runs, and a run holds fewer than sqrt(2 * capacity) distinct lengths.
The plan's size is therefore bounded by the capacity alone, regardless of the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``per_bin`` equal-length items to each of ``n_bins`` consecutive bins.

    The items start at ``offset`` within each bin, and are numbered from ``first_item`` among all
    items of that length.
    """

    length: int
    first_item: int
    first_bin: int
    n_bins: int
    per_bin: int
    offset: int


class _BinRun(NamedTuple):
    gap: int
    first_bin: int
    n_bins: int


class _BinPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._waiting = dict(histogram)
        self._open_runs: list[_BinRun] = []
        self._n_bins = 0

    def match(self, lengths: list[int]) -> None:
        """Repeatedly put the longest item in a new bin, paired with the longest item that fits."""
        while lengths := [length for length in lengths if self._waiting[length]]:
            longest = lengths[-1]
            n_remaining = self._waiting[lengths[-1]]
            n_candidates = bisect_right(
                lengths, self._capacity - longest, hi=len(lengths) - 1
            )
            if 2 * longest <= self._capacity and n_remaining > 1:
                run = self._fill(self._new_run(n_remaining // 2), longest, 2)
            elif n_candidates:
                paired_length = lengths[n_candidates - 1]
                run = self._new_run(min(n_remaining, self._waiting[paired_length]))
                run = self._fill(self._fill(run, longest, 1), paired_length, 1)
            else:
                run = self._fill(self._new_run(n_remaining), longest, 1)
            self._keep_open(run)

    def best_fit(self, length: int) -> None:
        """Place each item of ``length`` in the fullest bin that has room, or else in a new bin."""
        while n_remaining := self._waiting[length]:
            best_idx = bisect_left(self._open_runs, (length,))
            if best_idx < len(self._open_runs):
                gap, first_bin, n_bins = self._open_runs.pop(best_idx)
            else:
                gap, first_bin, n_bins = self._new_run(
                    max(1, n_remaining // (self._capacity // length))
                )
            per_bin = min(gap // length, n_remaining)
            n_used = min(n_bins, n_remaining // per_bin)
            self._keep_open(
                self._fill(_BinRun(gap, first_bin, n_used), length, per_bin)
            )
            self._keep_open(_BinRun(gap, first_bin + n_used, n_bins - n_used))

    def _new_run(self, n_bins: int) -> _BinRun:
        self._n_bins += n_bins
        return _BinRun(self._capacity, self._n_bins - n_bins, n_bins)

    def _fill(self, run: _BinRun, length: int, per_bin: int) -> _BinRun:
        n_placed = self._histogram[length] - self._waiting[length]
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(length, n_placed, run.first_bin, run.n_bins, per_bin, offset)
        )
        self._waiting[length] -= run.n_bins * per_bin
        return run._replace(gap=run.gap - length * per_bin)

    def _keep_open(self, run: _BinRun) -> None:
        if run.gap and run.n_bins:
            insort(self._open_runs, run)


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign all items of a length-to-count histogram to bins numbered from 0.

    Items larger than a third of the capacity fit at most two per bin and are paired greedily. The
    smaller ones then fill the remaining space using best-fit decreasing.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be between 1 and {capacity}.")
    planner = _BinPlanner(histogram, capacity)
    lengths = sorted(histogram)
    n_small = bisect_right(lengths, capacity // 3)
    planner.match(lengths[n_small:])
    for length in reversed(lengths[:n_small]):
        planner.best_fit(length)
    return planner.placements
