"""Bin packing on a histogram of lengths: dominance reduction, then best fit decreasing.

Items of the same length are interchangeable, so each decision is applied to all matching bins at
once. Time and memory depend on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BinPattern:
    """Bin ``contents`` as (length, item count) pairs, and the number of ``bins`` packed that way."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: np.ndarray) -> list[BinPattern]:
    """Pack ``counts[n]`` items of each length n >= 1 into bins of capacity ``len(counts) - 1``."""
    fixed, remainder = reduce_by_dominance(counts)
    return fixed + best_fit_decreasing(remainder)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Fix the bins guaranteed to appear in some optimal packing (Martello and Toth, 1990).

    A set of items dominates another if the other can be partitioned into subsets that each fit in
    place of one of its items. A set that dominates all others containing the same item is fixed,
    which shrinks the problem and may make further sets dominant. Returns the fixed patterns and
    the remaining item counts.
    """
    counts = counts.copy()
    fixed = []
    prev_num_fixed = -1
    while prev_num_fixed < len(fixed):
        prev_num_fixed = len(fixed)
        for length in np.flatnonzero(counts)[::-1]:
            while (
                counts[length]
                and (others := _find_dominant_items(counts, length)) is not None
            ):
                lengths, per_bin = np.unique([length, *others], return_counts=True)
                # Removing items adds no alternatives, so the set dominates until its items run out.
                num_bins = int((counts[lengths] // per_bin).min())
                counts[lengths] -= num_bins * per_bin
                fixed.append(
                    BinPattern(
                        tuple(zip(lengths.tolist(), per_bin.tolist()))[::-1], num_bins
                    )
                )
    return fixed, counts


def _find_dominant_items(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return up to two item lengths that form a dominant set with a ``length`` item, or None."""
    residual = len(counts) - 1 - length
    other_counts = counts[: residual + 1] - (np.arange(residual + 1) == length)
    if other_counts[residual]:
        return (residual,)
    # The checks below never need more than three items of the same length.
    feasible = np.repeat(np.arange(residual + 1), np.minimum(other_counts, 3))
    if len(feasible) < 2 or feasible[:2].sum() > residual:
        return tuple(feasible[-1:])
    if len(feasible) > 2 and feasible[:3].sum() <= residual:
        return None

    # At most two items fit. Pair each item with the largest preceding item that fits with it.
    num_compatible = np.searchsorted(feasible, residual - feasible, side="right")
    pair_idx = np.minimum(num_compatible, np.arange(len(feasible))) - 1
    large = feasible[pair_idx >= 0]
    small = feasible[pair_idx[pair_idx >= 0]]
    largest = feasible[-1]
    exceeds_largest = large + small > largest
    if not exceeds_largest.any():
        return (largest,)
    if large[-1] == largest and small[exceeds_largest].max() <= small[-1]:
        return largest, small[-1]
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    capacity = len(counts) - 1
    open_bins = [(capacity, BinPattern((), int(counts.sum())))]

    def get_residual(entry: tuple[int, BinPattern]) -> int:
        return entry[0]

    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining_items = int(counts[length])
        while remaining_items:
            residual, pattern = open_bins.pop(
                bisect_left(open_bins, length, key=get_residual)
            )
            # A bin remains the best fit after receiving an item, so add as many as it can hold.
            per_bin = min(residual // length, remaining_items)
            num_bins = min(remaining_items // per_bin, pattern.bins)
            remaining_items -= num_bins * per_bin
            filled = BinPattern((*pattern.contents, (length, per_bin)), num_bins)
            insort(open_bins, (residual - per_bin * length, filled), key=get_residual)
            if num_bins < pattern.bins:
                insort(
                    open_bins,
                    (residual, BinPattern(pattern.contents, pattern.bins - num_bins)),
                    key=get_residual,
                )
    return [pattern for _, pattern in open_bins if pattern.contents]
