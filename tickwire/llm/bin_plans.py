"""Compute bin packing plans from a histogram of item lengths.

Items of equal length are interchangeable, as are bins with the same contents. Packing these
equivalence classes gives the same result as packing item by item, with time and space that depend
only on the bin capacity. See Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin
Packing Problem", 1990.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of ``count`` identical bins. ``content`` holds (length, items per bin) pairs."""

    content: tuple[tuple[int, int], ...]
    count: int


def reduce_by_dominance(
    length_counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return the bins guaranteed to be in some optimal packing, and the remaining item counts.

    A set of up to three items is fixed as a bin if it dominates every other feasible set containing
    its first item. Removing items only eliminates competing sets, so the same set is fixed as many
    times as the item counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(length_counts)] = list(length_counts.values())
    fixed_bins: list[BinGroup] = []
    previous_count = None
    while previous_count != len(fixed_bins):
        previous_count = len(fixed_bins)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                dominant_set := _find_dominant_set(length, counts, capacity)
            ):
                content = Counter(dominant_set)
                num_bins = int(
                    min(counts[size] // per_bin for size, per_bin in content.items())
                )
                np.subtract.at(counts, dominant_set, num_bins)
                fixed_bins.append(BinGroup(tuple(content.items()), num_bins))
    return fixed_bins, {
        int(length): int(counts[length]) for length in np.flatnonzero(counts)
    }


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> list[BinGroup]:
    """Pack each item, longest first, into the fullest bin it fits in, or else into a new bin."""
    groups_by_space: dict[int, list[BinGroup]] = defaultdict(list)
    groups_by_space[capacity].append(BinGroup((), sum(length_counts.values())))
    for length, remaining in sorted(length_counts.items(), reverse=True):
        free_space = length
        while remaining:
            while not groups_by_space.get(free_space):
                free_space += 1
            # A bin remains the best fit for as long as another item of this length fits in it.
            group = groups_by_space[free_space].pop()
            per_bin = min(free_space // length, remaining)
            bins_used = min(group.count, remaining // per_bin)
            if bins_used < group.count:
                groups_by_space[free_space].append(
                    BinGroup(group.content, group.count - bins_used)
                )
            groups_by_space[free_space - per_bin * length].append(
                BinGroup((*group.content, (length, per_bin)), bins_used)
            )
            remaining -= per_bin * bins_used
    return [
        group
        for free_space in sorted(groups_by_space)
        for group in groups_by_space[free_space]
        if group.content
    ]


def _find_dominant_set(
    length: int, counts: np.ndarray, capacity: int
) -> list[int] | None:
    """Return the lengths in a dominant feasible set containing this item, or None if not found."""
    free_space = capacity - length
    other_counts = counts[: free_space + 1].copy()
    if length <= free_space:
        other_counts[length] -= 1
    # The dominance checks need at most three items of each length.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return [length]
    longest = int(candidates[-1])
    if (
        longest == free_space
        or _max_pair_length(candidates, free_space) <= longest
        and not _can_fit(candidates, 3, free_space)
    ):
        return [length, longest]
    if _can_fit(candidates, 3, free_space):
        return None
    num_fitting = np.searchsorted(candidates[:-1], free_space - longest, "right")
    if num_fitting and not _can_fit(
        candidates[candidates > candidates[num_fitting - 1]], 2, free_space
    ):
        return [length, longest, int(candidates[num_fitting - 1])]
    return None


def _can_fit(sorted_lengths: np.ndarray, num_items: int, free_space: int) -> bool:
    """Return True if the ``num_items`` shortest items fit together in ``free_space``."""
    return (
        len(sorted_lengths) >= num_items
        and sorted_lengths[:num_items].sum() <= free_space
    )


def _max_pair_length(sorted_lengths: np.ndarray, free_space: int) -> int:
    """Return the largest total length of two items that fit in ``free_space``, or 0 if none do."""
    pair_indices = (
        np.searchsorted(sorted_lengths, free_space - sorted_lengths, "right") - 1
    )
    has_pair = pair_indices > np.arange(len(sorted_lengths))
    return int((sorted_lengths + sorted_lengths[pair_indices])[has_pair].max(initial=0))
