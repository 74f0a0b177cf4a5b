"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best fit decreasing.

Bins with identical contents are processed together, so the running time depends on the capacity
rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import islice
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins, each holding the (length, count) pairs in ``content``."""

    content: tuple[tuple[int, int], ...]
    bins: int


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack every item in the histogram exactly once."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining items.

    One bin for an item dominates another if the other's items can be partitioned into groups, each
    no larger than a distinct item of the first. Removing items preserves dominance, so a bin that
    dominates all others is fixed as many times as the item counts allow (Martello and Toth, 1990).
    """
    remaining = _RemainingItems(histogram)
    fixed_patterns = []
    changed = True
    while changed:
        changed = False
        for length in remaining.lengths[::-1]:
            while length in remaining.counts and (
                items := _find_dominant_bin(remaining, length, capacity)
            ):
                content = Counter(items)
                num_bins = min(
                    remaining.counts[item] // copies for item, copies in content.items()
                )
                for item, copies in content.items():
                    remaining.change(item, -copies * num_bins)
                fixed_patterns.append(BinPattern(tuple(content.items()), num_bins))
                changed = True
    return fixed_patterns, remaining.counts


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, longest first, in the fullest bin with enough free space."""
    open_bins: list[tuple[int, BinPattern]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(open_bins, length, key=lambda entry: entry[0])
            fits_open_bin = index < len(open_bins)
            free_space, (content, num_bins) = (
                open_bins.pop(index) if fits_open_bin else (capacity, ((), count))
            )
            # A bin remains the best fit as long as another item of this length fits in it.
            copies = min(free_space // length, count)
            num_filled = min(num_bins, count // copies)
            count -= num_filled * copies
            new_pattern = BinPattern((*content, (length, copies)), num_filled)
            insort(open_bins, (free_space - copies * length, new_pattern))
            if fits_open_bin and num_filled < num_bins:
                insort(
                    open_bins, (free_space, BinPattern(content, num_bins - num_filled))
                )
    return [pattern for _, pattern in open_bins]


class _RemainingItems:
    """A sorted multiset of the lengths of items not yet packed."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = {length: count for length, count in histogram.items() if count}
        self.lengths = sorted(self.counts)

    def change(self, length: int, delta: int) -> None:
        if length not in self.counts:
            insort(self.lengths, length)
        self.counts[length] = self.counts.get(length, 0) + delta
        if not self.counts[length]:
            del self.counts[length], self.lengths[bisect_left(self.lengths, length)]

    def first(self, limit: int, lengths: Iterable[int]) -> list[int]:
        """Return up to ``limit`` items, in the order given by ``lengths``."""
        items = (
            length for length in lengths for _ in range(min(self.counts[length], limit))
        )
        return list(islice(items, limit))

    def best_pair(self, free_space: int) -> tuple[int, int]:
        """Return the pair with the largest sum within ``free_space``; longest item breaks ties."""
        best = (0, 0)
        low = 0
        high = bisect_right(self.lengths, free_space) - 1
        while low < high or (low == high and self.counts[self.lengths[low]] > 1):
            pair = self.lengths[high], self.lengths[low]
            if sum(pair) > free_space:
                high -= 1
            else:
                best, low = max(best, pair, key=sum), low + 1
        return best


def _find_dominant_bin(
    remaining: _RemainingItems, length: int, capacity: int
) -> list[int] | None:
    remaining.change(length, -1)
    other_items = _find_dominant_items(remaining, capacity - length)
    remaining.change(length, 1)
    return None if other_items is None else [length, *other_items]


def _find_dominant_items(
    remaining: _RemainingItems, free_space: int
) -> list[int] | None:
    """Return up to two items that fill ``free_space`` optimally, or None if this is not proven."""
    shortest = remaining.first(3, remaining.lengths)
    max_items = sum(
        sum(shortest[:count]) <= free_space for count in range(1, len(shortest) + 1)
    )
    if max_items == 0:
        return []
    longest = remaining.lengths[bisect_right(remaining.lengths, free_space) - 1]
    if max_items == 1 or longest == free_space:
        return [longest]
    if max_items > 2:
        return None
    longer, shorter = remaining.best_pair(free_space)
    if longest >= longer + shorter:
        return [longest]
    # This pair dominates unless two items, both longer than its shorter item, also fit.
    alternatives = remaining.first(
        2, remaining.lengths[bisect_right(remaining.lengths, shorter) :]
    )
    no_alternative_fits = len(alternatives) < 2 or sum(alternatives) > free_space
    return [longer, shorter] if longer == longest and no_alternative_fits else None
