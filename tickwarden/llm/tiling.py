"""Greedy string tiling of two word sequences with Running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# An odd base is invertible modulo 2**64, so window hashes can be made position-independent.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Tile(NamedTuple):
    """A match of ``length`` consecutive words, with its zero-based start in each sequence."""

    item_start: int
    doc_start: int
    length: int


def find_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest unmarked match until none of at least ``min_match`` words remains.

    Tiles never overlap and may appear in any order, so reordered passages are still matched.
    Ties are broken by the earliest position in the item, then the earliest in the document.
    """
    pattern = _HashedSequence(item)
    text = _HashedSequence(doc)
    tiles = []
    lengths = range(min_match, min(len(item), len(doc)) + 1)

    def has_no_match(length: int) -> bool:
        return next(_iter_matches(pattern, text, length), None) is None

    while num_feasible := bisect_left(lengths, True, key=has_no_match):
        length = lengths[num_feasible - 1]
        for item_start, doc_start in _iter_matches(pattern, text, length):
            pattern.marked[item_start : item_start + length] = True
            text.marked[doc_start : doc_start + length] = True
            tiles.append(Tile(item_start, doc_start, length))
        lengths = range(min_match, min(length, np.count_nonzero(~pattern.marked) + 1))
    return tiles


class _HashedSequence:
    """Words as 64-bit values, with prefix sums for rolling hashes of any window length."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        powers = np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))
        self._sums = np.cumulative_sum(words * powers, include_initial=True)
        self._inverses = np.cumprod(np.full(len(words), _HASH_BASE_INVERSE, np.uint64))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each window that contains no marked words."""
        marked_counts = np.cumulative_sum(self.marked, include_initial=True)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._inverses[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()


def _iter_matches(
    pattern: _HashedSequence, text: _HashedSequence, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the starts of matching windows in order, skipping any the caller marks meanwhile."""
    item_starts, item_hashes = pattern.free_windows(length)
    doc_starts, doc_hashes = text.free_windows(length)
    sort_order = np.argsort(doc_hashes, kind="stable")
    left, right = (
        np.searchsorted(doc_hashes, item_hashes, side, sort_order)
        for side in ("left", "right")
    )
    for candidate in np.flatnonzero(left < right):
        item_start = int(item_starts[candidate])
        if not pattern.is_free(item_start, length):
            continue
        words = pattern.words[item_start : item_start + length]
        for doc_start in doc_starts[sort_order[left[candidate] : right[candidate]]]:
            if text.is_free(doc_start, length) and np.array_equal(
                words, text.words[doc_start : doc_start + length]
            ):
                yield item_start, int(doc_start)
                break
