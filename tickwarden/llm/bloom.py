"""Blocked Bloom filters over 64-bit hashes, built with Spark.

Each hash sets four bits in a single 64-bit word, one per 16-bit lane. A filter of any size can
therefore be stored as a table keyed by word index, merged in slices and probed with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.ragged import RaggedArray
from tickwarden.llm.tasks import Batches, map_batches
from tickwarden.plans.joins import size_aware_join
from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.skew import get_shuffle_partitions

_QUARTERS = range(4)
# The low bits of a hash select the four bits to set; the remaining bits select the word.
_MASK_BITS = 16
# Gives a false positive rate of about 0.5%.
_HASHES_PER_WORD = 4
_MAX_WORDS_PER_SLICE = 2**18
_MAX_BROADCAST_WORDS = 2**22
_BATCHES_PER_MERGE = 64


@dataclass(frozen=True)
class BloomFilter:
    """A broadcastable filter of at most 32 MB. False positives increase past 20 million hashes."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> Self:
        """Build a filter from the ``hash`` column."""
        size = min(1 << hashes.count().bit_length(), _MAX_BROADCAST_WORDS)
        word_bits = (
            hashes.groupBy(_word_index(size))
            .agg(F.bit_or(_bit_mask()).alias("bits"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        masks = _lookup_bit_masks(hashes)
        word_indices = (hashes >> _MASK_BITS) & (len(self.words) - 1)
        return self.words.take(word_indices.view(np.int64)) & masks == masks


def find_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Return all rows whose ``hash`` occurs more than once, plus a few false positives.

    The input must be checkpointed. Each task builds a seen-once and a seen-twice filter and emits
    only the populated words. When merging, a bit seen once on both sides is marked as seen twice.
    """
    size = df.count() // _HASHES_PER_WORD + 1
    n_slices = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(size / _MAX_WORDS_PER_SLICE)
    )
    build_filters = partial(
        _build_partial_filters, size=size, words_per_slice=math.ceil(size / n_slices)
    )
    partial_filters = map_batches(
        df.select("hash"), build_filters, "slice long, entries binary"
    )
    by_slice = partial_filters.repartition("slice").sortWithinPartitions("slice")
    seen_twice = checkpoint(
        map_batches(by_slice, _merge_slices, "word long, twice long")
    )
    probed = size_aware_join(
        df.select("*", _word_index(size)), seen_twice, "word", "inner"
    )
    return probed.where(F.col("twice").bitwiseAND(_bit_mask()) == _bit_mask()).select(
        *df.columns
    )


def _word_index(size: int) -> Column:
    return (F.shiftrightunsigned("hash", _MASK_BITS) % size).alias("word")


def _bit_mask() -> Column:
    def lane_mask(lane: int) -> Column:
        bit_index = F.shiftright("hash", 4 * lane).bitwiseAND(15) + 16 * lane
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit_index.cast("int")
        )

    return sum(map(lane_mask, _QUARTERS))


def _lookup_bit_masks(hashes: np.ndarray) -> np.ndarray:
    return _MASK_OF_LOW_BITS.take(hashes.astype(np.uint16))


def _build_partial_filters(
    batches: Batches, size: int, words_per_slice: int
) -> Batches:
    for group in batched(batches, _BATCHES_PER_MERGE):
        hashes = np.concatenate([batch["hash"].to_numpy() for batch in group]).view(
            np.uint64
        )
        word_indices = (hashes >> _MASK_BITS) % size
        seen_once = _lookup_bit_masks(hashes)
        seen_twice = np.zeros_like(hashes)
        entries = _merge_filter_words(
            np.column_stack([word_indices, seen_once, seen_twice])
        )
        slice_ids, counts = np.unique(
            entries[:, 0] // words_per_slice, return_counts=True
        )
        packed = RaggedArray.of_lengths(entries.ravel(), 3 * counts).to_binary()
        yield pa.record_batch({"slice": slice_ids.view(np.int64), "entries": packed})


def _merge_slices(batches: Batches) -> Batches:
    """Yield the merged seen-twice words that can match a hash (a bit is set in every lane)."""
    for entries in _iter_merged_slices(batches):
        word_indices, _, seen_twice = np.ascontiguousarray(entries.T).view(np.int64)
        can_match = seen_twice.view(np.uint16).reshape(-1, 4).all(axis=1)
        yield pa.record_batch(
            {"word": word_indices[can_match], "twice": seen_twice[can_match]}
        )


def _iter_merged_slices(batches: Batches) -> Iterator[np.ndarray]:
    """Merge batches sorted by slice, buffering only the last slice, which may be incomplete."""
    pending = np.zeros((0, 3), np.uint64)
    pending_slice_id = -1
    for batch in batches:
        packed = RaggedArray.of_bytes(batch["entries"])
        entries = np.concatenate(
            [pending, packed.values.view(np.uint64).reshape(-1, 3)]
        )
        sizes = np.append(len(pending), packed.lengths // entries.strides[0])
        slice_ids = np.repeat(np.append(pending_slice_id, batch["slice"]), sizes)
        pending_slice_id = slice_ids[-1]
        pending = _merge_filter_words(entries[slice_ids == pending_slice_id])
        yield _merge_filter_words(entries[slice_ids != pending_slice_id])
    yield pending


def _merge_filter_words(entries: np.ndarray) -> np.ndarray:
    """Reduce (word index, seen once, seen twice) rows to one per word by merging adjacent pairs."""
    entries = entries[np.argsort(entries[:, 0])]
    while True:
        word_indices, seen_once, seen_twice = entries.T
        is_right = (
            np.arange(len(word_indices)) - np.searchsorted(word_indices, word_indices)
        ) % 2 == 1
        right = np.flatnonzero(is_right)
        if not len(right):
            return entries
        seen_twice[right - 1] |= seen_twice[right] | (
            seen_once[right - 1] & seen_once[right]
        )
        seen_once[right - 1] |= seen_once[right]
        entries = entries[~is_right]


_MASK_OF_LOW_BITS = sum(
    1 << ((np.arange(2**_MASK_BITS, dtype=np.uint64) >> 4 * lane & 15) + 16 * lane)
    for lane in _QUARTERS
)
