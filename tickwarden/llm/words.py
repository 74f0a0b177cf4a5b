"""Vectorized word tokenization and hashing, operating directly on UTF-8 bytes."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwarden.llm.ragged import RaggedArray, ragged_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``data``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
        data, text_offsets = RaggedArray.of_bytes(texts)
        return cls._runs(
            lower_where(data, is_between(data, "A", "Z")), ~is_space(data), text_offsets
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> Self:
        """Lowercase and tokenize text in any script.

        Splits on whitespace and on ASCII, Latin-1, general and CJK punctuation.
        """
        data, text_offsets = RaggedArray.of_bytes(pc.utf8_lower(texts))
        word_mask = (
            is_between(data, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
        )
        latin_punct = np.flatnonzero(data == 0xC2)
        wide_punct = np.flatnonzero((data | 1) == 0xE3)
        wide_punct = wide_punct[data[wide_punct + 1] == 0x80]
        word_mask[
            np.concatenate(
                [
                    latin_punct,
                    latin_punct + 1,
                    wide_punct,
                    wide_punct + 1,
                    wide_punct + 2,
                ]
            )
        ] = False
        return cls._runs(data, word_mask, text_offsets)

    @classmethod
    def _runs(
        cls, data: np.ndarray, word_mask: np.ndarray, text_offsets: np.ndarray
    ) -> Self:
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
        return cls(data, starts, lengths, np.searchsorted(starts, text_offsets))

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text."""
        return RaggedArray(
            hash_ranges(self.data, self.starts, self.lengths), self.offsets
        )


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def lower_where(data: np.ndarray, is_upper: np.ndarray) -> np.ndarray:
    return data | (is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A")))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length byte ranges in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _BYTE_MASKS.take(remaining_bytes, mode="clip")
        return mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        tail_chunks = ragged_ranges(
            np.ones_like(long_indices), (lengths[long_indices] - 1) >> 3
        )
        range_indices = long_indices[tail_chunks.owners()]
        byte_offsets = tail_chunks.values << 3
        tail_hashes = hash_chunks(
            starts[range_indices] + byte_offsets, lengths[range_indices] - byte_offsets
        )
        hashes[long_indices] += np.add.reduceat(tail_hashes, tail_chunks.offsets[:-1])
    return hashes


def hash_shingles(
    words: RaggedArray, width: int, keep_short: bool = False
) -> RaggedArray:
    """Hash every shingle of ``width`` consecutive words, in order.

    With ``keep_short``, a text with 1 to ``width - 1`` words yields one shingle of all its words.
    """
    positions = ragged_ranges(
        words.offsets[:-1], np.maximum(words.lengths - width + 1, 0)
    )
    rolling_hashes = words.values.copy()
    for step in range(1, width):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes[:-step] += words.values[step:]
    shingles = RaggedArray(rolling_hashes.take(positions.values), positions.offsets)
    is_short = (0 < words.lengths) & (words.lengths < width)
    if keep_short and is_short.any():
        starts = words.offsets[:-1][is_short]
        lengths = words.lengths[is_short]
        short_hashes = np.zeros(len(starts), np.uint64)
        for step in range(width):
            short_hashes *= _GOLDEN_GAMMA
            short_hashes += words.values.take(starts + step, mode="clip") * (
                step < lengths
            )
        values = np.insert(
            shingles.values, shingles.offsets[:-1][is_short], short_hashes
        )
        shingles = RaggedArray.of_lengths(values, shingles.lengths + is_short)
    return RaggedArray(mix64(shingles.values), shingles.offsets)
