"""An adaptive, context-mixing range coder for token ids.

Ids are encoded in blocks. Each block starts from an empty model, so it can be verified and decoded
independently, and thousands of blocks can be processed in lockstep as lanes of NumPy arrays.

A block stores its alphabet (its distinct ids in order of first appearance) and is then encoded as
symbols: zero for the next unseen id in the alphabet and ``k`` for a repeat of its k-th id. Each
symbol's probability is a mixture of three predictors. Order 0 uses the block's symbol counts so far;
orders 1 and 2 predict the symbol that last followed the same one- or two-symbol context. The mixing
weights adapt to each predictor's recent contribution. All arithmetic is on integers, so encoded
blocks are portable across machines.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

import numpy as np

from tickwarden.llm.ragged import RaggedArray

MAX_BLOCK_IDS = 2**14
_TOTAL_BITS = 20
# Cap the order-1 and order-2 weights so that order 0 keeps at least one unit per count.
_MAX_WEIGHT = 2**_TOTAL_BITS - 4 * MAX_BLOCK_IDS
_MIN_WEIGHT = MAX_BLOCK_IDS // 2
_INITIAL_WEIGHT = 2**_TOTAL_BITS // 8
_WEIGHT_UPDATE_INTERVAL = 8
_LEARNING_RATE_SHIFT = 3
_GAIN_BITS = 10
_FIRST_RECOUNT = 64
_PAIR_HASH_MULTIPLIER = 40503
_IDS_PER_PAIR_SLOT = 4
_WORD_BITS = 32
# An order-0 interval is packed into one integer: its size in this many low bits, its start above.
_COUNT_BITS = 16
_LANES_PER_PASS = 64
# Header fields: CRC-32 of the rest of the block, CRC-32 of its ids, number of ids, alphabet size,
# bytes per alphabet entry, and bits in the order-2 context hash.
_HEADER = struct.Struct("<IIHHBB")


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_blocks(ids: np.ndarray, block_size: int) -> list[bytes]:
    """Encode 32-bit ids in blocks of ``block_size`` ids. The last block may be shorter."""
    if not 0 < block_size <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    ids = ids.astype("<u4", copy=False)
    blocks = [
        ids[start : start + block_size] for start in range(0, len(ids), block_size)
    ]
    if not blocks:
        return []
    symbols, alphabets = _to_symbols(blocks, int(ids.max()))
    pair_bits = ((block_size - 1) // _IDS_PER_PAIR_SLOT).bit_length()
    model = _MixtureModel(symbols, max(map(len, alphabets)), pair_bits)
    encoder = _RangeEncoder(len(blocks))
    for step, row in enumerate(symbols):
        if step == len(blocks[-1]):
            encoder.close_from(len(blocks) - 1)
        model.predict()
        encoder.put(*model.observe(row))
    return [
        _pack_block(*parts, pair_bits)
        for parts in zip(blocks, alphabets, encoder.finish().rows())
    ]


def decode_blocks(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode blocks that were encoded with the same ``block_size`` and concatenate their ids.

    Raises :class:`CorruptBlockError` if a block fails checksum validation.
    """
    if not blocks:
        return np.zeros(0, "<u4")
    checksums, sizes, alphabets, streams, pair_bits = zip(*map(_unpack_block, blocks))
    history = np.empty((max(sizes), len(blocks)), np.uint16)
    model = _MixtureModel(history, max(map(len, alphabets)), pair_bits[0])
    decoder = _RangeDecoder(
        RaggedArray.of_lengths(np.concatenate(streams), list(map(len, streams)))
    )
    lanes_by_size = np.argsort(sizes)
    for num_finished in np.searchsorted(
        sizes, np.arange(max(sizes)), "right", lanes_by_size
    ):
        model.predict()
        # Lanes of shorter blocks have exhausted their input, so pad them with their first id.
        finished_lanes = lanes_by_size[:num_finished]
        target = decoder.target()
        target[finished_lanes] = 0
        symbols = model.symbol_at(target)
        symbols[finished_lanes] = 1
        decoder.advance(*model.observe(symbols))
    ids = RaggedArray.of_lengths(np.empty(sum(sizes), "<u4"), sizes)
    decoded = zip(ids.rows(), _columns(history), alphabets, checksums)
    for block, alphabet_indices, alphabet, checksum in decoded:
        block[:] = alphabet.take(alphabet_indices[: len(block)] - 1, mode="wrap")
        if zlib.crc32(block) != checksum:
            raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids.values


class _MixtureModel:
    """Per-lane mixture model that represents probabilities as intervals of ``2**_TOTAL_BITS``.

    ``history`` is overwritten row by row with each symbol's one-based index in its block's alphabet.
    Indices are always in range; lookups use ``mode="wrap"`` because it is NumPy's fastest mode.
    """

    def __init__(self, history: np.ndarray, max_alphabet_size: int, pair_bits: int):
        self._history = history
        num_lanes = history.shape[1]
        self._step = self._counted = self._next_recount = 0
        self._distinct = np.zeros(num_lanes, np.uint16)
        self._last = self._before_last = self._distinct.copy()
        # Tables have one column per lane so that the rows of frequent symbols stay in the CPU cache.
        self._lanes = np.arange(num_lanes)
        self._pair_slots = 2**pair_bits
        self._stride = np.uint32(num_lanes)
        self._counts = np.zeros((max_alphabet_size + 1, num_lanes), np.uint16)
        self._intervals = np.zeros((max_alphabet_size + 1, num_lanes), np.int32)
        self._after_one = np.zeros(self._counts.size, np.uint16)
        self._after_two = np.zeros(self._pair_slots * num_lanes, np.uint16)
        self._guesses = np.empty((2, num_lanes), np.uint16)
        self._weights = np.full((2, num_lanes), _INITIAL_WEIGHT, np.int32)

    def predict(self) -> None:
        """Look up the order-1 and order-2 predictions, and give the remaining weight to order 0."""
        if self._step == self._next_recount:
            self._recount()
        if self._step % _WEIGHT_UPDATE_INTERVAL == 0:
            total_counts = self._counts_of_known + (
                self._distinct + _WEIGHT_UPDATE_INTERVAL
            )
            self._unit = (
                2**_TOTAL_BITS - self._weights[0] - self._weights[1]
            ) // total_counts
        pair_hash = self._before_last * _PAIR_HASH_MULTIPLIER + self._last
        pair_hash &= self._pair_slots - 1
        self._one, self._two = self._cells(self._last), self._cells(pair_hash)
        self._after_one.take(self._one, out=self._guesses[0], mode="wrap")
        self._after_two.take(self._two, out=self._guesses[1], mode="wrap")

    def symbol_at(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``target``.

        Subtracts the order-1 and order-2 weight below the target, then does an order-0 lookup.
        """
        if self._owners is None:
            self._invert_counts()
        order1_is_higher = self._guesses[0] > self._guesses[1]
        cum_counts = (
            self._intervals.take(self._cells(self._guesses), mode="wrap") >> _COUNT_BITS
        )
        offsets = target - self._unit * cum_counts
        offsets[0] -= self._weights[1] * order1_is_higher
        offsets[1] -= self._weights[0] * ~order1_is_higher
        # Clamp to [0, weight] to get the part of each prediction's weight that is below the target.
        offsets &= ~(offsets >> 31)
        np.minimum(offsets, self._weights, out=offsets)
        target_count = (target - offsets[0] - offsets[1]) // self._unit
        return self._owners.take(self._cells(target_count.view(np.uint32)), mode="wrap")

    def observe(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with each lane's symbol and return its pre-update ``(start, size)``."""
        interval = self._intervals.take(self._cells(symbol), mode="wrap")
        cum_count = interval >> _COUNT_BITS
        count = interval & (2**_COUNT_BITS - 1)
        hit_weights = self._weights * (self._guesses == symbol)
        preceding_weights = self._weights * (self._guesses < symbol)
        start = self._unit * cum_count + preceding_weights[0] + preceding_weights[1]
        size = self._unit * count + hit_weights[0] + hit_weights[1]

        is_new = (symbol == 0).astype(np.uint16)
        self._distinct += is_new
        alphabet_index = np.add(
            symbol, is_new * self._distinct, out=self._history[self._step]
        )
        self._after_one[self._one] = alphabet_index
        self._after_two[self._two] = alphabet_index
        self._before_last, self._last = self._last, alphabet_index
        self._step += 1
        if self._step % _WEIGHT_UPDATE_INTERVAL == 0:
            # Move each weight toward its predictor's share of this symbol's probability.
            share = hit_weights * ((_MAX_WEIGHT << _GAIN_BITS) // size) >> _GAIN_BITS
            self._weights += (
                share + _MIN_WEIGHT - self._weights
            ) >> _LEARNING_RATE_SHIFT
        return start, size

    def _cells(self, row_indices: np.ndarray) -> np.ndarray:
        """Convert per-lane row indices to indices into a flattened table."""
        return row_indices * self._stride + self._lanes

    def _recount(self) -> None:
        """Rebuild the order-0 cumulative counts. Runs each time the number of symbols seen doubles.

        Ids that first appear before the next rebuild get a count of one. The frequency of new ids
        is estimated at about half the rate observed so far.
        """
        num_symbols = int(self._distinct.max()) + 1
        for first_lane in range(0, len(self._lanes), _LANES_PER_PASS):
            lane_slice = slice(first_lane, first_lane + _LANES_PER_PASS)
            recent = self._history[self._counted : self._step, lane_slice]
            flat_indices = recent + np.arange(recent.shape[1]) * num_symbols
            new_counts = np.bincount(
                flat_indices.ravel(), minlength=recent.shape[1] * num_symbols
            )
            self._counts[:num_symbols, lane_slice] += (
                new_counts.astype(np.uint16).reshape(-1, num_symbols).T
            )
        self._counts[0] = self._distinct // 2 + (
            1 if self._step else _FIRST_RECOUNT // 2
        )
        self._counted, self._next_recount = self._step, max(
            2 * self._step, _FIRST_RECOUNT
        )
        self._in_reach = num_symbols + self._next_recount - self._step
        cum_count = np.zeros(len(self._lanes), np.int32)
        for counts, intervals in zip(self._counts[: self._in_reach], self._intervals):
            count = counts + (counts == 0)
            intervals[:] = cum_count << _COUNT_BITS | count
            cum_count += count
        self._most_counts = int(cum_count.max())
        self._counts_of_known = (
            self._counts[0].astype(np.int32) + self._step - self._distinct
        )
        self._owners = None

    def _invert_counts(self) -> None:
        """Build the lookup table from cumulative count to symbol."""
        self._owners = np.zeros((self._most_counts, len(self._lanes)), np.uint16)
        for intervals in self._intervals[1 : self._in_reach]:
            self._owners.ravel()[self._cells(intervals >> _COUNT_BITS)] = 1
        for prev_row, row in pairwise(self._owners):
            row += prev_row


class _RangeEncoder:
    """Range encoder with a 64-bit range per lane, renormalized by emitting 32-bit words."""

    def __init__(self, num_lanes: int):
        self._low = np.zeros(num_lanes, np.uint64)
        self._range = ~self._low
        self._open_lanes = num_lanes
        self._shifted_lanes, self._shifted_lows = [], []

    def put(self, start: np.ndarray, size: np.ndarray) -> None:
        self._range >>= _TOTAL_BITS
        self._low += self._range * start.view(np.uint32)
        self._range *= size.view(np.uint32)
        renorm_lanes = (self._range[: self._open_lanes] < 2**_WORD_BITS).nonzero()[0]
        self._shift(renorm_lanes)
        self._range[renorm_lanes] <<= _WORD_BITS

    def close_from(self, first_lane: int) -> None:
        """Flush and close all lanes from ``first_lane`` onward. Closed lanes ignore later input."""
        for _ in range(2):
            self._shift(np.arange(first_lane, self._open_lanes))
        self._open_lanes = first_lane

    def finish(self) -> RaggedArray:
        """Flush the encoder and return each lane's encoded words."""
        self.close_from(0)
        lanes = np.concatenate(self._shifted_lanes).astype(
            np.min_scalar_type(len(self._low))
        )
        lows = np.concatenate(self._shifted_lows)[np.argsort(lanes, kind="stable")]
        words = RaggedArray.of_lengths(
            (lows >> _WORD_BITS).astype("<u4"), np.bincount(lanes)
        )
        # If the lower bound overflowed since the last word, propagate the carry to earlier words.
        carry_indices = np.flatnonzero(lows[1:] < lows[:-1] << _WORD_BITS)
        while len(carry_indices):
            words.values[carry_indices] += 1
            carry_indices = carry_indices[words.values[carry_indices] == 0] - 1
        return words

    def _shift(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        self._shifted_lanes.append(lanes)
        self._shifted_lows.append(low)
        self._low[lanes] = low << _WORD_BITS


class _RangeDecoder:
    """Range decoder that mirrors the encoder's range and tracks the code value's offset in it."""

    def __init__(self, streams: RaggedArray):
        self._words = streams.values
        self._next = streams.offsets[:-1] + 2
        self._code = self._words[self._next - 2].astype(np.uint64) << _WORD_BITS
        self._code |= self._words[self._next - 1]
        self._range = ~np.zeros_like(self._code)

    def target(self) -> np.ndarray:
        self._range >>= _TOTAL_BITS
        return (self._code // self._range).astype(np.int32)

    def advance(self, start: np.ndarray, size: np.ndarray) -> None:
        self._code -= self._range * start.view(np.uint32)
        self._range *= size.view(np.uint32)
        renorm_lanes = (self._range < 2**_WORD_BITS).nonzero()[0]
        positions = self._next[renorm_lanes]
        self._code[renorm_lanes] = (
            self._code[renorm_lanes] << _WORD_BITS
        ) | self._words.take(positions, mode="wrap")
        self._range[renorm_lanes] <<= _WORD_BITS
        self._next[renorm_lanes] = positions + 1


def _to_symbols(
    blocks: list[np.ndarray], max_id: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the symbol matrix, with one column per block, and each block's alphabet."""
    # Map ids to dense ranks first if they are too large to index a lookup table directly.
    unique_ids = np.unique(np.concatenate(blocks)) if max_id >= 2**22 else None
    lookup = np.empty(max_id + 1 if unique_ids is None else len(unique_ids), np.uint16)
    indices = np.arange(len(blocks[0]) + 1, dtype=np.uint16)
    symbols = np.empty((len(blocks[0]), len(blocks)), np.uint16)
    alphabets = []
    for batch in batched(blocks, _LANES_PER_PASS):
        batch_symbols = np.ones((len(batch), len(symbols)), np.uint16)
        for block, row in zip(batch, batch_symbols):
            keys = (
                block.astype(np.intp)
                if unique_ids is None
                else np.searchsorted(unique_ids, block)
            )
            positions = indices[: len(block)]
            lookup[keys[::-1]] = positions[::-1]
            first_positions = (lookup.take(keys, mode="wrap") == positions).nonzero()[0]
            lookup[keys[first_positions]] = indices[1 : len(first_positions) + 1]
            lookup.take(keys, out=row[: len(block)], mode="wrap")
            row[first_positions] = 0
            alphabets.append(block[first_positions])
        symbols[:, len(alphabets) - len(batch) : len(alphabets)] = batch_symbols.T
    return symbols, alphabets


def _columns(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the matrix's columns, copying them in batches that fit in the CPU cache."""
    for start in range(0, matrix.shape[1], _LANES_PER_PASS):
        yield from matrix[:, start : start + _LANES_PER_PASS].copy().T.copy()


def _pack_block(
    ids: np.ndarray, alphabet: np.ndarray, stream: np.ndarray, pair_bits: int
) -> bytes:
    width = 2 if alphabet.max() < 2**16 else 4
    header = _HEADER.pack(0, zlib.crc32(ids), len(ids), len(alphabet), width, pair_bits)
    payload = header[4:] + alphabet.astype(f"<u{width}").tobytes() + stream.tobytes()
    return zlib.crc32(payload).to_bytes(4, "little") + payload


def _unpack_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray, int]:
    if len(block) < _HEADER.size or zlib.crc32(block[4:]) != int.from_bytes(
        block[:4], "little"
    ):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, checksum, size, alphabet_size, width, pair_bits = _HEADER.unpack_from(block)
    alphabet = np.frombuffer(block, f"<u{width}", alphabet_size, _HEADER.size)
    stream = np.frombuffer(block, "<u4", offset=_HEADER.size + alphabet.nbytes)
    return checksum, size, alphabet, stream, pair_bits
