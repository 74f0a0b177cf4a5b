"""Text tokenization inside Spark tasks, using the ``tokenizers`` library."""

import json
import os
import uuid
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickwarden.llm.ragged import RaggedArray
from tickwarden.llm.words import hash_ranges, is_between, is_space, lower_where

# A tokenizer pipeline that drops whitespace and lowercases, so each word is encoded independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Lowercase ASCII and Latin-1 letters, which the pipeline above neither normalizes nor splits.
_PLAIN_WORD_PATTERN = "^[a-zß-öø-ÿ]+$"
# Bytes of text per encode call: large enough for words to repeat, small enough to limit memory use.
ENCODE_BYTES = 2**20
_REMEMBERED_WORDS = 2_000_000
_TEXTS_PER_CALL = 64
_ID_BYTES = 4

_encoder_cache: dict[str, "Encoder"] = {}


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer definition, so that executors do not need access to the file."""

    definition: Broadcast
    job: str

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Self:
        definition = Tokenizer.from_file(str(path)).to_str()
        return cls(spark.sparkContext.broadcast(definition), uuid.uuid4().hex)

    def encoder(self) -> "Encoder":
        """Return this process's encoder, cached across tasks until another job evicts it."""
        if self.job not in _encoder_cache:
            # Each task has one core, so disable tokenizer parallelism by default.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _encoder_cache.clear()
            _encoder_cache[self.job] = make_encoder(self.definition.value)
        return _encoder_cache[self.job]


class Encoder:
    """Encodes texts with ``tokenizers``, without truncating, padding or adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return each text's token ids followed by ``end_id``. The texts must not be null."""
        data, offsets = RaggedArray.of_bytes(self._encode(texts))
        ids = RaggedArray(data.view(np.uint32), offsets // _ID_BYTES)
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text. Here and below, its ids are one binary value for fast Arrow copies."""
        encode_batch = self._tokenizer.encode_batch_fast
        batches = batched(texts.to_pylist(), _TEXTS_PER_CALL)
        ids = [
            encoding.ids
            for batch in batches
            for encoding in encode_batch(batch, add_special_tokens=False)
        ]
        return RaggedArray.of_lists(ids, np.uint32).to_binary()


class WordEncoder(Encoder):
    """Produces the same ids several times faster, for tokenizers that encode words independently.

    Each distinct word is tokenized once, and its ids are kept in a bounded cache for later texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._memory = _WordCache()

    def _encode(self, texts: pa.Array) -> pa.Array:
        content = RaggedArray.of_bytes(texts).values.tobytes()
        matched_tokens = [token for token in self._added if token.encode() in content]
        if not matched_tokens:
            return self._encode_by_word(texts)
        # Added tokens must be matched before any splitting or lowercasing.
        has_added_token = reduce(
            pc.or_, (pc.match_substring(texts, token) for token in matched_tokens)
        )
        return _encode_by_mask(
            texts, has_added_token, super()._encode, self._encode_by_word
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._memory.recall(dict_encoded.dictionary, self._encode_words)
        data, offsets = RaggedArray.of_bytes(ids_by_word.take(dict_encoded.indices))
        return RaggedArray(data, offsets[text_offsets]).to_binary()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = pc.ascii_ltrim_whitespace(words.cast(pa.string()))
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        return _encode_by_mask(words, is_plain, self._merge_only, super()._encode)

    def _merge_only(self, words: pa.Array) -> pa.Array:
        """Encode words that need no normalization or splitting directly with the tokenizer model."""
        data, offsets = RaggedArray.of_bytes(words)
        code_points = np.insert(_BYTE_ALPHABET.take(data), offsets[1:], ord(" "))
        ids, lengths = array("I"), []
        for batch in batched(
            code_points.tobytes().decode("utf-16-le").split(), _TEXTS_PER_CALL
        ):
            tokens = list(map(self._tokenizer.model.tokenize, batch))
            lengths += map(len, tokens)
            ids.fromlist([token.id for token in chain.from_iterable(tokens)])
        return RaggedArray.of_lengths(
            np.asarray(ids, np.uint32), np.array(lengths, np.int64)
        ).to_binary()


class _WordCache:
    """A direct-mapped cache from words to token ids, in fixed-size buffers that reset when full.

    Each word hashes to one entry, which is a hit only if the stored word matches byte for byte.
    Unused slots point to entry zero, the empty word.
    """

    def __init__(self):
        self._slots = np.zeros(4 * _REMEMBERED_WORDS, np.int32)
        offsets = np.zeros((2, _REMEMBERED_WORDS + 1), np.int32)
        self._words = RaggedArray(
            np.empty(16 * _REMEMBERED_WORDS, np.uint8), offsets[0]
        )
        self._ids = RaggedArray(
            np.empty(6 * _ID_BYTES * _REMEMBERED_WORDS, np.uint8), offsets[1]
        )
        self._entries = 1

    def recall(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct words, calling ``encode_fn`` for cache misses."""
        word_bytes = RaggedArray.of_bytes(words)
        hashes = hash_ranges(
            word_bytes.values, word_bytes.offsets[:-1], word_bytes.lengths
        )
        slots = (hashes % len(self._slots)).view(np.int64)
        entries = self._slots.take(slots)
        is_miss = pc.not_equal(self._fetch(self._words, entries), words)
        new_words = words.filter(is_miss)
        new_ids = encode_fn(new_words)
        ids = pc.replace_with_mask(self._fetch(self._ids, entries), is_miss, new_ids)
        new_slots = slots[is_miss.to_numpy(zero_copy_only=False)]
        self._remember(
            new_slots, RaggedArray.of_bytes(new_words), RaggedArray.of_bytes(new_ids)
        )
        return ids

    def _fetch(self, store: RaggedArray, entries: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(store.offsets), pa.py_buffer(store.values)]
        cached = pa.Array.from_buffers(pa.binary(), self._entries, buffers)
        return cached.take(entries)

    def _remember(
        self, slots: np.ndarray, words: RaggedArray, ids: RaggedArray
    ) -> None:
        start = self._entries
        end = self._entries + len(slots)
        updates = (self._words, words), (self._ids, ids)
        if end > _REMEMBERED_WORDS or any(
            store.offsets[start] + len(new.values) > len(store.values)
            for store, new in updates
        ):
            self._slots[:], self._entries = 0, 1
            return
        for store, new in updates:
            store.offsets[start : end + 1] = store.offsets[start] + new.offsets
            store.values[store.offsets[start] : store.offsets[end]] = new.values
        self._slots[slots], self._entries = np.arange(start, end), end


def make_encoder(definition: str) -> Encoder:
    """Create the fastest encoder that exactly reproduces a tokenizer, given its JSON definition."""
    config = json.loads(definition)
    supports_word_encoding = (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and not config["model"].get("dropout")
        and all(_cannot_be_a_word(token) for token in config["added_tokens"])
    )
    return (WordEncoder if supports_word_encoding else Encoder)(
        Tokenizer.from_str(definition)
    )


def _cannot_be_a_word(added_token: dict) -> bool:
    """Return whether the token is matched verbatim and cannot result from lowercasing a word."""
    words, _ = _split_words(pa.array([added_token["content"]]))
    return len(words) > 1 and not added_token["normalized"]


def _encode_by_mask(
    texts: pa.Array, mask: pa.Array, first: Callable, second: Callable
) -> pa.Array:
    """Encode with ``first`` where ``mask`` is true and ``second`` elsewhere, preserving order."""
    inverse_mask = pc.invert(mask)
    ids = pa.concat_arrays(
        [first(texts.filter(mask)), second(texts.filter(inverse_mask))]
    )
    return ids.take(pc.sort_indices(pc.sort_indices(inverse_mask)))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the texts' words, including leading spaces, and the index of each text's first word.

    To improve the cache hit rate without changing token ids, an ASCII digit or symbol after a letter
    starts a new word, and ASCII and Latin-1 letters are lowercased unless a combining mark may follow.
    """
    data, text_bounds = RaggedArray.of_bytes(texts)
    space_mask = is_space(data)
    case_folded = data | 0x20
    letter_mask = is_between(case_folded, "a", "z")
    # In UTF-8, a Latin-1 letter is 0xC3 plus a byte with the same case bit; two pairs are symbols.
    letter_mask[1:] |= (data[:-1] == 0xC3) & (case_folded[1:] != 0xB7)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] | (
        letter_mask[:-1] & ~letter_mask[1:] & (data[1:] < 0x80)
    )
    is_boundary[text_bounds] = True
    is_boundary[1:] &= ~space_mask
    letter_mask[:-1] &= data[1:] <= 0xC3
    lowercased = lower_where(data, letter_mask & (data != "ß".encode()[1]))
    normalized = np.maximum(lowercased, space_mask.view(np.uint8) * np.uint8(ord(" ")))
    offsets = np.flatnonzero(is_boundary)
    return (
        RaggedArray(normalized, offsets).to_binary(),
        np.searchsorted(offsets, text_bounds, "right") - 1,
    )


def _build_byte_alphabet() -> np.ndarray:
    """Build the byte-level BPE alphabet, remapping space and unprintable bytes to 256 and up."""
    alphabet = np.arange(256, dtype="<u2")
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    alphabet[unprintable] = 256 + np.arange(len(unprintable))
    return alphabet


_BYTE_ALPHABET = _build_byte_alphabet()
