"""Shingle sets and MinHash signatures for locality-sensitive hashing with tensored banding."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.ragged import RaggedArray
from tickwarden.llm.tasks import Batches, map_batches, rechunk_batches
from tickwarden.llm.words import Words, mix64, hash_shingles


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Shingles are stored as 64-bit hashes. A text shorter than ``shingle_words`` forms one shingle.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "need at least one word to a shingle, and a percent from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingle hashes of each text in ascending order."""
        shingles = hash_shingles(
            Words.between_spaces(texts).hashes(), self.shingle_words, keep_short=True
        )
        for row in shingles.rows():
            row.sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.offsets] = True
        first_indices = np.flatnonzero(is_first[:-1])
        return RaggedArray(
            shingles.values[first_indices],
            np.searchsorted(first_indices, shingles.offsets),
        )

    def holds(self, intersection_size, union_size):
        """Check whether the Jaccard threshold is met. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * union_size


@dataclass(frozen=True)
class Banding:
    """Tensored LSH banding: each pair of small MinHash collections keys one hash table.

    The default builds 190 tables of six minhashes each from 60 minhashes instead of 1,140. Its
    false negative rate is about 1 in 80,000 for pairs with a Jaccard similarity of exactly 80%.
    """

    collections: int = 20
    minhashes_each: int = 3

    def __post_init__(self):
        if self.collections < 2 or self.minhashes_each < 1:
            raise ValueError("need at least two collections of at least one minhash")

    @classmethod
    def for_similarity(
        cls, similarity: Similarity, max_miss_rate: float = 2e-5
    ) -> "Banding":
        """Return the smallest banding that meets ``max_miss_rate`` at the similarity threshold."""
        num_collections = 2
        while cls(num_collections).miss_rate(similarity.percent / 100) > max_miss_rate:
            num_collections += 1
        return cls(num_collections)

    @property
    def tables(self) -> int:
        return math.comb(self.collections, 2)

    def miss_rate(self, jaccard: float) -> float:
        """Return the probability that two sets share no key (fewer than two collections match)."""
        p_match = jaccard**self.minhashes_each
        n = self.collections
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)

    def halves(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Compute one hash per set and collection. Each hash is one half of an LSH key."""
        is_nonempty = shingle_sets.lengths > 0
        starts = shingle_sets.offsets[:-1][is_nonempty]
        half_keys = np.zeros((len(is_nonempty), self.collections), np.uint64)
        hashes32 = shingle_sets.values.astype(np.uint32)
        seeds = mix64(
            np.arange(1, self.collections * self.minhashes_each + 1, dtype=np.uint64)
        )
        for collection, collection_seeds in enumerate(
            seeds.reshape(self.collections, -1)
        ):
            half_key = np.full(len(starts), collection_seeds[0])
            for multiplier, xor_mask in collection_seeds.view(np.uint32).reshape(-1, 2):
                permuted = hashes32 ^ xor_mask
                permuted *= multiplier | 1
                half_key = mix64(half_key + np.minimum.reduceat(permuted, starts))
            half_keys[is_nonempty, collection] = half_key
        return half_keys.view(np.int64)


def compute_signatures(
    texts: DataFrame, similarity: Similarity, banding: Banding
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a 128-bit set ``fingerprint``, and ``halves``."""

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches):
            shingle_sets = similarity.sets(batch["text"])
            half_keys = banding.halves(shingle_sets)
            offsets = (
                np.arange(len(half_keys) + 1, dtype=np.int32) * banding.collections
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.lengths,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(row) for row in shingle_sets.rows()
                    ],
                    "halves": pa.ListArray.from_arrays(offsets, half_keys.ravel()),
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, halves array<long>"
    return map_batches(texts, compute_batch_signatures, schema)


def explode_lsh_keys(signatures: DataFrame) -> DataFrame:
    """Explode ``halves``, an array of (``collection``, ``half``), into one ``key`` row per pair.

    ``is_basic`` flags the subset of tables that uses each collection once, as in standard banding.
    """
    passthrough_cols = [name for name in signatures.columns if name != "halves"]
    later_halves = F.slice("halves", F.col("index") + 2, F.size("halves"))
    left, right = F.col("one"), F.col("other")
    return (
        signatures.select("*", F.posexplode("halves").alias("index", "one"))
        .select(*passthrough_cols, left, F.explode(later_halves).alias("other"))
        .select(
            *passthrough_cols,
            left["half"].bitwiseXOR(right["half"]).alias("key"),
            (left["collection"].bitwiseXOR(right["collection"]) == 1).alias("is_basic"),
        )
    )
