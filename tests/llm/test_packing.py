"""Test sequence packing: dominance reduction, best-fit decreasing and lossless token placement."""

import random
from collections import Counter, defaultdict

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, random_words
from tests.support import assert_same_rows, rows
from tickwarden.llm import packing, queries
from tickwarden.llm.bin_packing import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)


def expand_patterns(patterns):
    for content, num_bins in patterns:
        yield from [
            [length for length, count in content for _ in range(count)]
        ] * num_bins


def optimal_bin_count(items, capacity):
    """Return the minimum bin count, tracking the best (bin count, last bin load) per subset."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(items)):
        states = (
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(items)
            if subset >> i & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in states
            )
        )
    return best[-1][0]


def assert_contiguous(placements, capacity):
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert max(seq_lengths.values()) <= capacity and list(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


@hypothesis.settings(deadline=None, database=None, max_examples=600)
@hypothesis.given(
    st.lists(st.one_of(st.integers(1, 30), st.integers(7, 16)), max_size=10)
)
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed, remaining = reduce_by_dominance(Counter(items), 30)
    bins = list(expand_patterns(fixed))
    remaining = list(Counter(remaining).elements())
    assert sorted(sum(bins, remaining)) == sorted(items) and all(
        sum(sizes) <= 30 for sizes in bins
    )
    assert len(bins) + optimal_bin_count(remaining, 30) == optimal_bin_count(items, 30)


@hypothesis.settings(deadline=None, database=None, max_examples=300)
@hypothesis.given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_reference(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    bins = list(expand_patterns(best_fit_decreasing(Counter(items), 20)))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        items
    )


def test_dominance_reduction_fixes_bins_of_up_to_three_items():
    fixed, remaining = reduce_by_dominance(Counter([99, 70, 30, 40, 35, 24]), 100)
    assert (
        sorted(expand_patterns(fixed)) == [[40, 35, 24], [70, 30], [99]]
        and not remaining
    )


def test_pattern_count_stays_bounded_for_trillions_of_items():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**12) // length for length in range(1, 4097)}
    patterns = pack_histogram(histogram, 4096)
    packed_counts = Counter()
    for content, num_bins in patterns:
        packed_counts.update({length: count * num_bins for length, count in content})
    assert packed_counts == histogram and len(patterns) < 3 * 4096


def test_sequences_contain_exactly_the_input_token_ids(any_scale, word_tokenizer):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(word_tokenizer)
    texts = [" ".join(random_words(rng, rng.randrange(25))) for _ in range(60)]
    texts += ["a " * 63, "a " * 64, "a " * 127] + ["a hot text"] * 40 + EDGE_CASE_TEXTS
    records = [*enumerate(texts), (0, texts[0]), (0, "another"), (None, "no id")]
    chunks_df = packing.tokenize_and_chunk(
        make_docs_df(any_scale, records, length="mine"), word_tokenizer, 1, 64
    )
    packed_df = packing.pack(
        chunks_df.withColumns(dict.fromkeys(["seat", "number", "offset"], F.lit(0))), 64
    )
    assert_contiguous(rows(packed_df, "sequence_id", "offset", "length"), 64)

    actual = [
        (doc_id, tuple(chunk))
        for _, ids, doc_ids, offsets in rows(packing.assemble_sequences(packed_df))
        for doc_id, chunk in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        )
    ]
    tokenized = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text in records
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, ids[i : i + 64])
            for doc_id, ids in tokenized
            for i in range(0, len(ids), 64)
        ],
    )


def test_handles_empty_input_and_rejects_oversized_chunk(spark, word_tokenizer):
    assert (
        rows(
            packing.pack(
                packing.tokenize_and_chunk(make_docs_df(spark, []), word_tokenizer, 1)
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 2"):
        packing.pack(
            packing.tokenize_and_chunk(
                make_docs_df(spark, [(1, "a b c")]), word_tokenizer, 1
            ),
            2,
        )


def test_packing_is_near_optimal_on_sample_data(spark, data_root):
    packed_df = queries.packed_sequences(spark, str(data_root / "sf0.01"))
    placements = rows(packed_df, "sequence_id", "offset", "length")
    assert (
        assert_contiguous(placements, 4096)
        <= sum(row[2] for row in placements) // 4096 + 2
    )
