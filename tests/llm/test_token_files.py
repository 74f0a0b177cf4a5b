"""Test the range coder and token files: exact round trips, compression and corruption detection."""

import random
import zlib
from itertools import accumulate

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_words,
    make_docs_with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from tickwarden.llm import queries
from tickwarden.llm.ragged import RaggedArray
from tickwarden.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from tickwarden.llm.token_files import (
    decode_file,
    encode_file,
    read_token_files,
    write_token_files,
)


def generate_token_ids(rule, count=20_000):
    ids = [1, 2]
    while len(ids) < count:
        ids.append(rule(*ids[-2:]))
    return np.array(ids, np.uint32)


RNG = np.random.default_rng(0)
# Source name -> (token IDs, upper bound on compressed bits per ID).
SOURCES = {
    "one id": (np.zeros(20_000, np.uint32), 0.15),
    "skewed, for order 0": (RNG.choice(4, 20_000, p=[0.85, 0.05, 0.05, 0.05]), 1.15),
    "a cycle, for order 1": (generate_token_ids(lambda _, prev: (prev + 1) % 32), 0.8),
    "sums, for order 2": (
        generate_token_ids(lambda prev2, prev: (prev2 + prev) % 10),
        0.9,
    ),
    "noise of 32 bits": (RNG.integers(0, 2**32, 20_000, np.uint32), 32.5),
}


@hypothesis.settings(deadline=None, database=None, max_examples=150)
@hypothesis.given(
    st.lists(st.one_of(st.integers(0, 3), st.integers(0, 2**32 - 1)), max_size=300),
    st.integers(1, 150),
)
def test_arbitrary_ids_round_trip(ids, block_size):
    assert (
        decode_blocks(encode_blocks(np.array(ids, np.uint32), block_size)).tolist()
        == ids
    )


@pytest.mark.parametrize("source", SOURCES)
def test_each_context_order_meets_its_compression_bound(source):
    ids, max_bits_per_id = SOURCES[source]
    blocks = encode_blocks(ids, 4096)
    assert (decode_blocks(blocks) == ids).all()
    assert 8 * sum(map(len, blocks)) / len(ids) < max_bits_per_id


def test_round_trip_with_max_block_size_and_many_lanes():
    ids = np.concatenate([ids[:9000] for ids, _ in SOURCES.values()])
    assert (decode_blocks(encode_blocks(ids, MAX_BLOCK_IDS)) == ids).all()
    ids = np.random.default_rng(1).zipf(1.2, 2_000_000).astype(np.uint32) % 50_000
    assert (decode_blocks(encode_blocks(ids, 500)) == ids).all()


def test_blocks_encode_and_decode_independently():
    ids = np.random.default_rng(2).zipf(1.3, 1000).astype(np.uint32) % 999
    blocks = encode_blocks(ids, 300)
    assert blocks[1] == encode_blocks(ids[300:600], 300)[0]
    assert decode_blocks([blocks[3], blocks[1]]).tolist() == [*ids[900:], *ids[300:600]]
    assert decode_blocks(blocks[3:]).tolist() == [*ids[900:]]


def test_detects_corruption_and_truncation_at_every_offset():
    # The file is corrupted on purpose.
    content = encode_file(
        pa.array([5, None]), RaggedArray.of_lists([[1, 2, 1], [7] * 9], np.uint32), 8
    )
    assert decode_file(content)[0].to_pylist() == [5, None]
    for offset, byte in enumerate(content):
        for corrupted in (
            content[:offset],
            content[:offset] + bytes([byte ^ 4]) + content[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_file(corrupted)


def test_documents_round_trip_in_id_order_across_files(
    any_scale, word_tokenizer, tmp_path
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(word_tokenizer)
    texts = [
        " ".join(random_words(rng, rng.randrange(30))) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    records = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    docs_df = make_docs_with_conflicting_columns(
        any_scale, rng.sample(records, len(records)), "ids"
    )
    output_dir = tmp_path / "a folder"
    write_token_files(
        docs_df, str(output_dir), word_tokenizer, end_id=2, block_ids=64, file_ids=900
    )
    (output_dir / "part-000000-0000-of-a-lost-task.tok").write_bytes(b"made up")

    actual = sorted(
        rows(read_token_files(any_scale, str(output_dir)), "start", "doc_id", "ids")
    )
    tokenized = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in records
    ]
    starts = accumulate(map(len, tokenized), initial=0)
    expected = [
        (start, doc_id, np.array(ids, "<u4").tobytes())
        for start, (doc_id, _), ids in zip(starts, records, tokenized)
    ]
    assert actual == expected and len(list(output_dir.glob("*.tok"))) > 5


def test_empty_input_round_trips_and_overwrite_is_rejected(
    spark, word_tokenizer, tmp_path
):
    write_token_files(make_docs_df(spark, []), str(tmp_path), word_tokenizer, 2)
    assert rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(PySparkException, match="already exists"):
        write_token_files(
            make_docs_df(spark, [(1, "a")]), str(tmp_path), word_tokenizer, 2
        )


def test_query_matches_reference_tokenizer_on_sample_data(
    spark, data_root, word_tokenizer
):
    data_dir = str(data_root / "sf0.01")
    tokenizer = Tokenizer.from_file(word_tokenizer)
    doc_ids, texts = zip(
        *sorted(rows(queries.table(spark, data_dir, "documents"), "doc_id", "text"))
    )
    ids = [
        np.array([*encoding.ids, 2], "<u4")
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_same_rows(
        rows(queries.token_file_round_trip(spark, data_dir)), list(expected)
    )
