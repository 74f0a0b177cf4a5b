"""Pack tokenized documents into fixed-capacity training sequences.

Chunks of equal length are interchangeable, so bin packing is solved once for the whole corpus on a
histogram of chunk lengths. Each chunk is then assigned a slot by its row number within its length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.bin_packing import BinPattern, pack_histogram
from tickwarden.llm.ragged import RaggedArray, ragged_ranges
from tickwarden.llm.ranks import add_group_row_number
from tickwarden.llm.rows import quoted_columns, coalesce_text, unique_column_name
from tickwarden.llm.tasks import Batches, map_batches, rechunk_batches
from tickwarden.llm.tokenizing import ENCODE_BYTES, SharedTokenizer
from tickwarden.plans.joins import broadcast_if_within_limit
from tickwarden.plans.scratch import checkpoint

CAPACITY = 4096
_SLOT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length``, and ``ids`` as
    little-endian 32-bit integers. A null or empty text produces only the EOS token. Rows are chunked
    independently, regardless of ``doc_id``, and other columns are ignored.
    """
    tokenizer = SharedTokenizer.from_file(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches, size=ENCODE_BYTES):
            ids = tokenizer.encoder().encode(batch["text"], eos_id)
            chunk_indices = ragged_ranges(
                np.zeros(batch.num_rows, np.int64), -(-ids.lengths // capacity)
            )
            row_indices = chunk_indices.owners()
            starts = chunk_indices.values * capacity
            chunks = RaggedArray(
                ids.values,
                np.append(ids.offsets[row_indices] + starts, len(ids.values)),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.values.astype(np.int32),
                    "start": starts,
                    "length": chunks.lengths,
                    "ids": chunks.to_binary(),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), coalesce_text())
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it, both zero-based and contiguous.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other input is
    rejected. Duplicate rows each get their own slot. Existing ``sequence_id`` and ``offset`` columns
    are replaced, other columns pass through, and empty input produces empty output. At most
    ``capacity`` counts are collected to the driver.
    """
    passthrough_cols = quoted_columns(chunks, without=("sequence_id", "offset"))
    chunks = checkpoint(chunks.select(*passthrough_cols))
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    patterns = pack_histogram(dict(chunks.groupBy(length).count().collect()), capacity)

    row_number = unique_column_name(chunks, "number")
    slot_range = unique_column_name(chunks, "seat")
    numbered = add_group_row_number(chunks, "length", ["doc_id", "piece"], row_number)
    slot_ranges = _build_slot_ranges(chunks.sparkSession, patterns).select(
        F.struct(*_SLOT_COLUMNS).alias(slot_range)
    )
    row_number = F.col(row_number)
    slot_range = F.col(slot_range)
    in_range = (slot_range["first_number"] <= row_number) & (
        row_number < slot_range["end_number"]
    )
    slot_index = row_number - slot_range["first_number"]
    sequence_id = slot_range["first_sequence"] + F.call_function(
        "div", slot_index, slot_range["copies"]
    )
    return numbered.join(
        slot_ranges, (F.col("length") == slot_range["length"]) & in_range
    ).select(
        *passthrough_cols,
        sequence_id.alias("sequence_id"),
        (
            slot_range["first_offset"]
            + slot_index % slot_range["copies"] * slot_range["length"]
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_ranges(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Build a lookup table of the chunk row numbers assigned to each length in each pattern."""
    slot_ranges = []
    assigned_counts = Counter()
    sequence_id = 0
    for contents, num_bins in patterns:
        offset = 0
        for length, slots_per_bin in contents:
            end = assigned_counts[length] + slots_per_bin * num_bins
            slot_ranges.append(
                (
                    length,
                    assigned_counts[length],
                    end,
                    slots_per_bin,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length], offset = end, offset + slots_per_bin * length
        sequence_id += num_bins
    columns = np.array(slot_ranges, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return broadcast_if_within_limit(
        spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS)), len(slot_ranges)
    )
