"""Verify near-duplicate candidates against their full shingle sets, in tiles of bounded size."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.components import local_connected_components
from tickwarden.llm.minhash import Similarity
from tickwarden.llm.ragged import RaggedArray
from tickwarden.llm.tasks import Batches, map_batches, rechunk_batches
from tickwarden.plans.joins import size_aware_join
from tickwarden.plans.scratch import checkpoint

BLOCK_SHINGLES = "spark.tickwarden.blockShingles"
_DEFAULT_BLOCK_SHINGLES = 2**18
# Fixed overhead per document, which also bounds the row count of a block of short texts.
_SHINGLES_PER_ROW = 256
_COLUMNS_PER_PRODUCT = 2048
_TILES_PER_BATCH = 1024
_TILE_KEY = ["group", "left_block", "right_block"]


def verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each group's left and right documents and return edges between matching components.

    ``candidates`` must be checkpointed and have ``group``, ``is_left``, ``doc_id``, ``component``
    and ``n_shingles``. Each side is split into blocks, and each left-right block pair (a tile) is
    compared within one task. Document pairs are never materialized as rows: a tile emits only the
    edges needed to connect its matches.
    """
    conf = candidates.sparkSession.conf
    block_size = int(conf.get(BLOCK_SHINGLES, str(_DEFAULT_BLOCK_SHINGLES)))
    is_left = F.col("is_left")
    weight = F.col("n_shingles") + _SHINGLES_PER_ROW

    def count_blocks(on_side):
        return F.least(
            F.ceil(F.sum(F.when(on_side, weight)) / block_size), F.count_if(on_side)
        )

    block_counts = candidates.groupBy("group").agg(
        count_blocks(is_left).alias("lefts"), count_blocks(~is_left).alias("rights")
    )
    block_counts = checkpoint(block_counts.where(F.col("lefts") * F.col("rights") > 1))
    block_id = F.pmod(
        F.xxhash64("doc_id"), F.when(is_left, F.col("lefts")).otherwise(F.col("rights"))
    )
    n_opposite_blocks = F.when(is_left, F.col("rights")).otherwise(F.col("lefts"))
    assignment = F.struct(
        "group",
        "is_left",
        "component",
        block_id.alias("own"),
        n_opposite_blocks.alias("others"),
    )
    assignments = (
        size_aware_join(candidates, block_counts, "group")
        .fillna(1, ["lefts", "rights"])
        .groupBy("doc_id")
        .agg(F.collect_set(assignment).alias("seats"))
    )
    tile_rows = (
        size_aware_join(
            texts, checkpoint(assignments), "doc_id", "inner", 56 * F.size("seats")
        )
        .select("text", F.inline("seats"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        .select(
            "group",
            F.when(is_left, F.col("own")).otherwise(F.col("other")).alias("left_block"),
            F.when(is_left, F.col("other"))
            .otherwise(F.col("own"))
            .alias("right_block"),
            "is_left",
            "component",
            "text",
        )
    )
    tiles = tile_rows.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    return map_batches(
        tiles, partial(_link_tiles, similarity=similarity), "one long, other long"
    )


def _link_tiles(batches: Batches, similarity: Similarity) -> Batches:
    tiles = groupby(_iter_shingle_sets(batches, similarity), itemgetter(0))
    edges = (_link_tile(rows, similarity) for _, rows in tiles)
    for edge_batch in batched(edges, _TILES_PER_BATCH):
        src, dst = map(np.concatenate, zip(*edge_batch))
        yield pa.record_batch({"one": src, "other": dst})


def _iter_shingle_sets(batches: Batches, similarity: Similarity) -> Iterator[tuple]:
    for batch in rechunk_batches(batches):
        tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_KEY))
        shingle_sets = similarity.sets(batch["text"]).rows()
        yield from zip(
            tile_keys,
            batch["is_left"].to_pylist(),
            batch["component"].to_pylist(),
            shingle_sets,
        )


def _link_tile(
    rows: Iterator[tuple], similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    # Deduplicate while reading so that repeated rows use no extra memory.
    distinct = {
        (is_left, component, shingles.tobytes())
        for _, is_left, component, shingles in rows
    }
    (left_ids, left), (right_ids, right) = _extract_side(distinct, True), _extract_side(
        distinct, False
    )
    intersection = _intersection_sizes(left, right)
    union = left.lengths[:, None] + right.lengths - intersection
    left_indices, right_indices = np.nonzero(
        similarity.holds(intersection, union) & (intersection > 0)
    )
    return local_connected_components(left_ids[left_indices], right_ids[right_indices])


def _extract_side(rows: set[tuple], is_left: bool) -> tuple[np.ndarray, RaggedArray]:
    side_rows = [row for row in rows if row[0] == is_left]
    values = np.frombuffer(
        b"".join(shingle_bytes for _, _, shingle_bytes in side_rows), np.uint64
    )
    lengths = np.array(
        [len(shingle_bytes) // 8 for _, _, shingle_bytes in side_rows], np.int64
    )
    return np.array([row[1] for row in side_rows], np.int64), RaggedArray.of_lengths(
        values, lengths
    )


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared shingles."""
    common = np.intersect1d(left.values, right.values)
    sizes = np.zeros((len(left.lengths), len(right.lengths)), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
        columns = common[start : start + _COLUMNS_PER_PRODUCT]
        sizes += (
            _incidence_matrix(left, columns) @ _incidence_matrix(right, columns).T
        ).astype(np.int64)
    return sizes


def _incidence_matrix(sets: RaggedArray, columns: np.ndarray) -> np.ndarray:
    in_range = np.flatnonzero(
        (sets.values >= columns[0]) & (sets.values <= columns[-1])
    )
    col_indices = np.searchsorted(columns, sets.values[in_range])
    is_match = columns[col_indices] == sets.values[in_range]
    matrix = np.zeros((len(sets.lengths), len(columns)), np.float32)
    matrix[
        np.searchsorted(sets.offsets, in_range[is_match], side="right") - 1,
        col_indices[is_match],
    ] = 1
    return matrix
