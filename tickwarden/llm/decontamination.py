"""Detect benchmark contamination in documents using greedy string tiling.

Documents and benchmark items are joined on seeds: word n-grams of the minimum tile length. Pairs
whose seeds could meet the coverage threshold are then tiled, which detects an item even if its
sentences were reordered or its case and punctuation changed. The benchmark may be of any size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.llm.bloom import BloomFilter
from tickwarden.llm.rows import (
    quoted_columns,
    row_key,
    coalesce_text,
    unique_column_name,
)
from tickwarden.llm.tasks import Batches, map_batches, rechunk_batches
from tickwarden.llm.tiling import Tile, find_tiles
from tickwarden.llm.words import Words, hash_shingles
from tickwarden.plans.joins import size_aware_join
from tickwarden.plans.scratch import checkpoint

# Seeds that occur in more items than this are common phrases, which would cause join fan-out.
_COMMON_PHRASE_THRESHOLD = 16
_ITEMS_PER_ROW = 256
_ADDED_COLUMNS = ("contaminated", "n_items", "item_id", "coverage", "tiles")
_DOC_KEY_DDL = "doc struct<doc_id: long, variant: long>"
_TILES_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))


@dataclass(frozen=True)
class LeakRule:
    """An item has leaked if tiles of ``min_match`` words or more cover ``min_coverage`` of it."""

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "need tiles of at least one word, and a coverage above 0, up to 1"
            )


DEFAULT_RULE = LeakRule()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc``, ``item_id``, ``coverage`` and ``tiles`` for each item found in each document.

    ``doc`` is the :func:`row_key`, and tile offsets and lengths are in words. Duplicate rows in
    either input count once. Texts that are null or shorter than ``min_match`` words never match.
    """
    texts = docs.select(F.col("doc_id").cast("long"), coalesce_text())
    texts = texts.select(row_key().alias("doc"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), coalesce_text()).distinct()
    items = checkpoint(items.withColumn("item", F.monotonically_increasing_id()))
    pairs = _find_candidate_pairs(texts, items, rule)

    part = F.floor(
        F.row_number().over(Window.partitionBy("doc").orderBy("item")) / _ITEMS_PER_ROW
    )
    pairs = pairs.withColumn("part", part)
    items_by_doc = (
        size_aware_join(pairs, items, "item", "inner", F.octet_length("text"))
        .groupBy("doc", "part")
        .agg(
            F.collect_list(F.struct("item_id", "text")).alias("items"),
            F.sum(F.octet_length("text") + 32).alias("bytes"),
        )
    )
    joined = size_aware_join(
        texts, checkpoint(items_by_doc), "doc", "inner", F.col("bytes")
    )
    tiles_ddl = "tiles array<struct<item_start: int, doc_start: int, length: int>>"
    schema = f"{_DOC_KEY_DDL}, item_id long, coverage double, {tiles_ddl}"
    return map_batches(joined, partial(_tile_pairs, rule=rule), schema).distinct()


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, ``item_id``, ``coverage`` and ``tiles`` to each document.

    The last three describe the leak with the highest coverage, with ties broken by the smallest
    item id, and are null for clean documents. All rows are preserved, regardless of id or text
    length. Existing columns with these names are replaced. An empty benchmark marks every row as
    clean, and empty input produces empty output.
    """
    join_key = unique_column_name(docs, "doc")
    top_leak = F.min(
        F.struct((-F.col("coverage")).alias("order"), "item_id", "coverage", "tiles")
    )
    leak_summary = (
        find_leaks(docs, benchmark, rule)
        .groupBy(F.col("doc").alias(join_key))
        .agg(F.count("*").alias("n_items"), top_leak.alias("worst"))
        .select(join_key, "n_items", "worst.item_id", "worst.coverage", "worst.tiles")
    )
    passthrough_cols = quoted_columns(docs, without=_ADDED_COLUMNS)
    keyed = docs.select(*passthrough_cols, row_key().alias(join_key))
    return size_aware_join(
        keyed, checkpoint(leak_summary), join_key, "left", 40 * F.size("tiles")
    ).select(
        *passthrough_cols,
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        "coverage",
        "tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all columns."""
    join_key = unique_column_name(docs, "doc")
    contaminated_keys = checkpoint(
        find_leaks(docs, benchmark, rule)
        .select(F.col("doc").alias(join_key))
        .distinct()
    )
    return size_aware_join(
        docs.withColumn(join_key, row_key()), contaminated_keys, join_key, "left_anti"
    ).drop(join_key)


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return the ``(doc, item)`` pairs whose shared seeds could meet the coverage threshold."""
    seeds = checkpoint(_build_item_seeds(items, rule))
    seed_filter = texts.sparkSession.sparkContext.broadcast(BloomFilter.of(seeds))
    probe = partial(
        _extract_seeds,
        width=rule.min_match,
        wanted=lambda hashes: seed_filter.value.may_hold(hashes),
    )
    hits = map_batches(
        texts, probe, f"{_DOC_KEY_DDL}, hash long, position int, n_words int"
    )
    hits = checkpoint(hits.select("doc", "hash").distinct())
    return (
        size_aware_join(hits, seeds, "hash", "inner")
        .groupBy("doc", "item")
        .agg((F.sum("reach") >= F.max("needed")).alias("could_leak"))
        .where("could_leak")
        .select("doc", "item")
    )


def _build_item_seeds(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each item's seeds with the word counts used to prune candidate pairs.

    ``reach`` is the most words a seed can cover, and ``needed`` is the total the item requires.
    Common phrases are dropped and assumed to match, unless they alone would be enough for a leak.
    """
    extract_all_seeds = partial(
        _extract_seeds,
        width=rule.min_match,
        wanted=lambda hashes: np.ones(len(hashes), bool),
    )
    schema = "item long, hash long, position int, n_words int"
    seeds = checkpoint(
        map_batches(items.select("item", "text"), extract_all_seeds, schema)
    )
    item_counts = seeds.groupBy("hash").agg(F.count_distinct("item").alias("sharers"))
    seeds = size_aware_join(
        seeds,
        checkpoint(item_counts.where(F.col("sharers") > _COMMON_PHRASE_THRESHOLD)),
        "hash",
    )
    is_common = F.col("sharers").isNotNull()
    position = F.col("position")
    item_window = Window.partitionBy("item")
    preceding_window = item_window.orderBy(position).rowsBetween(
        Window.unboundedPreceding, -1
    )
    gap = position - F.max(F.when(is_common, position)).over(preceding_window)
    added_words = F.least(gap, F.lit(rule.min_match))
    min_words = F.floor(F.col("n_words") * rule.min_coverage)
    can_skip = F.col("assumed") < min_words
    required_words = F.when(can_skip, min_words - F.col("assumed")).otherwise(min_words)
    return (
        seeds.withColumn("step", F.when(is_common, added_words).otherwise(0))
        .withColumn("assumed", F.sum("step").over(item_window))
        .where(~(is_common & can_skip))
        .groupBy("item", "hash", required_words.alias("needed"))
        .agg((F.count("*") * rule.min_match).alias("reach"))
    )


def _extract_seeds(
    batches: Batches, width: int, wanted: Callable[[np.ndarray], np.ndarray]
) -> Batches:
    for batch in rechunk_batches(batches):
        words = Words.without_punctuation(batch["text"]).hashes()
        seeds = hash_shingles(words, width)
        seed_indices = np.flatnonzero(wanted(seeds.values))
        row_indices = np.searchsorted(seeds.offsets, seed_indices, side="right") - 1
        yield (
            batch.drop_columns("text")
            .take(row_indices)
            .append_column("hash", pa.array(seeds.values[seed_indices].view(np.int64)))
            .append_column(
                "position",
                pa.array(seed_indices - seeds.offsets[row_indices], pa.int32()),
            )
            .append_column("n_words", pa.array(words.lengths[row_indices], pa.int32()))
        )


def _tile_pairs(batches: Batches, rule: LeakRule) -> Batches:
    for batch in rechunk_batches(batches):
        doc_words = list(Words.without_punctuation(batch["text"]).hashes().rows())
        items = batch["items"].flatten()
        row_indices = np.repeat(
            np.arange(batch.num_rows), batch["items"].value_lengths().to_numpy()
        )
        item_words = Words.without_punctuation(items.field("text")).hashes()
        tilings = [
            find_tiles(item, doc_words[i], rule.min_match)
            for item, i in zip(item_words.rows(), row_indices)
        ]
        coverage = (
            np.array([sum(tile.length for tile in tiles) for tiles in tilings])
            / item_words.lengths
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices),
                "item_id": items.field("item_id"),
                "coverage": coverage,
                "tiles": pa.array(tilings, _TILES_TYPE),
            }
        ).filter(coverage >= rule.min_coverage)
