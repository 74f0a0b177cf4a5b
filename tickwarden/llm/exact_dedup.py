"""Exact deduplication by deterministic block naming, with built-in functions only.

Texts are cut into blocks of a fixed number of bytes, and a block's name is its rank among all
blocks. Neighbouring names are then paired and ranked in turn, which halves a text's names at each
level until one is left. No hash stands in for content, so different texts cannot collide.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.ranks import rank_values
from tickwarden.llm.rows import (
    quoted_columns,
    row_key,
    coalesce_text,
    unique_column_name,
)
from tickwarden.plans.joins import size_aware_join
from tickwarden.plans.scratch import checkpoint

BLOCK_BYTES = 2048
# What a shuffled row weighs besides its value.
_ROW_BYTES = 64
_NO_BLOCK_ID = -1
_ADDED_COLUMNS = ("keep_id", "group_size", "kept")


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each distinct ``(doc_id, text)``: ``doc``, ``n_rows`` and ``identity``.

    ``doc`` is the :func:`row_key`, and ``n_rows`` says how often it occurs. ``identity`` holds the
    level at which the text came down to one name, and that name; it is equal exactly for equal
    texts. A long text is spread over as many tasks as it has blocks.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    named = rank_values(
        _split_into_blocks(docs, block_bytes),
        lambda block: F.length(block) + _ROW_BYTES,
    )
    finished = []
    for level in count():
        pairs = checkpoint(_merge_adjacent_blocks(named))
        identity = F.struct(
            F.lit(level).alias("level"), F.col("value.left").alias("name")
        )
        is_finished = F.col("width") == 1
        finished.append(
            pairs.where(is_finished).select("doc", "n_rows", identity.alias("identity"))
        )
        unfinished = pairs.where(~is_finished)
        if unfinished.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        halved = unfinished.withColumn("width", F.shiftright(F.col("width") + 1, 1))
        named = rank_values(halved, lambda _: F.lit(_ROW_BYTES))


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``. Of equal texts, the largest ``doc_id`` is kept.

    Texts are compared byte for byte, and null counts as empty. Every row comes back and counts in
    its group's size; repeated rows share one verdict. A null ``doc_id`` is kept only if no copy has
    an id. Columns with the added names are replaced, and an empty table stays empty.
    """
    names = assign_content_ids(docs, block_bytes)
    groups = names.groupBy("identity").agg(
        F.max("doc.doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    copied = size_aware_join(
        names, checkpoint(groups.where("group_size > 1")), "identity", "inner"
    )
    key = unique_column_name(docs, "doc")
    verdicts = checkpoint(
        copied.select(F.col("doc").alias(key), "keep_id", "group_size")
    )
    carried = quoted_columns(docs, without=_ADDED_COLUMNS)
    keep_id = F.coalesce("keep_id", "doc_id")
    return size_aware_join(
        docs.select(*carried, row_key().alias(key)), verdicts, key
    ).select(
        *carried,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Each text's blocks as ``value``, at a ``position`` below ``width``. Empty texts have one."""
    texts = docs.select(
        row_key().alias("doc"), coalesce_text().cast("binary").alias("bytes")
    )
    width = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast("int")
    positions = F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("position")
    block = F.substring("bytes", F.col("position") * block_bytes + 1, block_bytes)
    return (
        texts.withColumn("width", width)
        .select("*", positions)
        .select(
            "doc", "position", "width", F.lit(1).alias("n_rows"), block.alias("value")
        )
    )


def _merge_adjacent_blocks(named: DataFrame) -> DataFrame:
    """Join each even position's name with the next. Repeated rows fall together and are counted."""
    is_left = F.col("position") % 2 == 0
    left = F.max(F.when(is_left, F.col("rank")))
    right = F.max(F.when(is_left, _NO_BLOCK_ID).otherwise(F.col("rank")))
    return named.groupBy(
        "doc", "width", F.shiftright("position", 1).alias("position")
    ).agg(
        F.sum(F.when(is_left, F.col("n_rows"))).alias("n_rows"),
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
    )
