"""Assigning records to weighted shards by rendezvous hashing, with built-in functions only."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.ranks import add_group_row_number

_UNIFORM_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The index of the shard that draws the highest score for ``key``.

    A shard scores ``-weight / ln(u)``, where ``u`` is uniform and depends only on the key and that
    shard. So shards receive keys in proportion to their weights, a new shard takes keys only for
    itself, and a shard retired with weight zero gives up only its own. Null is a key too.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite, not negative and not all zero")

    def bid(weight: Column, shard: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, shard), 64 - _UNIFORM_BITS)
        uniform = (draw + 0.5) / float(2**_UNIFORM_BITS)
        return F.struct((-weight / F.log(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(F.lit([float(weight) for weight in weights]), bid))[
        "shard"
    ]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a record's place in its shard, counted from zero without gaps.

    Slots follow a hash of the key, so a shard is read in a shuffled but repeatable order. Rows with
    one key, null included, share a shard and take neighbouring slots. Other columns are carried
    along, except that ``shard`` and ``slot`` are replaced. An empty table stays empty.
    """
    placed = records.withColumn("shard", rendezvous_shard(F.col(key), weights))
    return add_group_row_number(placed, "shard", [key], "slot")


def count_shard_moves(
    records: DataFrame,
    before: Sequence[float],
    after: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """What a change of weights would cost: ``from_shard``, ``to_shard`` and ``n_records``."""
    old = rendezvous_shard(F.col(key), before)
    new = rendezvous_shard(F.col(key), after)
    return (
        records.groupBy(old.alias("from_shard"), new.alias("to_shard"))
        .agg(F.count("*").alias("n_records"))
        .where(F.col("from_shard") != F.col("to_shard"))
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet under ``shard=<index>``. Taken by name, a shard's files are in slot order."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
