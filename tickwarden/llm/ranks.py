"""Numbering and ranking rows with built-in functions, however many of them share a key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.llm.rows import quoted_columns, unique_column_name
from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.skew import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 4
# monotonically_increasing_id() holds the partition above this many bits of row number.
_ROW_BITS = 33


def add_group_row_number(
    rows: DataFrame, group: str, order: list[str], name: str
) -> DataFrame:
    """Number each group's rows from zero, without gaps, in the order of a hash of ``order``.

    A group is cut into buckets by the hash's leading bits. Buckets are numbered side by side and
    shifted by the size of those before them, so the numbers do not depend on any partitioning.
    ``rows`` are read twice, and ``group`` must not be null.
    """
    bucket = unique_column_name(rows, "bucket")
    before = unique_column_name(rows, "before")
    bits = (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    ).bit_length()
    scrambled = F.xxhash64(*order)
    bucketed = rows.withColumn(bucket, F.shiftright(scrambled, 64 - bits))
    size = F.count("*")
    earlier = F.sum(size).over(Window.partitionBy(group).orderBy(bucket)) - size
    shifts = bucketed.groupBy(group, bucket).agg(earlier.alias(before))
    place = (
        F.row_number().over(
            Window.partitionBy(group, bucket).orderBy(scrambled, *order)
        )
        - 1
    )
    return bucketed.join(shifts, [group, bucket]).select(
        *quoted_columns(rows, without=(name,)), (F.col(before) + place).alias(name)
    )


def rank_values(rows: DataFrame, weight: Callable[[Column], Column]) -> DataFrame:
    """Replace the column ``value`` by ``rank``: the number of rows that hold a smaller value.

    This is one sort by range, in which each value is shuffled once. A value that outweighs half a
    partition is salted so that it spans several; the ranks of its runs are joined up afterwards.
    Hashes only decide what is salted. Ranks are equal exactly if the values are.
    """
    others = [name for name in rows.columns if name != "value"]
    partitions = get_shuffle_partitions(rows.sparkSession)
    hashed = rows.withColumn("hash", F.xxhash64("value"))
    salted = hashed.join(
        F.broadcast(_salt_counts(hashed, weight, partitions)), "hash", "left"
    )
    salted = salted.select(
        *others, "value", F.pmod(F.xxhash64(*others), "salts").alias("salt")
    )
    placed = (
        salted.repartitionByRange("value", "salt")
        .sortWithinPartitions("value", "salt")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("run", F.min("place").over(Window.partitionBy("value", "salt")))
    )
    opens_salted_run = F.col("salt").isNotNull() & (F.col("place") == F.col("run"))
    kept_value = F.when(opens_salted_run, F.col("value")).alias("value")
    # Ranges are drawn from a sample, so only a pinned result has places that a retry cannot move.
    runs = checkpoint(placed.select(*others, "run", kept_value))

    first_run = F.min("run").over(Window.partitionBy("value")).alias("first_run")
    joined_up = runs.where(F.col("value").isNotNull()).select("run", first_run)
    partition = F.shiftright("run", _ROW_BITS).alias("partition")
    size = F.count("*")
    earlier = F.sum("size").over(Window.orderBy("partition")) - F.col("size")
    shifts = (
        runs.groupBy(partition).agg(size.alias("size")).withColumn("earlier", earlier)
    )
    # Both tables have a few rows for each partition at most.
    return (
        runs.join(F.broadcast(joined_up), "run", "left")
        .withColumn("run", F.coalesce("first_run", "run"))
        .select("*", partition)
        .join(F.broadcast(shifts), "partition")
        .select(*others, (F.col("earlier") + F.pmod("run", 2**_ROW_BITS)).alias("rank"))
    )


def _salt_counts(
    hashed: DataFrame, weight: Callable[[Column], Column], partitions: int
) -> DataFrame:
    """How many runs each heavy hash is spread over. At most ``2 * partitions`` hashes are heavy."""
    loads = hashed.groupBy("hash").agg(F.sum(weight(F.col("value"))).alias("load"))
    share = F.col("load") / loads.agg(F.sum("load")).scalar()
    salts = loads.select("hash", F.ceil(share * 2 * partitions).alias("salts"))
    return salts.where(F.col("salts") > 1)
