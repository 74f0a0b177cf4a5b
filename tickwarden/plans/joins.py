"""Join ticks with lookup tables that are much smaller but still grow with the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.skew import find_hot_keys

MAX_BROADCAST_KEYS = "spark.tickwarden.maxBroadcastKeys"
_DEFAULT_MAX_BROADCAST_KEYS = 1_000_000
# Approximate bytes per narrow row in compressed files and in executor memory, respectively.
_BYTES_PER_KEY = 8
_MEMORY_PER_KEY = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a narrow lookup table, such as the watchlist or the latest price per symbol."""
    if df.isStreaming or _is_estimated_small(lookup_df):
        return df.join(broadcast_if_small(lookup_df), on, how)
    return size_aware_join(df, checkpoint(lookup_df), on, how)


def size_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str = "left",
    extra_bytes: Column | None = None,
) -> DataFrame:
    """Join a checkpointed lookup table, choosing the join strategy from its measured size.

    Within the broadcast limit, ``df`` is not shuffled. Above it, only the lookup rows for hot keys
    are broadcast and the rest use a shuffle join, which handles skew without relying on session
    settings. ``extra_bytes`` is the size of a lookup row's strings and arrays, if any.
    """
    weight = (
        F.lit(1)
        if extra_bytes is None
        else 1 + F.zeroifnull(extra_bytes) / _MEMORY_PER_KEY
    )

    def can_broadcast(candidate_df: DataFrame) -> bool:
        return (
            candidate_df.agg(F.sum(weight)).first()[0] or 0
        ) <= get_max_broadcast_keys(df.sparkSession)

    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, how)
    hot_keys = find_hot_keys(df, *([on] if isinstance(on, str) else on))
    if hot_keys is None or not can_broadcast(hot_keys.within(lookup_df)):
        return df.join(lookup_df, on, how)
    hot_joined_df = hot_keys.within(df).join(
        F.broadcast(hot_keys.within(lookup_df)), on, how
    )
    return hot_joined_df.unionByName(hot_keys.outside(df).join(lookup_df, on, how))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small, to avoid shuffling the other side's hot keys.

    If the file-based size estimate is too large, the table is checkpointed and counted first.
    Above the limit, a join shuffles both sides and adaptive query execution (AQE) splits skewed
    partitions. That also needs the checkpoint: AQE cannot split a join that reads directly from
    an aggregate.
    """
    if _is_estimated_small(df):
        return F.broadcast(df)
    df = checkpoint(df)
    return broadcast_if_within_limit(df, df.count())


def broadcast_if_within_limit(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint unless ``row_count`` exceeds the broadcast limit."""
    return (
        F.broadcast(df) if row_count <= get_max_broadcast_keys(df.sparkSession) else df
    )


def get_max_broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(MAX_BROADCAST_KEYS, str(_DEFAULT_MAX_BROADCAST_KEYS)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_estimated_small(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df)
        <= get_max_broadcast_keys(df.sparkSession) * _BYTES_PER_KEY
    )
