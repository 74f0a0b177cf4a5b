"""Detect hot keys and distribute their rows across partitions to mitigate skew."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.plans.scratch import checkpoint

CHUNK_COL = "_piece"
MIN_CHUNK_ROWS = "spark.tickwarden.minPieceRows"
_DEFAULT_MIN_CHUNK_ROWS = 50_000
_CHUNKS_PER_PARTITION = 2
_SIZE_COL = "_size"


@dataclass(frozen=True)
class HotKeys:
    """Keys that each have more rows than half an average shuffle partition.

    The number of hot keys is therefore always less than twice the shuffle partition count. This
    bound makes it safe to broadcast the keys, or one row per chunk (``pieces`` is the chunk count).
    """

    keys: DataFrame
    pieces: int
    piece_rows: int

    def within(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.keys), self.keys.columns, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.keys), self.keys.columns, "left_anti")

    def cut(self, df: DataFrame, *order_cols: str) -> DataFrame:
        """Range-partition hot-key rows into roughly equal chunks, numbered in ``CHUNK_COL``.

        A key's chunk IDs ascend with ``order_cols``, and tied rows share a chunk. Each chunk is one
        partition of the result, which is checkpointed so that task retries see the same boundaries.
        """
        order_cols = (*self.keys.columns, *order_cols)
        partitioned_df = self.within(df).repartitionByRange(self.pieces, *order_cols)
        # Pre-sort once so that re-sorting in each later pass is cheap.
        return checkpoint(
            partitioned_df.sortWithinPartitions(*order_cols).withColumn(
                CHUNK_COL, F.spark_partition_id()
            )
        )


def get_min_chunk_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is not worth splitting."""
    return int(spark.conf.get(MIN_CHUNK_ROWS, str(_DEFAULT_MIN_CHUNK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, *key_cols: str) -> HotKeys | None:
    """Find hot keys by row count, or return None if there are none. Keys must be non-null."""
    spark = df.sparkSession
    max_chunks = _CHUNKS_PER_PARTITION * get_shuffle_partitions(spark)
    min_rows = get_min_chunk_rows(spark)
    counts_df = (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias(_SIZE_COL))
        .where(F.col(_SIZE_COL) > min_rows)
    )
    top_counts = [
        count
        for (count,) in counts_df.select(_SIZE_COL)
        .orderBy(F.desc(_SIZE_COL))
        .take(max_chunks)
    ]
    if not top_counts:
        return None
    rows_per_chunk = max(min_rows, math.ceil(df.count() / max_chunks))
    hot_row_count = sum(count for count in top_counts if count > rows_per_chunk)
    if not hot_row_count:
        return None
    hot_keys_df = checkpoint(
        counts_df.where(F.col(_SIZE_COL) > rows_per_chunk).drop(_SIZE_COL)
    )
    return HotKeys(
        hot_keys_df, math.ceil(hot_row_count / rows_per_chunk), rows_per_chunk
    )
