"""Watchlist operators: symbol filtering, threshold lookup and coin ID mapping."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.bands import DEFAULT_THRESHOLD, threshold_or_default
from tickwarden.plans.joins import lookup_join


def filter_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep watchlist symbols only. Matching is sensitive to case, whitespace and Unicode form."""
    return lookup_join(df, watchlist.select("symbol"), "symbol", "left_semi").select(
        *df.columns
    )


def attach_threshold(
    df: DataFrame, watchlist: DataFrame, default: Decimal = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add each symbol's ``threshold``, using the default if it is null or not on the watchlist."""
    joined_df = lookup_join(df, watchlist.select("symbol", "threshold"), "symbol")
    return joined_df.withColumn("threshold", threshold_or_default("threshold", default))


def build_coin_symbol_lookup(watchlist: DataFrame) -> DataFrame:
    """Build a coin ID to symbol lookup, taking the maximum symbol if several share an ID."""
    coins_df = watchlist.where(F.col("coin_id").isNotNull())
    return coins_df.groupBy("coin_id").agg(F.max("symbol").alias("symbol"))


def map_coin_ids(
    df: DataFrame, watchlist: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add ``symbol`` by ``coin_id``. Unknown IDs are dropped, or get null if ``keep_unknown``."""
    mapped_df = lookup_join(df, build_coin_symbol_lookup(watchlist), "coin_id")
    return mapped_df if keep_unknown else mapped_df.where(F.col("symbol").isNotNull())
