"""Queries over the stored feeds: unified ticks, latest prices and completeness metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.clock import Clock
from tickwarden.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    seconds_between,
)
from tickwarden.operators.periods import REPORT_HOURS
from tickwarden.plans.series import Series
from tickwarden.schemas import PRICE_SUM, PRIMARY, SECONDARY

POLL_SECONDS = 60
_TICK_COLUMNS = ["symbol", "price", "observed_at", "created_at", "source"]


def union_feeds(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Union both tables. ``is_secondary`` marks the table of origin, regardless of ``source``."""
    primary_df = primary.select(*_TICK_COLUMNS, F.lit(False).alias("is_secondary"))
    return primary_df.unionByName(
        secondary.select(*_TICK_COLUMNS, F.lit(True).alias("is_secondary"))
    )


def unified_prices(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Return all ticks from both tables, without deduplication or filtering."""
    return union_feeds(primary, secondary).select(*_TICK_COLUMNS)


def tick_sort_key() -> Column:
    """Return a key that orders unified ticks by time, primary first on ties.

    The key is a number rather than a struct so that ``min_by`` and ``max_by`` avoid a sort.
    """
    return F.unix_micros("observed_at") * 2 + F.col("is_secondary").cast("long")


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest price by ``observed_at`` from a single table."""
    return ticks.groupBy("symbol").agg(
        F.max_by("price", "observed_at").alias("price"),
        F.max("observed_at").alias("observed_at"),
    )


def get_latest_unified_prices(unified_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest tick across feeds, with its source, per symbol and any ``group_cols``."""
    # Grouping by source first keeps strings out of the aggregation buffers during the full scan.
    per_source_df = unified_df.groupBy("symbol", *group_cols, "source").agg(
        F.max(tick_sort_key()).alias("place"),
        F.max_by("price", tick_sort_key()).alias("price"),
        F.max("observed_at").alias("observed_at"),
    )
    return per_source_df.groupBy("symbol", *group_cols).agg(
        *(
            F.max_by(name, "place").alias(name)
            for name in ("price", "observed_at", "source")
        )
    )


def resample_hourly_prices(
    unified_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Forward-fill each symbol's latest tick onto an hourly grid from ``start`` through ``end``.

    Ticks are first reduced to one per grid point, so the grid size bounds each window partition.
    """
    step = SECONDS_PER_HOUR * MICROS_PER_SECOND
    last_point = int((end.timestamp() - start.timestamp()) // SECONDS_PER_HOUR)
    origin = F.unix_micros(F.lit(start))
    elapsed_micros = F.greatest(F.unix_micros("observed_at") - origin, F.lit(0))
    bucketed_df = (
        unified_df.where(F.col("observed_at") <= end)
        .withColumn("point", F.ceil(elapsed_micros / step))
        .where(F.col("point") <= last_point)
    )
    next_point = F.lead("point", 1, last_point + 1).over(
        Window.partitionBy("symbol").orderBy("point")
    )
    return (
        get_latest_unified_prices(bucketed_df, "point")
        .withColumn("until", next_point - 1)
        .withColumn("point", F.explode(F.sequence("point", "until")))
        .select(
            "symbol",
            F.timestamp_micros(origin + F.col("point") * step).alias("grid_at"),
            "price",
            "observed_at",
            "source",
        )
    )


def compute_feed_freshness(
    unified_df: DataFrame, watchlist: DataFrame, clock: Clock
) -> DataFrame:
    """Compute the latest tick's age and recent and late tick counts per watched symbol and feed."""
    is_late = (
        micros_between("observed_at", "created_at") > POLL_SECONDS * MICROS_PER_SECOND
    )
    feed = F.when(F.col("is_secondary"), SECONDARY).otherwise(PRIMARY)
    stats_df = unified_df.groupBy("symbol", feed.alias("feed")).agg(
        F.max("observed_at").alias("last_observed"),
        F.count_if(F.col("observed_at") > clock.hours_ago(REPORT_HOURS)).alias(
            "ticks_24h"
        ),
        F.count_if(is_late).alias("late_ticks"),
    )
    expected_df = watchlist.select(
        "symbol", F.explode(F.lit([PRIMARY, SECONDARY])).alias("feed")
    )
    return expected_df.join(stats_df, ["symbol", "feed"], "left").select(
        "symbol",
        "feed",
        "last_observed",
        seconds_between("last_observed", F.lit(clock.as_of)).alias("age_seconds"),
        F.zeroifnull("ticks_24h").alias("ticks_24h"),
        F.zeroifnull("late_ticks").alias("late_ticks"),
    )


def find_feed_gaps(ticks: DataFrame, poll_seconds: int = POLL_SECONDS) -> DataFrame:
    """Find gaps of at least one missed poll between a symbol's consecutive ticks."""
    series = Series.of(
        ticks.select("symbol", "observed_at", "price"), "symbol", "observed_at"
    )
    pairs_df = series.with_previous(
        "before", F.struct("observed_at", "price")
    ).to_frame()
    polls = micros_between("before.observed_at", "observed_at") / (
        poll_seconds * MICROS_PER_SECOND
    )
    return pairs_df.select(
        "symbol",
        F.col("before.observed_at").alias("gap_start"),
        F.col("observed_at").alias("gap_end"),
        (F.floor(polls + 0.5) - 1).alias("missed_polls"),
        F.col("before.price").alias("price_before"),
        F.col("price").alias("price_after"),
    ).where(F.col("missed_polls") > 0)


def profile_table(ticks: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling a price table after a write or migration."""
    return ticks.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_if(F.col("source").isNull()).alias("null_sources"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
        F.sum(F.col("price").cast(PRICE_SUM)).alias("price_sum"),
    )
