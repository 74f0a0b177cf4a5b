"""Detect price divergence between the primary and secondary feeds."""

from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.decimals import percent
from tickwarden.functions.times import micros_between
from tickwarden.operators.feeds import latest_prices
from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.series import Series
from tickwarden.schemas import PERCENT, PRIMARY, SECONDARY

# The feeds diverge when their prices differ by more than this percentage.
LIMIT_PCT = Decimal(1)


def diff_pct(price: Column, other: Column) -> Column:
    """Return the absolute difference between the two prices as a percentage of ``price``."""
    return percent(F.abs(price - other), price)


def are_apart(price: Column, other: Column, limit_pct: Decimal = LIMIT_PCT) -> Column:
    """Check if :func:`diff_pct` exceeds the limit, without dividing. ``price`` must be positive."""
    step = Decimal(1).scaleb(-PERCENT.scale)
    cutoff_pct = Decimal(limit_pct).quantize(step, ROUND_FLOOR) + step / 2
    return F.abs(price - other) >= price * F.lit(cutoff_pct / 100)


def source_divergence(
    primary: DataFrame, secondary: DataFrame, source: str | None = PRIMARY
) -> DataFrame:
    """Compare each symbol's latest primary and secondary prices, regardless of staleness.

    Primary rows are filtered by ``source`` unless it is None.
    """
    if source is not None:
        primary = primary.where(F.col("source") == source)
    primary_df = latest_prices(primary).select(
        "symbol", F.col("price").alias("primary_price")
    )
    secondary_df = latest_prices(secondary).select(
        "symbol", F.col("price").alias("secondary_price")
    )
    price = F.col("primary_price")
    other = F.col("secondary_price")
    return primary_df.join(secondary_df, "symbol", "left").withColumns(
        {"price_diff": F.abs(price - other), "diff_pct": diff_pct(price, other)}
    )


def flag_divergence(
    comparison_df: DataFrame, limit_pct: Decimal = LIMIT_PCT
) -> DataFrame:
    """Add ``flagged``: whether ``diff_pct`` exceeds the limit, or null if ``diff_pct`` is null."""
    return comparison_df.withColumn("flagged", F.col("diff_pct") > limit_pct)


def compute_divergence_history(
    primary: DataFrame, secondary: DataFrame, limit_pct: Decimal = LIMIT_PCT
) -> DataFrame:
    """Compare each primary tick with the secondary price as of its timestamp."""
    joined_df = _asof_join_secondary(primary, secondary).to_frame()
    return flag_divergence(
        joined_df.select(
            "symbol",
            "observed_at",
            F.col("price").alias("primary_price"),
            F.col("standing.observed_at").alias("secondary_at"),
            F.col("standing.price").alias("secondary_price"),
            diff_pct(F.col("price"), F.col("standing.price")).alias("diff_pct"),
        ),
        limit_pct,
    )


def divergence_episodes(
    primary: DataFrame, secondary: DataFrame, limit_pct: Decimal = LIMIT_PCT
) -> DataFrame:
    """Group consecutive divergent primary ticks into episodes, ignoring non-positive ones."""
    prices = (F.col("price"), F.col("standing.price"))
    diverges = F.col("diverges")
    # Ticks belong to the same episode exactly when they share the next non-divergent tick.
    return (
        _asof_join_secondary(primary.where(F.col("price") > 0), secondary)
        .with_column("diverges", are_apart(*prices, limit_pct))
        .with_next("resolved_at", F.when(~diverges, F.col("observed_at")))
        .to_frame()
        .where(diverges)
        .groupBy("symbol", "resolved_at")
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("last_at"),
            F.count("*").alias("ticks"),
            F.max(diff_pct(*prices)).alias("max_diff_pct"),
        )
        .select(
            "symbol", "started_at", "last_at", "ticks", "max_diff_pct", "resolved_at"
        )
    )


def confirm_rejects(
    rejects: DataFrame, secondary: DataFrame, limit_pct: Decimal = LIMIT_PCT
) -> DataFrame:
    """Match each reject to the secondary tick nearest in time. Agreement confirms a real move."""
    neighbors_df = (
        _interleave_feeds(
            rejects.select("id", "symbol", "observed_at", "price"), secondary, "id"
        )
        .with_previous("before", _secondary_tick())
        .with_next("after", _secondary_tick())
        .to_frame()
        .where("is_checked")
    )
    gap_after = micros_between("observed_at", "after.observed_at")
    gap_before = micros_between("before.observed_at", "observed_at")
    nearest = F.when(gap_after < gap_before, F.col("after")).otherwise(
        F.coalesce("before", "after")
    )
    price = F.col("price")
    return neighbors_df.select(
        "id",
        "symbol",
        "price",
        nearest["observed_at"].alias("secondary_at"),
        nearest["price"].alias("secondary_price"),
        F.when(price > 0, diff_pct(price, nearest["price"])).alias("diff_pct"),
    ).withColumn("confirmed", F.coalesce(F.col("diff_pct") <= limit_pct, F.lit(False)))


def divergence_alerts(ticks: DataFrame, limit_pct: Decimal = LIMIT_PCT) -> DataFrame:
    """Emit an alert for each batch after which a symbol's latest prices start or stop diverging.

    ``ticks`` holds incoming ticks from both sources, with positive prices.
    """
    feeds = (PRIMARY, SECONDARY)
    per_batch_df = ticks.groupBy("symbol", "batch_id").agg(
        *(
            F.max(F.when(F.col("source") == feed, recency_struct())).alias(feed)
            for feed in feeds
        )
    )
    history_df = (
        Series.of(checkpoint(per_batch_df), "symbol", "batch_id")
        .with_greatest_before(**{f"{feed}_before": F.col(feed) for feed in feeds})
        .to_frame()
    )
    prices_before = [F.col(f"{feed}_before.price") for feed in feeds]
    prices_after = [F.greatest(feed, f"{feed}_before")["price"] for feed in feeds]
    was_divergent, is_divergent = (
        F.coalesce(are_apart(*prices, limit_pct), F.lit(False))
        for prices in (prices_before, prices_after)
    )
    return history_df.where(was_divergent != is_divergent).select(
        "symbol",
        "batch_id",
        F.when(is_divergent, "raised").otherwise("cleared").alias("alert"),
        prices_after[0].alias("primary_price"),
        prices_after[1].alias("secondary_price"),
        diff_pct(*prices_after).alias("diff_pct"),
    )


def recency_struct() -> Column:
    """Wrap the price in a struct whose maximum is the latest tick, or the first sent on ties."""
    return F.struct(
        "observed_at",
        F.bitwise_not("batch_id").alias("earlier_batch"),
        F.bitwise_not("pos").alias("earlier_pos"),
        "price",
    )


def _interleave_feeds(
    left_df: DataFrame, secondary: DataFrame, *tie_breakers: str
) -> Series:
    """Union ``left_df`` and the secondary ticks into one time series, secondary first on ties.

    Windowing over this series gives an as-of join that matches each row to at most one tick.
    ``tie_breakers`` also allow many rows with the same timestamp to be split into chunks.
    """
    ticks = secondary.select(
        "symbol", "observed_at", "price", F.lit(False).alias("is_checked")
    )
    combined_df = left_df.withColumn("is_checked", F.lit(True)).unionByName(
        ticks, allowMissingColumns=True
    )
    return Series.of(combined_df, "symbol", "observed_at", "is_checked", *tie_breakers)


def _secondary_tick() -> Column:
    return F.when(~F.col("is_checked"), F.struct("observed_at", "price"))


def _asof_join_secondary(primary: DataFrame, secondary: DataFrame) -> Series:
    return (
        _interleave_feeds(primary.select("symbol", "observed_at", "price"), secondary)
        .with_previous("standing", _secondary_tick())
        .where(F.col("is_checked"))
    )
