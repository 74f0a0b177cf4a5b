"""Maintain the daily summary table from stored ticks, using the store's time zone."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.clock import Clock, get_day_bounds
from tickwarden.functions.times import to_local_date
from tickwarden.operators.bars import build_daily_bars
from tickwarden.operators.feeds import union_feeds
from tickwarden.operators.periods import filter_on_day
from tickwarden.plans.joins import lookup_join
from tickwarden.plans.scratch import checkpoint
from tickwarden.schemas import BAR_COLUMNS, BAR_KEY, INSERTED
from tickwarden.sources.store import Store

UPDATED = "updated"


def upsert_bars(
    store: Store,
    bars: DataFrame,
    writer: str,
    now: datetime,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Upsert bars, preserving the ``id`` and ``created_at`` of existing rows.

    Returns the bars with ``action`` set to ``inserted`` or ``updated``. Pass their ``days`` if
    known. Only these bars are written, so other bars are unaffected even if the job fails.
    """
    if days is None:
        bars = checkpoint(bars)
        days = store.summary.days_of(bars)
    existing = store.summary.read_days(days).select(
        *BAR_KEY, F.struct("id", "created_at").alias("before")
    )
    is_new = F.col("before").isNull()
    merged = bars.join(existing, BAR_KEY, "left").select(
        *BAR_COLUMNS,
        "before.id",
        F.when(is_new, now).otherwise(F.col("before.created_at")).alias("created_at"),
        F.lit(now).alias("updated_at"),
        F.lit(writer).alias("written_by"),
    )
    written = store.summary.append(merged).join(existing, BAR_KEY, "left")
    return written.withColumn(
        "action", F.when(is_new, INSERTED).otherwise(UPDATED)
    ).drop("before")


def summarize_day(store: Store, clock: Clock, day: date) -> DataFrame:
    """Upsert the bars for one calendar day. The clock's time zone must match the store's."""
    zone = store.settle_zone(clock.zone)
    ticks = filter_on_day(
        pooled_days(store, get_overlapping_utc_days([day], zone)),
        "observed_at",
        clock,
        day,
    )
    return upsert_bars(
        store, build_daily_bars(ticks, zone), "analytics", clock.as_of, [day]
    )


def summarize_all(store: Store, clock: Clock) -> DataFrame:
    """Upsert the bars for every day that has ticks."""
    ticks = union_feeds(store.primary.read(), store.secondary.read())
    bars = build_daily_bars(ticks, store.settle_zone(clock.zone))
    return upsert_bars(store, bars, "analytics", clock.as_of)


def add_primary_ticks(
    store: Store, new_ticks: DataFrame, writer: str, now: datetime
) -> DataFrame:
    """Append checkpointed ticks whose keys are new, and rebuild the affected bars.

    Returns the rebuilt bars with ``action`` and the new tick count in ``added``. Bars are written
    first: if the job fails between the writes, a retry still sees the ticks as new and redoes both.
    """
    zone = store.settle_zone()
    affected_bars = checkpoint(get_affected_bars(new_ticks, zone))
    days = store.summary.days_of(affected_bars)
    combined_ticks = pooled_days(
        store, get_overlapping_utc_days(days, zone)
    ).unionByName(union_feeds(new_ticks, new_ticks.limit(0)))
    bars = build_daily_bars(
        filter_ticks_for_bars(combined_ticks, affected_bars, zone), zone
    )
    rebuilt_bars = upsert_bars(store, bars, writer, now, days)
    store.primary.append(new_ticks)
    return rebuilt_bars.join(affected_bars, BAR_KEY)


def get_affected_bars(new_ticks: DataFrame, zone: str) -> DataFrame:
    """Return the key of each bar affected by ``new_ticks``, with the tick count in ``added``."""
    trade_date = to_local_date("observed_at", zone).alias("trade_date")
    return new_ticks.groupBy("symbol", trade_date).agg(F.count("*").alias("added"))


def filter_ticks_for_bars(ticks: DataFrame, bars: DataFrame, zone: str) -> DataFrame:
    """Filter ticks to those belonging to the given bars, ahead of aggregation."""
    dated_ticks = ticks.withColumn("trade_date", to_local_date("observed_at", zone))
    return lookup_join(dated_ticks, bars.select(*BAR_KEY), BAR_KEY, "left_semi").drop(
        "trade_date"
    )


def pooled_days(store: Store, days: Collection[date]) -> DataFrame:
    """Read and union both feeds' ticks for the given UTC days."""
    return union_feeds(store.primary.read_days(days), store.secondary.read_days(days))


def get_overlapping_utc_days(days: Collection[date], zone: str) -> set[date]:
    """Return the UTC days that overlap the given calendar days in ``zone``."""
    bounds = [get_day_bounds(day, zone) for day in days if zone != "UTC"]
    boundary_days = {
        ts.date() for start, end in bounds for ts in (start, end - timedelta.resolution)
    }
    return boundary_days | set(days)
