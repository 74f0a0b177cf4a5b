"""Queries that read, maintain and export the daily summary."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tickwarden.clock import Clock
from tickwarden.jobs import analytics, maintenance
from tickwarden.jobs.summary import summarize_day
from tickwarden.operators import bars
from tickwarden.operators.periods import filter_last_days
from tickwarden.plans.scratch import new_scratch_path
from tickwarden.queries.snapshot import CLOCK, REPORTING_ZONE, Snapshot
from tickwarden.schemas import BAR_COLUMNS, BAR_KEY, BAR_PRICES
from tickwarden.streaming import loading
from tickwarden.streaming.replay import replay_in_chunks

logger = logging.getLogger(__name__)


def recent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's stored bars, numbered from the most recent day."""
    recent_bars = filter_last_days(
        Snapshot(spark, data_dir)["daily_summary"], "trade_date", CLOCK
    )
    numbered_bars = bars.add_line_numbers(recent_bars.select(*BAR_KEY, *BAR_PRICES))
    return numbered_bars.select(*BAR_KEY, "line_no", *BAR_PRICES)


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored daily bars into weekly and monthly bars."""
    return bars.with_sources_as_string(
        bars.roll_up_bars(Snapshot(spark, data_dir)["daily_summary"])
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change and seven-day moving average of each symbol's close."""
    return bars.compute_daily_returns(Snapshot(spark, data_dir)["daily_summary"])


def reconcile_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored bars against bars recomputed from the stored ticks."""
    snapshot = Snapshot(spark, data_dir)
    return bars.reconcile_bars(
        snapshot["daily_summary"], bars.build_daily_bars(snapshot.pooled())
    )


def upsert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert yesterday's bars and return the full summary with the action taken for each bar."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices", "secondary_prices", "daily_summary")
    upserted = summarize_day(store, CLOCK, CLOCK.days_ago(1)).select(*BAR_KEY, "action")
    logger.info("upserted %d bars", upserted.count())
    summary = store.summary.read().select(*BAR_COLUMNS, "created_at", "updated_at")
    return (
        bars.with_sources_as_string(summary)
        .join(upserted, BAR_KEY, "left")
        .fillna("kept", "action")
    )


def multi_writer_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a local-time summary after the daily job, a backfill and the stream write to it."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices", "secondary_prices")
    clock = Clock(CLOCK.as_of, store.settle_zone(REPORTING_ZONE))
    summarize_day(store, clock, clock.days_ago(1))
    maintenance.backfill_legacy_prices(store, snapshot["legacy_prices"], clock.as_of)
    for batches in replay_in_chunks(snapshot["tick_batches"], "batch_id"):
        loading.refresh_daily_summary(store, batches).awaitTermination()
    return bars.with_sources_as_string(
        store.summary.read().select(*BAR_COLUMNS, "written_by")
    )


def export_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last week's bars as CSV and return the exported lines with line numbers."""
    store = Snapshot(spark, data_dir).new_store("daily_summary")
    return analytics.export_summary(
        store, new_scratch_path(spark, "export"), CLOCK
    ).lines()


def analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analytics job and return the exported bars."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices", "secondary_prices", "daily_summary")
    report = analytics.run_analytics(store, new_scratch_path(spark, "export"), CLOCK)
    return bars.with_sources_as_string(report.export.bars.select(*BAR_COLUMNS))


def polls_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw responses to export on an empty store and return all daily bars."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store()
    analytics.run_full_pipeline(
        store,
        snapshot["raw_polls"],
        snapshot["watchlist"],
        new_scratch_path(spark, "export"),
        CLOCK,
    )
    return bars.with_sources_as_string(store.summary.read().select(*BAR_COLUMNS))
