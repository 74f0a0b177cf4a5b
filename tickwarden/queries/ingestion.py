"""Queries that run an ingestion job and return its results."""

import logging
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.functions.times import to_local_date
from tickwarden.jobs import imports, ingest, loads
from tickwarden.jobs.incidents import list_incidents
from tickwarden.jobs.run_log import apply_run_events
from tickwarden.operators.keys import find_key_conflicts
from tickwarden.plans.joins import lookup_join
from tickwarden.queries.snapshot import CLOCK, Snapshot
from tickwarden.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    BAR_KEY,
    INSERTED,
    PRIMARY,
    SECONDARY,
    TICK_KEY,
)
from tickwarden.streaming.replay import PlannedStop, FailingPriceStore

logger = logging.getLogger(__name__)


def ingest_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the primary feed through the quality gate and return one run log row per poll."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices")
    runs_df = ingest.ingest_gated(
        store, snapshot["raw_polls"], snapshot["watchlist"]
    ).runs
    return runs_df.select(
        *_poll_status_columns(),
        "api_latency_ms",
        *_record_count_columns("processed", "inserted", "skipped", "rejected"),
    )


def ingest_ungated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the primary feed without the quality gate and return one run log row per poll."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices")
    runs_df = ingest.ingest_ungated(
        store, snapshot["raw_polls"], snapshot["watchlist"]
    ).runs
    missing = F.col("symbols_missing").alias("missing")
    return runs_df.select(
        *_poll_status_columns(),
        *_record_count_columns("processed", "inserted", "skipped"),
        missing,
    )


def run_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a tick write failure into ungated ingestion, retry, and return the incidents."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices")
    inputs = (snapshot["raw_polls"], snapshot["watchlist"])
    with suppress(PlannedStop):
        ingest.ingest_ungated(FailingPriceStore(spark, store.root), *inputs)
    ingest.ingest_ungated(store, *inputs)
    return list_incidents(store).drop("noted_at")


def ingest_single_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load single-symbol responses and return the outcome and table row count after each poll."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices")
    initial_row_count = store.primary.read().count()
    result = ingest.ingest_single_symbol(store, snapshot["raw_polls"])
    return ingest.build_single_symbol_report(result, initial_row_count)


def seed_secondary_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each secondary response atomically and return each poll's outcome and counts."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("secondary_prices")
    result = ingest.seed_secondary_feed(
        store, snapshot["raw_polls"], snapshot["watchlist"]
    )
    return ingest.build_seed_report(result)


def write_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the primary feed through the quality gate and return the newly written rejects."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices", "quality_rejects")
    initial_version = store.rejects.version
    ingest.ingest_gated(store, snapshot["raw_polls"], snapshot["watchlist"])
    return store.rejects.read_added(initial_version).select(
        F.col("batch_id").alias("poll_id"),
        "pos",
        "symbol",
        "price",
        "observed_at",
        "reject_reason",
        "expected_range_min",
        "expected_range_max",
    )


def route_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending primary ticks in one gated run and return each tick's outcome."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices")
    routed_df, counts = loads.route_ticks(
        store, snapshot.waiting_ticks(PRIMARY), snapshot["watchlist"]
    )
    logger.info("%s", counts)
    return routed_df.select(
        *ARRIVAL_ORDER_COLUMNS, "symbol", "outcome", "reject_reason"
    )


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert pending primary ticks, skipping existing keys, and return the full table."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.new_store("primary_prices").primary
    logger.info("%s", loads.insert_ignore(table, snapshot.waiting_ticks(PRIMARY)))
    return table.read().select(*TICK_KEY, "price", "source", "batch_id")


def insert_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert pending secondary ticks atomically and return any conflicting keys that abort it."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.new_store("secondary_prices").secondary
    ticks_df = snapshot.waiting_ticks(SECONDARY)
    try:
        logger.info("%s", loads.insert_strict(table, ticks_df))
    except loads.LoadAborted as exc:
        logger.warning("%s", exc)
        return exc.conflicts
    return find_key_conflicts(ticks_df.limit(0), table.read())


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast untyped price rows to the schema and return each with its rule violations."""
    snapshot = Snapshot(spark, data_dir)
    valid_df, invalid_df = imports.validate_imports(
        snapshot.new_store(), snapshot["price_imports"], CLOCK.as_of
    )
    return valid_df.withColumn("violations", F.lit("")).unionByName(
        invalid_df.drop("offered")
    )


def import_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import untyped rows into the primary table. Return outcomes, with bars for inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices", "secondary_prices", "daily_summary")
    report_df, counts = imports.import_prices(
        store, snapshot["price_imports"], CLOCK.as_of
    )
    logger.info("%s", counts)
    trade_date = F.when(
        F.col("outcome") == INSERTED, to_local_date("observed_at", store.zone)
    )
    measure_cols = ("close_price", "avg_price", "record_count")
    bars_df = store.summary.read().select(*BAR_KEY, *measure_cols)
    return lookup_join(
        report_df.withColumn("trade_date", trade_date), bars_df, BAR_KEY
    ).select("row_id", "outcome", "violations", "trade_date", *measure_cols)


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending start and finish events and return the full run log."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("etl_logs")
    apply_run_events(store, snapshot["run_events"])
    return store.run_log.read().select(*schemas.RUN_LOG.names)


def _poll_status_columns() -> list[Column | str]:
    return [F.col("id").alias("poll_id"), "status", "error_message"]


def _record_count_columns(*names: str) -> list[Column]:
    return [F.col(f"records_{name}").cast("long").alias(name) for name in names]
