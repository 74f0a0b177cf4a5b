"""Queries that replay pending input through a streaming job and return its output table.

The input is replayed in two chunks and the job is stopped and restarted between them, so every
query exercises restart recovery.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.operators.bars import with_sources_as_string
from tickwarden.operators.runs import audit_runs
from tickwarden.queries.snapshot import Snapshot
from tickwarden.schemas import ARRIVAL_ORDER_COLUMNS, BAR_COLUMNS, BAR_KEY, TICK_KEY
from tickwarden.sources.store import Store
from tickwarden.streaming import boards, checks, loading
from tickwarden.streaming.replay import (
    await_injected_failure,
    replay_in_chunks,
    stop_on_purpose,
)

_ARRIVAL_ORDER_COLUMNS = {
    "raw_polls": "poll_id",
    "tick_batches": "batch_id",
    "run_events": "event_id",
}


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds' responses as a stream and return the ticks added to the price tables."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices", "secondary_prices")
    start_versions = store.primary.version, store.secondary.version
    _replay_stream(
        snapshot, "raw_polls", loading.stream_ingest, store, snapshot["watchlist"]
    )
    new_ticks = store.primary.read_added(start_versions[0]).unionByName(
        store.secondary.read_added(start_versions[1])
    )
    return new_ticks.select(
        "source", *TICK_KEY, "price", F.col("batch_id").alias("poll_id")
    )


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail ingestion between writes, restart it and audit each poll's log, ticks and rejects."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices")
    watchlist = snapshot["watchlist"]
    for chunk_index, polls in enumerate(
        replay_in_chunks(snapshot["raw_polls"], "poll_id")
    ):
        start_query = partial(
            loading.stream_ingest, store, polls, watchlist, both_feeds=False
        )
        if chunk_index == 1:
            log_version = store.run_log.version
            failure_injected = await_injected_failure(
                start_query(after_ticks=stop_on_purpose)
            )
            if not failure_injected and store.run_log.version != log_version:
                raise RuntimeError(
                    "the ingest loaded polls without coming to its planned stop"
                )
        start_query().awaitTermination()
    return audit_runs(store.run_log.read(), store.primary.read(), store.rejects.read())


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed primary ticks, starting with no price history, and return all results."""
    snapshot = Snapshot(spark, data_dir)
    store = _replay_stream(
        snapshot,
        "tick_batches",
        checks.stream_gate,
        snapshot.new_store(),
        snapshot["watchlist"],
    )
    results = store.table(checks.QUALITY_GATE_RESULTS).read()
    return results.select(
        *ARRIVAL_ORDER_COLUMNS,
        "symbol",
        "price",
        "last_price",
        "accepted",
        "reject_reason"
    )


def stream_divergence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor ticks for feed divergence above 1% and return all raised and cleared alerts."""
    snapshot = Snapshot(spark, data_dir)
    store = _replay_stream(
        snapshot, "tick_batches", checks.stream_divergence_alerts, snapshot.new_store()
    )
    return store.table(checks.DIVERGENCE_ALERTS).read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks deduplicated by feed, symbol and timestamp, keeping the first to arrive."""
    snapshot = Snapshot(spark, data_dir)
    store = _replay_stream(
        snapshot, "tick_batches", loading.stream_dedup, snapshot.new_store()
    )
    return store.table(loading.UNIQUE_TICKS).read()


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bars as ticks arrive and return the full summary with the rebuilt bars flagged."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices", "secondary_prices", "daily_summary")
    start_version = store.summary.version
    _replay_stream(snapshot, "tick_batches", loading.refresh_daily_summary, store)
    rebuilt_keys = store.summary.read_added(start_version).select(
        *BAR_KEY, F.lit(True).alias("refreshed")
    )
    summary = with_sources_as_string(store.summary.read().select(*BAR_COLUMNS))
    return summary.join(rebuilt_keys, BAR_KEY, "left").fillna(False)


def stream_hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly volatility from the tick stream and return the final table."""
    snapshot = Snapshot(spark, data_dir)
    store = _replay_stream(
        snapshot, "tick_batches", boards.stream_hourly_volatility, snapshot.new_store()
    )
    return store.table(boards.HOURLY_VOLATILITY).read().drop("price_sum")


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest price of each watchlist symbol and return the final table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store()
    _replay_stream(
        snapshot,
        "tick_batches",
        boards.stream_latest_prices,
        store,
        snapshot["watchlist"],
    )
    return store.table(boards.LATEST_PRICES).read()


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match start and finish events as they arrive and return each run's final state."""
    snapshot = Snapshot(spark, data_dir)
    store = _replay_stream(
        snapshot, "run_events", boards.stream_run_monitor, snapshot.new_store()
    )
    return store.table(boards.RUN_MONITOR).read()


def _replay_stream(
    snapshot: Snapshot,
    name: str,
    job: Callable[..., StreamingQuery],
    store: Store,
    *job_args: DataFrame
) -> Store:
    for stream in replay_in_chunks(snapshot[name], _ARRIVAL_ORDER_COLUMNS[name]):
        job(store, stream, *job_args).awaitTermination()
    return store
