"""Streaming jobs that maintain live dashboard tables, each with one current row per key."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from tickwarden.jobs.loads import append_new_ticks
from tickwarden.jobs.run_log import read_runs
from tickwarden.operators import volatility
from tickwarden.operators.runs import events_to_spans, compute_run_states
from tickwarden.operators.watchlist import filter_watchlist
from tickwarden.schemas import (
    TIMESTAMP,
    LONG,
    PERCENT,
    PRICE,
    PRICE_SUM,
    STRING,
    columns,
)
from tickwarden.sources.store import Store
from tickwarden.sources.table import Step, TableSpec
from tickwarden.streaming.loading import (
    FEED_TICK_KEY,
    UNIQUE_TICKS,
    filter_priced_ticks,
)
from tickwarden.streaming.runner import start

LATEST_PRICES = TableSpec(
    "price_board",
    columns(
        symbol=STRING, price=PRICE, observed_at=TIMESTAMP, source=STRING, batch_id=LONG
    ),
    upsert_key=("symbol",),
)
HOURLY_VOLATILITY = TableSpec(
    "hourly_volatility",
    columns(
        symbol=STRING,
        hour_start=TIMESTAMP,
        ticks=LONG,
        min_price=PRICE,
        max_price=PRICE,
        avg_price=PRICE,
        price_range=DecimalType(19, 8),
        volatility_pct=PERCENT,
        price_sum=PRICE_SUM,
    ),
    dated_by="hour_start",
    upsert_key=volatility.HOUR_KEY,
)
COUNTED_TICKS = replace(UNIQUE_TICKS, name="counted_ticks")
RUN_MONITOR = TableSpec(
    "run_monitor",
    columns(run_id=LONG, started_at=TIMESTAMP, finished_at=TIMESTAMP, run_state=STRING),
    upsert_key=("run_id",),
    sorted_by=("run_id",),
)


def stream_latest_prices(
    store: Store, batches: DataFrame, watchlist: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest price of each watchlist symbol into ``price_board``.

    The state is one row per watchlist symbol, so this is a plain aggregation without a watermark.
    """
    precedence = F.struct(
        "observed_at", "source", F.bitwise_not("batch_id"), F.bitwise_not("pos")
    )
    latest_prices = (
        filter_watchlist(filter_priced_ticks(batches), watchlist)
        .groupBy("symbol")
        .agg(F.max_by(F.struct(*LATEST_PRICES.schema.names), precedence).alias("tick"))
        .select("tick.*")
    )

    def process_batch(updated_prices: DataFrame, _: Step) -> None:
        # Spark commits the state only if the batch is fully consumed, even on a retry. The upsert
        # is idempotent, so writing the same rows twice is safe.
        store.table(LATEST_PRICES).append(updated_prices)

    return start(store, "price_board", latest_prices, process_batch, every)


def stream_hourly_volatility(
    store: Store, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``hourly_volatility``.

    Ticks are deduplicated by feed, symbol and timestamp, and are counted however late they arrive.
    New ticks are merged into the stored hourly totals without re-aggregating earlier ones.
    """
    ticks_table = store.table(COUNTED_TICKS)
    hourly_table = store.table(HOURLY_VOLATILITY)

    def process_batch(batch: DataFrame, write_key: Step) -> None:
        new_ticks = append_new_ticks(ticks_table, batch, write_key, FEED_TICK_KEY)
        totals = volatility.aggregate_hourly_totals(new_ticks)
        stored_totals = hourly_table.read_matching(
            totals.select(*volatility.HOUR_KEY), ticks_table.days_of(new_ticks)
        )
        merged_totals = volatility.merge_hourly_totals(totals, stored_totals)
        hourly_table.append(volatility.with_measures(merged_totals), write_key)

    return start(
        store, "hourly_volatility", filter_priced_ticks(batches), process_batch, every
    )


def stream_run_monitor(
    store: Store, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Match each run's start and finish events in ``run_monitor``, regardless of arrival order.

    Unmatched events are stored in the table itself, so no state accumulates in executor memory.
    """
    monitor_table = store.table(RUN_MONITOR)

    def process_batch(batch: DataFrame, write_key: Step) -> None:
        incoming_runs = compute_run_states(batch)
        stored_runs = read_runs(monitor_table, batch.select("run_id"))
        monitor_table.append(
            compute_run_states(incoming_runs.unionByName(stored_runs)), write_key
        )

    return start(store, "run_monitor", events_to_spans(events), process_batch, every)
