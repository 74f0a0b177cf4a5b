"""Streaming ingestion of responses and ticks into the store.

The state of these jobs never expires, since a duplicate or late tick may arrive at any time.
It is therefore kept in the store's tables, where a micro-batch reads only the pages it needs,
rather than in a watermarked state store that would evict old keys and drop late rows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.jobs.bar_totals import refresh_bars
from tickwarden.jobs.ingest import ingest_gated, ingest_ungated
from tickwarden.jobs.loads import append_new_ticks
from tickwarden.operators.keys import TICK
from tickwarden.plans.parallel import run_concurrently
from tickwarden.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    PRICE,
    PRIMARY,
    SECONDARY,
    STRING,
    TICK_KEY,
    columns,
)
from tickwarden.sources.store import Store
from tickwarden.sources.table import Step, TableSpec
from tickwarden.streaming.runner import start

FEED_TICK_KEY = ["source", *TICK_KEY]
UNIQUE_TICKS = TableSpec(
    "unique_ticks",
    columns(
        source=STRING,
        symbol=STRING,
        observed_at=TIMESTAMP,
        price=PRICE,
        batch_id=LONG,
        pos=INT,
    ),
    dated_by="observed_at",
    sorted_by=TICK_KEY,
)


def stream_ingest(
    store: Store,
    polls: DataFrame,
    watchlist: DataFrame,
    every: str | None = None,
    gated: bool = True,
    both_feeds: bool = True,
    after_ticks: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Decode, validate, load and audit incoming responses. The ingest journal makes retries safe."""
    ingest = ingest_gated if gated else ingest_ungated

    def process_batch(batch: DataFrame, _: Step) -> None:
        ingest(store, batch, watchlist, both_feeds, after_ticks)

    return start(store, "ingest", polls, process_batch, every)


def stream_dedup(
    store: Store, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate ticks into ``unique_ticks``, keeping the first per feed, symbol and timestamp."""

    def process_batch(batch: DataFrame, write_key: Step) -> None:
        append_new_ticks(store.table(UNIQUE_TICKS), batch, write_key, FEED_TICK_KEY)

    return start(store, "dedup", filter_priced_ticks(batches), process_batch, every)


def refresh_daily_summary(
    store: Store,
    batches: DataFrame,
    every: str | None = None,
    after_ticks: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Append incoming ticks to their feeds' tables and refresh the affected bars.

    A retried append returns the ticks from its first attempt, so their bars are still refreshed
    after a failure between the two writes. ``after_ticks`` is called between those writes.
    """

    def process_batch(batch: DataFrame, write_key: Step) -> None:
        def append_feed(feed: str) -> DataFrame:
            return append_new_ticks(
                store.prices(feed), batch.where(F.col("source") == feed), write_key
            )

        primary, secondary = run_concurrently(
            store.spark, partial(append_feed, PRIMARY), partial(append_feed, SECONDARY)
        )
        if after_ticks:
            after_ticks()
        refresh_bars(store, primary.unionByName(secondary))

    return start(
        store, "daily_summary", filter_priced_ticks(batches), process_batch, every
    )


def filter_priced_ticks(batches: DataFrame) -> DataFrame:
    """Return the incoming ticks with a non-null price, including duplicates."""
    return batches.where(F.col("price").isNotNull()).select(*TICK)
