"""Ingest jobs that load landed responses into the price, reject and run log tables.

Each poll is one run, processed in ``poll_id`` order. A bad response fails only its own run. Polls
already closed in the run log are skipped, so reprocessing the same input is idempotent.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.jobs.baselines import get_current_baselines, update_baselines
from tickwarden.jobs.incidents import MISSING_SYMBOLS
from tickwarden.jobs.journal import LoadResult, IngestConfig, load_polls
from tickwarden.operators import keys
from tickwarden.operators.gate import replay_gate
from tickwarden.operators.polls import (
    ERROR_CODES,
    ERROR_MESSAGES,
    decode_polls,
    missing_symbols,
)
from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.series import Series
from tickwarden.schemas import (
    ALL_SYMBOLS,
    COINS,
    FAILED,
    INSERTED,
    MAX_LABEL_LENGTH,
    PRIMARY,
    REFUSED,
    SECONDARY,
    SINGLE_SYMBOL,
    SKIPPED,
    WATCHLIST,
)
from tickwarden.sources.inputs import create_empty_df
from tickwarden.sources.store import Store

logger = logging.getLogger(__name__)


def ingest_gated(
    store: Store,
    polls: DataFrame,
    watchlist: DataFrame,
    both_feeds: bool = False,
    after_ticks: Callable[[], None] | None = None,
) -> LoadResult:
    """Load all-symbols responses through the quality gate and record rejected ticks.

    With ``both_feeds``, also load secondary responses, bypassing the gate and skipping existing
    keys.
    """

    def route(ticks: DataFrame, existing: DataFrame) -> DataFrame:
        validated = checkpoint(
            replay_gate(ticks, get_current_baselines(store, ticks), watchlist)
        )
        return keys.changes(validated, existing)

    endpoints, routes = _configure_feeds(route, both_feeds)
    decode = partial(decode_polls, watchlist=watchlist, endpoints=endpoints)
    config = IngestConfig(
        endpoints, decode, routes, prepare=partial(update_baselines, store)
    )
    return load_polls(store, polls, config, after_ticks)


def ingest_ungated(
    store: Store,
    polls: DataFrame,
    watchlist: DataFrame,
    both_feeds: bool = False,
    after_ticks: Callable[[], None] | None = None,
) -> LoadResult:
    """Load watchlist prices without the gate, logging descriptive errors and missing symbols."""
    endpoints, routes = _configure_feeds(keys.changes, both_feeds)
    decode = partial(
        decode_polls, watchlist=watchlist, endpoints=endpoints, wording=ERROR_MESSAGES
    )

    def find_missing(decoded: DataFrame) -> DataFrame:
        return missing_symbols(
            decoded.where(F.col("endpoint") == ALL_SYMBOLS), watchlist
        )

    config = IngestConfig(endpoints, decode, routes, find_missing=find_missing)
    result = load_polls(store, polls, config, after_ticks)
    if incomplete_count := result.runs.where(F.col("symbols_missing") > 0).count():
        table_name = MISSING_SYMBOLS.name
        logger.warning(
            "%d responses lack watched symbols; table %s names all",
            incomplete_count,
            table_name,
        )
    return result


def ingest_single_symbol(store: Store, polls: DataFrame) -> LoadResult:
    """Load single-symbol responses with no watchlist or gate, refusing over-length symbols."""
    empty_watchlist = create_empty_df(store.spark, WATCHLIST)

    def route(ticks: DataFrame, existing: DataFrame) -> DataFrame:
        has_valid_length = F.length("symbol") <= MAX_LABEL_LENGTH
        refused = ticks.where(~has_valid_length).withColumns(
            {"outcome": F.lit(REFUSED), "run_error": F.lit("ERROR_SYMBOL_TOO_LONG")}
        )
        new_ticks = keys.changes(ticks.where(has_valid_length), existing)
        return new_ticks.unionByName(refused, allowMissingColumns=True)

    decode = partial(decode_polls, watchlist=empty_watchlist, endpoints=[SINGLE_SYMBOL])
    return load_polls(
        store, polls, IngestConfig([SINGLE_SYMBOL], decode, {PRIMARY: route})
    )


def seed_secondary_feed(
    store: Store, polls: DataFrame, watchlist: DataFrame
) -> LoadResult:
    """Load each secondary response atomically. The HTTP status is not checked."""

    def route(ticks: DataFrame, existing: DataFrame) -> DataFrame:
        error = F.when(F.col("outcome") == keys.CONFLICT, "ERROR_KEY_CONFLICT")
        return keys.with_batch_outcome(ticks, existing).withColumn("run_error", error)

    error_codes = replace(ERROR_CODES, http=None)
    decode = partial(
        decode_polls, watchlist=watchlist, endpoints=[COINS], wording=error_codes
    )
    return load_polls(store, polls, IngestConfig([COINS], decode, {SECONDARY: route}))


def build_single_symbol_report(result: LoadResult, initial_row_count: int) -> DataFrame:
    """Return each single-symbol poll's outcome, tick and running price table row count."""
    outcomes = result.ticks.select(F.col("batch_id").alias("poll_id"), "outcome")
    input_ticks = result.polls.select("endpoint", "poll_id", F.inline_outer("ticks"))
    polls = input_ticks.join(outcomes, "poll_id", "left")
    default_outcome = F.when(F.col("symbol").isNull(), "failed").otherwise(SKIPPED)
    is_inserted = F.col("outcome").eqNullSafe(INSERTED)
    running_counts = Series.of(polls, "endpoint", "poll_id").with_count_before(
        "earlier", is_inserted
    )
    return running_counts.to_frame().select(
        "poll_id",
        F.coalesce("outcome", default_outcome).alias("outcome"),
        "symbol",
        "price",
        (initial_row_count + F.col("earlier") + is_inserted.cast("long")).alias(
            "total_rows"
        ),
    )


def build_seed_report(result: LoadResult) -> DataFrame:
    """Return each secondary poll's outcome (loaded, aborted or failed) and tick counts."""
    tick_counts = result.ticks.groupBy(F.col("batch_id").alias("poll_id")).agg(
        F.count("*").alias("ticks"),
        F.count_if(F.col("outcome") == keys.CONFLICT).alias("conflicts"),
        F.count_if(F.col("outcome") == INSERTED).alias("inserted"),
    )
    outcome = (
        F.when(F.col("status") == FAILED, "failed")
        .when(F.col("conflicts") > 0, "aborted")
        .otherwise("loaded")
    )
    polls = (
        result.polls.select("poll_id", "status")
        .join(tick_counts, "poll_id", "left")
        .fillna(0)
    )
    return polls.select(
        "poll_id", outcome.alias("outcome"), "ticks", "conflicts", "inserted"
    )


def _configure_feeds(
    primary_route: Callable, both_feeds: bool
) -> tuple[list[str], dict[str, Callable]]:
    if both_feeds:
        return [ALL_SYMBOLS, COINS], {PRIMARY: primary_route, SECONDARY: keys.changes}
    return [ALL_SYMBOLS], {PRIMARY: primary_route}
