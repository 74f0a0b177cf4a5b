"""Shared ingest logic: load each poll exactly once and record it in the run log.

A load modifies up to five tables, and writing its ticks changes the history they were validated
against. Outcomes are therefore saved to a write-ahead journal first, and every table is written
from it. A job that finds an unfinished journal replays it, then skips polls that are already closed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType

from tickwarden.jobs.incidents import MISSING, MISSING_SYMBOLS, recording_crashes
from tickwarden.jobs.loads import (
    append_new_ticks,
    read_conflict_candidates,
    with_insert_timestamp,
)
from tickwarden.operators.gate import build_reject_records
from tickwarden.operators.polls import normalize_ticks
from tickwarden.plans.joins import lookup_join
from tickwarden.plans.parallel import run_concurrently
from tickwarden.schemas import (
    FAILED,
    INSERTED,
    TIMESTAMP,
    INT,
    LONG,
    PRICE,
    PRIMARY,
    REJECTED,
    RUNNING,
    SECONDARY,
    SKIPPED,
    STRING,
    columns,
)
from tickwarden.sources.store import Store
from tickwarden.sources.table import Step, TableSpec

JOURNAL_POLLS = TableSpec(
    "journal_polls",
    columns(
        poll_id=LONG,
        list_id=LONG,
        endpoint=STRING,
        fetched_at=TIMESTAMP,
        landed_at=TIMESTAMP,
        status=STRING,
        error_message=STRING,
        api_latency_ms=INT,
        ticks=ArrayType(columns(pos=INT, symbol=STRING, price=PRICE)),
    ),
)
JOURNAL_TICKS = TableSpec(
    "journal_ticks",
    columns(
        batch_id=LONG,
        pos=INT,
        symbol=STRING,
        price=PRICE,
        observed_at=TIMESTAMP,
        source=STRING,
        outcome=STRING,
        last_price=PRICE,
        reject_reason=STRING,
        expected_min=DecimalType(25, 12),
        expected_max=DecimalType(25, 12),
        run_error=STRING,
        list_id=LONG,
    ),
)
_WRITER = "ingest"
_POLL_TO_BATCH_COLUMNS = {"poll_id": "batch_id", "fetched_at": "observed_at"}


@dataclass(frozen=True)
class IngestConfig:
    """Job-specific endpoints and callbacks for an ingest job.

    ``decode`` parses raw polls. Each function in ``routes`` takes one feed's ticks and the existing
    ticks they could conflict with. It returns the non-skipped ticks with an ``outcome`` and an
    optional ``run_error``, which fails the tick's run. ``prepare`` runs concurrently with decoding,
    and ``find_missing`` returns the symbols missing from the decoded polls.
    """

    endpoints: Sequence[str]
    decode: Callable[[DataFrame], DataFrame]
    routes: dict[str, Callable[[DataFrame, DataFrame], DataFrame]]
    prepare: Callable[[], object] = lambda: None
    find_missing: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class LoadResult:
    """The result of one ingest call: its polls, non-skipped ticks and closed run log rows."""

    polls: DataFrame
    ticks: DataFrame
    runs: DataFrame

    def totals(self) -> dict[str, int]:
        """Return run and tick counts by outcome."""
        counters = ("processed", INSERTED, SKIPPED, REJECTED)
        totals = self.runs.agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("status") == FAILED).alias("failed_runs"),
            *(F.zeroifnull(F.sum(f"records_{name}")).alias(name) for name in counters),
        )
        return totals.first().asDict()


def load_polls(
    store: Store,
    polls: DataFrame,
    config: IngestConfig,
    after_ticks: Callable[[], None] | None = None,
) -> LoadResult:
    """Load the polls not yet closed in the run log, with one run per poll.

    ``after_ticks`` is called after the ticks are committed but before their rejects and log rows.
    If the job fails, its runs stay open for the next attempt and the error is recorded in the store.
    """
    with recording_crashes(store):
        recover_interrupted_load(store)
        return _load_new_polls(store, polls, config, after_ticks)


def recover_interrupted_load(store: Store) -> bool:
    """Replay an interrupted load's pending writes. Return True if a load was recovered."""
    idempotency_key = _journal_step(store)
    if not idempotency_key.number or store.run_log.has(idempotency_key):
        return False
    started_at = store.now()
    decoded = store.table(JOURNAL_POLLS).read()
    routed = store.table(JOURNAL_TICKS).read()
    for feed in (PRIMARY, SECONDARY):
        inserted = _filter_inserted_ticks(routed, feed)
        if not store.prices(feed).has(idempotency_key) and not inserted.isEmpty():
            # Another job may have written some of these keys in the meantime.
            append_new_ticks(store.prices(feed), inserted, idempotency_key)
    store.rejects.append(
        with_insert_timestamp(build_reject_records(routed), store.now()),
        idempotency_key,
    )
    store.table(MISSING_SYMBOLS).append(
        _filter_missing_symbols(routed), idempotency_key
    )
    store.run_log.append(
        _build_closed_runs(decoded, routed, store.now() - started_at), idempotency_key
    )
    return True


def _load_new_polls(
    store: Store,
    polls: DataFrame,
    config: IngestConfig,
    after_ticks: Callable[[], None] | None,
) -> LoadResult:
    started_at = store.now()
    polls = _filter_pending_polls(
        store, polls.where(F.col("endpoint").isin(*config.endpoints))
    )
    journal_polls = store.table(JOURNAL_POLLS)
    journal_ticks = store.table(JOURNAL_TICKS)
    if polls.isEmpty():
        return LoadResult(
            *(
                table.read_days([])
                for table in (journal_polls, journal_ticks, store.run_log)
            )
        )

    decoded, *_ = run_concurrently(
        store.spark,
        lambda: journal_polls.replace(config.decode(polls)),
        lambda: store.run_log.append(_build_opened_runs(polls)),
        config.prepare,
    )
    outcomes = _route_by_feed(store, normalize_ticks(decoded), config)
    if config.find_missing:
        missing = config.find_missing(decoded).withColumnsRenamed(
            _POLL_TO_BATCH_COLUMNS
        )
        outcomes = outcomes.unionByName(
            missing.withColumn("outcome", F.lit(MISSING)), True
        )
    routed = journal_ticks.replace(outcomes)
    now = store.now()
    writes = [
        (
            store.prices(feed),
            with_insert_timestamp(_filter_inserted_ticks(routed, feed), now),
        )
        for feed in config.routes
    ]
    if "reject_reason" in outcomes.columns:
        writes.append(
            (store.rejects, with_insert_timestamp(build_reject_records(routed), now))
        )
    if config.find_missing:
        writes.append((store.table(MISSING_SYMBOLS), _filter_missing_symbols(routed)))
    writes.append(
        (store.run_log, _build_closed_runs(decoded, routed, now - started_at))
    )

    idempotency_key = _journal_step(store)
    staging_tasks = (partial(table.stage, df, idempotency_key) for table, df in writes)
    *commits, commit_run_log = run_concurrently(store.spark, *staging_tasks)
    if after_ticks:
        commits.insert(len(config.routes), after_ticks)
    for commit in commits:
        commit()
    # Commit the run log last: its idempotency key marks the journal as complete.
    return LoadResult(
        decoded, routed.where(F.col("outcome") != MISSING), commit_run_log()
    )


def _route_by_feed(store: Store, ticks: DataFrame, config: IngestConfig) -> DataFrame:
    def route(feed: str) -> DataFrame:
        feed_ticks = ticks.where(F.col("source") == feed)
        return config.routes[feed](
            feed_ticks, read_conflict_candidates(store.prices(feed), feed_ticks)
        )

    routed_dfs = run_concurrently(
        store.spark, *(partial(route, feed) for feed in config.routes)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), routed_dfs)


def _journal_step(store: Store) -> Step:
    return Step(_WRITER, store.table(JOURNAL_TICKS).version)


def _filter_inserted_ticks(routed: DataFrame, feed: str) -> DataFrame:
    return routed.where((F.col("outcome") == INSERTED) & (F.col("source") == feed))


def _filter_missing_symbols(routed: DataFrame) -> DataFrame:
    batch_to_poll_columns = {
        batch: poll for poll, batch in _POLL_TO_BATCH_COLUMNS.items()
    }
    return routed.where(F.col("outcome") == MISSING).withColumnsRenamed(
        batch_to_poll_columns
    )


def _filter_pending_polls(store: Store, polls: DataFrame) -> DataFrame:
    run_log = store.run_log
    if not run_log.has_files:
        return polls
    closed_runs = run_log.read_days(run_log.days_of(_runs(polls))).where(
        F.col("status") != RUNNING
    )
    return lookup_join(
        polls, closed_runs.select("poll_id").dropna(), "poll_id", "left_anti"
    )


def _runs(polls: DataFrame, *extra_cols: str) -> DataFrame:
    """Map poll columns to run log columns. A run starts when its response lands."""
    run_start = F.col("landed_at").alias("run_start")
    return polls.select(
        F.col("poll_id").alias("id"), "poll_id", "list_id", run_start, *extra_cols
    )


def _build_opened_runs(polls: DataFrame) -> DataFrame:
    initial_values = {"status": RUNNING, "records_processed": 0, "records_inserted": 0}
    return (
        _runs(polls)
        .distinct()
        .withColumns({name: F.lit(value) for name, value in initial_values.items()})
    )


def _build_closed_runs(
    decoded: DataFrame, routed: DataFrame, duration: timedelta
) -> DataFrame:
    """Build the final run log rows. ``run_end`` is ``run_start`` plus the load's ``duration``."""
    outcome_counts = routed.groupBy(F.col("batch_id").alias("id")).agg(
        F.count_if(F.col("outcome") != MISSING).alias("routed"),
        F.count_if(F.col("outcome") == MISSING).alias("symbols_missing"),
        F.count_if(F.col("outcome") == INSERTED).alias("records_inserted"),
        F.count_if(F.col("outcome") == REJECTED).alias("records_rejected"),
        F.max("run_error").alias("run_error"),
    )
    error = F.coalesce("error_message", "run_error")
    runs = _runs(decoded, "status", "error_message", "api_latency_ms", "ticks")
    return (
        runs.withColumn("records_processed", F.size("ticks"))
        .join(outcome_counts, "id", "left")
        .fillna(
            0, ["routed", "symbols_missing", "records_inserted", "records_rejected"]
        )
        .withColumns(
            {
                "run_end": F.col("run_start") + F.lit(duration),
                "status": F.when(error.isNotNull(), FAILED).otherwise(F.col("status")),
                "error_message": error,
                "records_skipped": F.col("records_processed") - F.col("routed"),
            }
        )
    )
