"""Queries for the quality gate and rejected prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators import divergence, gate, keys, quality, recovery, watchlist
from tickwarden.operators.feeds import latest_prices
from tickwarden.plans.footprint import Footprint
from tickwarden.plans.parallel import run_concurrently
from tickwarden.plans.scratch import checkpoint
from tickwarden.queries.snapshot import CLOCK, Snapshot
from tickwarden.schemas import ARRIVAL_ORDER_COLUMNS, PRIMARY

_TICK_COLUMNS = [*ARRIVAL_ORDER_COLUMNS, "symbol", "price"]


def filter_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter pending ticks from both feeds to watchlist symbols."""
    snapshot = Snapshot(spark, data_dir)
    return watchlist.filter_watchlist(
        keys.get_incoming_ticks(snapshot["tick_batches"]), snapshot["watchlist"]
    )


def attach_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pending primary tick to its symbol's latest stored price."""
    snapshot = Snapshot(spark, data_dir)
    latest_df = latest_prices(snapshot["primary_prices"])
    return gate.attach_last_price(snapshot.waiting_ticks(PRIMARY), latest_df).select(
        *_TICK_COLUMNS, "last_price"
    )


def attach_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the applicable threshold to each pending primary tick."""
    snapshot = Snapshot(spark, data_dir)
    ticks_df = watchlist.attach_threshold(
        snapshot.waiting_ticks(PRIMARY), snapshot["watchlist"]
    )
    return ticks_df.select(*_TICK_COLUMNS, "threshold")


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending primary ticks against stored prices, adding reject reasons and bounds."""
    snapshot = Snapshot(spark, data_dir)
    validated_df = gate.validate_prices(
        snapshot.waiting_ticks(PRIMARY),
        latest_prices(snapshot["primary_prices"]),
        snapshot["watchlist"],
    )
    return validated_df.select(
        *_TICK_COLUMNS,
        "last_price",
        "threshold",
        F.col("reject_reason").isNull().alias("is_valid"),
        "reject_reason",
        "expected_min",
        "expected_max",
    )


def replay_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one gated run per pending batch and return each tick's outcome."""
    return _route_pending_ticks(Snapshot(spark, data_dir)).select(
        *_TICK_COLUMNS, "last_price", "outcome", "reject_reason"
    )


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed, inserted, skipped and rejected ticks for each simulated gated run."""
    return gate.count_run_outcomes(
        _route_pending_ticks(Snapshot(spark, data_dir)), "batch_id"
    )


def gate_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive rejections per symbol in the simulated gated runs."""
    return quality.find_gate_lockouts(_replay_pending_ticks(Snapshot(spark, data_dir)))


def recover_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks recoverable by resetting the baseline once the secondary feed confirms it."""
    snapshot = Snapshot(spark, data_dir)
    return recovery.recover_lockouts(
        snapshot["tick_batches"], *snapshot.feeds(), snapshot["watchlist"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each symbol's pending ticks against each standard threshold."""
    snapshot = Snapshot(spark, data_dir)
    return quality.threshold_sweep(
        checkpoint(snapshot.waiting_ticks(PRIMARY)), snapshot["primary_prices"]
    )


def regate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ticks that would have been rejected if every load had used the quality gate."""
    snapshot = Snapshot(spark, data_dir)
    return quality.regate_history(snapshot["primary_prices"], snapshot["watchlist"])


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting prices, which a first-write-wins load would hide."""
    snapshot = Snapshot(spark, data_dir)
    return keys.find_conflicting_duplicates(
        snapshot.waiting_ticks(PRIMARY), _get_conflict_candidates(snapshot)
    )


def rejects_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejects recorded since midnight."""
    return quality.rejects_today(Snapshot(spark, data_dir)["quality_rejects"], CLOCK)


def confirm_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check rejects against the secondary feed to distinguish real price moves from feed errors."""
    snapshot = Snapshot(spark, data_dir)
    return divergence.confirm_rejects(
        snapshot["quality_rejects"], snapshot["secondary_prices"]
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stored tick counts, reject counts by reason and reject rate per symbol and day."""
    snapshot = Snapshot(spark, data_dir)
    return quality.build_quality_scorecard(
        snapshot["primary_prices"], snapshot["quality_rejects"]
    )


def _replay_pending_ticks(snapshot: Snapshot) -> DataFrame:
    latest_df = latest_prices(snapshot["primary_prices"])
    return gate.replay_gate(
        checkpoint(snapshot.waiting_ticks(PRIMARY)), latest_df, snapshot["watchlist"]
    )


def _route_pending_ticks(snapshot: Snapshot) -> DataFrame:
    validation_cols = [*_TICK_COLUMNS, "observed_at", "last_price", "reject_reason"]
    validated_df, stored_df = run_concurrently(
        snapshot.spark,
        lambda: checkpoint(_replay_pending_ticks(snapshot).select(*validation_cols)),
        lambda: _get_conflict_candidates(snapshot),
    )
    return keys.with_outcome(validated_df, stored_df)


def _get_conflict_candidates(snapshot: Snapshot) -> DataFrame:
    return Footprint.of(snapshot["tick_batches"]).narrow(snapshot["primary_prices"])
