"""Reviewing the quality gate: what it refused, what it would refuse and where it gets stuck."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.clock import Clock
from tickwarden.functions.bands import DROP, NON_POSITIVE, SPIKE, STANDARD_THRESHOLDS
from tickwarden.functions.decimals import percent
from tickwarden.functions.times import to_local_date
from tickwarden.operators.feeds import latest_prices
from tickwarden.operators.gate import replay_gate, with_validation_result
from tickwarden.operators.gate_replay import GateConfig, GateReplay
from tickwarden.operators.periods import filter_since_midnight
from tickwarden.plans.footprint import Footprint
from tickwarden.plans.parallel import run_concurrently
from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.series import Series
from tickwarden.schemas import ARRIVAL_ORDER_COLUMNS, TICK_KEY


def rejects_today(rejects: DataFrame, clock: Clock) -> DataFrame:
    """The rejects recorded since midnight."""
    return filter_since_midnight(rejects, "created_at", clock).select(
        "symbol", "price", "reject_reason", "created_at"
    )


def build_quality_scorecard(
    prices: DataFrame, rejects: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Per symbol and day: stored ticks, rejects by reason, and the rejects' share of both."""
    ticks = prices.select("symbol", "observed_at", "price").unionByName(
        rejects.select("symbol", "observed_at", "reject_reason"),
        allowMissingColumns=True,
    )
    reason = F.col("reject_reason")
    return ticks.groupBy(
        "symbol", to_local_date("observed_at", zone).alias("trade_date")
    ).agg(
        F.count("price").alias("stored"),
        F.count_if(F.col("price") <= 0).alias("stored_non_positive"),
        F.count(reason).alias("rejected"),
        F.count_if(reason == NON_POSITIVE).alias("non_positive"),
        F.count_if(reason == DROP).alias("drops"),
        F.count_if(reason == SPIKE).alias("spikes"),
        percent(F.count(reason), F.count("*")).alias("reject_pct"),
    )


def regate_history(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The stored ticks that the gate would have refused, had they arrived one by one on time."""
    ticks = prices.select(
        "id",
        "symbol",
        "observed_at",
        "price",
        F.unix_micros("observed_at").alias("batch_id"),
        F.lit(0).alias("pos"),
    )
    return (
        replay_gate(ticks, prices.limit(0), watchlist)
        .where(F.col("reject_reason").isNotNull())
        .select("id", "symbol", "observed_at", "price", "last_price", "reject_reason")
    )


def find_gate_lockouts(judged: DataFrame, least_rejects: int = 3) -> DataFrame:
    """The unbroken series of at least ``least_rejects`` refused ticks of a symbol."""
    refused = F.col("is_refused")
    verdicts = checkpoint(
        judged.select(
            "symbol",
            *ARRIVAL_ORDER_COLUMNS,
            "price",
            "last_price",
            F.col("reject_reason").isNotNull().alias("is_refused"),
        )
    )
    # The ticks of one lockout are exactly those that wait for the same accepted tick.
    return (
        Series.of(verdicts, "symbol", *ARRIVAL_ORDER_COLUMNS)
        .with_next("release", F.when(~refused, F.struct(*ARRIVAL_ORDER_COLUMNS)))
        .to_frame()
        .where(refused)
        .groupBy("symbol", "release")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER_COLUMNS, "last_price")).alias("first"),
            F.max("batch_id").alias("last_batch_id"),
            F.count("*").alias("rejected"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("rejected") >= least_rejects)
        .select(
            "symbol",
            F.col("first.batch_id").alias("first_batch_id"),
            F.col("first.pos").alias("first_pos"),
            "last_batch_id",
            "rejected",
            F.col("first.last_price").alias("baseline"),
            "min_price",
            "max_price",
            F.col("release.batch_id").alias("released_batch_id"),
        )
    )


def threshold_sweep(
    ticks: DataFrame,
    stored: DataFrame,
    thresholds: Sequence[Decimal] = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Per symbol and threshold: what loading the ticks would do, and the price it would end on."""
    latest, replay, footprint = run_concurrently(
        ticks.sparkSession,
        lambda: checkpoint(latest_prices(stored)),
        lambda: GateReplay(ticks),
        lambda: Footprint.of(ticks),
    )
    held = footprint.narrow(stored).select(*TICK_KEY, F.lit(True).alias("is_stored"))
    replayed = replay.with_baselines(
        latest, gates=[GateConfig(threshold) for threshold in thresholds]
    )
    accepted = F.col("reject_reason").isNull()
    per_key = (
        with_validation_result(replayed.select(*ticks.columns, F.inline("baselines")))
        .groupBy(*TICK_KEY, "threshold")
        .agg(
            F.count_if(accepted).alias("accepted"),
            F.count_if(~accepted).alias("rejected"),
            F.min(F.when(accepted, F.struct(*ARRIVAL_ORDER_COLUMNS, "price")))[
                "price"
            ].alias("price"),
        )
        .join(held, TICK_KEY, "left")
    )
    tick = F.struct("observed_at", "price")
    is_added = (F.col("accepted") > 0) & F.col("is_stored").isNull()
    added_at = F.when(is_added, F.col("observed_at"))
    return (
        per_key.groupBy("symbol", "threshold")
        .agg(
            F.count_if(is_added).alias("inserted"),
            (F.sum("accepted") - F.count_if(is_added)).alias("skipped"),
            F.sum("rejected").alias("rejected"),
            F.struct(
                F.max(added_at).alias("observed_at"),
                F.max_by("price", added_at).alias("price"),
            ).alias("newest_added"),
        )
        .join(latest.select("symbol", tick.alias("newest_stored")), "symbol", "left")
        .withColumn("final_price", F.greatest("newest_added", "newest_stored")["price"])
        .drop("newest_added", "newest_stored")
    )
