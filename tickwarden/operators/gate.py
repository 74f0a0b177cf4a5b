"""Quality gate that rejects prices that are non-positive or too far from the last accepted price.

Throughout, ``latest_prices`` holds each symbol's latest stored ``price`` and its ``observed_at``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.bands import price_band, reject_reason
from tickwarden.operators.gate_replay import GateReplay
from tickwarden.operators.watchlist import attach_threshold
from tickwarden.plans.joins import lookup_join
from tickwarden.schemas import ARRIVAL_ORDER_COLUMNS, INSERTED, PRICE, REJECTED, SKIPPED


def attach_last_price(ticks: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Add ``last_price``: the symbol's latest stored price, or null if it has no history."""
    return lookup_join(
        ticks,
        latest_prices.select("symbol", F.col("price").alias("last_price")),
        "symbol",
    )


def with_validation_result(ticks: DataFrame) -> DataFrame:
    """Validate each ``price`` against its ``last_price`` and ``threshold``.

    Adds ``reject_reason`` and the band bounds ``expected_min`` and ``expected_max``. The bounds
    are null if the symbol has no history or the price is not positive.
    """
    price = F.col("price")
    low, high = price_band(F.col("last_price"), F.col("threshold"))
    return ticks.withColumns(
        {
            "reject_reason": reject_reason(price, low, high),
            "expected_min": F.when(price > 0, low),
            "expected_max": F.when(price > 0, high),
        }
    )


def validate_prices(
    ticks: DataFrame, latest_prices: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Validate all ticks in a single run, using each symbol's stored price as the baseline."""
    return with_validation_result(
        attach_threshold(attach_last_price(ticks, latest_prices), watchlist)
    )


def replay_gate(
    ticks: DataFrame, latest_prices: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Validate batches in order, each against the latest prices accepted before it.

    A late tick can be accepted but does not update the baseline. After a sustained move outside
    the band, every tick is rejected until the price returns.
    """
    replayed_df = GateReplay(ticks).with_baselines(latest_prices, watchlist)
    baseline_df = replayed_df.withColumn("baseline", F.col("baselines")[0])
    return with_validation_result(baseline_df.select(*ticks.columns, "baseline.*"))


def build_reject_records(validated_df: DataFrame) -> DataFrame:
    """Format rejected ticks for the rejects table. Bounds that overflow the price type are null."""
    return validated_df.where(F.col("reject_reason").isNotNull()).select(
        *ARRIVAL_ORDER_COLUMNS,
        "symbol",
        "price",
        "observed_at",
        "reject_reason",
        F.col("expected_min").try_cast(PRICE).alias("expected_range_min"),
        F.col("expected_max").try_cast(PRICE).alias("expected_range_max"),
    )


def count_run_outcomes(outcomes_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count processed, inserted, skipped and rejected ticks, overall or by ``group_cols``."""
    return outcomes_df.groupBy(*group_cols).agg(
        F.count("*").alias("processed"),
        *(
            F.count_if(F.col("outcome") == name).alias(name)
            for name in (INSERTED, SKIPPED, REJECTED)
        ),
    )
