"""Ending the gate's lockouts: what if a move that the secondary feed confirms were believed?"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.bands import price_band, reject_reason
from tickwarden.operators.divergence import are_apart, recency_struct
from tickwarden.operators.feeds import latest_prices
from tickwarden.operators.gate_replay import GateConfig, GateReplay
from tickwarden.operators.keys import get_incoming_ticks
from tickwarden.plans.footprint import Footprint
from tickwarden.plans.parallel import run_concurrently
from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.series import Series
from tickwarden.schemas import ARRIVAL_ORDER_COLUMNS, PRIMARY, SECONDARY, TICK_KEY

MAX_CONSECUTIVE_REJECTS = 2


def with_confirmation(batches: DataFrame, secondary: DataFrame) -> DataFrame:
    """The arriving primary ticks, ``confirmed`` if the newest secondary price so far agrees.

    That price is stored or came in an earlier batch. Of equally new ones, the first counts.
    """
    arriving = get_incoming_ticks(
        batches.where(F.col("source").isin(PRIMARY, SECONDARY))
    )
    # Stored prices have no batch and sort first; within a batch, primary ticks do.
    line = arriving.unionByName(latest_prices(secondary), allowMissingColumns=True)
    is_checked = F.col("source").eqNullSafe(PRIMARY)
    price = F.col("price")
    offer = F.struct(
        "observed_at", F.col("batch_id").isNull(), recency_struct().alias("tick")
    )
    agrees = (price > 0) & ~are_apart(price, F.col("standing.tick.price"))
    return (
        Series.of(checkpoint(line), "symbol", "batch_id", "source", "pos")
        .with_greatest_before(standing=F.when(~is_checked, offer))
        .to_frame()
        .where(is_checked)
        .select(
            *ARRIVAL_ORDER_COLUMNS,
            *TICK_KEY,
            price,
            F.coalesce(agrees, F.lit(False)).alias("confirmed")
        )
    )


def recover_lockouts(
    batches: DataFrame,
    primary: DataFrame,
    secondary: DataFrame,
    watchlist: DataFrame,
    patience: int = MAX_CONSECUTIVE_REJECTS,
) -> DataFrame:
    """Per symbol: what loading the batches would do if the gate could recover, and the difference.

    After ``patience`` rejects in a row, a confirmed tick that is newer than all stored ones is
    ``adopted`` although it is outside the band. ``saved`` ticks are inserted only by this gate, and
    ``lost`` ones only by the plain one, which is replayed in the same pass.
    """
    ticks, latest = run_concurrently(
        batches.sparkSession,
        lambda: checkpoint(with_confirmation(batches, secondary)),
        lambda: checkpoint(latest_prices(primary)),
    )
    plain = F.col("baselines")[0]
    recovering = F.col("baselines")[1]
    judged = (
        GateReplay(ticks)
        .with_baselines(
            latest, watchlist, [GateConfig(), GateConfig(patience=patience)]
        )
        .withColumns({"ours": _passes_gate(recovering), "theirs": _passes_gate(plain)})
    )
    is_adopted = recovering["last_price"].isNull() & plain["last_price"].isNotNull()
    tick = F.struct(*ARRIVAL_ORDER_COLUMNS, "price", "ours", "theirs")
    held = (
        Footprint.of(ticks)
        .narrow(primary)
        .select(*TICK_KEY, F.lit(True).alias("is_stored"))
    )
    per_key = (
        judged.groupBy(*TICK_KEY)
        .agg(
            F.count("*").alias("ticks"),
            F.count_if("ours").alias("accepted"),
            F.count_if(is_adopted).alias("adopted"),
            F.min(F.when(F.col("ours"), tick)).alias("first_of_ours"),
            F.min(F.when(F.col("theirs"), tick)).alias("first_of_theirs"),
        )
        .join(held.distinct(), TICK_KEY, "left")
    )
    is_free = F.col("is_stored").isNull()
    is_added = is_free & (F.col("accepted") > 0)
    added = F.when(is_added, F.struct("observed_at", "first_of_ours.price"))
    newest_stored = latest.select(
        "symbol", F.struct("observed_at", "price").alias("stored")
    )
    return (
        per_key.groupBy("symbol")
        .agg(
            F.count_if(is_added).alias("inserted"),
            (F.sum("accepted") - F.count_if(is_added)).alias("skipped"),
            (F.sum("ticks") - F.sum("accepted")).alias("rejected"),
            F.sum("adopted").alias("adopted"),
            F.count_if(is_free & ~F.col("first_of_ours.theirs")).alias("saved"),
            F.count_if(is_free & ~F.col("first_of_theirs.ours")).alias("lost"),
            F.max(added).alias("newest_added"),
        )
        .join(newest_stored, "symbol", "left")
        .withColumn("final_price", F.greatest("newest_added", "stored")["price"])
        .drop("newest_added", "stored")
    )


def _passes_gate(baseline: Column) -> Column:
    limits = price_band(baseline["last_price"], baseline["threshold"])
    return reject_reason(F.col("price"), *limits).isNull()
