"""Deduplicate ticks and resolve conflicts on the unique key ``(symbol, observed_at)``.

Ticks are aggregated by key before any join, so a heavily duplicated key costs no more than the
same number of distinct keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.plans.joins import lookup_join, size_aware_join
from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.skew import get_min_chunk_rows
from tickwarden.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    INSERTED,
    REJECTED,
    SKIPPED,
    TICK_KEY,
)

# Outcomes for the ticks of a batch that an atomic load aborts.
CONFLICT, WITHHELD = "conflict", "withheld"
TICK = [*ARRIVAL_ORDER_COLUMNS, "symbol", "price", "observed_at", "source"]
# Resolving a timestamp's conflicts in one task is quadratic, so each claim (a batch and key pair)
# is weighted as this many rows.
_CLAIM_COST = 10


def get_incoming_ticks(batches: DataFrame, source: str | None = None) -> DataFrame:
    """Return distinct ticks with a non-null price, optionally filtered by ``source``."""
    if source is not None:
        batches = batches.where(F.col("source") == source)
    return batches.where(F.col("price").isNotNull()).select(*TICK).distinct()


def select_new_ticks(
    ticks: DataFrame, stored: DataFrame, key_cols: Sequence[str] = TICK_KEY
) -> DataFrame:
    """Return the first tick to arrive for each key not already stored (first write wins)."""
    value_cols = [
        name
        for name in ticks.columns
        if name not in (*key_cols, *ARRIVAL_ORDER_COLUMNS)
    ]
    deduped_df = ticks.groupBy(*key_cols).agg(
        F.min(F.struct(*ARRIVAL_ORDER_COLUMNS, *value_cols)).alias("first")
    )
    return deduped_df.join(
        stored.select(*key_cols), list(key_cols), "left_anti"
    ).select(*key_cols, "first.*")


def changes(ticks: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ticks that a first-write-wins load inserts or rejects, with their ``outcome``.

    A load does not need the skipped ticks, and omitting them avoids a join back to the input.
    """
    is_rejected = _is_rejected(ticks)
    new_df = select_new_ticks(ticks.where(~is_rejected).select(*TICK), stored)
    return new_df.withColumn("outcome", F.lit(INSERTED)).unionByName(
        ticks.where(is_rejected).withColumn("outcome", F.lit(REJECTED)),
        allowMissingColumns=True,
    )


def with_outcome(ticks: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``outcome``: whether a first-write-wins load inserts, skips or rejects each tick.

    Ticks with a ``reject_reason`` are rejected and do not reserve their key. Only duplicate or
    already stored keys are joined back, so ``ticks`` is read twice but shuffled once.
    """
    is_rejected = _is_rejected(ticks)
    # Encode arrival order as a number rather than a struct so that ``min`` avoids a sort.
    arrival_order = F.col("batch_id").cast("decimal(20,0)") * 2**32 + F.col("pos")
    is_stored = F.col("is_stored").isNotNull()
    conflicts_df = (
        ticks.where(~is_rejected)
        .groupBy(*TICK_KEY)
        .agg(F.min(arrival_order).alias("first"), F.count("*").alias("claims"))
        .join(
            stored.select(*TICK_KEY, F.lit(True).alias("is_stored")), TICK_KEY, "left"
        )
        .where(is_stored | (F.col("claims") > 1))
        .select(
            *TICK_KEY,
            F.struct(F.when(~is_stored, F.col("first")).alias("by")).alias("taken")
        )
        .distinct()
    )
    is_first_write = F.col("taken").isNull() | (F.col("taken.by") == arrival_order)
    outcome = (
        F.when(is_rejected, REJECTED).when(is_first_write, INSERTED).otherwise(SKIPPED)
    )
    joined_df = size_aware_join(ticks, checkpoint(conflicts_df), TICK_KEY)
    return joined_df.select(*ticks.columns, outcome.alias("outcome"))


def with_batch_outcome(ticks: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``outcome`` for a load that applies batches in order, each one atomically.

    A batch is aborted if any of its keys is stored by the time it is applied. Those ticks are
    marked ``conflict`` and the rest of the batch ``withheld``. Each batch must have a single
    timestamp and unique symbols, like a poll of the secondary feed. ``ticks`` is read repeatedly.
    """
    incoming_keys = ticks.select(*TICK_KEY).distinct()
    existing_keys = checkpoint(incoming_keys.join(stored, TICK_KEY, "left_semi"))
    conflicts_df = ticks.join(existing_keys, TICK_KEY, "left_semi")
    claims_df = ticks.select("batch_id", *TICK_KEY).join(
        conflicts_df, "batch_id", "left_anti"
    )
    accepted_df = _resolve_claims_in_order(claims_df)
    owners_df = accepted_df.select(
        *TICK_KEY, F.col("batch_id").alias("holder")
    ).unionByName(
        existing_keys.withColumn("was_stored", F.lit(True)), allowMissingColumns=True
    )
    outcome = (
        F.when(F.col("holder") == F.col("batch_id"), INSERTED)
        .when(F.col("was_stored") | (F.col("holder") < F.col("batch_id")), CONFLICT)
        .otherwise(WITHHELD)
    )
    return lookup_join(ticks, owners_df, TICK_KEY).select(
        *ticks.columns, outcome.alias("outcome")
    )


def find_key_conflicts(ticks: DataFrame, stored: DataFrame) -> DataFrame:
    """Find keys that would fail a strict load: already stored or duplicated in the input."""
    incoming_df = ticks.groupBy(*TICK_KEY).agg(
        F.count("*").alias("offered"), F.min("batch_id").alias("first_batch_id")
    )
    existing_df = stored.select(*TICK_KEY, F.col("price").alias("stored_price"))
    return incoming_df.join(existing_df, TICK_KEY, "left").where(
        (F.col("offered") > 1) | F.col("stored_price").isNotNull()
    )


def find_conflicting_duplicates(ticks: DataFrame, stored: DataFrame) -> DataFrame:
    """Find keys with more than one distinct price across stored and incoming ticks."""
    version = F.struct(*ARRIVAL_ORDER_COLUMNS, "price")
    # Stored rows have a null batch_id, so they sort first.
    versions_df = ticks.unionByName(
        stored.select(*TICK_KEY, "price"), allowMissingColumns=True
    )
    per_price_df = versions_df.groupBy(*TICK_KEY, "price").agg(
        F.count("*").alias("versions"),
        F.min(version).alias("first"),
        F.max(version).alias("last"),
    )
    return (
        per_price_df.groupBy(*TICK_KEY)
        .agg(
            F.sum("versions").alias("versions"),
            F.count("*").alias("distinct_prices"),
            F.min("first")["price"].alias("kept_price"),
            F.max("last")["price"].alias("last_sent_price"),
            F.min("first")["batch_id"].isNull().alias("was_stored"),
        )
        .where(F.col("distinct_prices") > 1)
    )


def _is_rejected(ticks: DataFrame) -> Column:
    """Return whether the gate rejected each tick. Always false for unvalidated ticks."""
    return (
        F.col("reject_reason").isNotNull()
        if "reject_reason" in ticks.columns
        else F.lit(False)
    )


def _resolve_claims_in_order(claims_df: DataFrame) -> DataFrame:
    """Return the claims of batches that have no key conflicts when applied in order.

    An aborted batch releases its other keys to later batches, so conflicts cannot be resolved per
    key. However, only batches with the same timestamp can conflict. While any timestamp has too
    many claims for one task, a distributed pass accepts every batch that is the earliest for all
    its keys and drops the batches that conflict with it.
    """
    max_claims = get_min_chunk_rows(claims_df.sparkSession) // _CLAIM_COST
    accepted_df = claims_df.limit(0)
    pending_df = checkpoint(claims_df)
    while (
        pending_df.groupBy("observed_at")
        .count()
        .where(F.col("count") > max_claims)
        .take(1)
    ):
        earliest_df = pending_df.groupBy(*TICK_KEY).agg(
            F.min("batch_id").alias("batch_id")
        )
        blocked_df = pending_df.join(earliest_df, ["batch_id", *TICK_KEY], "left_anti")
        unblocked_df = checkpoint(pending_df.join(blocked_df, "batch_id", "left_anti"))
        resolved_df = pending_df.join(unblocked_df, TICK_KEY, "left_semi")
        pending_df = checkpoint(pending_df.join(resolved_df, "batch_id", "left_anti"))
        accepted_df = accepted_df.unionByName(unblocked_df)
    return accepted_df.unionByName(_resolve_claims_per_timestamp(pending_df))


def _resolve_claims_per_timestamp(claims_df: DataFrame) -> DataFrame:
    """Group batches by timestamp and accept the non-conflicting ones in batch order."""

    def merge_batch(acc: Column, batch: Column) -> Column:
        has_conflict = F.arrays_overlap(acc["symbol"], batch["symbol"])
        return F.when(has_conflict, acc).otherwise(F.concat(acc, batch))

    empty_array = F.array().cast("array<struct<batch_id:bigint,symbol:string>>")
    sorted_batches = F.sort_array(F.collect_list("batch"))
    return (
        claims_df.repartition("observed_at")
        .groupBy("observed_at", "batch_id")
        .agg(F.collect_list(F.struct("batch_id", "symbol")).alias("batch"))
        .groupBy("observed_at")
        .agg(F.aggregate(sorted_batches, empty_array, merge_batch).alias("granted"))
        .select("observed_at", F.inline("granted"))
    )
