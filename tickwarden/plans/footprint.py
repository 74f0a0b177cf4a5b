"""Prune a price table to the ticks whose keys could conflict with an incoming load."""

from dataclasses import dataclass
from datetime import date
from itertools import accumulate, batched, groupby
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.times import MICROS_PER_DAY, to_local_date, truncate_to_hour
from tickwarden.plans.joins import estimate_size_bytes, get_max_broadcast_keys
from tickwarden.schemas import TICK_KEY

# Each symbol-specific span makes the scan filter slower to compile and evaluate.
_MOST_NAMED_SPANS = 400
# Spark pushes longer IN lists down to Parquet in a form that skips far fewer pages.
_SYMBOLS_PER_LIST = 10
# Below these table sizes (total or per incoming tick), a full scan is cheaper than data skipping.
_LEAST_BYTES, _BYTES_PER_TICK = 2**17, 200


@dataclass(frozen=True)
class Footprint:
    """Incoming ticks and their row counts per UTC day.

    Most ticks in a load are from today, but a few late arrivals span many older days. Joining
    against all those days would shuffle weeks of history for each minute of input.
    """

    ticks: DataFrame
    sizes: dict[date, int]

    @classmethod
    def of(cls, ticks: DataFrame) -> Self:
        return cls(
            ticks, dict(ticks.groupBy(to_local_date("observed_at")).count().collect())
        )

    @property
    def days(self) -> list[date]:
        return list(self.sizes)

    def narrow(self, stored: DataFrame) -> DataFrame:
        """Return a superset of the stored ticks that share a key with an incoming tick.

        Symbol and time predicates are pushed down to Parquet, so the scan scales with the load
        rather than the history. The days with the fewest incoming ticks are further filtered by
        broadcasting their key hashes, up to the broadcast limit.
        """
        if should_use_data_skipping(stored, sum(self.sizes.values())):
            spans_df = self.ticks.groupBy(
                truncate_to_hour("observed_at").alias("period"), "symbol"
            ).agg(
                F.min("observed_at").alias("first"), F.max("observed_at").alias("last")
            )
            stored = stored.where(build_pushdown_filter(spans_df))
        max_keys = get_max_broadcast_keys(stored.sparkSession)
        days_by_size = sorted(self.sizes, key=self.sizes.get)
        num_small_days = sum(
            total <= max_keys for total in accumulate(map(self.sizes.get, days_by_size))
        )
        day = to_local_date("observed_at")
        key_hash = F.xxhash64(*TICK_KEY)
        is_large_day = day.isin(days_by_size[num_small_days:])
        broadcast_keys_df = F.broadcast(
            self.ticks.where(~is_large_day).select(key_hash)
        )
        return stored.where(is_large_day | key_hash.isin(broadcast_keys_df))


def should_use_data_skipping(stored: DataFrame, num_ticks: int) -> bool:
    """Return whether :func:`build_pushdown_filter` is worthwhile to look up ``num_ticks`` ticks."""
    return estimate_size_bytes(stored) > max(_LEAST_BYTES, _BYTES_PER_TICK * num_ticks)


def build_pushdown_filter(spans_df: DataFrame) -> Column:
    """Build a predicate matching at least each ``symbol``'s ticks from ``first`` to ``last``.

    Columns are compared directly with literals so that Parquet can skip row groups and pages.
    The ``period`` values with the fewest spans get symbol predicates, up to a limit. The rest are
    merged into one time range per day. Only the symbol-specific spans and one row per period are
    collected to the driver.
    """
    spans_df = spans_df.select(
        "symbol",
        *(F.unix_micros(name).alias(name) for name in ("period", "first", "last")),
    )
    periods = (
        spans_df.groupBy("period")
        .agg(F.count("*"), F.min("first"), F.max("last"))
        .collect()
    )
    periods.sort(key=lambda period: (period[1], period[0]))
    num_sparse = sum(
        total <= _MOST_NAMED_SPANS for total in accumulate(row[1] for row in periods)
    )
    daily_ranges = {}
    for _, _, first, last in periods[num_sparse:]:
        earliest, latest = daily_ranges.get(first // MICROS_PER_DAY, (first, last))
        daily_ranges[first // MICROS_PER_DAY] = min(earliest, first), max(latest, last)
    sparse_spans_df = spans_df.where(
        F.col("period").isin([row[0] for row in periods[:num_sparse]])
    )
    predicates = [_time_range_predicate(*bounds) for bounds in daily_ranges.values()]
    sorted_spans = sorted(sparse_spans_df.select("first", "last", "symbol").collect())
    for _, day_spans in groupby(sorted_spans, lambda span: span[0] // MICROS_PER_DAY):
        for batch in batched(day_spans, _SYMBOLS_PER_LIST):
            starts, ends, symbols = zip(*batch)
            in_list = ", ".join(
                f"string(X'{symbol.encode().hex()}')" for symbol in symbols
            )
            predicates.append(
                f"{_time_range_predicate(min(starts), max(ends))} AND symbol IN ({in_list})"
            )
    return F.expr(_combine_with_or(predicates or ["false"]))


def _time_range_predicate(first: int, last: int) -> str:
    return f"observed_at >= timestamp_micros({first}) AND observed_at <= timestamp_micros({last})"


def _combine_with_or(predicates: list[str]) -> str:
    """Combine predicates into a balanced OR tree to limit expression depth."""
    mid = len(predicates) // 2
    return (
        f"({_combine_with_or(predicates[:mid])}) OR ({_combine_with_or(predicates[mid:])})"
        if mid
        else predicates[0]
    )
