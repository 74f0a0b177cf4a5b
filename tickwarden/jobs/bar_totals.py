"""Incremental aggregates for the daily bars, so that refreshing a bar need not rescan old ticks.

A bar's totals are initialized on its first refresh. After that they track the price table versions,
so they stay correct whichever job adds ticks. Overwriting a price table resets all totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickwarden.clock import get_day_bounds
from tickwarden.jobs.summary import (
    pooled_days,
    filter_ticks_for_bars,
    get_affected_bars,
    upsert_bars,
    get_overlapping_utc_days,
)
from tickwarden.operators.bars import bar_totals, finalize_bars, merge_bar_totals
from tickwarden.operators.feeds import union_feeds
from tickwarden.plans.footprint import build_pushdown_filter, should_use_data_skipping
from tickwarden.plans.scratch import checkpoint
from tickwarden.schemas import BAR_KEY, DATE, LONG, PRICE, PRICE_SUM, STRING, columns
from tickwarden.sources.store import Store
from tickwarden.sources.table import Step, TableSpec

BAR_TOTALS = TableSpec(
    "bar_totals",
    columns(
        symbol=STRING,
        trade_date=DATE,
        opened=LONG,
        closed=LONG,
        **dict.fromkeys(
            ["open_price", "high_price", "low_price", "close_price"], PRICE
        ),
        price_sum=PRICE_SUM,
        record_count=LONG,
        sources=ArrayType(STRING),
    ),
    dated_by="trade_date",
    upsert_key=BAR_KEY,
)
# This writer's idempotency key encodes the versions of both price tables that the totals cover.
_COVERS, _VERSIONS = "price versions", 2**32
_MIN_TICKS_PER_BAR = 24


def refresh_bars(store: Store, new_ticks: DataFrame) -> DataFrame:
    """Idempotently upsert the bars affected by ``new_ticks``, which must already be stored."""
    zone = store.settle_zone()
    affected_keys = checkpoint(get_affected_bars(new_ticks, zone).select(*BAR_KEY))
    totals = _refresh_totals(store, affected_keys, zone).join(
        affected_keys, BAR_KEY, "left_semi"
    )
    days = store.summary.days_of(affected_keys)
    return upsert_bars(store, finalize_bars(totals), "refresh", store.now(), days)


def _refresh_totals(store: Store, wanted: DataFrame, zone: str) -> DataFrame:
    """Update the stored totals and return at least those for the bar keys in ``wanted``."""
    table = store.table(BAR_TOTALS)
    feeds = (store.primary, store.secondary)
    idempotency_key = Step(
        _COVERS, store.primary.version * _VERSIONS + store.secondary.version
    )
    processed_versions = divmod(table.last_step(_COVERS), _VERSIONS)
    deltas = [
        feed.read_added(version, exact=True)
        for feed, version in zip(feeds, processed_versions)
    ]
    if not table.has_files or None in deltas:
        return table.replace(
            _compute_totals_from_ticks(store, wanted, zone), idempotency_key
        )

    delta_totals = checkpoint(bar_totals(union_feeds(*deltas), zone))
    lookup_keys = wanted.union(delta_totals.select(*BAR_KEY))
    stored_totals = checkpoint(
        table.read_matching(lookup_keys, table.days_of(lookup_keys))
    )
    merged_totals = merge_bar_totals(
        stored_totals, delta_totals.join(stored_totals, BAR_KEY, "left_semi")
    )
    new_totals = _compute_totals_from_ticks(
        store, checkpoint(wanted.join(stored_totals, BAR_KEY, "left_anti")), zone
    )
    return table.append(
        merged_totals.unionByName(new_totals),
        None if table.has(idempotency_key) else idempotency_key,
    )


def _compute_totals_from_ticks(
    store: Store, bar_keys: DataFrame, zone: str
) -> DataFrame:
    """Compute totals from stored ticks. For days with few requested bars, read only their symbols."""
    bars_per_day = dict(bar_keys.groupBy("trade_date").count().collect())
    ticks = pooled_days(store, get_overlapping_utc_days(bars_per_day, zone))
    if should_use_data_skipping(ticks, _MIN_TICKS_PER_BAR * sum(bars_per_day.values())):
        entries = (
            F.lit(x)
            for day in bars_per_day
            for x in (day, list(get_day_bounds(day, zone)))
        )
        bounds = F.create_map(*entries)[F.col("trade_date")]
        time_ranges = bar_keys.withColumns(
            {"period": bounds[0], "first": bounds[0], "last": bounds[1]}
        )
        ticks = ticks.where(build_pushdown_filter(time_ranges))
    return bar_totals(filter_ticks_for_bars(ticks, bar_keys, zone), zone)
