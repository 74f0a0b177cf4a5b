"""Tests that the per-minute incremental jobs read only affected data, not the full history."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    T0,
    assert_same_rows,
    at_minute,
    rows,
    count_scanned_rows,
    ticks,
)
from tickwarden import Clock, Store
from tickwarden.jobs import bar_totals, loads, maintenance, summary
from tickwarden.operators.bars import (
    build_daily_bars,
    finalize_bars,
    with_sources_as_string,
)
from tickwarden.operators.feeds import union_feeds
from tickwarden.plans import footprint
from tickwarden.schemas import BAR_COLUMNS, TICK_KEY

DAYS, DAY = 4, 24 * 60
LATE_TICK_KEYS = [(f"S{day}'\\é", -day * DAY + 9 * day) for day in range(DAYS)]


def make_store_with_history(spark, root, num_symbols):
    """Create a store with one tick per symbol every three minutes for ``DAYS`` days."""
    row_id = F.col("id")
    ticks_per_symbol = DAYS * DAY // 3
    epoch_seconds = F.unix_seconds(F.lit(T0)) - row_id % ticks_per_symbol * 180
    store = Store(spark, root)
    store.primary.append(
        spark.range(num_symbols * ticks_per_symbol).select(
            F.format_string("S%d'\\é", F.floor(row_id / ticks_per_symbol)).alias(
                "symbol"
            ),
            F.pmod(F.hash(row_id), 10**6).alias("price"),
            F.timestamp_seconds(epoch_seconds).alias("observed_at"),
        )
    )
    return store


def make_late_ticks(spark):
    """Build two late ticks per stored day: one with an existing key and one with a new key."""
    late_df, *remaining_dfs = (
        ticks(spark, (1, minute, 1), (2, minute + 1, 1), symbol=symbol)
        for symbol, minute in LATE_TICK_KEYS
    )
    for df in remaining_dfs:
        late_df = late_df.unionByName(df)
    return late_df


def load_and_refresh_bars(store, incoming_df):
    bar_totals.refresh_bars(store, loads.append_new_ticks(store.primary, incoming_df))


def test_conflict_check_scans_similar_row_count_with_10x_history(spark, tmp_path):
    stores = [
        make_store_with_history(spark, tmp_path / str(num_symbols), num_symbols)
        for num_symbols in (50, 500)
    ]
    small_scan_rows, large_scan_rows = (
        count_scanned_rows(
            loads.read_conflict_candidates(store.primary, make_late_ticks(spark))
        )
        for store in stores
    )
    assert 0 < large_scan_rows <= 2 * small_scan_rows <= 20_000
    counts = loads.insert_ignore(stores[1].primary, make_late_ticks(spark))
    assert (counts.inserted, counts.skipped) == (DAYS, DAYS)


@pytest.mark.parametrize("most_named", [0, 2])
def test_conflict_check_covers_late_ticks_beyond_span_limit(
    spark, tmp_path, monkeypatch, most_named
):
    monkeypatch.setattr(footprint, "_MOST_NAMED_SPANS", most_named)
    candidates_df = loads.read_conflict_candidates(
        make_store_with_history(spark, tmp_path, 50).primary, make_late_ticks(spark)
    )
    assert_same_rows(
        rows(candidates_df, *TICK_KEY),
        [(symbol, at_minute(minute)) for symbol, minute in LATE_TICK_KEYS],
    )


def test_initial_bar_refresh_scans_only_affected_symbols(spark, tmp_path):
    store = make_store_with_history(spark, tmp_path, 200)
    affected_bars_df = summary.get_affected_bars(make_late_ticks(spark), "+03:00").drop(
        "added"
    )
    totals_df = bar_totals._compute_totals_from_ticks(store, affected_bars_df, "+03:00")
    assert count_scanned_rows(totals_df) < store.primary.read().count() / 20
    expected_df = build_daily_bars(
        union_feeds(store.primary.read(), store.secondary.read()), "+03:00"
    )
    expected_df = expected_df.join(affected_bars_df, affected_bars_df.columns).drop(
        "sources"
    )
    assert_same_rows(rows(finalize_bars(totals_df).drop("sources")), rows(expected_df))


def test_incremental_bar_refresh_skips_history_and_includes_ticks_from_other_jobs(
    spark, store, monkeypatch
):
    def assert_bars_match_full_recompute():
        expected_df = build_daily_bars(
            union_feeds(store.primary.read(), store.secondary.read())
        )
        stored_df = store.summary.read().select(*BAR_COLUMNS)
        assert rows(with_sources_as_string(stored_df)) == rows(
            with_sources_as_string(expected_df)
        )

    store.primary.append(ticks(spark, (1, 0, 100), (1, 5, 104)))
    load_and_refresh_bars(store, ticks(spark, (2, 6, 101)))
    store.primary.compact()
    store.secondary.append(ticks(spark, (3, -9, 50), (3, 7, 99), source="secondary"))
    read_spy = Mock(wraps=bar_totals.pooled_days)
    monkeypatch.setattr(bar_totals, "pooled_days", read_spy)
    load_and_refresh_bars(store, ticks(spark, (4, 7, 300)))
    assert [call.args[1] for call in read_spy.call_args_list] == [set()]
    assert_bars_match_full_recompute()

    store.primary.replace(store.primary.read().where("price < 300"))
    load_and_refresh_bars(store, ticks(spark, (5, 8, 102)))
    assert_bars_match_full_recompute()


def test_refresh_and_backfill_preserve_reporting_time_zone(spark, store):
    # In Helsinki, November 5 starts 12 hours before T0.
    store.primary.append(ticks(spark, (1, -11 * 60, 90), (1, 0, 100)))
    summary.summarize_day(store, Clock(T0, "Europe/Helsinki"), T0.date())
    reopened_store = Store(spark, store.root)
    load_and_refresh_bars(reopened_store, ticks(spark, (2, 1, 101)))
    columns = "trade_date", "open_price", "record_count", "written_by"
    assert rows(reopened_store.summary.read(), *columns) == [
        (date(2025, 11, 5), 90, 3, "refresh")
    ]

    legacy_df = ticks(spark, (1, -12 * 60, 80)).withColumns(
        {"id": F.lit(1), "created_at": F.lit(T0)}
    )
    maintenance.backfill_legacy_prices(reopened_store, legacy_df, T0)
    assert rows(reopened_store.summary.read(), *columns) == [
        (date(2025, 11, 5), 80, 4, "backfill")
    ]
