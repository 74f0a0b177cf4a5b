"""Tests that streaming output is independent of micro-batch boundaries and crash points."""

import os

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, rows, ticks, watchlist
from tickwarden import Store
from tickwarden.queries import streams
from tickwarden.queries.snapshot import Snapshot
from tickwarden.sources.inputs import stream_input
from tickwarden.sources.store import DAILY_SUMMARY
from tickwarden.sources.table import Table
from tickwarden.streaming import boards, checks, loading, runner
from tickwarden.streaming.replay import (
    PlannedStop,
    await_injected_failure,
    replay_in_chunks,
)

# Each case lists the job, its output table, the table whose second commit is followed by an
# injected crash, and whether the job takes the watchlist.
JOBS = {
    "gate, after admission": (
        checks.stream_gate,
        checks.QUALITY_GATE_RESULTS,
        "gate_batches",
        True,
    ),
    "gate, between its writes": (
        checks.stream_gate,
        checks.QUALITY_GATE_RESULTS,
        "gate_verdicts",
        True,
    ),
    "gate, after both": (
        checks.stream_gate,
        checks.QUALITY_GATE_RESULTS,
        "gate_state",
        True,
    ),
    "alerts, between its writes": (
        checks.stream_divergence_alerts,
        checks.DIVERGENCE_ALERTS,
        "divergence_alerts",
        False,
    ),
    "alerts, after both": (
        checks.stream_divergence_alerts,
        checks.DIVERGENCE_ALERTS,
        "divergence_state",
        False,
    ),
    "dedup": (loading.stream_dedup, loading.UNIQUE_TICKS, "unique_ticks", False),
    "bars, after the ticks": (
        loading.refresh_daily_summary,
        DAILY_SUMMARY,
        "primary_prices",
        False,
    ),
    "bars, after the totals": (
        loading.refresh_daily_summary,
        DAILY_SUMMARY,
        "bar_totals",
        False,
    ),
    "volatility, between its writes": (
        boards.stream_hourly_volatility,
        boards.HOURLY_VOLATILITY,
        "counted_ticks",
        False,
    ),
    "volatility, after both": (
        boards.stream_hourly_volatility,
        boards.HOURLY_VOLATILITY,
        "hourly_volatility",
        False,
    ),
    "price board": (
        boards.stream_latest_prices,
        boards.LATEST_PRICES,
        "price_board",
        True,
    ),
}


def content(store, spec):
    df = store.table(spec).read().drop("created_at", "updated_at")
    return [tuple(map(str, row)) for row in rows(df)]


@pytest.mark.parametrize("case", JOBS)
def test_micro_batches_with_crash_and_compaction_match_clean_single_batch(
    spark, awkward_dir, tmp_path, monkeypatch, case
):
    job, output_spec, crash_table, takes_watchlist = JOBS[case]
    data = Snapshot(spark, str(awkward_dir))
    extra_args = [data["watchlist"]] if takes_watchlist else []
    reference_store = Store(spark, tmp_path / "calm")
    crash_store = Store(spark, tmp_path / "troubled")
    for stream in replay_in_chunks(data["tick_batches"], "batch_id", count=1):
        job(reference_store, stream, *extra_args).awaitTermination()

    original_commit, crashes = Table._commit, []

    def commit_and_crash(self, current, **changes):
        original_commit(self, current, **changes)
        if (self.spec.name, self.version) == (crash_table, 2):
            crashes.append(self.spec.name)
            raise PlannedStop

    monkeypatch.setattr(Table, "_commit", commit_and_crash)
    monkeypatch.setattr(runner, "LOADS_PER_COMPACTION", 2)
    for stream in replay_in_chunks(data["tick_batches"], "batch_id", count=3):
        await_injected_failure(job(Store(spark, crash_store.root), stream, *extra_args))

    assert crashes == [crash_table]
    assert_same_rows(
        content(crash_store, output_spec), content(reference_store, output_spec)
    )


@pytest.mark.parametrize("name", ["gate", "divergence"])
def test_ignores_redelivered_batches_and_quarantines_late_ticks(
    spark, store, tmp_path, caplog, name
):
    prices = {1: 100, 2: 112, 3: 125, 4: 500, 5: 140, 6: 141}
    primary_df = ticks(
        spark, *((batch_id, batch_id, price) for batch_id, price in prices.items())
    )
    ticks_df = primary_df.unionByName(
        ticks(spark, (0, 0, 100), (6, 6, 141), source="secondary")
    )
    output_spec = (
        checks.QUALITY_GATE_RESULTS if name == "gate" else checks.DIVERGENCE_ALERTS
    )

    def land_and_run(target_store, *deliveries):
        for batch_ids in deliveries:
            delivery_df = ticks_df.where(ticks_df.batch_id.isin(*batch_ids)).coalesce(1)
            delivery_df.write.parquet(f"{target_store.root}/_landing", "append")
        stream = stream_input(
            spark, "tick_batches", f"{target_store.root}/_landing", files_per_batch=1
        )
        if name == "gate":
            checks.stream_gate(
                target_store, stream, watchlist(spark)
            ).awaitTermination()
        else:
            checks.stream_divergence_alerts(target_store, stream).awaitTermination()

    reference_store = Store(spark, tmp_path / "calm")
    land_and_run(reference_store, [0, 1, 2, 3, 5, 6])
    land_and_run(store, [0, 1, 2, 3, 5], [0, 1, 2])
    land_and_run(Store(spark, store.root), [1, 2, 4, 5, 6])
    assert_same_rows(content(store, output_spec), content(reference_store, output_spec))
    assert rows(
        Table.open(spark, f"{store.root}/{name}_late_ticks").read(), "price"
    ) == [(500,)]
    assert f"{name}_late_ticks" in caplog.text


def test_gate_state_is_written_only_for_changed_baselines(spark, store):
    other_symbol_df = ticks(spark, (1, 1, 7), (2, 0, 7), symbol="BBB")
    for stream in replay_in_chunks(
        ticks(spark, (1, 0, 100), (2, 1, 101)).unionByName(other_symbol_df), "batch_id"
    ):
        checks.stream_gate(store, stream, watchlist(spark)).awaitTermination()
    assert rows(
        store.table(checks.QUALITY_GATE_STATE).read_added(1), "symbol", "price"
    ) == [("AAA", 101)]


def test_ingest_restart_raises_if_failure_is_not_injected(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(streams, "stop_on_purpose", lambda: None)
    with pytest.raises(RuntimeError, match="planned stop"):
        streams.stream_ingest_restart(spark, str(data_root / "sf0.001"))


def test_latest_price_ties_prefer_secondary_feed_then_earliest_arrival(spark, store):
    secondary_df = ticks(
        spark, (2, 5, 101), (3, 5, 102), (4, 0, 103), source="secondary"
    )
    for stream in replay_in_chunks(
        ticks(spark, (1, 5, 100)).unionByName(secondary_df), "batch_id"
    ):
        boards.stream_latest_prices(
            store, stream, watchlist(spark, "AAA")
        ).awaitTermination()
    assert rows(store.table(boards.LATEST_PRICES).read(), "price", "source") == [
        (101, "secondary")
    ]


def test_processing_time_trigger_picks_up_new_files(
    spark, store, awkward_dir, tmp_path
):
    events = pq.read_table(awkward_dir / "run_events.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = stream_input(spark, "run_events", landing_dir, files_per_batch=1)
    query = boards.stream_run_monitor(store, stream, every="1 second")
    try:
        for i, chunk in enumerate([events[:100], events[100:], events[:0]]):
            pq.write_table(chunk, landing_dir / "_arriving")
            os.rename(landing_dir / "_arriving", landing_dir / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    reference_store = Store(spark, tmp_path / "whole")
    boards.stream_run_monitor(
        reference_store, stream_input(spark, "run_events", landing_dir)
    ).awaitTermination()
    assert_same_rows(
        content(store, boards.RUN_MONITOR), content(reference_store, boards.RUN_MONITOR)
    )
