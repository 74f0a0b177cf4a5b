"""Tests for ingest jobs and tick loads, including idempotency and crash recovery."""

import json
from datetime import timedelta
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    make_df,
    at_minute,
    make_poll,
    rows,
    settings,
    ticks,
    watchlist,
)
from tickwarden import Store, schemas
from tickwarden.functions.bands import SPIKE
from tickwarden.jobs import imports, ingest, loads
from tickwarden.jobs.baselines import BASELINES, get_current_baselines
from tickwarden.jobs.incidents import list_incidents
from tickwarden.jobs.run_log import apply_run_events
from tickwarden.plans.skew import MIN_CHUNK_ROWS
from tickwarden.sources.table import Table
from tickwarden.streaming.loading import stream_ingest
from tickwarden.streaming.replay import PlannedStop, replay_in_chunks, stop_on_purpose


def make_ticker_body(**prices):
    return json.dumps(
        [{"symbol": symbol, "price": str(price)} for symbol, price in prices.items()]
    )


def coins(*names):
    return json.dumps({name: {"usd": 1} for name in names})


def polls(spark, *records):
    return make_df(spark, schemas.RAW_POLLS, list(records))


# Synthetic responses; the third is deliberately truncated.
RUNS = [
    make_poll(1, make_ticker_body(AAA=100)),
    make_poll(2, make_ticker_body(AAA=130)),
    make_poll(3, '[{"sym'),
    make_poll(4, make_ticker_body(AAA=114)),
]
EXPECTED_RUN_LOG = [
    (1, "SUCCESS", None, 1, 0, 0),
    (2, "SUCCESS", None, 0, 0, 1),
    (3, "FAILED", "ERROR_MALFORMED_PAYLOAD", 0, 0, 0),
    (4, "SUCCESS", None, 1, 0, 0),
]


def assert_loaded_once(store):
    count_cols = (f"records_{name}" for name in ("inserted", "skipped", "rejected"))
    log_df = store.run_log.read()
    rejects_df = store.rejects.read()
    assert (
        sorted(rows(log_df, "id", "status", "error_message", *count_cols))
        == EXPECTED_RUN_LOG
    )
    stored = sorted(rows(store.primary.read(), "price", "source"))
    assert stored == [(100, "primary"), (114, "primary")]
    range_cols = ("expected_range_min", "expected_range_max")
    assert rows(rejects_df, "price", "reject_reason", *range_cols) == [
        (130, SPIKE, 85, 115)
    ]
    assert (
        log_df.where("run_end IS NULL").isEmpty()
        and rejects_df.where("created_at IS NULL").isEmpty()
    )


def test_skips_already_ingested_polls(spark, store):
    watchlist_df = watchlist(spark, "AAA")
    batches = (RUNS[:1], RUNS, RUNS)
    results = (
        ingest.ingest_gated(store, polls(spark, *batch), watchlist_df)
        for batch in batches
    )
    run_counts = [result.totals()["runs"] for result in results]
    assert run_counts == [1, 3, 0]
    assert_loaded_once(store)


@pytest.mark.parametrize(
    ("table", "version"),
    [
        ("journal_ticks", 0),
        ("primary_prices", 0),
        ("quality_rejects", 0),
        ("etl_logs", 1),
    ],
)
def test_next_run_recovers_from_crash_before_each_commit(
    spark, store, monkeypatch, table, version
):
    original_commit = Table._commit

    def crash_before_commit(self, current, **changes):
        if (self.spec.name, current.version) == (table, version):
            raise PlannedStop
        original_commit(self, current, **changes)

    with monkeypatch.context() as patched, pytest.raises(PlannedStop):
        patched.setattr(Table, "_commit", crash_before_commit)
        ingest.ingest_gated(store, polls(spark, *RUNS[:3]), watchlist(spark, "AAA"))
    assert rows(store.run_log.read(), "status") == [("RUNNING",)] * 3

    ingest.ingest_gated(
        Store(spark, store.root), polls(spark, *RUNS), watchlist(spark, "AAA")
    )
    assert_loaded_once(store)


def test_baselines_stay_in_sync_with_price_table_for_any_writer(spark, store):
    assert get_current_baselines(store).isEmpty()
    for tick, expected in [((1, 5, 100), 100), ((2, 1, 90), 100), ((3, 9, 300), 300)]:
        loads.insert_ignore(store.primary, ticks(spark, tick))
        assert rows(get_current_baselines(store), "price") == [(expected,)]
    store.primary.replace(store.primary.read().where("price < 200"))
    assert rows(get_current_baselines(store), "price") == [(100,)]


def test_load_updates_baselines_only_for_loaded_symbols(spark, store):
    loads.insert_ignore(store.primary, ticks(spark, (1, 0, 7), symbol="BBB"))
    get_current_baselines(store)
    previous_version = store.table(BASELINES).version
    loads.insert_ignore(store.primary, ticks(spark, (2, 0, 100)))
    assert sorted(rows(get_current_baselines(store), "symbol", "price")) == [
        ("AAA", 100),
        ("BBB", 7),
    ]
    assert rows(store.table(BASELINES).read_added(previous_version), "symbol") == [
        ("AAA",)
    ]


def test_ungated_ingest_accepts_any_price_and_records_all_missing_symbols(
    spark, store, caplog
):
    polls_df = polls(spark, make_poll(1, make_ticker_body(AAA=-1)))
    missing_symbols = [f"B{i}" for i in range(9)]
    result = ingest.ingest_ungated(
        store, polls_df, watchlist(spark, "AAA", *missing_symbols)
    )
    assert rows(result.runs, "status", "symbols_missing", "records_skipped") == [
        ("SUCCESS", 9, 0)
    ]
    assert rows(store.primary.read(), "price") == [(-1,)]
    assert "table missing_symbols" in caplog.text
    ingest.ingest_ungated(store, polls_df, watchlist(spark, "AAA", *missing_symbols))
    incidents = sorted(rows(list_incidents(store), "kind", "poll_id", "detail"))
    assert incidents == [("missing", 1, symbol) for symbol in missing_symbols]


@pytest.mark.parametrize("continuous", [False, True], ids=["batch", "stream"])
def test_exponent_overflow_fails_only_affected_poll(spark, store, continuous):
    polls_df = polls(
        spark, *RUNS[:2], make_poll(3, make_ticker_body(AAA="1e2147483647")), RUNS[3]
    )
    if continuous:
        (stream,) = replay_in_chunks(polls_df, "poll_id", count=1)
        stream_ingest(store, stream, watchlist(spark, "AAA")).awaitTermination()
    else:
        ingest.ingest_gated(store, polls_df, watchlist(spark, "AAA"))
    assert_loaded_once(store)


def test_poll_ids_can_overlap_with_other_collectors_run_ids(spark, store):
    external_runs = [
        dict(id=1, status="SUCCESS"),
        dict(id=2, status="FAILED"),
        dict(id=4, status="RUNNING"),
    ]
    log_records = [
        run | {"list_id": 9, "run_start": at_minute(0)} for run in external_runs
    ]
    store.run_log.append(make_df(spark, schemas.RUN_LOG, log_records))
    ingest.ingest_gated(store, polls(spark, *RUNS), watchlist(spark, "AAA"))
    finish_event = dict(
        event_id=1,
        run_id=4,
        list_id=9,
        kind="finish",
        event_at=at_minute(1),
        status="FAILED",
    )
    apply_run_events(store, make_df(spark, schemas.RUN_EVENTS, [finish_event]))
    log_df = store.run_log.read()
    expected_external = [(1, "SUCCESS"), (2, "FAILED"), (4, "FAILED")]
    assert (
        sorted(rows(log_df.where("poll_id IS NULL"), "id", "status"))
        == expected_external
    )
    assert sorted(rows(log_df.where("list_id = 1"), "poll_id", "status")) == [
        run[:2] for run in EXPECTED_RUN_LOG
    ]
    assert store.primary.read().count() == 2


def test_run_start_and_end_use_same_clock_for_delayed_load(spark, tmp_path):
    timestamps = (
        at_minute(10**6) + timedelta(seconds=seconds) for seconds in count(0, 3)
    )
    store = Store(spark, tmp_path, now=lambda: next(timestamps))
    ingest.ingest_gated(store, polls(spark, RUNS[0]), watchlist(spark, "AAA"))
    ((start, end),) = rows(store.run_log.read(), "run_start", "run_end")
    assert (start, end - start) == (at_minute(1), timedelta(seconds=3))
    assert rows(store.primary.read(), "created_at") == [
        (at_minute(10**6) + timedelta(seconds=3),)
    ]


def test_streaming_ingest_runs_without_quality_gate(spark, store):
    polls_df = polls(spark, *RUNS, make_poll(5, coins("aaa"), "coins"))
    for stream in replay_in_chunks(polls_df, "poll_id"):
        stream_ingest(
            store, stream, watchlist(spark, "AAA"), gated=False
        ).awaitTermination()
    assert sorted(rows(store.primary.read(), "price")) == [(100,), (114,), (130,)]
    assert (store.secondary.read().count(), store.run_log.read().count()) == (1, 5)


def test_rejected_single_symbol_response_is_not_stored(spark, store):
    bodies = [
        {"symbol": "X" * 21, "price": 1},
        {"symbol": "ANY", "price": "77089.98000000"},
    ]
    records = (
        make_poll(poll_id, json.dumps(body), "single")
        for poll_id, body in enumerate(bodies)
    )
    polls_df = polls(spark, *records)
    for _ in range(2):
        ingest.ingest_single_symbol(store, polls_df)
    assert rows(store.primary.read(), "symbol", "price") == [
        ("ANY", Decimal("77089.98"))
    ]


@pytest.mark.parametrize(
    "piece_rows", ["1", "60", "1000"], ids=["passes", "mixed", "one task"]
)
def test_aborted_secondary_response_does_not_cause_later_key_conflicts(
    spark, store, piece_rows
):
    coin_pairs = ["ab", "bc", "cd", "de", "ef"]
    records = (
        make_poll(i, coins(*names), "coins", at=0) for i, names in enumerate(coin_pairs)
    )
    polls_df = polls(spark, *records)
    with settings(spark, {MIN_CHUNK_ROWS: piece_rows}):
        result = ingest.seed_secondary_feed(
            store, polls_df, watchlist(spark, *"ABCDEF")
        )
    report = rows(
        ingest.build_seed_report(result).orderBy("poll_id"), "outcome", "conflicts"
    )
    assert report == [("loaded", 0), ("aborted", 1)] * 2 + [("loaded", 0)]
    stored = sorted(rows(store.secondary.read(), "symbol", "batch_id"))
    assert stored == list(zip("ABCDEF", [0, 0, 2, 2, 4, 4]))


def test_different_ingest_job_recovers_interrupted_load_first(spark, store):
    watchlist_df = watchlist(spark, "AAA")
    with pytest.raises(PlannedStop):
        ingest.ingest_gated(
            store, polls(spark, *RUNS), watchlist_df, after_ticks=stop_on_purpose
        )
    ingest.seed_secondary_feed(store, polls(spark), watchlist_df)
    assert_loaded_once(store)
    assert sorted(rows(list_incidents(store), "kind", "poll_id")) == [
        ("crash", None),
        ("failed", 3),
    ]


def test_insert_ignore_keeps_first_write_and_is_idempotent(spark, store):
    ticks_df = ticks(spark, (1, 0, 101), (1, 0, 102), (2, 1, 103))
    assert loads.insert_ignore(store.primary, ticks(spark)) == loads.LoadCounts(0, 0, 0)
    assert loads.insert_ignore(store.primary, ticks_df) == loads.LoadCounts(3, 2, 1)
    assert loads.insert_ignore(store.primary, ticks_df) == loads.LoadCounts(3, 0, 3)
    assert sorted(rows(store.primary.read(), "price")) == [(101,), (103,)]


def test_insert_strict_is_atomic(spark, store):
    assert loads.insert_strict(store.secondary, ticks(spark, (1, 0, 100))).inserted == 1
    with pytest.raises(loads.LoadAborted) as exc_info:
        loads.insert_strict(store.secondary, ticks(spark, (2, 0, 101), (2, 1, 102)))
    assert rows(exc_info.value.conflicts) == [("AAA", at_minute(0), 1, 2, 100)]
    assert rows(store.secondary.read(), "price") == [(100,)]


@pytest.mark.parametrize("insert", [loads.insert_ignore, loads.insert_strict])
def test_insert_optionally_validates_label_length(spark, store, insert):
    ticks_df = ticks(spark, (1, 0, 100)).unionByName(
        ticks(spark, (2, 0, 100), symbol="X" * 21)
    )
    with pytest.raises(PySparkException, match="symbol is longer than 20"):
        insert(store.primary, ticks_df, check_labels=True)
    assert (
        store.primary.read().isEmpty() and insert(store.primary, ticks_df).inserted == 2
    )


def test_route_ticks_reports_accurate_counts_and_is_idempotent(spark, store):
    loads.insert_ignore(store.primary, ticks(spark, (0, 0, 100)))
    ticks_df = ticks(spark, (1, 0, 101), (1, 1, 200), (1, 1, 102))
    assert loads.route_ticks(store, ticks_df, watchlist(spark))[1] == loads.LoadCounts(
        3, 1, 1, 1
    )
    loads.route_ticks(store, ticks_df, watchlist(spark))
    assert (store.primary.read().count(), store.rejects.read().count()) == (2, 1)


def test_import_quarantines_violations_with_raw_values_and_is_idempotent(spark, store):
    records = [
        dict(row_id=1, symbol="AAA", price=" 1e2 "),
        dict(row_id=2, price="12,50"),
    ]
    for _ in range(2):
        imports.validate_imports(
            store, make_df(spark, schemas.PRICE_IMPORTS, records), at_minute(0)
        )
    imported_df = store.table(imports.IMPORTED_PRICES).read()
    assert rows(imported_df) == [(1, "AAA", 100, at_minute(0), "primary")]
    violations_df = store.table(imports.IMPORT_VIOLATIONS).read()
    assert rows(violations_df, "violations", "offered.price") == [
        ("symbol,price", "12,50")
    ]


def test_import_writes_prices_and_bars_exactly_once(spark, store):
    prices = ["100", "junk", "101"]
    incoming = [
        dict(row_id=i, symbol="AAA", price=price) for i, price in enumerate(prices)
    ]
    incoming = make_df(spark, schemas.PRICE_IMPORTS, incoming)
    counts = [imports.import_prices(store, incoming, at_minute(0))[1] for _ in range(2)]
    assert counts == [loads.LoadCounts(3, 1, 1, 1), loads.LoadCounts(3, 0, 2, 1)]
    assert rows(store.primary.read(), "price", "source") == [(100, "primary")]
    assert rows(store.summary.read(), "close_price", "written_by") == [(100, "import")]
    assert store.table(imports.IMPORT_VIOLATIONS).read().count() == 1


def test_run_events_are_paired_across_calls_and_tolerate_redelivery(spark, store):
    def apply_event(event_id, kind, minute, status=None):
        event = {
            "event_id": event_id,
            "run_id": 7,
            "list_id": 1,
            "kind": kind,
            "status": status,
        }
        event["event_at"] = at_minute(minute)
        apply_run_events(store, make_df(spark, schemas.RUN_EVENTS, [event]))
        return rows(store.run_log.read(), "run_start", "run_end", "status")

    completed_run = [(at_minute(0), at_minute(2), "SUCCESS")]
    assert apply_event(1, "finish", 2, "SUCCESS") == []
    assert apply_event(2, "start", 0) == completed_run
    assert apply_event(3, "finish", 1, "FAILED") == completed_run
    assert apply_event(2, "start", 0) == completed_run
