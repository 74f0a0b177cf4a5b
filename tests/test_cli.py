"""End-to-end tests for the command-line interface."""

import json
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import arrow_table, make_poll, rows
from tickwarden import schemas
from tickwarden.cli import main


@pytest.fixture
def run(store, awkward_dir, capsys):
    """Return a CLI runner for the test store. ``@name`` expands to that input table's path."""

    def run_command(command: str, expected_code: int = 0) -> str:
        args = [
            f"{awkward_dir}/{arg[1:]}.parquet" if arg[0] == "@" else arg
            for arg in command.split()
        ]
        assert main([*args, "--store", store.root]) == expected_code
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_from_setup_to_export(run, store, tmp_path, capsys):
    run("adopt --table primary_prices --input @legacy_prices")
    assert "added source to primary_prices" in run("migrate")
    summary = run("ingest --input @raw_polls --watchlist @watchlist")
    assert "_ANOMALY | Last known: $" in summary and "Current prices:" in summary
    assert run("ingest --input @raw_polls --watchlist @watchlist").startswith("runs=0,")
    run(f"analytics --out {tmp_path} --as-of 2025-11-05T23:30:00Z --zone +03:00")
    export_path = tmp_path / "daily_summary_20251106" / "part-00000.csv"
    assert export_path.read_text().startswith("Symbol,")
    assert "/etl_logs/load=" in run("compact")
    assert (
        main(
            ["sql", "SELECT DISTINCT source FROM unified_prices", "--store", store.root]
        )
        == 0
    )
    assert "|primary|" in capsys.readouterr().out


def test_stream_stops_after_processing_available_input(
    run, store, awkward_dir, tmp_path
):
    pq.write_to_dataset(
        pq.read_table(awkward_dir / "run_events.parquet"), tmp_path / "landing"
    )
    run(f"stream run-monitor --input {tmp_path / 'landing'}")
    assert [table.spec.name for table in store.existing_tables()] == ["run_monitor"]


def test_json_lines_and_csv_are_read_with_declared_schema(run, store, tmp_path):
    landing_dir = tmp_path / "landing"
    watchlist_path = tmp_path / "watchlist.csv"
    landing_dir.mkdir()
    poll = make_poll(1, '[{"symbol":"A,B","price":"0.00003412"}]', at=0.0000001)
    (landing_dir / "polls").write_text(json.dumps(poll, default=datetime.isoformat))
    watchlist_path.write_text('symbol,list_id,coin_id,threshold\n"A,B",1,,0.2\n')
    run(
        f"stream ingest --input {landing_dir} --format json --watchlist {watchlist_path}"
    )
    stored = rows(store.primary.read(), "symbol", "price", "observed_at")
    assert stored == [("A,B", Decimal("0.00003412"), poll["fetched_at"])]


def test_remaining_commands_run_against_shared_store(run, store, awkward_dir, tmp_path):
    assert "rejected=0" not in run("route --input @tick_batches --watchlist @watchlist")
    assert "inserted=0" not in run("load --input @tick_batches --feed secondary")
    assert "violating=0" not in run("check-import --input @price_imports")
    assert (
        run("log-runs --input @run_events") == f"runs={store.run_log.read().count()}\n"
    )
    assert (
        run("backfill --input @legacy_prices")
        == f"bars={store.summary.read().count()}\n"
    )
    assert "inserted=0" not in run("import --input @price_imports")
    assert "primary_prices.unique_key: 0 of" in run("audit --watchlist @watchlist", 1)
    run(f"export --out {tmp_path} --as-of 2025-11-05T00:00:00Z")
    run(f"archive --out {tmp_path / 'archive'} --as-of 2025-11-05T00:00:00Z")
    assert (
        main(
            f"query row_count --input {awkward_dir} --save {tmp_path / 'count'}".split()
        )
        == 0
    )
    assert {"daily_summary_20251105", "archive", "count"} < {
        path.name for path in tmp_path.iterdir()
    }


def test_failures_return_nonzero_exit_code(run, tmp_path):
    timeouts_path = tmp_path / "timeouts.parquet"
    pq.write_table(
        arrow_table(schemas.RAW_POLLS, [make_poll(1, None, error_kind="timeout")]),
        timeouts_path,
    )
    assert "failed_runs=1" in run(
        f"ingest --input {timeouts_path} --watchlist @watchlist", 1
    )
    assert "API_TIMEOUT" in run("incidents")
    run("audit --watchlist @watchlist")
    run("migrate --zone Europe/Helsinki")
    run("migrate --zone UTC", 1)
    run("ingest --input @raw_polls", 1)
    run("load --input @tick_batches --feed secondary --strict", 1)
