"""Tests for the analytics and the output of the summary, export and maintenance jobs."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.brute_force import Expected
from tests.support import assert_same_rows, make_df, rows, settings, ticks
from tickwarden import Clock, schemas
from tickwarden.jobs import analytics, maintenance, summary
from tickwarden.operators import divergence
from tickwarden.operators.feeds import union_feeds
from tickwarden.operators.quality import rejects_today
from tickwarden.operators.volatility import hourly_volatility
from tickwarden.queries.snapshot import CLOCK
from tickwarden.sources.exports import MANIFEST_FILE, IncompleteExportError
from tickwarden.sources.files import HadoopDirectory
from tickwarden.sources.store import CORE_TABLES, ReportingZoneConflictError
from tickwarden.sources.table import Table
from tickwarden.streaming.replay import PlannedStop

MAY_24 = datetime(2026, 5, 24, tzinfo=UTC)
MAY_25 = datetime(2026, 5, 25, tzinfo=UTC)
BAR_COLUMNS = [*schemas.BAR_PRICES, "record_count", "sources"]


def prices(spark, source, *specs):
    """Build stored ticks from ``(hours since the start of May 24, price)`` tuples."""
    records = [
        {
            "symbol": "AAA",
            "price": Decimal(str(price)),
            "observed_at": MAY_24 + timedelta(hours=hours),
            "source": source,
        }
        for hours, price in specs
    ]
    return make_df(spark, schemas.PRICES, records)


@pytest.fixture
def one_day(spark, store):
    primary_specs = [(0, 100), (12, 110), (12.5, 95), (23.9999, 105.5), (24, 106)]
    store.primary.append(prices(spark, "primary", *primary_specs))
    store.secondary.append(prices(spark, "secondary", (0, 101), (23.2, 104)))
    return store


@pytest.fixture
def awkward_store(store, awkward_dir):
    for spec in CORE_TABLES:
        store.table(spec).adopt(awkward_dir / f"{spec.name}.parquet")
    return store


def read_part_files(folder: str) -> str:
    return b"".join(
        part.read_bytes() for part in sorted(Path(folder).glob("part-*"))
    ).decode()


def run_with_injected_crash(
    monkeypatch, method_name: str, table_name: str, job
) -> None:
    original_method = getattr(Table, method_name)

    def fail_on_target_table(self, *args, **kwargs):
        if self.spec.name == table_name:
            raise PlannedStop
        return original_method(self, *args, **kwargs)

    with monkeypatch.context() as patcher, pytest.raises(PlannedStop):
        patcher.setattr(Table, method_name, fail_on_target_table)
        job()


@pytest.mark.parametrize(
    ("primary", "secondary", "expected"),
    [
        ("77102.68", "77089.98", ("12.70", "0.0165", False)),
        ("2104.39", "2103.50", ("0.89", "0.0423", False)),
        ("100", "101", ("1", "1", False)),
        ("2", "2.03", ("0.03", "1.5", True)),
    ],
)
def test_divergence_is_relative_to_primary_price(spark, primary, secondary, expected):
    feeds = ticks(spark, (1, 0, primary)), ticks(spark, (1, 0, secondary))
    divergence_df = divergence.source_divergence(*feeds)
    actual = rows(
        divergence.flag_divergence(divergence_df), "price_diff", "diff_pct", "flagged"
    )
    assert actual == [(Decimal(expected[0]), Decimal(expected[1]), expected[2])]


def test_filter_rejects_today_excludes_exact_midnight(spark):
    timestamps = [MAY_25, MAY_25 + timedelta(microseconds=1)]
    rejects_df = make_df(
        spark, schemas.REJECTS, [{"created_at": ts} for ts in timestamps]
    )
    today_df = rejects_today(rejects_df, Clock(MAY_25 + timedelta(hours=9)))
    assert rows(today_df, "created_at") == [(timestamps[1],)]


def test_volatility_window_excludes_lower_bound(one_day):
    hourly_df = hourly_volatility(
        union_feeds(one_day.primary.read(), one_day.secondary.read()), Clock(MAY_25)
    )
    assert rows(hourly_df.orderBy("hour_start"), "avg_price", "volatility_pct") == [
        (Decimal("102.5"), Decimal("15.7895")),
        (Decimal("104.75"), Decimal("1.4423")),
        (106, 0),
    ]


@pytest.mark.parametrize(
    ("zone", "day", "expected"),
    [
        ("UTC", 24, ("100", "110", "95", "105.5", "102.58333333", "6")),
        ("+03:00", 24, ("100", "110", "95", "95", "101.5", "4")),
        ("+03:00", 25, ("104", "106", "104", "106", "105.16666667", "3")),
    ],
)
def test_daily_summary_uses_reporting_time_zone(one_day, zone, day, expected):
    summary.summarize_day(one_day, Clock(MAY_25, zone), date(2026, 5, day))
    sources = ["primary", "secondary"]
    assert rows(one_day.summary.read(), *BAR_COLUMNS) == [
        (*map(Decimal, expected), sources)
    ]


def test_late_tick_updates_bar_and_preserves_created_at(spark, one_day):
    updated_at = MAY_25 + timedelta(hours=1)
    summary.summarize_day(one_day, Clock(MAY_25), MAY_24.date())
    one_day.primary.append(prices(spark, "primary", (13, 120)))
    for _ in range(2):
        upserted_df = summary.summarize_day(one_day, Clock(updated_at), MAY_24.date())
        assert rows(upserted_df, "action") == [("updated",)]
        stored = rows(
            one_day.summary.read(),
            "high_price",
            "avg_price",
            "created_at",
            "updated_at",
        )
        assert stored == [(120, Decimal("105.07142857"), MAY_25, updated_at)]


def test_analytics_job_reports_each_step(one_day, tmp_path):
    report = analytics.run_analytics(one_day, str(tmp_path), Clock(MAY_25))
    expected_comparison = "AAA: Primary=$106.00 | Secondary=$104.00 | Diff=1.8868%\n"
    assert read_part_files(report.comparison_path) == expected_comparison
    expected_volatility_line = (
        "AAA @ 2026-05-24 23:00:00+00:00: Avg=$104.75 | Vol=1.4423%"
    )
    assert report.volatility_lines[1] == expected_volatility_line
    assert (report.bars_upserted, report.export.rows) == (1, 1)
    assert read_part_files(tmp_path / "daily_summary_20260525") == (
        "Symbol,Date,Open,High,Low,Close,Avg,Records,Sources\r\n"
        "AAA,2026-05-24,100.00000000,110.00000000,95.00000000,105.50000000,102.58333333,6,"
        "\"['primary', 'secondary']\"\r\n"
    )


def test_multipart_export_preserves_order_and_is_overwritten_on_rerun(
    spark, awkward_store, awkward_dir, tmp_path
):
    expected_lines = [
        line + "\r\n" for _, line in Expected(awkward_dir).export_summary_csv()
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_dir = Path(
            analytics.export_summary(awkward_store, str(tmp_path), CLOCK).path
        )
    assert len(list(export_dir.glob("part-*.csv"))) > 1
    assert read_part_files(export_dir) == "".join(expected_lines)

    (export_dir / "notes.txt").write_text("not ours")
    awkward_store.summary.replace(awkward_store.summary.read().limit(0))
    assert analytics.export_summary(awkward_store, str(tmp_path), CLOCK).rows == 0
    assert read_part_files(export_dir) == expected_lines[0]
    assert (export_dir / "notes.txt").exists()
    assert [path.name for path in export_dir.glob("_*")] == [MANIFEST_FILE]


def test_interrupted_export_is_detected_as_incomplete(
    spark, awkward_store, awkward_dir, tmp_path, monkeypatch
):
    original_publish = HadoopDirectory.publish

    def fail_on_second_part(self, staged_file, name):
        if name == "part-00001.csv":
            raise PlannedStop
        original_publish(self, staged_file, name)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export = analytics.export_summary(awkward_store, str(tmp_path), CLOCK)
        assert_same_rows(
            rows(export.lines()), list(Expected(awkward_dir).export_summary_csv())
        )
        monkeypatch.setattr(HadoopDirectory, "publish", fail_on_second_part)
        with pytest.raises(PlannedStop):
            analytics.export_summary(awkward_store, str(tmp_path), CLOCK)
    with pytest.raises(IncompleteExportError):
        export.lines()


def test_summary_rejects_conflicting_reporting_time_zone(one_day, tmp_path):
    summary.summarize_day(one_day, Clock(MAY_25, "Europe/Helsinki"), MAY_24.date())
    with pytest.raises(ReportingZoneConflictError, match="Europe/Helsinki"):
        analytics.run_analytics(one_day, str(tmp_path), Clock(MAY_25))
    assert (one_day.zone, one_day.summary.version) == ("Europe/Helsinki", 1)


def test_migration_is_idempotent(spark, store, awkward_dir):
    store.primary.adopt(awkward_dir / "legacy_prices.parquet")
    assert "added source to primary_prices" in maintenance.migrate_store(store)
    versions = [table.version for table in store.existing_tables()]
    assert maintenance.migrate_store(store) == []
    assert [table.version for table in store.existing_tables()] == versions
    assert len(versions) == len(CORE_TABLES)
    assert rows(spark.sql("SELECT DISTINCT source FROM unified_prices")) == [
        ("primary",)
    ]


def test_interrupted_backfill_completes_on_retry_and_is_idempotent(
    spark, awkward_store, awkward_dir, monkeypatch
):
    legacy_df = spark.read.parquet(str(awkward_dir / "legacy_prices.parquet"))
    initial_count = awkward_store.primary.read().count()

    def run_backfill():
        return rows(
            maintenance.backfill_legacy_prices(awkward_store, legacy_df, CLOCK.as_of),
            "added",
        )

    run_with_injected_crash(monkeypatch, "append", "primary_prices", run_backfill)
    added_count = sum(row[0] for row in run_backfill())
    assert added_count > 0 and run_backfill() == []
    assert awkward_store.primary.read().count() == initial_count + added_count


def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    awkward_store, tmp_path, monkeypatch
):
    archive_dir = tmp_path / "archive"
    initial_rows = rows(awkward_store.primary.read())

    def run_archive():
        maintenance.archive_old_prices(awkward_store, str(archive_dir), CLOCK)

    run_with_injected_crash(monkeypatch, "replace", "primary_prices", run_archive)
    assert_same_rows(rows(awkward_store.primary.read()), initial_rows)
    run_archive()
    run_archive()
    archived_df = maintenance.read_archive(awkward_store, str(archive_dir)).drop(
        "month_start"
    )
    assert_same_rows(
        rows(archived_df) + rows(awkward_store.primary.read()), initial_rows
    )
    partitions = sorted(path.name for path in archive_dir.iterdir() if path.is_dir())
    assert partitions == ["month_start=2025-09-01", "month_start=2025-10-01"]


def test_archiving_fails_on_concurrent_append_without_data_loss(
    spark, awkward_store, tmp_path, monkeypatch
):
    original_read_archive = maintenance.read_archive
    initial_count = awkward_store.primary.read().count()

    def read_with_concurrent_append(*args):
        awkward_store.primary.append(prices(spark, "primary", (0, 100)))
        return original_read_archive(*args)

    monkeypatch.setattr(maintenance, "read_archive", read_with_concurrent_append)
    with pytest.raises(FileExistsError, match="another job"):
        maintenance.archive_old_prices(awkward_store, str(tmp_path / "archive"), CLOCK)
    assert awkward_store.primary.read().count() == initial_count + 1
