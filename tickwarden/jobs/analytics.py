"""The daily analytics job, the CSV export and the end-to-end pipeline."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.clock import Clock
from tickwarden.jobs.ingest import ingest_gated, seed_secondary_feed
from tickwarden.jobs.maintenance import migrate_store
from tickwarden.jobs.summary import summarize_all, summarize_day
from tickwarden.operators import reports
from tickwarden.operators.divergence import source_divergence
from tickwarden.operators.feeds import union_feeds
from tickwarden.operators.periods import REPORT_DAYS, REPORT_HOURS
from tickwarden.operators.volatility import hourly_volatility, limit_volatility_report
from tickwarden.plans.parallel import run_concurrently
from tickwarden.sources.exports import publish_lines, read_csv_records
from tickwarden.sources.store import Store

logger = logging.getLogger(__name__)

_CSV_LINE_END = "\r\n"


@dataclass(frozen=True)
class ExportResult:
    """The output path, row count and bars of a completed CSV export."""

    path: str
    rows: int
    bars: DataFrame

    def lines(self) -> DataFrame:
        """Read back the exported records, including the header, with their ``line_no``."""
        return read_csv_records(self.bars.sparkSession, self.path, _CSV_LINE_END)


@dataclass(frozen=True)
class AnalyticsReport:
    """The results and outputs of one analytics run."""

    comparison_path: str
    volatility_lines: list[str]
    bars_upserted: int
    export: ExportResult


def export_summary(
    store: Store, folder: str, clock: Clock, days: int = REPORT_DAYS
) -> ExportResult:
    """Export the last ``days`` of bars to ``<folder>/daily_summary_YYYYMMDD``, newest day first.

    Concatenated in name order, the part files form one CSV with a header and CRLF line endings.
    """
    bars = store.summary.read(since=clock.days_ago(days))
    lines = _build_csv_header(bars).unionByName(
        reports.format_csv_lines(bars), allowMissingColumns=True
    )
    sorted_lines = lines.orderBy(F.desc_nulls_first("trade_date"), "symbol").select(
        "line"
    )
    export = ExportResult(
        f"{folder}/daily_summary_{clock.today:%Y%m%d}", bars.count(), bars
    )
    publish_lines(sorted_lines, export.path, ".csv", _CSV_LINE_END)
    logger.info("exported %d rows to %s", export.rows, export.path)
    return export


def run_analytics(store: Store, folder: str, clock: Clock) -> AnalyticsReport:
    """Compare the feeds, report volatility, upsert yesterday's bars and export the last week."""
    store.settle_zone(clock.zone)
    yesterday = clock.days_ago(1)
    comparison_path, volatility_lines, upserted_count = run_concurrently(
        store.spark,
        lambda: _report_comparison(store, folder, clock),
        lambda: _report_volatility(store, clock),
        lambda: summarize_day(store, clock, yesterday).count(),
    )
    logger.info("wrote the feed comparison to %s", comparison_path)
    logger.info("hourly volatility:\n%s", "\n".join(volatility_lines))
    logger.info("upserted %d bars for %s", upserted_count, yesterday)
    export = export_summary(store, folder, clock)
    return AnalyticsReport(comparison_path, volatility_lines, upserted_count, export)


def run_full_pipeline(
    store: Store, polls: DataFrame, watchlist: DataFrame, folder: str, clock: Clock
) -> ExportResult:
    """Set up the store, load both feeds, summarize every day and export the last week."""
    store.settle_zone(clock.zone)
    migrate_store(store)
    seed_secondary_feed(store, polls, watchlist)
    ingest_gated(store, polls, watchlist)
    summarize_all(store, clock)
    return export_summary(store, folder, clock)


def _report_comparison(store: Store, folder: str, clock: Clock) -> str:
    """Write the feed comparison to files next to the export, since it has a line per symbol."""
    path = f"{folder}/feed_comparison_{clock.today:%Y%m%d}"
    divergence = source_divergence(store.primary.read(), store.secondary.read())
    publish_lines(
        reports.format_comparison_lines(divergence).orderBy("symbol").select("line"),
        path,
        ".txt",
    )
    return path


def _report_volatility(store: Store, clock: Clock) -> list[str]:
    start_date = clock.hours_ago(REPORT_HOURS).date()
    recent_ticks = union_feeds(
        store.primary.read(start_date), store.secondary.read(start_date)
    )
    report_df = reports.volatility_lines(
        limit_volatility_report(hourly_volatility(recent_ticks, clock)), clock.zone
    )
    return [row.line for row in sorted(report_df.select("line_no", "line").collect())]


def _build_csv_header(bars: DataFrame) -> DataFrame:
    return bars.sparkSession.range(0, 1, 1, 1).select(
        F.lit(reports.CSV_HEADER).alias("line")
    )
