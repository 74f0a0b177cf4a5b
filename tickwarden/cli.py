"""Command-line interface with one subcommand per job. Exits with 0 on success and 1 on failure."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickwarden.clock import Clock
from tickwarden.jobs import (
    analytics,
    audit,
    imports,
    incidents,
    ingest,
    loads,
    maintenance,
    run_log,
)
from tickwarden.operators import reports
from tickwarden.operators.keys import get_incoming_ticks
from tickwarden.operators.polls import get_current_prices
from tickwarden.queries.catalog import QUERIES
from tickwarden.schemas import PRIMARY, SECONDARY
from tickwarden.session import build_session
from tickwarden.sources.inputs import FORMAT_OPTIONS, read_input, stream_input
from tickwarden.sources.store import CORE_TABLES, ReportingZoneConflictError, Store
from tickwarden.streaming import boards, checks, loading

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 20
_OPTIONS = {
    "--store": {"required": True, "help": "the store's folder"},
    "--input": {"required": True, "help": "the file or folder to read"},
    "--format": {
        "choices": FORMAT_OPTIONS,
        "help": "of the input; default: by its suffix, else parquet",
    },
    "--out": {"required": True, "help": "the folder to write to"},
    "--watchlist": {"help": "the watchlist: Parquet, or a .json or .csv file"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "an ISO time with offset; default: now",
    },
    "--zone": {"help": "the reporting time zone; default: the store's, or else UTC"},
    "--feed": {"choices": (PRIMARY, SECONDARY), "default": PRIMARY},
    "--table": {"required": True, "choices": [spec.name for spec in CORE_TABLES]},
    "--mode": {
        "choices": ("gated", "ungated", "single", "secondary"),
        "default": "gated",
    },
    "--strict": {
        "action": "store_true",
        "help": "abort on a key conflict instead of skipping",
    },
    "--check-labels": {
        "action": "store_true",
        "help": "abort on an overlong symbol or source",
    },
    "--every": {
        "help": "keep running, such as '1 minute'; default: until the input is used up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most input files in one micro-batch",
    },
    "--save": {
        "help": "write the whole result here as Parquet instead of showing its first rows"
    },
}
# Maps each streaming job name to (function, input kind, whether it needs the watchlist).
_STREAMS = {
    "ingest": (loading.stream_ingest, "raw_polls", True),
    "dedup": (loading.stream_dedup, "tick_batches", False),
    "daily-summary": (loading.refresh_daily_summary, "tick_batches", False),
    "gate": (checks.stream_gate, "tick_batches", True),
    "divergence-alerts": (checks.stream_divergence_alerts, "tick_batches", False),
    "latest-prices": (boards.stream_latest_prices, "tick_batches", True),
    "hourly-volatility": (boards.stream_hourly_volatility, "tick_batches", False),
    "run-monitor": (boards.stream_run_monitor, "run_events", False),
}


class CommandFailed(Exception):
    """An expected command failure, reported by its message without a traceback."""


@dataclass
class CommandContext:
    """The Spark session and parsed arguments for one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.args.store)

    @cached_property
    def now(self) -> datetime:
        return self.args.as_of or datetime.now(UTC)

    @property
    def clock(self) -> Clock:
        return Clock(self.now, self.args.zone or self.store.zone)

    @property
    def watchlist(self) -> DataFrame:
        if not self.args.watchlist:
            raise CommandFailed("this job needs --watchlist")
        return read_input(self.spark, "watchlist", self.args.watchlist)

    def input(self, kind: str) -> DataFrame:
        return read_input(self.spark, kind, self.args.input, self.args.format)

    def deliver(self, result_df: DataFrame) -> None:
        if self.args.save:
            result_df.write.parquet(self.args.save)
        else:
            result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _adopt(call: CommandContext) -> None:
    """Initialize an empty table from existing Parquet files, without copying them."""
    call.store.core_table(call.args.table).adopt(call.args.input)


def _migrate(call: CommandContext) -> None:
    """Create missing tables, upgrade older ones and, if one is given, record the reporting zone."""
    if call.args.zone:
        call.store.settle_zone(call.args.zone)
    print("\n".join(maintenance.migrate_store(call.store)) or "up to date")


def _ingest(call: CommandContext) -> None:
    """Ingest raw API responses. Fails if there were new responses and every run failed."""
    polls = call.input("raw_polls")
    mode = call.args.mode
    if mode == "single":
        result = ingest.ingest_single_symbol(call.store, polls)
    else:
        jobs_by_mode = {
            "gated": ingest.ingest_gated,
            "ungated": ingest.ingest_ungated,
            "secondary": ingest.seed_secondary_feed,
        }
        result = jobs_by_mode[mode](call.store, polls, call.watchlist)
    totals = result.totals()
    print(", ".join(f"{name}={count}" for name, count in totals.items()))
    _show_lines("Rejected", reports.format_validation_lines(result.ticks))
    _show_lines(
        "Current prices", reports.format_price_lines(get_current_prices(result.polls))
    )
    if totals["runs"] and totals["failed_runs"] == totals["runs"]:
        raise CommandFailed("every run failed; the run log has the errors")


def _load(call: CommandContext) -> None:
    """Load one feed's decoded ticks, bypassing the quality gate."""
    insert = loads.insert_strict if call.args.strict else loads.insert_ignore
    ticks = get_incoming_ticks(call.input("tick_batches"), call.args.feed)
    print(insert(call.store.prices(call.args.feed), ticks, call.args.check_labels))


def _route(call: CommandContext) -> None:
    """Load decoded primary ticks through the quality gate as one run."""
    ticks = get_incoming_ticks(call.input("tick_batches"), PRIMARY)
    print(loads.route_ticks(call.store, ticks, call.watchlist)[1])


def _import(call: CommandContext) -> None:
    """Import raw text price rows, update their bars and quarantine invalid rows."""
    _, counts = imports.import_prices(call.store, call.input("price_imports"), call.now)
    print(
        f"inserted={counts.inserted}, skipped={counts.skipped}, refused={counts.rejected}"
    )


def _check_import(call: CommandContext) -> None:
    """Parse and validate raw text price rows and stage them for review, without loading any."""
    valid_df, invalid_df = imports.validate_imports(
        call.store, call.input("price_imports"), call.now
    )
    print(f"conforming={valid_df.count()}, violating={invalid_df.count()}")


def _incidents(call: CommandContext) -> None:
    """List ingestion incidents (failed fetches, missing symbols and crashes), newest first."""
    call.deliver(
        incidents.list_incidents(call.store).orderBy("noted_at", ascending=False)
    )


def _audit(call: CommandContext) -> None:
    """Check the stored tables against the data quality rules. Fails on any violation."""
    rules = audit.audit_store(call.store, call.watchlist).collect()
    for rule in sorted(rules):
        print(
            f"{rule.table_name}.{rule.rule}: {rule.failed} of {rule.checked} rows fail"
        )
    if failed_rule_count := sum(rule.failed > 0 for rule in rules):
        raise CommandFailed(
            f"{failed_rule_count} rules are broken; table {audit.VIOLATIONS.name} has the rows"
        )


def _log_runs(call: CommandContext) -> None:
    """Apply start and finish events to the run log."""
    print(
        f"runs={run_log.apply_run_events(call.store, call.input('run_events')).count()}"
    )


def _analytics(call: CommandContext) -> None:
    """Compare the feeds, report volatility, upsert yesterday's bars and export the last week."""
    analytics.run_analytics(call.store, call.args.out, call.clock)


def _export(call: CommandContext) -> None:
    """Export the last week's bars as CSV."""
    analytics.export_summary(call.store, call.args.out, call.clock)


def _full_run(call: CommandContext) -> None:
    """Run the end-to-end pipeline, from both feeds' raw responses to exported daily bars."""
    polls = call.input("raw_polls")
    analytics.run_full_pipeline(
        call.store, polls, call.watchlist, call.args.out, call.clock
    )


def _backfill(call: CommandContext) -> None:
    """Backfill the store from a legacy price table and rebuild the affected bars."""
    bars = maintenance.backfill_legacy_prices(
        call.store, call.input("legacy_prices"), call.now
    )
    print(f"bars={bars.count()}")


def _archive(call: CommandContext) -> None:
    """Move primary ticks inserted before this month to an archive."""
    maintenance.archive_old_prices(call.store, call.args.out, call.clock)


def _compact(call: CommandContext) -> None:
    """Compact every table's small files and list the folders that are no longer in use."""
    for table in call.store.existing_tables():
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _stream(call: CommandContext) -> None:
    """Run a streaming job over a landing folder, resuming from its last checkpoint."""
    args = call.args
    job, kind, needs_watchlist = _STREAMS[args.job]
    stream_df = stream_input(
        call.spark, kind, args.input, args.format, args.files_per_batch
    )
    extra_args = [call.watchlist] if needs_watchlist else []
    job(call.store, stream_df, *extra_args, every=args.every).awaitTermination()


def _query(call: CommandContext) -> None:
    """Run a built-in query over a folder of Parquet tables."""
    call.deliver(QUERIES[call.args.name](call.spark, call.args.input))


def _sql(call: CommandContext) -> None:
    """Run Spark SQL over the store's tables and the unified_prices view."""
    maintenance.register_views(call.store)
    call.deliver(call.spark.sql(call.args.statement))


def _show_lines(title: str, df: DataFrame) -> None:
    lines = [
        row.line
        for row in df.orderBy("symbol").select("line").take(_MAX_DISPLAY_ROWS + 1)
    ]
    if lines:
        ellipsis = ["..."] if len(lines) > _MAX_DISPLAY_ROWS else []
        print(f"{title}:", *lines[:_MAX_DISPLAY_ROWS], *ellipsis, sep="\n  ")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickwarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[CommandContext], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    load_options = ("--store", "--input", "--format")
    clock_options = ("--as-of", "--zone")
    add_command("adopt", _adopt, "--store", "--table", "--input")
    add_command("migrate", _migrate, "--store", "--zone")
    add_command("ingest", _ingest, *load_options, "--watchlist", "--mode")
    add_command("load", _load, *load_options, "--feed", "--strict", "--check-labels")
    add_command("route", _route, *load_options, "--watchlist")
    add_command("import", _import, *load_options, "--as-of")
    add_command("check-import", _check_import, *load_options, "--as-of")
    add_command("incidents", _incidents, "--store", "--save")
    add_command("audit", _audit, "--store", "--watchlist")
    add_command("log-runs", _log_runs, *load_options)
    add_command("analytics", _analytics, "--store", "--out", *clock_options)
    add_command("export", _export, "--store", "--out", *clock_options)
    add_command(
        "full-run", _full_run, *load_options, "--watchlist", "--out", *clock_options
    )
    add_command("backfill", _backfill, *load_options, "--as-of")
    add_command("archive", _archive, "--store", "--out", *clock_options)
    add_command("compact", _compact, "--store")
    trigger_options = ("--every", "--files-per-batch")
    stream_parser = add_command(
        "stream", _stream, *load_options, "--watchlist", *trigger_options
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    query_parser = add_command("query", _query, "--input", "--save")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:28}{query.__doc__}" for name, query in QUERIES.items()
    )
    add_command("sql", _sql, "--store", "--save").add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickwarden").setLevel(logging.INFO)
    try:
        args.run(CommandContext(build_session(), args))
    except (CommandFailed, ReportingZoneConflictError, loads.LoadAborted) as exc:
        logger.error("%s", exc)
        return 1
    return 0
