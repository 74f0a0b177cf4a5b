"""Row-by-row Python reference implementations of the queries that SQL cannot express."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from functools import cached_property
from itertools import groupby
from types import SimpleNamespace as Record

import duckdb
import pyarrow.parquet as pq

from tests.support import to_tuples
from tickwarden.queries import sql
from tickwarden.sources.inputs import SCHEMAS

AS_OF = datetime(2025, 11, 5, 14, 30, tzinfo=UTC)
DEFAULT_THRESHOLD = Decimal("0.15")
OUTCOMES = ("inserted", "skipped", "rejected")
HIGH_PRECISION_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)


def to_price(value):
    if isinstance(value, str) and re.fullmatch(r"[ 0-9eE.+-]+", value):
        try:
            value = Decimal(value)
        except ArithmeticError:
            return None
    if not isinstance(value, Decimal) or value.copy_abs() >= Decimal(
        "9999999999.999999995"
    ):
        return None
    return value.quantize(Decimal("1e-8"), context=HIGH_PRECISION_CONTEXT)


def mean(prices):
    return to_price(HIGH_PRECISION_CONTEXT.divide(sum(prices), len(prices)))


def parse_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            body, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None


def get_symbol(item):
    return item["symbol"] if isinstance(item.get("symbol"), str) else None


def parse_object_array(body):
    payload = parse_json(body)
    is_object_array = isinstance(payload, list) and all(
        isinstance(item, dict) for item in payload
    )
    return payload if is_object_array else None


def has_error_status(poll):
    return poll.http_status is not None and 400 <= poll.http_status <= 599


class PriceTable:
    """An in-memory price table, unique on ``(symbol, observed_at)``, loaded one run at a time."""

    def __init__(self, stored=()):
        self.prices, self.newest = {}, {}
        for tick in stored:
            self.add(tick)

    def add(self, tick) -> bool:
        if (tick.symbol, tick.observed_at) in self.prices:
            return False
        self.prices[tick.symbol, tick.observed_at] = tick.price
        latest_ts = self.newest.get(tick.symbol, tick.observed_at)
        self.newest[tick.symbol] = max(latest_ts, tick.observed_at)
        return True

    def last_price(self, symbol):
        return self.prices.get((symbol, self.newest.get(symbol)))

    def run(self, ticks, get_threshold=None) -> list[Record]:
        """Load one run's ticks, applying the quality gate if ``get_threshold`` is given."""
        baselines = {tick.symbol: self.last_price(tick.symbol) for tick in ticks}
        results = []
        for tick in ticks:
            baseline, reason, low, high = baselines[tick.symbol], None, None, None
            if get_threshold and tick.price <= 0:
                reason = "PRICE_ZERO_OR_NEGATIVE"
            elif get_threshold and baseline is not None:
                low, high = (
                    baseline * (1 + sign * get_threshold(tick.symbol))
                    for sign in (-1, 1)
                )
                if not low <= tick.price <= high:
                    reason = (
                        "PRICE_DROP_ANOMALY"
                        if tick.price < low
                        else "PRICE_SPIKE_ANOMALY"
                    )
            outcome = (
                "rejected" if reason else "inserted" if self.add(tick) else "skipped"
            )
            gate_result = dict(
                last=baseline, reason=reason, low=low, high=high, outcome=outcome
            )
            results.append(Record(**vars(tick), **gate_result))
        return results

    def replay(self, ticks, get_threshold) -> list[Record]:
        batches = groupby(ticks, lambda tick: tick.batch_id)
        return [
            result
            for _, batch in batches
            for result in self.run(list(batch), get_threshold)
        ]


def count_outcomes(results) -> tuple[int, int, int]:
    counts = Counter(result.outcome for result in results)
    return tuple(counts[outcome] for outcome in OUTCOMES)


def group_by_key(records, key) -> dict:
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return groups


class Inputs:
    """In-memory input tables and the intermediate steps shared by the reference queries."""

    def __init__(self, folder):
        self.folder = folder

    def table(self, name, *key_cols) -> list[Record]:
        """Read a table's rows, deduplicated and sorted by ``key_cols`` if given."""
        records = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        if key_cols:
            by_key = {
                tuple(record[column] for column in key_cols): record
                for record in records
            }
            records = [by_key[key] for key in sorted(by_key)]
        return [Record(**record) for record in records]

    def run_sql(self, name):
        with duckdb.connect() as conn:
            for table in SCHEMAS:
                conn.read_parquet(f"{self.folder}/{table}.parquet").create_view(table)
            return conn.sql(sql.load(name)).to_arrow_table()

    @cached_property
    def watched(self):
        return {row.symbol: row for row in self.table("watchlist", "symbol")}

    @cached_property
    def coins(self):
        return {row.coin_id: row.symbol for row in self.watched.values()}

    def threshold_of(self, symbol):
        override = self.watched[symbol].threshold if symbol in self.watched else None
        return DEFAULT_THRESHOLD if override is None else override

    def polls(self, *endpoints):
        polls = self.table("raw_polls", "poll_id")
        return [poll for poll in polls if not endpoints or poll.endpoint in endpoints]

    def answered(self, endpoint):
        polls = self.polls(endpoint)
        return [
            poll
            for poll in polls
            if poll.error_kind is None and not has_error_status(poll)
        ]

    def quotes(self):
        """Yield ``(poll, position, item)`` for each item in the all-symbols responses."""
        for poll in self.answered("all"):
            for pos, item in enumerate(parse_object_array(poll.body) or []):
                yield poll, pos, item

    def body_ticks(self, poll) -> list[Record] | None:
        """Parse the watched ticks from a response, or return None if it is malformed."""
        payload = parse_json(poll.body)
        if (
            poll.endpoint == "all"
            and (items := parse_object_array(poll.body)) is not None
        ):
            quotes = [
                (pos, get_symbol(item), item.get("price"))
                for pos, item in enumerate(items)
            ]
            quotes = [
                quote
                for quote in quotes
                if quote[1] is None or quote[1] in self.watched
            ]
        elif poll.endpoint == "single" and isinstance(payload, dict):
            quotes = [(0, get_symbol(payload), payload.get("price"))]
        elif poll.endpoint == "coins" and isinstance(payload, dict):
            keys = [key for key, _ in json.loads(poll.body, object_pairs_hook=list)]
            quotes = [
                (
                    pos,
                    self.coins[key],
                    isinstance(payload[key], dict) and payload[key].get("usd"),
                )
                for pos, key in enumerate(reversed(dict.fromkeys(reversed(keys))))
                if key in self.coins
            ]
        else:
            return None
        source = "secondary" if poll.endpoint == "coins" else "primary"
        common_fields = dict(
            batch_id=poll.poll_id, observed_at=poll.fetched_at, source=source
        )
        ticks = [
            Record(pos=pos, symbol=symbol, price=to_price(value), **common_fields)
            for pos, symbol, value in quotes
        ]
        return (
            None if any(None in (tick.symbol, tick.price) for tick in ticks) else ticks
        )

    def runs(self, *endpoints):
        """Yield ``(poll, log fields, ticks)`` for each poll."""
        for poll in self.polls(*endpoints):
            ticks, error = self.body_ticks(poll), None
            if poll.error_kind is not None:
                timed_out = poll.error_kind == "timeout"
                error = "API_TIMEOUT" if timed_out else f"ERROR_{poll.error_text or ''}"
            elif has_error_status(poll):
                error = f"HTTP_{poll.http_status}"
            elif ticks is None:
                error = "ERROR_MALFORMED_PAYLOAD"
            if error:
                yield poll, ("FAILED", error, 0), []
            else:
                yield poll, ("SUCCESS", None, poll.latency_ms), ticks

    def gated_runs(self, table=None):
        table = table or PriceTable(self.table("primary_prices"))
        return [
            (poll, log, table.run(ticks, self.threshold_of))
            for poll, log, ticks in self.runs("all")
        ]

    def seeded(self, table):
        for poll in self.polls("coins"):
            ticks = self.body_ticks(poll)
            if poll.error_kind is not None or ticks is None:
                yield poll.poll_id, "failed", 0, 0, 0
            elif conflicts := sum(
                (t.symbol, t.observed_at) in table.prices for t in ticks
            ):
                yield poll.poll_id, "aborted", len(ticks), conflicts, 0
            else:
                yield poll.poll_id, "loaded", len(ticks), 0, len(table.run(ticks))

    @cached_property
    def lists(self):
        return group_by_key(self.watched, lambda symbol: self.watched[symbol].list_id)

    def lacking(self, poll, ticks):
        return set(self.lists.get(poll.list_id, ())) - {tick.symbol for tick in ticks}

    @cached_property
    def waiting(self):
        ticks = self.table("tick_batches", "batch_id", "pos")
        return [
            tick
            for tick in ticks
            if tick.source == "primary" and tick.price is not None
        ]

    @cached_property
    def replayed(self):
        return PriceTable(self.table("primary_prices")).replay(
            self.waiting, self.threshold_of
        )

    def daily_prices(self) -> dict:
        ticks = self.table("primary_prices") + self.table("secondary_prices")
        daily_ticks = group_by_key(
            ticks, lambda tick: (tick.symbol, tick.observed_at.date())
        )
        return {
            key: sorted(tick.price for tick in group)
            for key, group in daily_ticks.items()
        }


class Expected(Inputs):
    """Reference queries, with one method per query that produces its expected rows."""

    def classify_polls(self):
        return [(poll.poll_id, *log) for poll, log, _ in self.runs()]

    def normalize_ticks(self):
        ticks = (tick for *_, run in self.runs() for tick in run)
        return [
            (t.batch_id, t.pos, t.symbol, t.price, t.observed_at, t.source)
            for t in ticks
        ]

    def extract_both_feeds(self):
        ticks = (tick for *_, run in self.runs("all", "coins") for tick in run)
        return [(t.batch_id, t.source, t.symbol, t.price, t.observed_at) for t in ticks]

    def missing_symbols(self):
        for poll, log, ticks in self.runs("all"):
            for symbol in self.lacking(poll, ticks) if log[0] == "SUCCESS" else ():
                yield poll.poll_id, symbol, poll.list_id, poll.fetched_at

    def current_prices(self):
        latest_ticks = {
            poll.list_id: ticks
            for poll, log, ticks in self.runs("all")
            if log[0] == "SUCCESS"
        }
        for list_id, ticks in latest_ticks.items():
            for line_no, tick in enumerate(sorted(ticks, key=lambda t: t.symbol), 1):
                yield list_id, line_no, tick.batch_id, tick.symbol, tick.price

    def decode_ticker_array(self):
        for poll, pos, item in self.quotes():
            yield poll.poll_id, pos, get_symbol(item), to_price(
                item.get("price")
            ), poll.fetched_at

    def decode_ticker_object(self):
        ticks = (tick for *_, run in self.runs("single") for tick in run)
        return [
            (tick.batch_id, tick.symbol, tick.price, tick.observed_at) for tick in ticks
        ]

    def decode_price_map(self):
        for poll in self.answered("coins"):
            coins = parse_json(poll.body)
            if isinstance(coins, dict) and all(
                isinstance(value, dict) for value in coins.values()
            ):
                for coin_id, entry in coins.items():
                    price = to_price(entry.get("usd"))
                    yield poll.poll_id, coin_id, self.coins.get(
                        coin_id
                    ), price, poll.fetched_at

    def map_coin_ids(self):
        return [row for row in self.decode_price_map() if row[2] is not None]

    def unwatched_symbols(self):
        for symbol, quotes in group_by_key(
            self.quotes(), lambda row: get_symbol(row[2])
        ).items():
            if symbol is not None and symbol not in self.watched:
                occurrences = (
                    (poll.poll_id, poll.list_id, poll.fetched_at) for poll, *_ in quotes
                )
                poll_ids, list_ids, times = zip(*occurrences)
                yield symbol, len(set(poll_ids)), len(set(list_ids)), min(times), max(
                    times
                )

    def ingest_gated(self):
        for poll, log, results in self.gated_runs():
            yield poll.poll_id, *log, len(results), *count_outcomes(results)

    def ingest_ungated(self):
        table = PriceTable(self.table("primary_prices"))
        for poll, (status, error_code, _), ticks in self.runs("all"):
            if error_code is None:
                counts = count_outcomes(table.run(ticks))[:2]
                missing_count = len(self.lacking(poll, ticks))
                yield poll.poll_id, status, None, len(ticks), *counts, missing_count
                continue
            kind, detail = error_code.split("_", 1)
            failure_type = "Network" if poll.error_kind == "network" else "Unexpected"
            label = kind.replace("ERROR", failure_type)
            error = (
                "API timeout after 15 seconds"
                if kind == "API"
                else f"{label} error: {detail}"
            )
            yield poll.poll_id, status, error, 0, 0, 0, 0

    def run_incidents(self):
        list_id_by_poll = {poll.poll_id: poll.list_id for poll in self.polls("all")}
        yield "crash", None, None, "store refused the write"
        for poll_id, status, error, *_ in self.ingest_ungated():
            if status == "FAILED":
                yield "failed", poll_id, list_id_by_poll[poll_id], error
        for poll_id, symbol, list_id, _ in self.missing_symbols():
            yield "missing", poll_id, list_id, symbol

    def ingest_single_symbol(self):
        table = PriceTable(self.table("primary_prices"))
        for poll, _, ticks in self.runs("single"):
            if not ticks:
                yield poll.poll_id, "failed", None, None, len(table.prices)
                continue
            outcome = (
                "refused" if len(ticks[0].symbol) > 20 else table.run(ticks)[0].outcome
            )
            yield poll.poll_id, outcome, ticks[0].symbol, ticks[0].price, len(
                table.prices
            )

    def seed_secondary_feed(self):
        return self.seeded(PriceTable(self.table("secondary_prices")))

    def write_rejects(self):
        for *_, results in self.gated_runs():
            for row in results:
                if row.reason:
                    bounds = to_price(row.low), to_price(row.high)
                    tick = row.batch_id, row.pos, row.symbol, row.price, row.observed_at
                    yield *tick, row.reason, *bounds

    def polls_to_daily_bars(self):
        tables = {"primary": PriceTable(), "secondary": PriceTable()}
        list(self.seeded(tables["secondary"]))
        self.gated_runs(tables["primary"])
        ticks = sorted(
            (symbol, ts, source, price)
            for source, table in tables.items()
            for (symbol, ts), price in table.prices.items()
        )
        for key, group in group_by_key(ticks, lambda t: (t[0], t[1].date())).items():
            prices = [t[3] for t in group]
            sources = ",".join(sorted({t[2] for t in group}))
            ohlc = prices[0], max(prices), min(prices), prices[-1]
            yield *key, *ohlc, mean(prices), len(prices), sources

    def stream_ingest(self):
        secondary = PriceTable(self.table("secondary_prices"))
        runs = [results for *_, results in self.gated_runs()]
        runs += [secondary.run(ticks) for *_, ticks in self.runs("coins")]
        inserted = (tick for run in runs for tick in run if tick.outcome == "inserted")
        return [
            (t.source, t.symbol, t.observed_at, t.price, t.batch_id) for t in inserted
        ]

    def stream_ingest_restart(self):
        for poll, log, results in self.gated_runs():
            inserted, _, rejected = count_outcomes(results)
            yield poll.poll_id, 1, log[0], inserted, rejected, inserted, rejected

    def replay_gate(self):
        for row in self.replayed:
            yield row.batch_id, row.pos, row.symbol, row.price, row.last, row.outcome, row.reason

    def run_counters(self):
        for batch_id, results in group_by_key(
            self.replayed, lambda row: row.batch_id
        ).items():
            yield batch_id, len(results), *count_outcomes(results)

    def stream_gate(self):
        for row in PriceTable().replay(self.waiting, self.threshold_of):
            yield row.batch_id, row.pos, row.symbol, row.price, row.last, row.reason is None, row.reason

    def gate_lockouts(self):
        for symbol, results in group_by_key(
            self.replayed, lambda row: row.symbol
        ).items():
            streaks = [
                list(group)
                for _, group in groupby(results, lambda row: bool(row.reason))
            ]
            for streak, next_streak in zip(streaks, [*streaks[1:], None]):
                if streak[0].reason and len(streak) >= 3:
                    first = streak[0]
                    prices = [row.price for row in streak]
                    span = first.batch_id, first.pos, streak[-1].batch_id, len(streak)
                    release_batch_id = next_streak and next_streak[0].batch_id
                    yield symbol, *span, first.last, min(prices), max(
                        prices
                    ), release_batch_id

    def recover_lockouts(self):
        primary, secondary = (
            PriceTable(self.table(f"{feed}_prices"))
            for feed in ("primary", "secondary")
        )
        priced_ticks = (
            tick
            for tick in self.table("tick_batches", "batch_id", "pos")
            if tick.price is not None
        )
        outcomes = defaultdict(list)
        reset_counts = Counter()

        def can_reset_baseline(tick):
            if (secondary_price := secondary.last_price(tick.symbol)) is None:
                return False
            diff_pct = HIGH_PRECISION_CONTEXT.divide(
                abs(tick.price - secondary_price) * 100, tick.price
            )
            return (
                outcomes[tick.symbol][-2:] == ["rejected"] * 2
                and tick.observed_at > primary.newest[tick.symbol]
                and diff_pct.quantize(Decimal("1e-4"), context=HIGH_PRECISION_CONTEXT)
                <= 1
            )

        for batch in group_by_key(priced_ticks, lambda tick: tick.batch_id).values():
            baselines = {tick.symbol: primary.last_price(tick.symbol) for tick in batch}
            for tick in (t for t in batch if t.source == "primary"):
                baseline = baselines[tick.symbol]
                is_valid = tick.price > 0
                if is_valid and baseline is not None:
                    if abs(tick.price - baseline) > baseline * self.threshold_of(
                        tick.symbol
                    ):
                        is_valid = can_reset_baseline(tick)
                        reset_counts[tick.symbol] += is_valid
                outcome = (
                    "rejected"
                    if not is_valid
                    else "inserted" if primary.add(tick) else "skipped"
                )
                outcomes[tick.symbol].append(outcome)
            secondary.run([tick for tick in batch if tick.source == "secondary"])
        for symbol, without_recovery in group_by_key(
            self.replayed, lambda row: row.symbol
        ).items():
            pair_counts = Counter(
                zip(outcomes[symbol], (row.outcome for row in without_recovery))
            )
            changes = (
                reset_counts[symbol],
                pair_counts["inserted", "rejected"],
                pair_counts["rejected", "inserted"],
            )
            yield symbol, *map(
                outcomes[symbol].count, OUTCOMES
            ), *changes, primary.last_price(symbol)

    def threshold_sweep(self):
        stored = self.table("primary_prices")
        for threshold in map(Decimal, ("0.15", "0.20", "0.25")):
            table = PriceTable(stored)
            results = table.replay(self.waiting, lambda _, value=threshold: value)
            for symbol, group in group_by_key(results, lambda row: row.symbol).items():
                yield symbol, threshold, *count_outcomes(group), table.last_price(
                    symbol
                )

    def regate_history(self):
        table = PriceTable()
        for tick in self.table("primary_prices", "observed_at", "id"):
            (result,) = table.run([tick], self.threshold_of)
            if result.reason:
                yield tick.id, tick.symbol, tick.observed_at, tick.price, result.last, result.reason

    def conform_schema(self):
        def parse_timestamp(text):
            pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
            try:
                parsed = datetime.fromisoformat(
                    text if re.fullmatch(pattern, text) else ""
                )
            except ValueError:
                return None
            return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)

        for row in self.table("price_imports"):
            typed_fields = {
                "symbol": row.symbol,
                "price": to_price(row.price),
                "observed_at": (
                    AS_OF
                    if row.observed_at is None
                    else parse_timestamp(row.observed_at)
                ),
                "source": "primary" if row.source is None else row.source,
            }
            violations = [
                name
                for name, value in typed_fields.items()
                if value is None or (isinstance(value, str) and len(value) > 20)
            ]
            yield row.row_id, *typed_fields.values(), ",".join(violations)

    def import_prices(self):
        primary = self.table("primary_prices")
        outcomes = []
        table = PriceTable(primary)
        for row_id, symbol, price, ts, _, violations in sorted(self.conform_schema()):
            tick = Record(symbol=symbol, price=price, observed_at=ts)
            outcome = (
                "refused"
                if violations
                else "inserted" if table.add(tick) else "skipped"
            )
            primary += [tick] * (outcome == "inserted")
            outcomes.append((row_id, outcome, violations, tick))
        sorted_ticks = sorted(
            primary + self.table("secondary_prices"), key=lambda t: t.observed_at
        )
        daily_ticks = group_by_key(
            sorted_ticks,
            lambda tick: (tick.symbol, tick.observed_at.astimezone(UTC).date()),
        )
        for *row, tick in outcomes:
            if row[1] != "inserted":
                yield *row, None, None, None, None
                continue
            day = tick.observed_at.astimezone(UTC).date()
            prices = [t.price for t in daily_ticks[tick.symbol, day]]
            yield *row, day, prices[-1], mean(prices), len(prices)

    def report_lines(self):
        def format_usd(amount):
            return f"${float(amount or 0):,.2f}"

        for symbol, primary, secondary, _, pct in to_tuples(
            self.run_sql("source_divergence")
        ):
            prices = (
                f"Primary={format_usd(primary)} | Secondary={format_usd(secondary)}"
            )
            line = f"{symbol}: {prices} | Diff={pct or 0:.4f}%"
            yield "comparison", symbol, line
        for symbol, hour, _, _, average, _, pct in to_tuples(
            self.run_sql("hourly_volatility")
        ):
            line = f"{symbol} @ {hour}: Avg={format_usd(average)} | Vol={pct or 0:.4f}%"
            yield "volatility", symbol, line
        for symbol, price, reason, _ in to_tuples(self.run_sql("rejects_today")):
            yield "reject", symbol, f"{symbol}: {format_usd(price)} | Reason: {reason}"
        for symbol, price, _ in to_tuples(self.run_sql("latest_prices")):
            yield "price", symbol, f"{symbol}: {format_usd(price)}"

    def export_summary_csv(self):
        bars = [
            bar
            for bar in self.table("daily_summary")
            if bar.trade_date >= date(2025, 10, 29)
        ]
        bars.sort(key=lambda bar: (-bar.trade_date.toordinal(), bar.symbol))
        yield 1, "Symbol,Date,Open,High,Low,Close,Avg,Records,Sources"
        for line_no, bar in enumerate(bars, 2):
            prices = (
                bar.open_price,
                bar.high_price,
                bar.low_price,
                bar.close_price,
                bar.avg_price,
            )
            fields = (
                bar.symbol,
                bar.trade_date,
                *(f"{p:.8f}" for p in prices),
                bar.record_count,
            )
            sources = ", ".join(
                "None" if src is None else f"'{src}'" for src in bar.sources
            )
            buffer = io.StringIO()
            csv.writer(buffer).writerow([*fields, f"[{sources}]"])
            yield line_no, buffer.getvalue()[:-2]

    def clipped_daily_bars(self):
        max_z_squared = (3 * (1 + Fraction(1, 10**9))) ** 2
        for key, prices in self.daily_prices().items():
            sample = positive_prices = [price for price in prices if price > 0]
            for iteration in range(len(positive_prices)):
                sample_mean = Fraction(sum(sample)) / len(sample)
                sq_devs = [(Fraction(price) - sample_mean) ** 2 for price in sample]
                max_sq_dev = max_z_squared * sum(sq_devs) / len(sample)
                inliers = [
                    price
                    for price, sq_dev in zip(sample, sq_devs)
                    if sq_dev <= max_sq_dev
                ]
                if len(inliers) == len(sample):
                    outlier_count = len(positive_prices) - len(sample)
                    yield *key, len(sample), outlier_count, iteration, sample[
                        0
                    ], sample[-1], mean(sample)
                    break
                sample = inliers
