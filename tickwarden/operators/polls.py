"""Decode raw API responses into runs. A poll either fails entirely or yields its watchlist ticks."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions import payloads
from tickwarden.functions.decimals import parse_price
from tickwarden.operators.watchlist import build_coin_symbol_lookup
from tickwarden.plans.joins import lookup_join
from tickwarden.plans.parallel import repartition_if_small
from tickwarden.schemas import (
    ALL_SYMBOLS,
    COINS,
    FAILED,
    PRIMARY,
    SECONDARY,
    SINGLE_SYMBOL,
    SUCCESS,
)

_PAYLOAD_PARSERS = {
    ALL_SYMBOLS: payloads.ticker_array,
    SINGLE_SYMBOL: payloads.ticker_object,
    COINS: payloads.price_map,
}
_POLL_COLUMNS = ["poll_id", "list_id", "endpoint", "fetched_at", "landed_at"]


@dataclass(frozen=True)
class ErrorFormat:
    """Error messages for the run log. ``network``, ``other`` and ``http`` prefix the error detail.

    If ``http`` is None, the HTTP status is ignored and only the response body is validated.
    """

    timeout: str
    network: str
    other: str
    http: str | None
    malformed: str

    def request_error(self) -> Column:
        """Return the error message for a raw poll's request, or null if the request succeeded."""
        error_kind = F.col("error_kind")
        http_status = F.col("http_status")
        error = (
            F.when(error_kind == "timeout", self.timeout)
            .when(
                error_kind == "network",
                F.concat_ws("", F.lit(self.network), "error_text"),
            )
            .when(
                error_kind.isNotNull(), F.concat_ws("", F.lit(self.other), "error_text")
            )
        )
        if self.http is None:
            return error
        return error.when(
            http_status.between(400, 599),
            F.concat(F.lit(self.http), http_status.cast("string")),
        )


# Run log error formats: error codes, and the human-readable messages written by the ungated job.
ERROR_CODES = ErrorFormat(
    timeout="API_TIMEOUT",
    network="ERROR_",
    other="ERROR_",
    http="HTTP_",
    malformed="ERROR_MALFORMED_PAYLOAD",
)
ERROR_MESSAGES = ErrorFormat(
    timeout="API timeout after 15 seconds",
    network="Network error: ",
    other="Unexpected error: ",
    http="HTTP error: ",
    malformed="Unexpected error: MALFORMED_PAYLOAD",
)


def decode_polls(
    polls: DataFrame,
    watchlist: DataFrame,
    endpoints: Sequence[str] | None = None,
    wording: ErrorFormat = ERROR_CODES,
) -> DataFrame:
    """Return one row per poll of ``endpoints`` (default: all) with its status, error and ``ticks``.

    ``ticks`` holds the watchlist items in payload order, as ``struct<pos, symbol, price>``, and is
    empty for a failed poll. A poll fails if its request failed, its body is malformed, an item has
    no symbol or a watchlist item has no valid price. Single-symbol responses are not filtered by
    the watchlist.

    Bodies are parsed map-side and only watchlist items are shuffled. That single shuffle both
    aggregates each poll's status and deduplicates responses.
    """
    if endpoints:
        polls = polls.where(F.col("endpoint").isin(*endpoints))
    items = (
        repartition_if_small(polls, "poll_id")
        .withColumn("request_error", wording.request_error())
        .select(
            *_POLL_COLUMNS,
            "latency_ms",
            "request_error",
            F.posexplode_outer(_parse_quotes(*(endpoints or _PAYLOAD_PARSERS))).alias(
                "pos", "quote"
            ),
        )
    )
    name, symbol = F.col("name"), F.col("symbol")
    resolved_items = (
        lookup_join(
            items.select("*", "quote.name"),
            _build_symbol_lookup(watchlist),
            ["endpoint", "name"],
        )
        .withColumn(
            "symbol", F.when(F.col("endpoint") == SINGLE_SYMBOL, name).otherwise(symbol)
        )
        # Keep the first item so that a poll with no watchlist matches still produces a row.
        .where(symbol.isNotNull() | name.isNull() | (F.col("pos") == 0))
        .withColumn(
            "price", F.when(symbol.isNotNull(), parse_price(F.col("quote.price")))
        )
    )
    is_malformed = F.col("pos").isNotNull() & (
        name.isNull() | (symbol.isNotNull() & F.col("price").isNull())
    )
    tick = F.struct("pos", "symbol", "price")
    per_poll = resolved_items.groupBy(
        *_POLL_COLUMNS, "latency_ms", "request_error"
    ).agg(
        F.bool_or(is_malformed).alias("is_flawed"),
        F.sort_array(F.collect_set(F.when(symbol.isNotNull(), tick))).alias("ticks"),
    )
    error = F.coalesce("request_error", F.when(F.col("is_flawed"), wording.malformed))
    succeeded = error.isNull()
    return per_poll.select(
        *_POLL_COLUMNS,
        F.when(succeeded, SUCCESS).otherwise(FAILED).alias("status"),
        error.alias("error_message"),
        F.when(succeeded, F.col("latency_ms")).otherwise(0).alias("api_latency_ms"),
        F.when(succeeded, F.col("ticks")).otherwise(F.array()).alias("ticks"),
    )


def normalize_ticks(decoded_polls: DataFrame) -> DataFrame:
    """Explode polls into tick rows, using the poll ID as batch ID and fetch time as event time."""
    return decoded_polls.select(
        "poll_id", "endpoint", "fetched_at", F.inline("ticks")
    ).select(
        F.col("poll_id").alias("batch_id"),
        "pos",
        "symbol",
        "price",
        F.col("fetched_at").alias("observed_at"),
        F.when(F.col("endpoint") == COINS, SECONDARY)
        .otherwise(PRIMARY)
        .alias("source"),
    )


def missing_symbols(decoded_polls: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row for each symbol on a successful poll's list that its response omitted."""
    successful_polls = _filter_successful(decoded_polls).select(
        "poll_id", "list_id", "fetched_at", F.col("ticks.symbol").alias("present")
    )
    return (
        lookup_join(
            successful_polls, watchlist.select("list_id", "symbol"), "list_id", "inner"
        )
        .where(~F.array_contains("present", F.col("symbol")))
        .select("poll_id", "symbol", "list_id", "fetched_at")
    )


def get_current_prices(decoded_polls: DataFrame) -> DataFrame:
    """Return ungated prices from each list's latest successful poll, numbered in symbol order."""
    latest_polls = (
        _filter_successful(decoded_polls)
        .groupBy("list_id")
        .agg(
            F.max("poll_id").alias("poll_id"),
            F.max_by("ticks", "poll_id").alias("ticks"),
        )
    )
    sorted_ticks = F.sort_array(
        F.transform(
            "ticks",
            lambda tick: F.struct(
                *(tick[name].alias(name) for name in ("symbol", "pos", "price"))
            ),
        )
    )
    return latest_polls.select(
        "list_id", "poll_id", F.posexplode(sorted_ticks).alias("index", "tick")
    ).select(
        "list_id",
        (F.col("index") + 1).alias("line_no"),
        "poll_id",
        "tick.symbol",
        "tick.price",
    )


def _filter_successful(decoded_polls: DataFrame) -> DataFrame:
    return decoded_polls.where(F.col("status") == SUCCESS)


@cache
def _parse_quotes(*endpoints: str) -> Column:
    """Parse a response body into quotes. A malformed body yields one item with a null name."""
    parse_exprs = [
        F.when(F.col("endpoint") == endpoint, _PAYLOAD_PARSERS[endpoint](F.col("body")))
        for endpoint in endpoints
    ]
    malformed_placeholder = F.expr("array(struct(null, null))").cast(
        payloads.QUOTES_SCHEMA
    )
    return F.when(
        F.col("request_error").isNull(), F.coalesce(*parse_exprs, malformed_placeholder)
    )


def _build_symbol_lookup(watchlist: DataFrame) -> DataFrame:
    """Build a lookup table from endpoint-specific asset names to watchlist symbols."""
    symbols = watchlist.select(
        F.lit(ALL_SYMBOLS).alias("endpoint"),
        F.col("symbol").alias("name"),
        "symbol",
    )
    coins = build_coin_symbol_lookup(watchlist).select(
        F.lit(COINS).alias("endpoint"), F.col("coin_id").alias("name"), "symbol"
    )
    return symbols.unionByName(coins, allowMissingColumns=True)
