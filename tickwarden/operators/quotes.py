"""Decode all quotes in raw responses, on the watchlist or not, for feed profiling and auditing.

An invalid item does not fail the rest of its response. See :mod:`tickwarden.operators.polls` for
the stricter parsing used by loads. Duplicate responses are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions import payloads
from tickwarden.functions.decimals import parse_price
from tickwarden.functions.times import to_local_date, day_start, truncate_to_hour
from tickwarden.operators.polls import ERROR_CODES
from tickwarden.operators.watchlist import map_coin_ids
from tickwarden.plans.joins import lookup_join
from tickwarden.plans.parallel import repartition_if_small
from tickwarden.plans.scratch import checkpoint
from tickwarden.schemas import ALL_SYMBOLS, COINS, SINGLE_SYMBOL

# Sketches of 2**15 registers have a standard error of about 0.6%.
_SKETCH_SIZE_LOG2 = 15


def decode_ticker_array(polls: DataFrame) -> DataFrame:
    """Return one row per item of each all-symbols response. A missing symbol or price is null."""
    return _explode_quotes(
        polls, ALL_SYMBOLS, payloads.ticker_array(F.col("body"))
    ).select("poll_id", "pos", F.col("name").alias("symbol"), "price", "observed_at")


def decode_ticker_object(polls: DataFrame) -> DataFrame:
    """Return one row per single-symbol response that has both a symbol and a valid price."""
    items = _explode_quotes(polls, SINGLE_SYMBOL, payloads.ticker_object(F.col("body")))
    return items.select(
        "poll_id", F.col("name").alias("symbol"), "price", "observed_at"
    ).dropna()


def decode_price_map(
    polls: DataFrame, watchlist: DataFrame, keep_unknown: bool = True
) -> DataFrame:
    """Return one row per coin and secondary response. Unknown IDs and invalid prices map to null."""
    items = _explode_quotes(
        polls, COINS, payloads.price_map(F.col("body"), only_objects=True)
    )
    mapped = map_coin_ids(
        items.withColumnRenamed("name", "coin_id"), watchlist, keep_unknown
    )
    return mapped.select("poll_id", "coin_id", "symbol", "price", "observed_at")


def profile_payloads(
    polls: DataFrame, max_symbols: int = 5, max_items: int = 3
) -> DataFrame:
    """Return each all-symbols response's size, first symbols and first items (null if malformed)."""
    parsed = _get_answered_polls(polls, ALL_SYMBOLS).select(
        "poll_id", payloads.ticker_array(F.col("body")).alias("quotes")
    )
    first_items = F.slice("quotes", 1, max_items).cast(
        "array<struct<symbol:string,price:string>>"
    )
    return parsed.select(
        "poll_id",
        F.array_size("quotes").cast("long").alias("item_count"),
        F.array_join(F.slice("quotes", 1, max_symbols)["name"], ",").alias(
            "first_symbols"
        ),
        F.to_json(first_items, {"ignoreNullFields": "false"}).alias("first_items"),
    ).distinct()


def unwatched_symbols(polls: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return quoted symbols not on the watchlist, with counts and first and last seen times."""
    names = F.array_distinct(F.array_compact(_quoted_names()))
    quotes = _get_answered_polls(polls, ALL_SYMBOLS).select(
        "poll_id", "list_id", "fetched_at", F.explode(names).alias("symbol")
    )
    per_list = (
        lookup_join(quotes, watchlist.select("symbol"), "symbol", "left_anti")
        .distinct()
        .groupBy("symbol", "list_id")
        .agg(
            F.count("*").alias("polls"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return per_list.groupBy("symbol").agg(
        F.sum("polls").alias("polls"),
        F.count("*").alias("lists"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def approx_distinct_symbols(polls: DataFrame) -> DataFrame:
    """Compute the quote count and approximate distinct symbol count per UTC hour and day.

    Responses are scanned once: daily estimates come from merging the hourly HyperLogLog sketches.
    Duplicates do not affect a sketch, so only the quote counts need deduplication.
    """
    # Hash the names first because the sketch ignores empty strings.
    hashes = F.transform(
        F.array_compact(_quoted_names()), lambda name: F.xxhash64(name)
    )
    hour = truncate_to_hour("fetched_at").alias("hour")
    parsed = checkpoint(
        _get_answered_polls(polls, ALL_SYMBOLS).select(
            "poll_id", hour, hashes.alias("hashes")
        )
    )
    quote_counts = parsed.select(
        "poll_id", "hour", F.array_size("hashes").alias("quotes")
    ).distinct()
    hourly_sketches = (
        parsed.select("hour", F.explode("hashes").alias("hash"))
        .groupBy("hour")
        .agg(F.hll_sketch_agg("hash", _SKETCH_SIZE_LOG2).alias("sketch"))
        .join(quote_counts.groupBy("hour").agg(F.sum("quotes").alias("quotes")), "hour")
    )
    periods = F.create_map(
        F.lit("hour"), "hour", F.lit("day"), day_start(to_local_date("hour"))
    )
    return (
        hourly_sketches.select(
            F.explode(periods).alias("period", "period_start"), "quotes", "sketch"
        )
        .groupBy("period", "period_start")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("symbols"),
        )
    )


def _get_answered_polls(polls: DataFrame, endpoint: str) -> DataFrame:
    responses = polls.where(
        (F.col("endpoint") == endpoint) & ERROR_CODES.request_error().isNull()
    )
    return repartition_if_small(responses, "poll_id")


def _get_distinct_responses(polls: DataFrame, endpoint: str) -> DataFrame:
    responses = _get_answered_polls(polls, endpoint).select(
        "poll_id", "fetched_at", "body"
    )
    return responses.dropDuplicates(["poll_id"])


def _explode_quotes(polls: DataFrame, endpoint: str, quotes: Column) -> DataFrame:
    items = _get_distinct_responses(polls, endpoint).select(
        "*", F.posexplode(quotes).alias("pos", "quote")
    )
    return items.select(
        "poll_id",
        "pos",
        "quote.name",
        parse_price(F.col("quote.price")).alias("price"),
        F.col("fetched_at").alias("observed_at"),
    )


def _quoted_names() -> Column:
    return payloads.ticker_array(F.col("body"))["name"]
