"""Queries that decode raw API responses without ingesting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators import polls, quotes
from tickwarden.queries.snapshot import Snapshot
from tickwarden.schemas import ALL_SYMBOLS, COINS


def classify_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as valid or failed, with the run log's error code and latency."""
    return _load_decoded_polls(spark, data_dir).select(
        "poll_id", "status", "error_message", "api_latency_ms"
    )


def normalize_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid responses from all three endpoints to the tick schema used by load jobs."""
    return polls.normalize_ticks(_load_decoded_polls(spark, data_dir))


def extract_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract watchlist ticks from both feeds with exact price, observation time and source."""
    ticks_df = polls.normalize_ticks(
        _load_decoded_polls(spark, data_dir, ALL_SYMBOLS, COINS)
    )
    return ticks_df.select(
        F.col("batch_id").alias("poll_id"), "source", "symbol", "price", "observed_at"
    )


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watchlist symbols missing from each successful response."""
    watchlist = Snapshot(spark, data_dir)["watchlist"]
    return polls.missing_symbols(
        _load_decoded_polls(spark, data_dir, ALL_SYMBOLS), watchlist
    )


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices fetched by each collector's latest successful run."""
    return polls.get_current_prices(_load_decoded_polls(spark, data_dir, ALL_SYMBOLS))


def decode_ticker_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all-symbols responses into one row per item, without watchlist filtering."""
    return quotes.decode_ticker_array(Snapshot(spark, data_dir)["raw_polls"])


def decode_ticker_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per single-symbol response that contains a symbol and a valid price."""
    return quotes.decode_ticker_object(Snapshot(spark, data_dir)["raw_polls"])


def decode_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per coin in secondary responses, including unknown IDs and invalid prices."""
    snapshot = Snapshot(spark, data_dir)
    return quotes.decode_price_map(snapshot["raw_polls"], snapshot["watchlist"])


def map_coin_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map coin IDs in secondary responses to watchlist symbols, dropping unknown IDs."""
    snapshot = Snapshot(spark, data_dir)
    return quotes.decode_price_map(
        snapshot["raw_polls"], snapshot["watchlist"], keep_unknown=False
    )


def profile_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and first items of each all-symbols response to help detect schema drift."""
    return quotes.profile_payloads(Snapshot(spark, data_dir)["raw_polls"])


def unwatched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quoted symbols not on the watchlist, which may be candidates to add or misspellings."""
    snapshot = Snapshot(spark, data_dir)
    return quotes.unwatched_symbols(snapshot["raw_polls"], snapshot["watchlist"])


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols in the primary feed per hour and day."""
    return quotes.approx_distinct_symbols(Snapshot(spark, data_dir)["raw_polls"])


def _load_decoded_polls(
    spark: SparkSession, data_dir: str, *endpoints: str
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return polls.decode_polls(snapshot["raw_polls"], snapshot["watchlist"], endpoints)
