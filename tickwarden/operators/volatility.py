"""Volatility, measured as a period's price range as a percentage of its minimum price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.clock import Clock
from tickwarden.functions.decimals import mean_price, percent
from tickwarden.functions.times import (
    to_local_date,
    truncate_to_hour,
    format_local_time,
)
from tickwarden.operators.periods import REPORT_HOURS, filter_last_hours

HOUR_KEY = ["symbol", "hour_start"]
MEASURES = ["min_price", "max_price", "avg_price", "price_range", "volatility_pct"]


def aggregate_hourly_totals(ticks: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Aggregate count, sum, min and max per symbol and hour. Other measures derive from these."""
    return ticks.groupBy(
        "symbol", truncate_to_hour("observed_at", timezone).alias("hour_start")
    ).agg(
        F.count("*").alias("ticks"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def merge_hourly_totals(totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Merge two sets of partial hourly aggregates."""
    return (
        totals.unionByName(new_totals.select(*totals.columns))
        .groupBy(*HOUR_KEY)
        .agg(
            F.sum("ticks").alias("ticks"),
            F.sum("price_sum").alias("price_sum"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def with_measures(totals: DataFrame) -> DataFrame:
    """Add the mean, the range and the percent range to hourly totals."""
    return totals.withColumns(
        {
            "avg_price": mean_price(F.col("price_sum"), F.col("ticks")),
            "price_range": F.col("max_price") - F.col("min_price"),
            "volatility_pct": _percent_range(),
        }
    )


def hourly_volatility(
    ticks: DataFrame, clock: Clock, hours: int = REPORT_HOURS
) -> DataFrame:
    """Compute hourly volatility per symbol over the last ``hours``. The oldest hour is partial."""
    recent_ticks = filter_last_hours(ticks, "observed_at", clock, hours)
    return with_measures(aggregate_hourly_totals(recent_ticks, clock.zone)).select(
        *HOUR_KEY, *MEASURES
    )


def compute_volatility_history(ticks: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Compute hourly volatility per symbol over all ticks, including each hour's local time."""
    local_hour = format_local_time("hour_start", timezone).alias("local_hour")
    return with_measures(aggregate_hourly_totals(ticks, timezone)).select(
        *HOUR_KEY, local_hour, "ticks", *MEASURES
    )


def limit_volatility_report(volatility: DataFrame, max_rows: int = 10) -> DataFrame:
    """Return the first ``max_rows`` operator report rows, ordered by symbol and descending hour."""
    newest_first = -F.unix_seconds("hour_start")
    top_rows = volatility.orderBy("symbol", newest_first).limit(max_rows)
    row = F.struct("symbol", newest_first, "hour_start", "avg_price", "volatility_pct")
    return (
        top_rows.agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .select(F.posexplode("rows").alias("index", "row"))
        .select(
            (F.col("index") + 1).alias("line_no"),
            "row.symbol",
            "row.hour_start",
            "row.avg_price",
            "row.volatility_pct",
        )
    )


def most_volatile_symbols(
    ticks: DataFrame, top_n: int = 10, timezone: str = "UTC"
) -> DataFrame:
    """Return the ``top_n`` most volatile symbols per day, using only positive prices.

    Each task keeps only its local ``top_n`` rows per day before the shuffle by day.
    """
    daily_volatility = (
        ticks.where(F.col("price") > 0)
        .groupBy(to_local_date("observed_at", timezone).alias("trade_date"), "symbol")
        .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
        .withColumn("volatility_pct", _percent_range())
    )
    rank_window = Window.partitionBy("trade_date").orderBy(
        F.desc("volatility_pct"), "symbol"
    )
    return (
        daily_volatility.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            "trade_date", "place", "symbol", "min_price", "max_price", "volatility_pct"
        )
    )


def _percent_range() -> Column:
    return percent(F.col("max_price") - F.col("min_price"), F.col("min_price"))
