"""Daily open, high, low and close (OHLC) bars and derived metrics.

A symbol has at most one bar per day, so window partitions by symbol are bounded by the number of
days, regardless of tick volume.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.decimals import mean_price, percent, to_units
from tickwarden.functions.times import to_local_date
from tickwarden.operators.feeds import tick_sort_key
from tickwarden.plans.series import Series
from tickwarden.schemas import BAR_COLUMNS, BAR_KEY, BAR_PRICES

_MOVING_AVERAGE_DAYS = 7


def build_daily_bars(ticks: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Aggregate the ticks of both feeds into one bar per symbol and calendar day in ``timezone``."""
    return finalize_bars(bar_totals(ticks, timezone))


def bar_totals(ticks: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Compute partial bar aggregates that can be merged incrementally with more ticks.

    The first stage also groups by source. That keeps its buffer to a few numbers per group, so it
    runs as a codegen hash aggregate, and only its small output needs sets for ``sources``.
    """
    sort_key = tick_sort_key()
    trade_date = to_local_date("observed_at", timezone).alias("trade_date")
    per_source = ticks.groupBy("symbol", trade_date, "source").agg(
        F.min(sort_key).alias("opened"),
        F.max(sort_key).alias("closed"),
        F.min_by("price", sort_key).alias("open_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.sum("price").alias("price_sum"),
        F.count("*").alias("record_count"),
    )
    return _merge_partial_bars(per_source, F.sort_array(F.collect_set("source")))


def merge_bar_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of partial bar aggregates."""
    return _merge_partial_bars(
        left.unionByName(right), _sorted_distinct(F.flatten(F.collect_list("sources")))
    )


def finalize_bars(totals: DataFrame) -> DataFrame:
    """Convert partial aggregates to final bars by computing ``avg_price``."""
    avg_price = mean_price(F.col("price_sum"), F.col("record_count"))
    return totals.withColumn("avg_price", avg_price).select(*BAR_COLUMNS)


def roll_up_bars(bars: DataFrame) -> DataFrame:
    """Roll up daily bars by week (starting Monday) and month, weighting averages by tick count."""
    period_starts = [
        (F.lit(period), F.trunc("trade_date", period)) for period in ("week", "month")
    ]
    period_map = F.create_map(*(item for pair in period_starts for item in pair))
    weight = F.greatest("record_count", F.lit(0)).cast("decimal(19,0)")
    return (
        bars.select("*", F.explode(period_map).alias("period", "period_start"))
        .groupBy("symbol", "period", "period_start")
        .agg(
            *_ohlc_aggregates("trade_date", "trade_date"),
            mean_price(
                F.sum(F.col("avg_price") * weight), F.sum(weight).cast("long")
            ).alias("avg_price"),
            F.sum("record_count").alias("record_count"),
            _sorted_distinct(F.flatten(F.collect_set("sources"))).alias("sources"),
            F.count("*").alias("bars"),
        )
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each close's return over the previous calendar day and its 7-day moving average."""
    symbol_window = Window.partitionBy("symbol").orderBy(F.unix_date("trade_date"))
    week_window = symbol_window.rangeBetween(1 - _MOVING_AVERAGE_DAYS, 0)
    close = F.col("close_price")
    previous_close = F.col("previous_close")
    return bars.select(
        *BAR_KEY,
        close,
        F.max(close).over(symbol_window.rangeBetween(-1, -1)).alias("previous_close"),
        F.count("*").over(week_window).alias("bars_7d"),
        F.sum(close).over(week_window).alias("close_sum"),
    ).select(
        *BAR_KEY,
        close,
        previous_close,
        percent(close - previous_close, previous_close).alias("return_pct"),
        "bars_7d",
        mean_price(F.col("close_sum"), F.col("bars_7d")).alias("avg_close_7d"),
    )


def reconcile_bars(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare stored bars with bars rebuilt from ticks; report a ``finding`` per symbol and day."""

    def nest_measures(bars: DataFrame, alias: str) -> DataFrame:
        measures = F.struct(
            *BAR_PRICES,
            "record_count",
            _sorted_distinct(F.col("sources")).alias("sources"),
        )
        return bars.select(*BAR_KEY, measures.alias(alias))

    stored_bar = F.col("stored")
    rebuilt_bar = F.col("rebuilt")
    finding = (
        F.when(stored_bar.isNull(), "missing")
        .when(rebuilt_bar.isNull(), "no_ticks")
        .when(stored_bar == rebuilt_bar, "equal")
        .otherwise("stale")
    )
    joined = nest_measures(stored, "stored").join(
        nest_measures(rebuilt, "rebuilt"), BAR_KEY, "full"
    )
    return joined.select(
        *BAR_KEY,
        finding.alias("finding"),
        stored_bar["record_count"].alias("stored_count"),
        rebuilt_bar["record_count"].alias("tick_count"),
        stored_bar["close_price"].alias("stored_close"),
        rebuilt_bar["close_price"].alias("tick_close"),
    )


def add_line_numbers(df: DataFrame, start: int = 1) -> DataFrame:
    """Add ``line_no``, counting from ``start``, ordered by ``trade_date`` descending, then ``symbol``.

    Rows are numbered within each day and offset by the row count of later days, which avoids a
    single-partition sort. Only one count per calendar day is collected to the driver.
    """
    daily_counts = sorted(df.groupBy("trade_date").count().collect(), reverse=True)
    offsets = accumulate((count for _, count in daily_counts), initial=start)
    offset_by_day = F.create_map(
        *(
            F.lit(item)
            for (day, _), offset in zip(daily_counts, offsets)
            for item in (day, offset)
        )
    ).cast("map<date,bigint>")
    numbered = Series.of(df, "trade_date", "symbol").with_count_before(
        "line_no", F.lit(True)
    )
    return numbered.to_frame().withColumn(
        "line_no", F.col("line_no") + offset_by_day[F.col("trade_date")]
    )


def with_sources_as_string(bars: DataFrame) -> DataFrame:
    """Convert ``sources`` to a comma-separated string for consumers that do not support arrays."""
    return bars.withColumn("sources", F.array_join("sources", ","))


def compute_range_pct(bars: DataFrame) -> DataFrame:
    """Compute ``range_pct`` as a double for each bar with a positive low."""
    low = F.col("low_price")
    range_ratio = to_units(F.col("high_price") - low) / to_units(low)
    return bars.where(low > 0).select(*BAR_KEY, (range_ratio * 100).alias("range_pct"))


def _merge_partial_bars(partial_bars: DataFrame, sources_agg: Column) -> DataFrame:
    return partial_bars.groupBy(*BAR_KEY).agg(
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
        *_ohlc_aggregates("opened", "closed"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("record_count").alias("record_count"),
        sources_agg.alias("sources"),
    )


def _ohlc_aggregates(open_order_col: str, close_order_col: str) -> list[Column]:
    return [
        F.min_by("open_price", open_order_col).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", close_order_col).alias("close_price"),
    ]


def _sorted_distinct(array_col: Column) -> Column:
    return F.sort_array(F.array_distinct(F.array_compact(array_col)))
