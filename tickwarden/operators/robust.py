"""Daily price statistics that are robust to outliers from unvalidated loads."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.decimals import from_units, to_units
from tickwarden.functions.times import to_local_date
from tickwarden.operators import clipping_rule
from tickwarden.plans.joins import broadcast_if_within_limit, lookup_join
from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.skew import get_min_chunk_rows
from tickwarden.schemas import BAR_KEY

# The KLL sketch is exact up to this many prices. Beyond that, its rank error is about 0.3%.
_SKETCH_SIZE = 1024
# Largest symbol-day group clipped in a single task, as a multiple of the minimum chunk size.
_MAX_COLLECTED_CHUNKS = 10


def approx_price_quantiles(ticks: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Compute the approximate 5th, 50th and 95th percentile price per symbol and day.

    The sketch stores prices as integer units. ``percentile_approx`` would cast them to doubles and
    could return a price that is not in the data.
    """
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    sketch = F.kll_sketch_agg_bigint("units", _SKETCH_SIZE)
    daily_quantiles = (
        _select_daily_units(ticks, timezone)
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("ticks"),
            F.kll_sketch_get_quantile_bigint(
                sketch, F.lit([*quantiles.values()])
            ).alias("found"),
        )
    )
    quantile_columns = (
        from_units(F.col("found")[index]).alias(name)
        for index, name in enumerate(quantiles)
    )
    return daily_quantiles.select(*BAR_KEY, "ticks", *quantile_columns)


def build_clipped_daily_bars(ticks: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Compute each symbol's daily low, high and mean positive price after iterative sigma clipping.

    Groups within the size limit are collected into an array and clipped to convergence in a single
    task. Larger groups are never collected and use one distributed aggregation per iteration.
    """
    prices = _select_daily_units(ticks.where(F.col("price") > 0), timezone)
    max_collected_rows = _MAX_COLLECTED_CHUNKS * get_min_chunk_rows(ticks.sparkSession)
    group_sizes = prices.groupBy(*BAR_KEY).agg(F.count("*").alias("ticks"))
    large_groups = checkpoint(group_sizes.where(F.col("ticks") > max_collected_rows))
    if large_groups.isEmpty():
        clipped = _clip_collected(prices)
    else:
        clipped_large = _clip_distributed(
            lookup_join(prices, large_groups, BAR_KEY, "inner")
        )
        clipped = _clip_collected(
            lookup_join(prices, large_groups, BAR_KEY, "left_anti")
        ).unionByName(clipped_large)
    return clipped.select(
        *BAR_KEY,
        "result.kept",
        (F.col("ticks") - F.col("result.kept")).alias("removed"),
        F.col("result.rounds").cast("int").alias("rounds"),
        from_units(F.col("result.low")).alias("low_price"),
        from_units(F.col("result.high")).alias("high_price"),
        from_units(F.col("result.mean")).alias("avg_price"),
    )


def _select_daily_units(ticks: DataFrame, timezone: str) -> DataFrame:
    return ticks.select(
        "symbol",
        to_local_date("observed_at", timezone).alias("trade_date"),
        to_units(F.col("price")).alias("units"),
    )


def _clip_collected(prices: DataFrame) -> DataFrame:
    clip_udf = F.arrow_udf(clipping_rule.clip_each, clipping_rule.RESULT_SCHEMA)
    daily_prices = prices.groupBy(*BAR_KEY).agg(
        F.sort_array(F.collect_list("units")).alias("prices")
    )
    return daily_prices.select(
        *BAR_KEY,
        F.size("prices").cast("long").alias("ticks"),
        clip_udf("prices").alias("result"),
    )


def _clip_distributed(prices: DataFrame) -> DataFrame:
    """Sigma-clip each group by tightening its inlier bounds until no outliers remain."""
    inlier_bounds_udf = F.arrow_udf(clipping_rule.inlier_ranges, "array<bigint>")
    lower_bound = F.col("inliers")[0]
    upper_bound = F.col("inliers")[1]
    has_converged = (lower_bound == F.col("low")) & (upper_bound == F.col("high"))
    mean = F.expr("(2 * sums[0] + kept) div (2 * kept) AS mean")

    histogram = checkpoint(
        prices.groupBy(*BAR_KEY, "ticks", "units").agg(F.count("*").alias("weight"))
    )
    remaining, converged_dfs = histogram, []
    while True:
        inlier_bounds = inlier_bounds_udf("kept", "sums", "low", "high")
        daily_stats = checkpoint(
            _compute_moments(remaining).withColumn("inliers", inlier_bounds)
        )
        result = F.struct(
            "kept", F.lit(len(converged_dfs)).alias("rounds"), "low", "high", mean
        )
        converged_dfs.append(
            daily_stats.where(has_converged).select(
                *BAR_KEY, "ticks", result.alias("result")
            )
        )
        unconverged = daily_stats.where(~has_converged).select(*BAR_KEY, "inliers")
        if not (unconverged_count := unconverged.count()):
            return reduce(DataFrame.unionByName, converged_dfs)
        remaining = histogram.join(
            broadcast_if_within_limit(unconverged, unconverged_count), BAR_KEY
        ).where(F.col("units").between(lower_bound, upper_bound))


def _compute_moments(histogram: DataFrame) -> DataFrame:
    """Compute each group's count, min, max and the exact ``sums`` needed by the clipping rule."""
    high_bits = F.shiftright("units", clipping_rule.HALF_BITS)
    low_bits = F.col("units").bitwiseAND(2**clipping_rule.HALF_BITS - 1)
    terms = (
        F.col("units"),
        high_bits * high_bits,
        high_bits * low_bits,
        low_bits * low_bits,
    )
    weight = F.col("weight").cast("decimal(17,0)")
    return histogram.groupBy(*BAR_KEY, "ticks").agg(
        F.sum("weight").alias("kept"),
        F.array(*(F.sum(term * weight) for term in terms)).alias("sums"),
        F.min("units").alias("low"),
        F.max("units").alias("high"),
    )
