"""Queries over the stored ticks from both feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.jobs.maintenance import UNIFIED_VIEW
from tickwarden.operators import (
    bars,
    divergence,
    feeds,
    periods,
    reports,
    robust,
    volatility,
)
from tickwarden.operators.watchlist import filter_watchlist
from tickwarden.queries.gating import rejects_today
from tickwarden.queries.snapshot import CLOCK, REPORTING_ZONE, Snapshot


def unified_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks from both feeds and register them as the temp view ``unified_prices``."""
    feeds.unified_prices(*Snapshot(spark, data_dir).feeds()).createOrReplaceTempView(
        UNIFIED_VIEW
    )
    return spark.table(UNIFIED_VIEW)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored primary ticks."""
    return feeds.profile_table(Snapshot(spark, data_dir)["primary_prices"]).select(
        "row_count"
    )


def filter_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per symbol in each reporting period."""
    return periods.count_by_period(Snapshot(spark, data_dir).pooled(), CLOCK)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored primary price per watchlist symbol, used as the gate's baseline."""
    snapshot = Snapshot(spark, data_dir)
    return filter_watchlist(
        feeds.latest_prices(snapshot["primary_prices"]), snapshot["watchlist"]
    )


def latest_prices_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price per symbol across both feeds, with its source."""
    return feeds.get_latest_unified_prices(Snapshot(spark, data_dir).pooled())


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest primary and secondary prices and their divergence."""
    return divergence.source_divergence(*Snapshot(spark, data_dir).feeds())


def flag_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag symbols whose latest prices in the two feeds differ by more than 1%."""
    divergence_df = divergence.source_divergence(
        *Snapshot(spark, data_dir).feeds(), source=None
    )
    return divergence.flag_divergence(divergence_df).select(
        "symbol", "diff_pct", "flagged"
    )


def divergence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each primary tick with the secondary price as of its timestamp."""
    return divergence.compute_divergence_history(*Snapshot(spark, data_dir).feeds())


def divergence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals during which a symbol's feeds continuously diverged by more than 1%."""
    return divergence.divergence_episodes(*Snapshot(spark, data_dir).feeds())


def hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low, high, mean and percent range per symbol and hour over the last 24 hours."""
    return volatility.hourly_volatility(Snapshot(spark, data_dir).pooled(), CLOCK)


def top_volatility_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten volatility rows shown in the report."""
    return volatility.limit_volatility_report(hourly_volatility(spark, data_dir))


def hourly_volatility_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volatility over the full history, labelled in the reporting time zone."""
    return volatility.compute_volatility_history(
        Snapshot(spark, data_dir).pooled(), REPORTING_ZONE
    )


def most_volatile_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by percent range for each day."""
    return volatility.most_volatile_symbols(Snapshot(spark, data_dir).pooled())


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one OHLC bar per symbol and UTC day."""
    return bars.with_sources_as_string(
        bars.build_daily_bars(Snapshot(spark, data_dir).pooled())
    )


def daily_ohlc_local_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one OHLC bar per symbol and calendar day in the reporting time zone."""
    ticks_df = Snapshot(spark, data_dir).pooled()
    return bars.with_sources_as_string(bars.build_daily_bars(ticks_df, REPORTING_ZONE))


def clipped_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily low, high and mean prices with outliers removed."""
    return robust.build_clipped_daily_bars(Snapshot(spark, data_dir).pooled())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 5th and 95th percentile prices per symbol and day."""
    return robust.approx_price_quantiles(Snapshot(spark, data_dir).pooled())


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol hourly over the last week, forward-filling the last known price."""
    start_time, _ = CLOCK.bounds(CLOCK.days_ago(periods.REPORT_DAYS))
    return feeds.resample_hourly_prices(
        Snapshot(spark, data_dir).pooled(), start_time, CLOCK.as_of
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest tick's age and the ingestion lag per watchlist symbol and feed."""
    snapshot = Snapshot(spark, data_dir)
    return feeds.compute_feed_freshness(snapshot.pooled(), snapshot["watchlist"], CLOCK)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's primary series, expecting one tick per minute."""
    return feeds.find_feed_gaps(Snapshot(spark, data_dir)["primary_prices"])


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the comparison, volatility, reject and price lines of the operator report."""
    sections = {
        "comparison": reports.format_comparison_lines(
            source_divergence(spark, data_dir)
        ),
        "volatility": reports.volatility_lines(
            hourly_volatility(spark, data_dir), CLOCK.zone
        ),
        "reject": reports.format_reject_lines(rejects_today(spark, data_dir)),
        "price": reports.format_price_lines(latest_prices(spark, data_dir)),
    }
    return _union_with_labels(sections, "kind", "symbol", "line")


def _union_with_labels(
    parts: dict[str, DataFrame], label: str, *columns: str
) -> DataFrame:
    labelled_dfs = (
        df.select(F.lit(name).alias(label), *columns) for name, df in parts.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
