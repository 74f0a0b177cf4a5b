"""Time range filters for reports.

Each filter compares the raw column with a literal so it can be pushed down to the Parquet scan.
Ranges that end "now" have no upper bound, so rows with future timestamps are included.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.clock import Clock

REPORT_HOURS = 24
REPORT_DAYS = 7


def filter_last_hours(
    df: DataFrame, time_col: str, clock: Clock, hours: int = REPORT_HOURS
) -> DataFrame:
    """Return rows strictly after the clock's current time minus ``hours``."""
    return df.where(F.col(time_col) > clock.hours_ago(hours))


def filter_since_midnight(df: DataFrame, time_col: str, clock: Clock) -> DataFrame:
    """Return rows strictly after the start of the clock's current day."""
    midnight, _ = clock.bounds(clock.today)
    return df.where(F.col(time_col) > midnight)


def filter_on_day(df: DataFrame, time_col: str, clock: Clock, day: date) -> DataFrame:
    """Return rows on the given calendar day in the clock's time zone."""
    start, end = clock.bounds(day)
    return df.where((F.col(time_col) >= start) & (F.col(time_col) < end))


def filter_last_days(
    df: DataFrame, date_col: str, clock: Clock, days: int = REPORT_DAYS
) -> DataFrame:
    """Return rows dated at most ``days`` days before the clock's current date."""
    return df.where(F.col(date_col) >= clock.days_ago(days))


def count_by_period(ticks: DataFrame, clock: Clock) -> DataFrame:
    """Count ticks per symbol and reporting period in a single scan of the longest period."""
    observed_at = F.col("observed_at")
    week_start, _ = clock.bounds(clock.days_ago(REPORT_DAYS))
    yesterday_start, today_start = clock.bounds(clock.days_ago(1))
    periods = {
        "today": observed_at > today_start,
        "yesterday": (observed_at >= yesterday_start) & (observed_at < today_start),
        "last_24_hours": observed_at > clock.hours_ago(REPORT_HOURS),
        "last_week": observed_at >= week_start,
    }
    counts = (F.count_if(condition).alias(name) for name, condition in periods.items())
    return (
        ticks.where(observed_at >= week_start)
        .groupBy("symbol")
        .agg(*counts)
        .unpivot("symbol", list(periods), "period", "ticks")
        .where(F.col("ticks") > 0)
        .select("period", "symbol", "ticks")
    )
