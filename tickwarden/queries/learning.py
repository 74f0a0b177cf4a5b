"""Queries that fit models to historical data."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickwarden.models import anomaly, forecast, thresholds
from tickwarden.queries.snapshot import Snapshot

# Models train on data before these cutoffs and score the rest.
ANOMALY_CUTOFF = datetime(2025, 11, 1, tzinfo=UTC)
FORECAST_CUTOFF = date(2025, 10, 29)


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's configured threshold and one calibrated from its price changes."""
    snapshot = Snapshot(spark, data_dir)
    return thresholds.calibrate_thresholds(
        snapshot["primary_prices"], snapshot["watchlist"]
    )


def volatility_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each symbol a volatility tier and the corresponding standard threshold."""
    return thresholds.volatility_tiers(Snapshot(spark, data_dir)["daily_summary"])


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recent price's anomaly probability, training on earlier validation results."""
    snapshot = Snapshot(spark, data_dir)
    return anomaly.score_anomalies(
        snapshot["primary_prices"], snapshot["quality_rejects"], ANOMALY_CUTOFF
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent bar's actual percent range and its forecast from earlier bars."""
    return forecast.forecast_volatility(
        Snapshot(spark, data_dir)["daily_summary"], FORECAST_CUTOFF
    )
