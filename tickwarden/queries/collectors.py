"""Collector health queries based on the run log."""

from pyspark.sql import DataFrame, SparkSession

from tickwarden.operators import runs, tracing
from tickwarden.queries.snapshot import CLOCK, Snapshot


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs from the last 24 hours by status."""
    return runs.run_health(Snapshot(spark, data_dir)["etl_logs"], CLOCK)


def run_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive failed runs per collector, with the first error and recovery time."""
    return runs.find_run_outages(Snapshot(spark, data_dir)["etl_logs"])


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily success rate, error breakdown, throughput and latency per collector."""
    return runs.build_run_scorecard(Snapshot(spark, data_dir)["etl_logs"])


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and tail latency across all collectors."""
    return runs.approx_latency_percentiles(Snapshot(spark, data_dir)["etl_logs"])


def reconcile_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each logged run with the stored ticks and rejects that can be traced to it."""
    snapshot = Snapshot(spark, data_dir)
    table_names = ("etl_logs", "primary_prices", "quality_rejects", "watchlist")
    return tracing.reconcile_run_log(*(snapshot[name] for name in table_names))
