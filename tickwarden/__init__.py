"""Ingestion, data quality checks and analytics for asset price ticks, built on Apache Spark."""

from tickwarden.clock import Clock
from tickwarden.session import build_session
from tickwarden.sources.store import Store

__all__ = ["Clock", "Store", "build_session"]
