"""Increase parallelism for steps that are too small to use all cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickwarden.plans.joins import estimate_size_bytes

# Spark's minimum split size for input files.
_LEAST_SPLIT_BYTES = 4 * 2**20


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work. Large inputs are unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(rows) < num_cores * _LEAST_SPLIT_BYTES
    return rows.repartition(num_cores, key) if is_small else rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, raising any error only after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
