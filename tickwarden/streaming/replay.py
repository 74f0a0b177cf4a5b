"""Replay recorded input through a streaming job, for backfills and recovery testing."""

from collections.abc import Iterator
from typing import NoReturn

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.plans.scratch import new_scratch_path
from tickwarden.sources.store import Store
from tickwarden.sources.table import Step, Table


class PlannedStop(Exception):
    """Raised deliberately to verify that a job recovers from a crash at that point."""


def replay_in_chunks(
    recorded_df: DataFrame, arrival_col: str, count: int = 2
) -> Iterator[DataFrame]:
    """Write the rows in ``count`` chunks by ascending ``arrival_col``; yield the stream after each.

    Rows with the same ``arrival_col`` value share a chunk, so polls and batches are never split.
    """
    spark = recorded_df.sparkSession
    landing_path = new_scratch_path(spark, "landing")
    quantiles = [(chunk + 1) / count for chunk in range(count)]
    upper_bounds = (
        recorded_df.agg(F.percentile_approx(arrival_col, quantiles, 100)).first()[0]
        or []
    )
    chunk_col = sum(
        ((F.col(arrival_col) > bound).cast("int") for bound in upper_bounds[:-1]),
        F.lit(0),
    )
    for chunk in range(count):
        recorded_df.where(chunk_col == chunk).write.parquet(landing_path, "append")
        yield spark.readStream.schema(recorded_df.schema).parquet(landing_path)


def stop_on_purpose() -> None:
    """Raise :class:`PlannedStop`. Pass this as a hook to simulate a job crash."""
    raise PlannedStop


def await_injected_failure(query: StreamingQuery) -> bool:
    """Wait for the query and return whether an :class:`PlannedStop` terminated it.

    Other errors are re-raised.
    """
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
        return True
    return False


class FailingPriceStore(Store):
    """A store whose price tables fail every write, for testing a job's error handling."""

    def prices(self, feed: str) -> Table:
        table = super().prices(feed)
        return _FailingTable(self.spark, table.folder.path, table.spec)


class _FailingTable(Table):
    def stage(self, rows: DataFrame, write_key: Step | None = None) -> NoReturn:
        raise PlannedStop("store refused the write")
