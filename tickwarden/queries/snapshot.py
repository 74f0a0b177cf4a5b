"""Access to the directory of snapshot tables used by the predefined queries."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickwarden.clock import Clock
from tickwarden.operators.feeds import union_feeds
from tickwarden.operators.keys import get_incoming_ticks
from tickwarden.plans.scratch import new_scratch_path
from tickwarden.sources.inputs import read_input
from tickwarden.sources.store import Store

# Snapshot capture time and the time zone for non-UTC reports.
CLOCK = Clock(datetime(2025, 11, 5, 14, 30, tzinfo=UTC))
REPORTING_ZONE = "Europe/Helsinki"


@dataclass(frozen=True)
class Snapshot:
    """Stored tables and pending input as plain Parquet files, indexed by table name."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_input(self.spark, name, self.path(name))

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def feeds(self) -> tuple[DataFrame, DataFrame]:
        return self["primary_prices"], self["secondary_prices"]

    def pooled(self) -> DataFrame:
        return union_feeds(*self.feeds())

    def waiting_ticks(self, source: str) -> DataFrame:
        return get_incoming_ticks(self["tick_batches"], source)

    def new_store(self, *table_names: str) -> Store:
        """Create a scratch store with the given tables initialized from the snapshot."""
        store = Store(self.spark, new_scratch_path(self.spark, "store"))
        for name in table_names:
            store.core_table(name).adopt(self.path(name))
        return store
