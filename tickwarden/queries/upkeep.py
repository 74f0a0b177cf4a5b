"""Queries that initialize, migrate, backfill, audit or archive a store and return the result."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.functions.times import to_local_date
from tickwarden.jobs import audit, maintenance
from tickwarden.operators import conform
from tickwarden.operators.bars import with_sources_as_string
from tickwarden.operators.feeds import profile_table
from tickwarden.plans.scratch import new_scratch_path
from tickwarden.queries.snapshot import CLOCK, Snapshot
from tickwarden.schemas import BAR_COLUMNS, PRICE_SUM
from tickwarden.sources.store import CORE_TABLES, PRIMARY_PRICES
from tickwarden.sources.table import TableSpec


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both price tables and return control totals for them and for an unwritten table."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store()
    for table in (store.primary, store.secondary):
        table.append(snapshot[table.spec.name])
    unwritten_table = store.table(TableSpec("unwritten", PRIMARY_PRICES.schema))
    profiles = (
        profile_table(table.read()).select(
            F.lit(table.spec.name).alias("table_name"), "*"
        )
        for table in (store.primary, store.secondary, unwritten_table)
    )
    return reduce(DataFrame.unionByName, profiles)


def add_source_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform legacy prices to the current schema, with the primary feed as their source."""
    return conform.add_source_column(Snapshot(spark, data_dir)["legacy_prices"])


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy-schema store and a current-schema store and union their primary tables."""
    snapshot = Snapshot(spark, data_dir)

    def migrate_and_read(store_name: str, input_table: str) -> DataFrame:
        store = snapshot.new_store()
        store.primary.adopt(snapshot.path(input_table))
        maintenance.migrate_store(store)
        return store.primary.read().select(
            F.lit(store_name).alias("store_name"), *schemas.PRICES.names
        )

    return migrate_and_read("old", "legacy_prices").unionByName(
        migrate_and_read("current", "primary_prices")
    )


def backfill_legacy_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill legacy prices and return the bars that were rebuilt because they gained ticks."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store("primary_prices", "secondary_prices", "daily_summary")
    rebuilt_bars = maintenance.backfill_legacy_prices(
        store, snapshot["legacy_prices"], CLOCK.as_of
    )
    return with_sources_as_string(rebuilt_bars.select(*BAR_COLUMNS, "added", "action"))


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five core tables and return each rule's violation count and first violating row."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.new_store(*(spec.name for spec in CORE_TABLES))
    return audit.audit_store(store, snapshot["watchlist"])


def archive_old_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ticks inserted before this month and return totals by tier, month and symbol."""
    store = Snapshot(spark, data_dir).new_store("primary_prices")
    archive_path = new_scratch_path(spark, "archive")
    maintenance.archive_old_prices(store, archive_path, CLOCK)
    live_ticks = store.primary.read().withColumns(
        {
            "month_start": F.trunc(to_local_date("created_at", CLOCK.zone), "month"),
            "tier": F.lit("live"),
        }
    )
    archived_ticks = maintenance.read_archive(store, archive_path).withColumn(
        "tier", F.lit("archive")
    )
    return (
        live_ticks.unionByName(archived_ticks)
        .groupBy("tier", "month_start", "symbol")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("price").cast(PRICE_SUM).alias("price_sum"),
        )
    )
