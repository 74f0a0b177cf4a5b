"""Store maintenance: setup, schema migration, backfill and archiving."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.clock import Clock
from tickwarden.functions.times import to_local_date
from tickwarden.jobs.summary import add_primary_ticks
from tickwarden.operators.conform import add_source_column
from tickwarden.operators.feeds import unified_prices
from tickwarden.operators.keys import select_new_ticks
from tickwarden.plans.scratch import checkpoint
from tickwarden.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    DATE,
    PRIMARY,
    SECONDARY,
    TICK_KEY,
    columns,
)
from tickwarden.sources.files import HadoopDirectory
from tickwarden.sources.inputs import create_empty_df
from tickwarden.sources.store import CORE_TABLES, PRIMARY_PRICES, Store

UNIFIED_VIEW = "unified_prices"
_MONTH_COLUMN = "month_start"


def migrate_store(store: Store) -> list[str]:
    """Create missing tables, add ``source`` to price tables without it, and define the view.

    Returns the list of applied changes, which is empty if the store is up to date.
    """
    changes = [
        f"created {spec.name}" for spec in CORE_TABLES if store.table(spec).create()
    ]
    for feed in (PRIMARY, SECONDARY):
        table = store.prices(feed)
        if "source" in table.missing_columns():
            version, df = table.version, table.read()
            table.replace(df.fillna({"source": feed}), read_at=version)
            changes.append(f"added source to {table.spec.name}")
    _define_unified_view(store)
    return changes


def register_views(store: Store) -> None:
    """Register temp views for the current snapshot of each table and for ``unified_prices``."""
    for table in (*store.existing_tables(), *map(store.table, CORE_TABLES)):
        table.read().createOrReplaceTempView(table.spec.name)
    _define_unified_view(store)


def backfill_legacy_prices(
    store: Store, legacy_ticks: DataFrame, now: datetime
) -> DataFrame:
    """Backfill the primary table from a legacy table and rebuild the affected bars.

    Returns the rebuilt bars with ``action`` and the new tick count in ``added``.
    """
    existing = store.primary.read_days(store.primary.days_of(legacy_ticks))
    ticks = add_source_column(legacy_ticks).withColumns(
        {"batch_id": F.col("id"), "pos": F.lit(0)}
    )
    new_ticks = checkpoint(
        select_new_ticks(ticks, existing).drop(*ARRIVAL_ORDER_COLUMNS)
    )
    return add_primary_ticks(store, new_ticks, "backfill", now)


def archive_old_prices(store: Store, archive: str, clock: Clock) -> None:
    """Move primary ticks inserted before the clock's month to plain Parquet, partitioned by month.

    Rows are deleted from the live table only after they are archived, and already archived rows
    are skipped, so the job is safe to rerun after a failure at any point.
    """
    cutoff, _ = clock.bounds(clock.today.replace(day=1))
    version = store.primary.version
    live_ticks = store.primary.read()
    old_ticks = live_ticks.where(F.col("created_at") < cutoff).withColumn(
        _MONTH_COLUMN, F.trunc(to_local_date("created_at", clock.zone), "month")
    )
    months = [row[0] for row in old_ticks.select(_MONTH_COLUMN).distinct().collect()]
    if not months:
        return
    archived = read_archive(store, archive).where(F.col(_MONTH_COLUMN).isin(months))
    unarchived = old_ticks.join(archived, [*TICK_KEY, "created_at"], "left_anti")
    unarchived.hint("rebalance", _MONTH_COLUMN).write.parquet(
        archive, "append", partitionBy=_MONTH_COLUMN
    )
    store.primary.replace(
        live_ticks.where(F.col("created_at") >= cutoff), read_at=version
    )


def read_archive(store: Store, archive: str) -> DataFrame:
    """Return archived ticks with ``month_start``, or an empty DataFrame if no archive exists."""
    schema = columns(*PRIMARY_PRICES.schema, **{_MONTH_COLUMN: DATE})
    if not HadoopDirectory(store.spark, archive).exists():
        return create_empty_df(store.spark, schema)
    return store.spark.read.schema(schema).parquet(archive)


def _define_unified_view(store: Store) -> None:
    prices = unified_prices(store.primary.read(), store.secondary.read())
    prices.createOrReplaceTempView(UNIFIED_VIEW)
