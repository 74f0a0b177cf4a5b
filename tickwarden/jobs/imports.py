"""Validate and import prices from raw string-typed rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.jobs.loads import (
    LoadCounts,
    read_conflict_candidates,
    with_insert_timestamp,
)
from tickwarden.jobs.summary import add_primary_ticks
from tickwarden.operators.conform import conform_prices, enforce_label_lengths
from tickwarden.operators.keys import select_new_ticks
from tickwarden.plans.scratch import checkpoint
from tickwarden.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    INSERTED,
    TIMESTAMP,
    LONG,
    PRICE,
    REFUSED,
    SKIPPED,
    STRING,
    columns,
)
from tickwarden.sources.store import Store
from tickwarden.sources.table import Table, TableSpec

IMPORTED_PRICES = TableSpec(
    "imported_prices",
    columns(
        row_id=LONG, symbol=STRING, price=PRICE, observed_at=TIMESTAMP, source=STRING
    ),
)
IMPORT_VIOLATIONS = TableSpec(
    "import_violations",
    columns(*IMPORTED_PRICES.schema, violations=STRING, offered=schemas.PRICE_IMPORTS),
)


def validate_imports(
    store: Store, raw_df: DataFrame, now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Cast and validate raw rows for review, then write and return the valid and invalid rows.

    The price table and bars are not modified. Rows that are already stored are skipped.
    """
    validated = _validate_rows(raw_df, now)
    valid_rows = _append_new_rows(
        store.table(IMPORTED_PRICES), validated.where(_is_valid())
    )
    return valid_rows, _append_new_rows(
        store.table(IMPORT_VIOLATIONS), validated.where(~_is_valid())
    )


def import_prices(
    store: Store, raw_df: DataFrame, now: datetime
) -> tuple[DataFrame, LoadCounts]:
    """Load valid rows into the primary table, bypassing the quality gate, and rebuild their bars.

    For duplicate keys, the existing row is kept, or else the one with the lowest ``row_id``.
    Invalid rows are quarantined with their raw values so they can be corrected and resubmitted.
    Returns each typed row with its ``outcome``, and the load counts, where refused rows count as
    rejected.
    """
    validated = checkpoint(_validate_rows(raw_df, now))
    _append_new_rows(store.table(IMPORT_VIOLATIONS), validated.where(~_is_valid()))
    ticks = validated.where(_is_valid()).select(
        F.col("row_id").alias("batch_id"),
        F.lit(0).alias("pos"),
        *IMPORTED_PRICES.schema.names
    )
    new_ticks = select_new_ticks(
        ticks, read_conflict_candidates(store.primary, ticks)
    ).drop(*ARRIVAL_ORDER_COLUMNS)
    new_ticks = checkpoint(enforce_label_lengths(with_insert_timestamp(new_ticks, now)))
    add_primary_ticks(store, new_ticks, "import", now)

    inserted = new_ticks.select("row_id", F.lit(INSERTED).alias("outcome"))
    outcome = F.coalesce("outcome", F.when(_is_valid(), SKIPPED).otherwise(REFUSED))
    report = (
        validated.drop("offered")
        .join(inserted, "row_id", "left")
        .withColumn("outcome", outcome)
    )
    counts = (
        F.count_if(F.col("outcome") == value) for value in (INSERTED, SKIPPED, REFUSED)
    )
    return report, LoadCounts(*report.agg(F.count("*"), *counts).first())


def _validate_rows(raw_df: DataFrame, now: datetime) -> DataFrame:
    return conform_prices(
        raw_df.withColumn("offered", F.struct(*schemas.PRICE_IMPORTS.names)), now
    )


def _is_valid() -> Column:
    return F.col("violations") == ""


def _append_new_rows(table: Table, df: DataFrame) -> DataFrame:
    df = df.select(*table.spec.schema.names)
    return table.append(df.subtract(table.read()) if table.has_files else df)
