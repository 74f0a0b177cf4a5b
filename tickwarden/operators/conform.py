"""Conform external rows to the price table's types, defaults and constraints."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.decimals import parse_price
from tickwarden.functions.times import parse_timestamp
from tickwarden.schemas import MAX_LABEL_LENGTH, PRIMARY


def conform_prices(raw_df: DataFrame, now: datetime) -> DataFrame:
    """Parse string columns and list those that violate table constraints in ``violations``.

    A null timestamp defaults to ``now`` and a null source to the primary feed. Unparseable values
    become null, which is a violation for both the price and the timestamp.
    """
    observed_at = F.col("observed_at")
    parsed_df = raw_df.withColumns(
        {
            "price": parse_price(F.col("price")),
            "observed_at": F.when(observed_at.isNull(), now).otherwise(
                parse_timestamp(observed_at)
            ),
            "source": F.coalesce("source", F.lit(PRIMARY)),
        }
    )
    violation_conditions = {
        "symbol": F.col("symbol").isNull() | (F.length("symbol") > MAX_LABEL_LENGTH),
        "price": F.col("price").isNull(),
        "observed_at": observed_at.isNull(),
        "source": F.length("source") > MAX_LABEL_LENGTH,
    }
    invalid_columns = (
        F.when(condition, name) for name, condition in violation_conditions.items()
    )
    return parsed_df.withColumn("violations", F.concat_ws(",", *invalid_columns))


def enforce_label_lengths(ticks: DataFrame) -> DataFrame:
    """Add a lazy check that raises on evaluation if a symbol or source exceeds the length limit."""

    def validate_length(name: str) -> Column:
        message = F.lit(f"{name} is longer than {MAX_LABEL_LENGTH} characters: ")
        error = F.raise_error(F.concat(message, name))
        return F.when(F.length(name) > MAX_LABEL_LENGTH, error).otherwise(F.col(name))

    return ticks.withColumns(
        {name: validate_length(name) for name in ("symbol", "source")}
    )


def add_source_column(prices: DataFrame, default: str = PRIMARY) -> DataFrame:
    """Backfill ``source`` with ``default`` for data that predates the column; otherwise a no-op."""
    return (
        prices
        if "source" in prices.columns
        else prices.withColumn("source", F.lit(default))
    )
