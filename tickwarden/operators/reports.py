"""Format results as text lines for the operator report and the CSV export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.text import (
    escape_csv_field,
    format_list,
    money,
    format_percent,
    plain_price,
)
from tickwarden.functions.times import format_local_time
from tickwarden.schemas import BAR_KEY, BAR_PRICES

# The column names that dashboards expect in the export.
CSV_HEADER = "Symbol,Date,Open,High,Low,Close,Avg,Records,Sources"

# Report line templates. The first placeholder is always the symbol.
_COMPARISON_TEMPLATE = "%s: Primary=%s | Secondary=%s | Diff=%s"
_VOLATILITY_TEMPLATE = "%s @ %s: Avg=%s | Vol=%s"
_REJECT_TEMPLATE = "%s: %s | Reason: %s"
_LAST_KNOWN_LABEL = " | Last known: "
_PRICE_TEMPLATE = "%s: %s"


def format_comparison_lines(comparisons: DataFrame) -> DataFrame:
    """Add a formatted ``line`` to each feed comparison. A missing secondary price shows as zero."""
    return _with_line(
        comparisons,
        _COMPARISON_TEMPLATE,
        money("primary_price"),
        money("secondary_price"),
        format_percent("diff_pct"),
    )


def volatility_lines(volatility: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Add a formatted ``line`` to each hourly volatility row."""
    return _with_line(
        volatility,
        _VOLATILITY_TEMPLATE,
        format_local_time("hour_start", timezone),
        money("avg_price"),
        format_percent("volatility_pct"),
    )


def format_reject_lines(rejects: DataFrame) -> DataFrame:
    """Add a formatted ``line`` to each rejected price."""
    return _with_line(rejects, _REJECT_TEMPLATE, money("price"), F.col("reject_reason"))


def format_validation_lines(validated_ticks: DataFrame) -> DataFrame:
    """Return rejected ticks with a formatted ``line`` that includes the baseline price, if any."""
    lines = format_reject_lines(
        validated_ticks.where(F.col("reject_reason").isNotNull())
    )
    last_known_price = F.when(F.col("last_price").isNotNull(), money("last_price"))
    return lines.withColumn(
        "line", F.concat_ws(_LAST_KNOWN_LABEL, "line", last_known_price)
    )


def format_price_lines(prices: DataFrame) -> DataFrame:
    """Add a formatted ``line`` to each price."""
    return _with_line(prices, _PRICE_TEMPLATE, money("price"))


def format_csv_lines(bars: DataFrame) -> DataFrame:
    """Return each bar's key columns and its CSV record as ``line``."""
    record = F.concat_ws(
        ",",
        escape_csv_field(F.col("symbol")),
        F.col("trade_date").cast("string"),
        *(plain_price(F.col(name)) for name in BAR_PRICES),
        F.col("record_count").cast("string"),
        escape_csv_field(format_list("sources")),
    )
    return bars.select(*BAR_KEY, record.alias("line"))


def _with_line(df: DataFrame, template: str, *values: Column) -> DataFrame:
    return df.withColumn("line", F.format_string(template, "symbol", *values))
