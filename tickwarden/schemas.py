"""Table schemas and constants for categorical column values."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(18, 8)
PRICE_SUM = DecimalType(38, 8)
THRESHOLD = DecimalType(5, 4)
PERCENT = DecimalType(28, 4)

MAX_LABEL_LENGTH = 20

# Feed names, as stored in a tick's source column.
PRIMARY, SECONDARY = "primary", "secondary"
# Poll endpoints: all symbols or a single symbol on the primary feed, or the secondary feed's coins.
ALL_SYMBOLS = "all"
SINGLE_SYMBOL = "single"
COINS = "coins"
# Run statuses.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
# Outcomes of loading a tick.
INSERTED = "inserted"
SKIPPED = "skipped"
REJECTED = "rejected"
# Outcome for a row that violates the price table's column constraints.
REFUSED = "refused"

TICK_KEY = ["symbol", "observed_at"]
BAR_KEY = ["symbol", "trade_date"]
# A tick's batch or poll ID and its position within it: a unique key that defines arrival order.
ARRIVAL_ORDER_COLUMNS = ["batch_id", "pos"]
BAR_PRICES = ["open_price", "high_price", "low_price", "close_price", "avg_price"]
BAR_COLUMNS = [*BAR_KEY, *BAR_PRICES, "record_count", "sources"]


def columns(*base_fields: StructField, **dtypes: DataType) -> StructType:
    """Build a schema from the base fields followed by one field per keyword argument."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in dtypes.items())]
    )


WATCHLIST = columns(symbol=STRING, list_id=LONG, coin_id=STRING, threshold=THRESHOLD)

RAW_POLLS = columns(
    poll_id=LONG,
    list_id=LONG,
    endpoint=STRING,
    fetched_at=TIMESTAMP,
    landed_at=TIMESTAMP,
    http_status=INT,
    error_kind=STRING,
    error_text=STRING,
    latency_ms=INT,
    body=STRING,
)

TICK_BATCHES = columns(
    batch_id=LONG,
    pos=INT,
    symbol=STRING,
    price=PRICE,
    observed_at=TIMESTAMP,
    received_at=TIMESTAMP,
    source=STRING,
)

PRICE_IMPORTS = columns(
    row_id=LONG, symbol=STRING, price=STRING, observed_at=STRING, source=STRING
)

RUN_RESULT = columns(
    records_processed=INT,
    records_inserted=INT,
    status=STRING,
    error_message=STRING,
    api_latency_ms=INT,
)

RUN_EVENTS = columns(
    *columns(event_id=LONG, run_id=LONG, list_id=LONG, kind=STRING, event_at=TIMESTAMP),
    *RUN_RESULT,
)

RUN_LOG = columns(
    *columns(id=LONG, list_id=LONG, run_start=TIMESTAMP, run_end=TIMESTAMP), *RUN_RESULT
)

LEGACY_PRICES = columns(
    id=LONG, symbol=STRING, price=PRICE, observed_at=TIMESTAMP, created_at=TIMESTAMP
)

PRICES = columns(*LEGACY_PRICES, source=STRING)

REJECTS = columns(
    id=LONG,
    symbol=STRING,
    price=PRICE,
    observed_at=TIMESTAMP,
    reject_reason=STRING,
    expected_range_min=PRICE,
    expected_range_max=PRICE,
    created_at=TIMESTAMP,
)

DAILY_SUMMARY = columns(
    id=LONG,
    symbol=STRING,
    trade_date=DATE,
    **dict.fromkeys(BAR_PRICES, PRICE),
    record_count=LONG,
    sources=ArrayType(STRING),
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
