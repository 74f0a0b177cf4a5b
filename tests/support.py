"""Helpers for building test input and inspecting results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from tickwarden import schemas
from tickwarden.plans.joins import MAX_BROADCAST_KEYS
from tickwarden.plans.skew import MIN_CHUNK_ROWS

T0 = datetime(2025, 11, 5, 10, tzinfo=UTC)

# Force the large-scale code paths on small input: split hot keys and use shuffle joins for lookups.
CLUSTER_LIKE_CONF = {
    MIN_CHUNK_ROWS: "1",
    MAX_BROADCAST_KEYS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def at_minute(minute: float) -> datetime:
    return T0 + timedelta(minutes=minute)


def arrow_table(schema, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, records: list[dict]):
    """Create a DataFrame from records, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(schema, records), schema)


def ticks(spark, *specs, symbol="AAA", source="primary"):
    """Build incoming ticks from ``(batch, minute, price)`` tuples, with ``pos`` in input order."""
    records = [
        {
            "batch_id": batch_id,
            "pos": pos,
            "symbol": symbol,
            "price": Decimal(str(price)),
            "observed_at": at_minute(minute),
            "source": source,
        }
        for pos, (batch_id, minute, price) in enumerate(specs)
    ]
    return make_df(spark, schemas.TICK_BATCHES, records).drop("received_at")


def watchlist(spark, *symbols):
    """Build a single watchlist with the default threshold and lowercase symbols as coin IDs."""
    records = [
        {"symbol": symbol, "list_id": 1, "coin_id": symbol.lower()}
        for symbol in symbols
    ]
    return make_df(spark, schemas.WATCHLIST, records)


def make_poll(poll_id, body, endpoint="all", at=None, **overrides) -> dict:
    """Build a raw poll, defaulting to an HTTP 200 fetched ``poll_id`` minutes after ``T0``."""
    return {
        "poll_id": poll_id,
        "list_id": 1,
        "endpoint": endpoint,
        "fetched_at": at_minute(poll_id if at is None else at),
        "landed_at": at_minute(poll_id),
        "http_status": 200,
        "latency_ms": 40,
        "body": body,
    } | overrides


def rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return to_tuples((df.select(*columns) if columns else df).toArrow())


def to_tuples(table: pa.Table) -> list[tuple]:
    def to_python_values(column):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        return column.to_pylist()

    return list(zip(*map(to_python_values, table.columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, counting duplicates and ignoring order."""
    actual = Counter(actual)
    expected = Counter(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=str)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:3]}"
    )


def executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    parquet_scans = (
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)
