"""Batch and streaming readers that load input files with explicit schemas."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickwarden import schemas

SCHEMAS = {
    "watchlist": schemas.WATCHLIST,
    "raw_polls": schemas.RAW_POLLS,
    "tick_batches": schemas.TICK_BATCHES,
    "price_imports": schemas.PRICE_IMPORTS,
    "run_events": schemas.RUN_EVENTS,
    "primary_prices": schemas.PRICES,
    "secondary_prices": schemas.PRICES,
    "legacy_prices": schemas.LEGACY_PRICES,
    "quality_rejects": schemas.REJECTS,
    "etl_logs": schemas.RUN_LOG,
    "daily_summary": schemas.DAILY_SUMMARY,
}
# Parse text formats strictly so that a malformed record fails the job instead of being lost.
_TEXT_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}
FORMAT_OPTIONS = {
    "parquet": {},
    "json": _TEXT_READ_OPTIONS,
    "csv": _TEXT_READ_OPTIONS
    | {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"'},
}


def read_input(
    spark: SparkSession, schema_name: str, path: str, file_format: str | None = None
) -> DataFrame:
    """Read the file or directory at ``path`` using the named schema from ``SCHEMAS``.

    If ``file_format`` is omitted, it is inferred from the path's extension, defaulting to Parquet.
    """
    return _load(spark.read, schema_name, path, file_format)


def stream_input(
    spark: SparkSession,
    schema_name: str,
    path: str,
    file_format: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that land in the directory at ``path``, oldest first.

    Order-sensitive jobs need arrival order preserved across micro-batches: each file must contain
    complete polls or batches, and later ones must not land before earlier ones.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load(reader, schema_name, path, file_format)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _load(
    reader: DataFrameReader | DataStreamReader,
    schema_name: str,
    path: str,
    file_format: str | None,
) -> DataFrame:
    suffix = str(path).rpartition(".")[2]
    file_format = file_format or (suffix if suffix in FORMAT_OPTIONS else "parquet")
    return reader.load(
        str(path), file_format, SCHEMAS[schema_name], **FORMAT_OPTIONS[file_format]
    )
