"""SparkSession configuration for the CLI."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming jobs checkpoint in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Ingestion compiles several hundred generated classes; cache them across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect query results."""
    conf = SPARK_CONF | (overrides or {})
    return SparkSession.builder.appName("tickwarden").config(map=conf).getOrCreate()
