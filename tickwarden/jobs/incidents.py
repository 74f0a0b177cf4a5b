"""Record and list ingest incidents: failed fetches, missing symbols and crashes."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.schemas import FAILED, TIMESTAMP, LONG, STRING, columns
from tickwarden.sources.store import Store
from tickwarden.sources.table import TableSpec

logger = logging.getLogger(__name__)

MISSING = "missing"
MISSING_SYMBOLS = TableSpec(
    "missing_symbols",
    columns(poll_id=LONG, symbol=STRING, list_id=LONG, fetched_at=TIMESTAMP),
    dated_by="fetched_at",
)
CRASHES = TableSpec(
    "ingest_crashes", columns(crashed_at=TIMESTAMP, error_type=STRING, error=STRING)
)


@contextmanager
def recording_crashes(store: Store) -> Iterator[None]:
    """Record any exception from the block in the crash table, then re-raise it."""
    try:
        yield
    except Exception as error:
        crash = {
            "crashed_at": store.now(),
            "error_type": type(error).__name__,
            "error": str(error),
        }
        try:
            crash_df = store.spark.range(0, 1, 1, 1).withColumns(
                {k: F.lit(v) for k, v in crash.items()}
            )
            store.table(CRASHES).append(crash_df)
        except Exception:
            logger.exception("the cause of this crash could not be stored")
        raise


def list_incidents(store: Store) -> DataFrame:
    """Return the kind, poll ID, list ID, detail and timestamp of every incident in the store."""
    failed_runs = store.run_log.read().where(
        F.col("poll_id").isNotNull() & (F.col("status") == FAILED)
    )
    null_ids = dict.fromkeys(("poll_id", "list_id"), F.lit(None).cast(LONG))
    sources = [
        ("failed", failed_runs, "error_message", "run_start"),
        (MISSING, store.table(MISSING_SYMBOLS).read(), "symbol", "fetched_at"),
        (
            "crash",
            store.table(CRASHES).read().withColumns(null_ids),
            "error",
            "crashed_at",
        ),
    ]
    incident_dfs = (
        df.select(F.lit(kind), "poll_id", "list_id", *cols)
        for kind, df, *cols in sources
    )
    return reduce(DataFrame.union, incident_dfs).toDF(
        "kind", "poll_id", "list_id", "detail", "noted_at"
    )
