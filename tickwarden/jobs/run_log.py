"""Update the run log from other collectors' start and finish events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden import schemas
from tickwarden.operators.runs import changed_runs, deduplicate_run_events
from tickwarden.sources.store import Store
from tickwarden.sources.table import Table, TableSpec

RUN_MESSAGES = TableSpec(
    "run_messages",
    schemas.RUN_EVENTS,
    upsert_key=("run_id", "kind"),
    sorted_by=("run_id",),
)


def apply_run_events(store: Store, events: DataFrame) -> DataFrame:
    """Apply events to the run log idempotently and return the rows written.

    Each run's deduplicated events are stored. A finish event therefore still closes a run whose
    start arrives in a later call, and a stale finish never overwrites a newer one. Runs created by
    the ingest jobs are never modified, even if their IDs match.
    """
    events_table = store.table(RUN_MESSAGES)
    existing_events = read_runs(events_table, events.select("run_id"))
    deduplicated = events_table.append(
        deduplicate_run_events(events.unionByName(existing_events))
    )
    existing_runs = read_runs(
        store.run_log, deduplicated.select(F.col("run_id").alias("id"))
    )
    return store.run_log.append(
        changed_runs(existing_runs.where(F.col("poll_id").isNull()), deduplicated)
    )


def read_runs(table: Table, run_ids: DataFrame) -> DataFrame:
    """Read the current rows matching the single-column ``run_ids``, without shuffling other runs.

    IDs increase over time, so the range filter also lets Parquet skip the files of old runs.
    """
    if not table.has_files:
        return table.read()
    (id_col,) = run_ids.columns
    min_id, max_id = run_ids.agg(F.min(id_col), F.max(id_col)).first()
    return table.read_matching(run_ids.distinct()).where(
        F.col(id_col).between(min_id, max_id)
    )
