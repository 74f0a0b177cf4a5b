"""Start streaming jobs that write their micro-batches to a store."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickwarden.sources.files import HadoopDirectory
from tickwarden.sources.store import Store
from tickwarden.sources.table import LOADS_PER_COMPACTION, Step


def start(
    store: Store,
    name: str,
    rows: DataFrame,
    process_batch: Callable[[DataFrame, Step], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` for each micro-batch.

    ``every`` is the trigger interval. Without it, the query processes the available input and stops.

    The checkpoint is saved in the store under the job's ``name``, so a restart resumes from it. An
    interrupted micro-batch is retried with the same rows and idempotency key, which the store's
    tables use to apply each write once. The job compacts the tables written through ``store``, so
    concurrent jobs each need their own ``Store`` instance.
    """
    checkpoint_dir = HadoopDirectory(store.spark, f"{store.root}/_streams/{name}")

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        # Epoch IDs reset with a new checkpoint, but its new query ID keeps the key unique.
        query_id = json.loads(checkpoint_dir.read("metadata"))["id"]
        process_batch(batch, Step(f"{name} {query_id}", epoch_id))
        for table in store.written_tables():
            table.compact(LOADS_PER_COMPACTION)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )
