"""Filter out duplicate and out-of-order batches for order-dependent jobs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.plans.joins import lookup_join
from tickwarden.schemas import BOOLEAN, LONG, columns
from tickwarden.sources.store import Store
from tickwarden.sources.table import Step, TableSpec

logger = logging.getLogger(__name__)

_BATCH_LOG_SCHEMA = columns(batch_id=LONG, is_late=BOOLEAN)


def filter_new_batches(
    store: Store, job_name: str, ticks: DataFrame, write_key: Step
) -> DataFrame:
    """Return the ticks from batches newer than any the job has already processed.

    The table ``<job_name>_batches`` logs every batch seen, so duplicates are skipped. An unseen
    batch older than the latest one can no longer be processed in order: its ticks are quarantined
    in ``<job_name>_late_ticks`` and a warning is logged. A retry with the same ``write_key``
    returns the same ticks as the first attempt.
    """
    batch_log = store.table(
        TableSpec(f"{job_name}_batches", _BATCH_LOG_SCHEMA, sorted_by=("batch_id",))
    )
    batch_id = F.col("batch_id")
    is_late = F.col("is_late")
    incoming_batches = ticks.select(batch_id, F.lit(False).alias("is_late")).distinct()
    seen_batches = max_seen_id = None
    if batch_log.has_files:
        # In the usual case this lower bound lets Parquet skip the entire batch log.
        seen_batches = batch_log.read().where(
            batch_id >= ticks.agg(F.min(batch_id)).first()[0]
        )
        max_seen_id = seen_batches.agg(F.max(batch_id)).first()[0]
    if max_seen_id is None:
        batch_log.append(incoming_batches, write_key)
        return ticks

    unseen_batches = incoming_batches.join(seen_batches, "batch_id", "left_anti")
    logged_batches = batch_log.append(
        unseen_batches.withColumn("is_late", batch_id < max_seen_id), write_key
    )
    min_new_id, late_count = logged_batches.agg(
        F.min(F.when(~is_late, batch_id)), F.count_if(is_late)
    ).first()
    if late_count:
        late_table = store.table(TableSpec(f"{job_name}_late_ticks", ticks.schema))
        late_ids = logged_batches.where(is_late).select(batch_id)
        late_table.append(
            lookup_join(ticks, late_ids, "batch_id", "left_semi"), write_key
        )
        logger.warning(
            "%d batches came after later ones; see table %s",
            late_count,
            late_table.spec.name,
        )
    return ticks.where(batch_id >= min_new_id)
