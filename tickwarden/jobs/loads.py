"""Load decoded ticks using the supported key conflict policies."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.jobs.baselines import get_current_baselines
from tickwarden.operators import gate, keys
from tickwarden.operators.conform import enforce_label_lengths
from tickwarden.plans.footprint import Footprint
from tickwarden.plans.parallel import run_concurrently
from tickwarden.plans.scratch import checkpoint
from tickwarden.schemas import ARRIVAL_ORDER_COLUMNS, INSERTED, TICK_KEY
from tickwarden.sources.store import Store
from tickwarden.sources.table import Step, Table


@dataclass(frozen=True)
class LoadCounts:
    """Tick counts for a load, by outcome."""

    processed: int
    inserted: int
    skipped: int
    rejected: int = 0


class LoadAborted(Exception):
    """Raised when a strict load writes nothing due to key conflicts, listed in ``conflicts``."""

    def __init__(self, table: str, conflicts: DataFrame):
        super().__init__(
            f"load into {table} aborted: keys are stored already or offered twice"
        )
        self.conflicts = conflicts


def with_insert_timestamp(df: DataFrame, now: datetime) -> DataFrame:
    """Add the insert timestamp as ``created_at``."""
    return df.withColumn("created_at", F.lit(now))


def read_conflict_candidates(table: Table, ticks: DataFrame) -> DataFrame:
    """Read existing ticks that could conflict with ``ticks``, scanning only the relevant pages."""
    if not table.has_files:
        return table.read()
    footprint = Footprint.of(ticks)
    return footprint.narrow(table.read_days(footprint.days))


def append_new_ticks(
    table: Table,
    ticks: DataFrame,
    idempotency_key: Step | None = None,
    key_cols: Sequence[str] = TICK_KEY,
) -> DataFrame:
    """Append the first tick for each key not already in the table, and return the inserted rows."""
    new_ticks = keys.select_new_ticks(
        ticks, read_conflict_candidates(table, ticks), key_cols
    )
    return table.append(with_insert_timestamp(new_ticks, table.now()), idempotency_key)


def insert_ignore(
    table: Table, ticks: DataFrame, check_labels: bool = False
) -> LoadCounts:
    """Load ticks, skipping existing keys. The first write wins, so the load is idempotent.

    With ``check_labels``, an over-length symbol or source fails the load before any write.
    """
    ticks = checkpoint(enforce_label_lengths(ticks) if check_labels else ticks)
    inserted_count = append_new_ticks(table, ticks).count()
    input_count = ticks.count()
    return LoadCounts(input_count, inserted_count, input_count - inserted_count)


def insert_strict(
    table: Table, ticks: DataFrame, check_labels: bool = False
) -> LoadCounts:
    """Load all ticks, or raise :class:`LoadAborted` on a key conflict and load none.

    ``check_labels`` behaves as in :func:`insert_ignore`.
    """
    ticks = checkpoint(enforce_label_lengths(ticks) if check_labels else ticks)
    conflicts = checkpoint(
        keys.find_key_conflicts(ticks, read_conflict_candidates(table, ticks))
    )
    if not conflicts.isEmpty():
        raise LoadAborted(table.spec.name, conflicts)
    inserted_count = table.append(with_insert_timestamp(ticks, table.now())).count()
    return LoadCounts(inserted_count, inserted_count, 0)


def write_rejects(table: Table, validated: DataFrame) -> DataFrame:
    """Append rejected ticks that are not already recorded, and return the inserted rows."""
    rejects = gate.build_reject_records(validated)
    new_rejects = rejects.join(
        read_conflict_candidates(table, rejects),
        [*ARRIVAL_ORDER_COLUMNS, *TICK_KEY],
        "left_anti",
    )
    return table.append(with_insert_timestamp(new_rejects, table.now()))


def route_ticks(
    store: Store, ticks: DataFrame, watchlist: DataFrame
) -> tuple[DataFrame, LoadCounts]:
    """Load primary ticks through the quality gate as one run, and return outcomes and counts.

    Rejects are written first. They do not affect validation, so retrying a run that fails between
    the two writes produces the same outcomes.
    """
    validated = checkpoint(
        gate.validate_prices(ticks, get_current_baselines(store, ticks), watchlist)
    )
    routed, _ = run_concurrently(
        store.spark,
        lambda: checkpoint(
            keys.with_outcome(
                validated, read_conflict_candidates(store.primary, validated)
            )
        ),
        lambda: write_rejects(store.rejects, validated),
    )
    store.primary.append(
        with_insert_timestamp(routed.where(F.col("outcome") == INSERTED), store.now())
    )
    return routed, LoadCounts(*gate.count_run_outcomes(routed).first())
