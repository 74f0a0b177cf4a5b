"""Stateful streaming checks, where the result for a tick depends on earlier batches.

Both run the batch operator on each micro-batch, seeded from a small table of per-symbol state.
Unlike a per-key state function, this spreads a hot symbol over many tasks. Results are written
before the state is updated, so a retried micro-batch is evaluated against the same state.
Duplicate batches are skipped and out-of-order batches are quarantined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.operators.divergence import divergence_alerts, recency_struct
from tickwarden.operators.gate import replay_gate
from tickwarden.operators.keys import TICK, get_incoming_ticks
from tickwarden.plans.scratch import checkpoint
from tickwarden.schemas import (
    BOOLEAN,
    TIMESTAMP,
    INT,
    LONG,
    PERCENT,
    PRICE,
    PRIMARY,
    SECONDARY,
    STRING,
    columns,
)
from tickwarden.sources.store import Store
from tickwarden.sources.table import Step, Table, TableSpec
from tickwarden.streaming.admission import filter_new_batches
from tickwarden.streaming.runner import start

_TICK_SCHEMA = columns(
    batch_id=LONG,
    pos=INT,
    symbol=STRING,
    price=PRICE,
    observed_at=TIMESTAMP,
    source=STRING,
)
_STATE_KEY = ("symbol", "source")
QUALITY_GATE_RESULTS = TableSpec(
    "gate_verdicts",
    columns(*_TICK_SCHEMA, last_price=PRICE, accepted=BOOLEAN, reject_reason=STRING),
)
QUALITY_GATE_STATE = TableSpec("gate_state", _TICK_SCHEMA, upsert_key=_STATE_KEY)
DIVERGENCE_ALERTS = TableSpec(
    "divergence_alerts",
    columns(
        symbol=STRING,
        batch_id=LONG,
        alert=STRING,
        primary_price=PRICE,
        secondary_price=PRICE,
        diff_pct=PERCENT,
    ),
)
DIVERGENCE_STATE = TableSpec("divergence_state", _TICK_SCHEMA, upsert_key=_STATE_KEY)


def stream_gate(
    store: Store, batches: DataFrame, watchlist: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write the quality gate result for each incoming primary tick to ``gate_verdicts``."""
    results_table = store.table(QUALITY_GATE_RESULTS)
    state_table = store.table(QUALITY_GATE_STATE)

    def process_batch(batch: DataFrame, write_key: Step) -> None:
        ticks = filter_new_batches(
            store, "gate", checkpoint(get_incoming_ticks(batch, PRIMARY)), write_key
        )
        prior_state = _read_symbol_state(state_table, ticks)
        results = replay_gate(ticks, prior_state, watchlist)
        stored_results = results_table.append(
            results.withColumn("accepted", F.col("reject_reason").isNull()), write_key
        )
        _upsert_latest_ticks(state_table, prior_state, stored_results.where("accepted"))

    return start(store, "gate", batches, process_batch, every)


def stream_divergence_alerts(
    store: Store, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append to ``divergence_alerts`` whenever a symbol's feeds diverge or reconverge."""
    alerts_table = store.table(DIVERGENCE_ALERTS)
    state_table = store.table(DIVERGENCE_STATE)

    def process_batch(batch: DataFrame, write_key: Step) -> None:
        ticks = filter_new_batches(store, "divergence", batch, write_key)
        prior_state = _read_symbol_state(state_table, ticks)
        alerts = divergence_alerts(ticks.unionByName(prior_state))
        alerts_table.append(
            alerts.join(prior_state, ["symbol", "batch_id"], "left_anti"), write_key
        )
        _upsert_latest_ticks(state_table, prior_state, ticks)

    valid_ticks = batches.where(
        (F.col("price") > 0) & F.col("source").isin(PRIMARY, SECONDARY)
    )
    return start(
        store, "divergence_alerts", valid_ticks.select(*TICK), process_batch, every
    )


def _read_symbol_state(state_table: Table, ticks: DataFrame) -> DataFrame:
    return state_table.read_matching(ticks.select("symbol").distinct())


def _upsert_latest_ticks(
    state_table: Table, prior_state: DataFrame, ticks: DataFrame
) -> None:
    """Idempotently upsert the ticks that are now the latest for their symbol and feed."""
    candidates = prior_state.unionByName(
        ticks.select(*TICK, F.lit(True).alias("is_new")), True
    )
    latest_ticks = candidates.groupBy(*_STATE_KEY).agg(
        F.max_by(F.struct("*"), recency_struct()).alias("tick")
    )
    state_table.append(latest_ticks.select("tick.*").where("is_new"))
