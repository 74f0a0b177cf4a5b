"""Sequential, stateful step of the quality gate, run on executors over Arrow batches.

Prices are integer units and timestamps are microseconds, so every comparison is exact. Several
gates can be evaluated per symbol in one pass; their settings and entry states are in the columns
``gate_0``, ``gate_1`` and so on. This module is pickled by value for the workers and must not
import the rest of the package.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASIS_POINTS = 10_000
MIN_TIMESTAMP = -(2**63)


class GateState(NamedTuple):
    """State that a gate carries from one tick to the next."""

    # Timestamp and price of the latest accepted tick.
    at: int
    units: int | None
    # The current batch and the baseline price it is validated against.
    batch: int | None = None
    baseline: int | None = None
    # Consecutive rejections, capped at ``patience``. Only tracked by RecoveringGate.
    refused: int = 0


STATE_TYPE = pa.struct(dict.fromkeys(GateState._fields, pa.int64()))
GATE_TYPE = pa.struct(
    {"threshold_bp": pa.int32(), "patience": pa.int32(), "entry": STATE_TYPE}
)
RUN_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "piece": pa.int32(),
        "gate": pa.string(),
        "entry": STATE_TYPE,
        "exit": STATE_TYPE,
    }
)


class SymbolGate:
    """Stateful validator that processes one symbol's ticks in arrival order."""

    TICK = ("batch_id", "at", "units")

    def __init__(self, threshold_bp: int, state: GateState):
        self.threshold_bp = threshold_bp
        self.entry = self.state = GateState(*state)

    def feed(self, ticks: Iterable[tuple]) -> list[int | None]:
        """Process tuples of ``TICK`` fields and return the baseline used to validate each.

        The baseline is fixed within a batch. A tick that is not newer than the latest accepted
        one is late or has a duplicate key, so it never becomes the baseline.
        """
        latest_at, latest_price, current_batch, baseline, _ = self.state
        baselines = []
        for batch_id, observed_at, price in ticks:
            if batch_id != current_batch:
                current_batch, baseline = batch_id, latest_price
            baselines.append(baseline)
            if (
                observed_at > latest_at
                and price > 0
                and (
                    baseline is None
                    or abs(price - baseline) * BASIS_POINTS
                    <= baseline * self.threshold_bp
                )
            ):
                latest_at, latest_price = observed_at, price
        self.state = GateState(latest_at, latest_price, current_batch, baseline)
        return baselines


class RecoveringGate(SymbolGate):
    """Gate that ends a lockout by accepting a confirmed tick outside the band.

    The override applies after ``patience`` consecutive rejections, and only to a tick newer than
    all accepted ones. That tick's baseline is reported as None.
    """

    TICK = (*SymbolGate.TICK, "confirmed")

    def __init__(self, threshold_bp: int, state: GateState, patience: int):
        super().__init__(threshold_bp, state)
        self.patience = patience

    def feed(self, ticks: Iterable[tuple]) -> list[int | None]:
        latest_at, latest_price, current_batch, baseline, rejections = self.state
        baselines = []
        for batch_id, observed_at, price, confirmed in ticks:
            if batch_id != current_batch:
                current_batch, baseline = batch_id, latest_price
            in_band = (
                baseline is None
                or abs(price - baseline) * BASIS_POINTS <= baseline * self.threshold_bp
            )
            is_override = (
                confirmed
                and not in_band
                and rejections >= self.patience
                and observed_at > latest_at
            )
            is_accepted = price > 0 and (in_band or is_override)
            baselines.append(None if is_override else baseline)
            rejections = 0 if is_accepted else min(rejections + 1, self.patience)
            if is_accepted and observed_at > latest_at:
                latest_at, latest_price = observed_at, price
        self.state = GateState(
            latest_at, latest_price, current_batch, baseline, rejections
        )
        return baselines


def get_gate_columns(table) -> list[str]:
    """Return the gate column names of an Arrow table or a DataFrame."""
    return [name for name in table.schema.names if name.startswith("gate_")]


def add_baselines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each gate column in a sorted partition with ``threshold_bp`` and ``last_units``."""
    for batch, groups in _fold(batches):
        for name in get_gate_columns(batch):
            baselines = [
                units for *_, gate_baselines in groups for units in gate_baselines[name]
            ]
            fields = [
                batch[name].field("threshold_bp"),
                pa.array(baselines, pa.int64()),
            ]
            baseline_struct = pa.StructArray.from_arrays(
                fields, ["threshold_bp", "last_units"]
            )
            batch = batch.drop_columns(name).append_column(name, baseline_struct)
        yield batch


def find_exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``entry`` and ``exit`` states of each symbol's gates in a sorted chunk."""
    gates = {
        (first_row["symbol"], first_row["piece"], name): gate
        for _, groups in _fold(batches)
        for first_row, symbol_gates, _ in groups
        for name, gate in symbol_gates.items()
    }
    runs = [(*key, gate.entry, gate.state) for key, gate in gates.items()]
    yield pa.RecordBatch.from_struct_array(pa.array(runs, pa.struct(RUN_SCHEMA)))


def propagate_entry_states(
    chunks: pa.Table, runs: pa.Table, min_band_bp: int
) -> pa.Table:
    """Predict each gate's ``entry`` state for one symbol's chunks, starting from its stored state.

    A chunk is ``proven`` if ``runs`` has results for the same entry states, making its exit states
    exact. Otherwise the exit state is estimated from its landmarks (the latest tick per price
    level), with a band of at least ``min_band_bp``. If that estimate matches the estimate for a
    previous run, the two have probably converged, so that run's exit state is reused.
    """
    exit_states = defaultdict(dict)
    for run in runs.to_pylist():
        exit_states[run["gate"], run["piece"]][GateState(**run["entry"])] = GateState(
            **run["exit"]
        )
    chunks = chunks.sort_by("piece")
    starts = chunks.select(["piece", "first_batch"]).to_pylist()
    result = chunks.select(["symbol", "piece"])
    verified = [True] * len(chunks)
    for name in get_gate_columns(chunks):
        gate = chunks[name][0].as_py()
        state, entries = GateState(**gate["entry"]), []
        for index, (start, landmarks) in enumerate(zip(starts, chunks["landmarks"])):
            if state.batch != start["first_batch"]:
                state = state._replace(batch=None, baseline=None)
            known_exits = exit_states[name, start["piece"]]
            entries.append(gate | {"entry": state._asdict()})
            verified[index] &= state in known_exits
            state = known_exits.get(state) or _predict_exit_state(
                landmarks.as_py(), gate, min_band_bp, state, known_exits
            )
        result = result.append_column(name, pa.array(entries, GATE_TYPE))
    return result.append_column("proven", pa.array(verified))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield each batch with ``(first row, gates, baselines)`` per contiguous symbol group."""
    symbol = gates = None
    for batch in batches:
        tick_cols = (name for name in RecoveringGate.TICK if name in batch.schema.names)
        ticks = {
            name: batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in tick_cols
        }
        ends = pc.run_end_encode(batch["symbol"]).run_ends.to_pylist()
        starts = [0, *ends][:-1]
        first_rows = batch.take(pa.array(starts, pa.int64())).to_pylist()
        gate_cols, groups = get_gate_columns(batch), []
        for row, start, end in zip(first_rows, starts, ends):
            if row["symbol"] != symbol:
                symbol, gates = row["symbol"], {
                    name: _create_gate(**row[name]) for name in gate_cols
                }
            baselines = {
                name: gate.feed(
                    zip(*(ticks[column][start:end] for column in gate.TICK))
                )
                for name, gate in gates.items()
            }
            groups.append((row, gates, baselines))
        yield batch, groups


def _predict_exit_state(
    landmarks: list[dict],
    gate: dict,
    min_band_bp: int,
    entry: GateState,
    known_exits: dict,
) -> GateState:
    # Landmarks omit most rejected ticks, so a recovering gate cannot count them and uses patience 0.
    band_bp = max(gate["threshold_bp"], min_band_bp)
    patience = gate["patience"] and 0

    def estimate_exit(start: GateState) -> GateState:
        approx_gate = _create_gate(band_bp, patience, start._asdict())
        approx_gate.feed(
            tuple(tick[name] for name in approx_gate.TICK) for tick in landmarks
        )
        return approx_gate.state

    estimate = estimate_exit(entry)
    for start, end in known_exits.items():
        if (run_estimate := estimate_exit(start))[:2] == estimate[:2]:
            return (
                end
                if run_estimate.baseline == estimate.baseline
                else end._replace(baseline=estimate.baseline)
            )
    return estimate


def _create_gate(threshold_bp: int, patience: int | None, entry: dict) -> SymbolGate:
    if patience is None:
        return SymbolGate(threshold_bp, GateState(**entry))
    return RecoveringGate(threshold_bp, GateState(**entry), patience)
