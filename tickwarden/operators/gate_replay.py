"""Compute the baseline of every tick when each accepted tick may become the next baseline.

A window function cannot express this: each result depends on earlier results, not just earlier
rows. Non-skewed symbols are sorted and streamed through one fold each. A hot symbol is split into
chunks (the ``piece`` column) that are folded in parallel, which requires each chunk's entry state:

1. Reduce each chunk to its *landmarks*, the latest tick at every price level.
2. Fold only the landmarks, in chunk order, to predict every entry state.
3. Fold all chunks in full from their predicted entry states to get their actual exit states.
4. Where an exit state differs from the next chunk's entry state, repeat steps 2 and 3 for the
   chunks whose entry state changes. The first of those starts from a correct state, which
   guarantees termination.

The prediction only affects the number of passes, usually one. The result is exact. The state
includes the current batch, so even a single very large batch can be split across chunks.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tickwarden.functions.bands import DEFAULT_THRESHOLD, threshold_or_default
from tickwarden.functions.decimals import from_units, to_units
from tickwarden.operators import gate_fold
from tickwarden.plans.joins import broadcast_if_small
from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.skew import CHUNK_COL, find_hot_keys
from tickwarden.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    THRESHOLD,
    columns,
)
from tickwarden.sources.inputs import create_empty_df

# Ratio between adjacent price levels. The step is much smaller than a typical band width.
_LEVEL_STEP = 1.01
# A narrower band can reject the move between adjacent landmarks even though it would accept the
# intermediate ticks, so every other pass predicts with a band at least this wide.
_WIDE_BAND_BP = 300
_GATE_TYPE = from_arrow_type(gate_fold.GATE_TYPE)
_RUN_SCHEMA = from_arrow_schema(gate_fold.RUN_SCHEMA)
_VALIDATION_COLUMNS = columns(threshold_bp=INT, last_units=LONG)
_CHUNK_KEY = ["symbol", "piece"]


class GateConfig(NamedTuple):
    """Configuration for one quality gate.

    ``default`` is the threshold for symbols without their own. If ``patience`` is set, a tick
    marked ``confirmed`` bypasses the band check after that many consecutive rejections.
    """

    default: Decimal = DEFAULT_THRESHOLD
    patience: int | None = None


class GateReplay:
    """Prepare ticks for replay through the gate under one or more configurations.

    ``ticks`` must have ``batch_id``, ``pos``, ``symbol``, ``price`` and ``observed_at``. Other
    columns are passed through. The input is read more than once, so checkpoint it if it is
    expensive to compute.
    """

    def __init__(self, ticks: DataFrame):
        self._columns = ticks.columns
        self._whole = ticks.withColumns(
            {"at": F.unix_micros("observed_at"), "units": to_units(F.col("price"))}
        ).drop("observed_at", "price")
        self._cut = None
        if hot_keys := find_hot_keys(ticks, "symbol"):
            pos_bucket = F.floor(F.col("pos") / hot_keys.piece_rows)
            chunked_df = hot_keys.cut(
                self._whole.withColumn("stretch", pos_bucket), "batch_id", "stretch"
            )
            self._cut = chunked_df.withColumnRenamed(CHUNK_COL, "piece").drop("stretch")
            self._whole = hot_keys.outside(self._whole)

    def with_baselines(
        self,
        latest_prices: DataFrame,
        thresholds: DataFrame | None = None,
        gates: Sequence[GateConfig] = (GateConfig(),),
    ) -> DataFrame:
        """Add ``baselines`` to each tick: an array of ``last_price`` and ``threshold`` per gate.

        ``latest_prices`` holds each symbol's latest stored ``price`` and its ``observed_at``. All
        gates share one shuffle, one sort and one pass through Python.
        """
        with_gates = _settings(latest_prices, thresholds, gates)
        # The data is already partitioned by symbol at the join, so it is not shuffled again.
        folded_df = self._fold(with_gates(self._whole.repartition("symbol")))
        if self._cut is None:
            return folded_df
        pieces = with_gates(_collect_landmarks(self._cut))
        return folded_df.unionByName(
            self._fold(self._entered(self._prove_entries(pieces)))
        )

    def _fold(self, ticks: DataFrame) -> DataFrame:
        gate_cols = gate_fold.get_gate_columns(ticks)
        schema = columns(
            *ticks.drop(*gate_cols).schema,
            **dict.fromkeys(gate_cols, _VALIDATION_COLUMNS),
        )
        folded_df = _sort_by_arrival(ticks).mapInArrow(gate_fold.add_baselines, schema)
        basis_point = F.lit(Decimal(1) / gate_fold.BASIS_POINTS)
        baselines = [
            F.struct(
                from_units(F.col(name)["last_units"]).alias("last_price"),
                (F.col(name)["threshold_bp"] * basis_point)
                .cast(THRESHOLD)
                .alias("threshold"),
            )
            for name in gate_cols
        ]
        return folded_df.withColumns(
            {
                "price": from_units(F.col("units")),
                "observed_at": F.timestamp_micros("at"),
            }
        ).select(*self._columns, F.array(*baselines).alias("baselines"))

    def _entered(self, pieces: DataFrame) -> DataFrame:
        """Join these chunks' entry states to their ticks, preserving one chunk per partition."""
        return self._cut.join(F.broadcast(pieces.drop("proven")), _CHUNK_KEY)

    def _prove_entries(self, pieces: DataFrame) -> DataFrame:
        """Resolve each chunk's exact entry states. ``pieces`` holds each symbol's stored state."""
        pieces, runs = checkpoint(pieces), create_empty_df(
            pieces.sparkSession, _RUN_SCHEMA
        )
        for iteration in count():
            entries_df = checkpoint(
                _chain(pieces, runs, least_bp=_WIDE_BAND_BP * (iteration % 2))
            )
            unverified_df = entries_df.where(~F.col("proven"))
            if unverified_df.isEmpty():
                return entries_df
            exits_df = _sort_by_arrival(self._entered(unverified_df)).mapInArrow(
                gate_fold.find_exits, _RUN_SCHEMA
            )
            runs = checkpoint(runs.unionByName(exits_df).repartition("symbol"))


def _settings(
    latest_prices: DataFrame, thresholds: DataFrame | None, gates: Sequence[GateConfig]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds one column per gate, seeded with the symbol's stored state."""
    stored_df = latest_prices.select(
        "symbol", F.unix_micros("observed_at"), to_units(F.col("price"))
    )
    lookups = [broadcast_if_small(stored_df.toDF("symbol", "stored_at", "stored"))]
    if thresholds is not None:
        lookups.append(broadcast_if_small(thresholds.select("symbol", "threshold")))
    entry_sql = (
        f"struct(coalesce(stored_at, {gate_fold.MIN_TIMESTAMP}), stored, null, null, 0)"
    )

    def build_gate_struct(gate: GateConfig) -> Column:
        threshold = (
            F.lit(gate.default)
            if thresholds is None
            else threshold_or_default("threshold", gate.default)
        )
        threshold_bp = threshold * gate_fold.BASIS_POINTS
        return F.struct(threshold_bp, F.lit(gate.patience), F.expr(entry_sql)).cast(
            _GATE_TYPE
        )

    def add_gate_columns(df: DataFrame) -> DataFrame:
        joined_df = reduce(
            lambda left, right: left.join(right, "symbol", "left"), lookups, df
        )
        gate_cols = (
            build_gate_struct(gate).alias(f"gate_{i}") for i, gate in enumerate(gates)
        )
        return joined_df.select(*df.columns, *gate_cols)

    return add_gate_columns


def _collect_landmarks(chunked_df: DataFrame) -> DataFrame:
    """Collect each chunk's landmarks in order. The price type limits them to a few thousand."""
    level = F.floor(F.log(_LEVEL_STEP, F.col("units")))
    value_cols = [
        name for name in ("at", "units", "confirmed") if name in chunked_df.columns
    ]
    per_level_df = chunked_df.groupBy(*_CHUNK_KEY, level).agg(
        F.min("batch_id").alias("first_batch"),
        F.max_by(
            F.struct(*ARRIVAL_ORDER_COLUMNS, *value_cols),
            F.struct("at", F.bitwise_not("batch_id"), F.bitwise_not("pos")),
        ).alias("landmark"),
    )
    return per_level_df.groupBy(*_CHUNK_KEY).agg(
        F.min("first_batch").alias("first_batch"),
        F.sort_array(F.collect_list("landmark")).alias("landmarks"),
    )


def _chain(pieces: DataFrame, runs: DataFrame, least_bp: int) -> DataFrame:
    """Predict entry states per symbol. Tasks receive one summary per chunk, not the raw ticks."""
    gate_types = dict.fromkeys(gate_fold.get_gate_columns(pieces), _GATE_TYPE)
    by_symbol = pieces.groupBy("symbol").cogroup(runs.groupBy("symbol"))
    return by_symbol.applyInArrow(
        lambda chunks, chunk_runs: gate_fold.propagate_entry_states(
            chunks, chunk_runs, least_bp
        ),
        columns(symbol=STRING, piece=INT, **gate_types, proven=BOOLEAN),
    )


def _sort_by_arrival(ticks: DataFrame) -> DataFrame:
    return ticks.sortWithinPartitions("symbol", *ARRIVAL_ORDER_COLUMNS)
