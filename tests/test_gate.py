"""Tests for the quality gate's thresholds, baseline state and parallel execution."""

import random
from decimal import Decimal
from unittest.mock import Mock

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import PriceTable, Record
from tests.support import (
    CLUSTER_LIKE_CONF,
    make_df,
    at_minute,
    rows,
    settings,
    ticks,
    watchlist,
)
from tickwarden import schemas
from tickwarden.functions.bands import DROP, NON_POSITIVE, SPIKE
from tickwarden.operators import gate, gate_replay, keys, recovery
from tickwarden.operators.feeds import latest_prices
from tickwarden.operators.gate_fold import MIN_TIMESTAMP, SymbolGate


def replay(spark, specs, stored=(), threshold="0.15"):
    history_df = ticks(spark, *stored)
    watchlist_df = watchlist(spark, "AAA").withColumn(
        "threshold", F.lit(Decimal(threshold))
    )
    validated_df = gate.replay_gate(
        ticks(spark, *specs), latest_prices(history_df), watchlist_df
    )
    return keys.with_outcome(validated_df, history_df).orderBy(
        *schemas.ARRIVAL_ORDER_COLUMNS
    )


def reference_baselines(specs, threshold="0.15"):
    records = [
        Record(
            batch_id=batch_id,
            symbol="AAA",
            observed_at=at_minute(minute),
            price=Decimal(str(price)),
        )
        for batch_id, minute, price in specs
    ]
    return [
        result.last
        for result in PriceTable().replay(records, lambda _: Decimal(threshold))
    ]


def test_threshold_bounds_are_inclusive(spark):
    cases = [
        (None, "100", None, None),
        (None, "0", NON_POSITIVE, None),
        ("100", "-1", NON_POSITIVE, None),
        ("100", "85", None, 85),
        ("100", "84.99999999", DROP, 85),
        ("100", "115", None, 85),
        ("100", "115.00000001", SPIKE, 85),
        ("0", "1", SPIKE, 0),
        ("-100", "1", SPIKE, -85),
    ]
    schema = schemas.columns(
        last_price=schemas.PRICE, price=schemas.PRICE, threshold=schemas.THRESHOLD
    )
    records = [
        dict(
            last_price=last_price and Decimal(last_price),
            price=Decimal(price),
            threshold=Decimal("0.15"),
        )
        for last_price, price, *_ in cases
    ]
    validated_df = gate.with_validation_result(make_df(spark, schema, records))
    assert rows(validated_df, "reject_reason", "expected_min") == [
        case[2:] for case in cases
    ]


def test_baseline_is_last_accepted_price(spark):
    prices = [100, 130, 101, 116.15, 140, 141, 0, 115]
    routed_df = replay(spark, [(i, i, price) for i, price in enumerate(prices)])
    assert rows(routed_df, "last_price", "reject_reason") == [
        (None, None),
        (100, SPIKE),
        (100, None),
        (101, None),
        (Decimal("116.15"), SPIKE),
        (Decimal("116.15"), SPIKE),
        (Decimal("116.15"), NON_POSITIVE),
        (Decimal("116.15"), None),
    ]


def test_duplicate_and_late_ticks_do_not_update_baseline(spark):
    incoming = [
        (1, 0, 101),
        (2, 0, 200),
        (3, -60, 110),
        (4, 1, 111),
        (4, 1, 89),
        (5, 2, 100),
    ]
    assert rows(
        replay(spark, incoming, stored=[(0, 0, 100)]), "last_price", "outcome"
    ) == [
        (100, "skipped"),
        (100, "rejected"),
        (100, "inserted"),
        (100, "inserted"),
        (100, "skipped"),
        (111, "inserted"),
    ]


@hypothesis.settings(deadline=None, database=None, max_examples=500)
@hypothesis.given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(0, 9), st.integers(-2, 40)),
        max_size=30,
    ),
    st.integers(0, 30),
)
def test_fold_matches_sequential_reference_for_any_input_split(specs, split_index):
    specs.sort(key=lambda spec: spec[0])
    symbol_gate = SymbolGate(1500, (MIN_TIMESTAMP, None))
    assert symbol_gate.feed(specs[:split_index]) + symbol_gate.feed(
        specs[split_index:]
    ) == reference_baselines(specs)


# Maps each series name to (threshold, function returning the n-th tick's minute and price).
SERIES = {
    "steady": ("0.15", lambda n, rng: (n, 100 + rng.randint(-3, 3))),
    "locked out for good": ("0.15", lambda n, rng: (n, 100 if n < 50 else 300)),
    "frozen by a future tick": ("0.15", lambda n, rng: (3000 if n == 9 else n, 100)),
    "two separate levels": (
        "0.15",
        lambda n, rng: (n, rng.choice([100, 101, 200, 201])),
    ),
    "drifting in a narrow band": ("0.0005", lambda n, rng: (n, 10_000 + n)),
    "chaotic": ("0.15", lambda n, rng: (n + rng.randint(-9, 9), rng.randint(20, 400))),
}
MAX_PASSES = {"drifting in a narrow band": 2, "chaotic": 7}


@pytest.mark.parametrize("shape", SERIES)
def test_chunked_replay_of_hot_symbol_matches_sequential_result(
    spark, monkeypatch, shape
):
    (threshold, make_tick), rng = SERIES[shape], random.Random(3)
    specs = [(i // 2, *make_tick(i, rng)) for i in range(4000)]
    chain_spy = Mock(wraps=gate_replay._chain)
    monkeypatch.setattr(gate_replay, "_chain", chain_spy)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    with settings(spark, CLUSTER_LIKE_CONF | small_batch_conf):
        actual = rows(replay(spark, specs, threshold=threshold), "last_price")
    assert [row[0] for row in actual] == reference_baselines(specs, threshold)
    verification_passes = chain_spy.call_count - 1
    assert 1 <= verification_passes <= MAX_PASSES.get(shape, 1)


def test_skewed_batch_is_split_across_partitions_with_same_results(spark):
    rng = random.Random(4)
    batch_ids = [*range(50), *[50] * 3800, *range(51, 200)]
    specs = [
        (batch_id, rng.randrange(n + 1), rng.randint(70, 130))
        for n, batch_id in enumerate(batch_ids)
    ]
    with settings(spark, CLUSTER_LIKE_CONF):
        validated_df = gate.replay_gate(
            ticks(spark, *specs), latest_prices(ticks(spark)), watchlist(spark)
        )
        partition_sizes = rows(
            validated_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        actual = rows(
            validated_df.orderBy(*schemas.ARRIVAL_ORDER_COLUMNS), "last_price"
        )
    assert [row[0] for row in actual] == reference_baselines(specs)
    assert max(partition_sizes)[0] < 500


@pytest.mark.parametrize("changes", [{}, CLUSTER_LIKE_CONF], ids=["whole", "in pieces"])
def test_recovery_rejects_two_ticks_after_confirmed_jump_and_all_after_unconfirmed(
    spark, changes
):
    prices = [100] * 300 + [200] * 300 + [100] * 300 + [400] * 100
    primary_df = ticks(
        spark, *((2 * n + 1, n, price) for n, price in enumerate(prices))
    )
    secondary_specs = ((2 * n, n, price) for n, price in enumerate(prices[:900]))
    batches_df = primary_df.unionByName(
        ticks(spark, *secondary_specs, source="secondary")
    )
    with settings(spark, changes):
        actual = rows(
            recovery.recover_lockouts(
                batches_df, ticks(spark), ticks(spark), watchlist(spark)
            )
        )
    assert actual == [("AAA", 896, 0, 104, 2, 298, 2, 100)]
