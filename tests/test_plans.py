"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest

from tests.support import executed_plan, settings
from tickwarden.plans import parallel
from tickwarden.queries.catalog import QUERIES


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: executed_plan(QUERIES[name](spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("hourly_volatility", "observed_at"),
        ("rejects_today", "created_at"),
        ("run_health", "run_start"),
    ],
)
def test_time_filters_are_pushed_down(plan_of, name, column):
    assert re.search(rf"PushedFilters: \[[^\]]*GreaterThan\({column}", plan_of(name))


def test_report_periods_use_one_filtered_scan_per_table(plan_of):
    scans = re.findall("FileScan.*", plan_of("filter_time"))
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(observed_at" in scan for scan in scans
    )


def test_read_days_pushes_down_both_bounds_to_adopted_files(spark, store, data_root):
    store.primary.adopt(data_root / "sf0.001" / "primary_prices.parquet")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            store.primary.read_days([date(2025, 10, 25), date(2025, 10, 27)])
        )
    assert (
        "GreaterThanOrEqual(observed_at" in plan
        and "LessThanOrEqual(observed_at" in plan
    )


@pytest.mark.parametrize(
    ("name", "moves_bodies"),
    [
        ("approx_distinct_symbols", False),
        ("unwatched_symbols", False),
        ("decode_price_map", True),
    ],
)
def test_body_is_not_a_shuffle_key_on_large_input(
    plan_of, monkeypatch, name, moves_bodies
):
    monkeypatch.setattr(parallel, "_LEAST_SPLIT_BYTES", 0)
    plan = plan_of(name)
    assert not re.search("Exchange.*body|REPARTITION", plan)
    assert bool(re.search("Aggregate.*body", plan)) == moves_bodies


def test_threshold_sweep_uses_single_arrow_pass(plan_of):
    assert plan_of("threshold_sweep").count("MapInArrow") == 1


def test_daily_bars_prune_columns_and_avoid_sort(plan_of):
    plan = plan_of("daily_ohlc")
    assert "created_at" not in plan and "Sort" not in plan


def test_daily_ranking_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("most_volatile_symbols"))


@pytest.mark.parametrize(
    "name", ["decode_ticker_array", "missing_symbols", "profile_payloads"]
)
def test_each_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "classify_polls",
        "validate_prices",
        "divergence_episodes",
        "confirm_rejects",
        "recent_summary",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(plan_of, name):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )
