"""Assertions for approximate queries, whose results may vary within a stated tolerance."""

import json
import math
import statistics
from bisect import bisect_left, bisect_right
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.brute_force import Inputs, group_by_key, parse_object_array, get_symbol
from tests.support import assert_same_rows
from tickwarden.functions.bands import STANDARD_THRESHOLDS
from tickwarden.queries.learning import ANOMALY_CUTOFF, FORECAST_CUTOFF


def is_approx_quantile(sorted_values, value, quantile, rank_error, margin=0) -> bool:
    """Return whether the rank of ``value`` is within tolerance of the quantile's exact rank."""
    min_rank = bisect_left(sorted_values, value * (1 - margin)) + 1
    max_rank = bisect_right(sorted_values, value * (1 + margin))
    target = quantile * len(sorted_values)
    tolerance = rank_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank <= target + tolerance
        and max_rank >= target - tolerance
    )


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def squared_error(groups) -> float:
    return sum(np.var(group) * len(group) for group in groups)


def min_squared_error(values) -> float:
    """Return the squared error of the optimal three-cluster split, found by brute force."""
    sorted_values = np.sort(values)
    splits = combinations(range(1, len(sorted_values)), 2)
    return min(
        (squared_error(np.split(sorted_values, indices)) for indices in splits),
        default=0.0,
    )


def bar_ranges(inputs: Inputs) -> dict:
    return {
        (bar.symbol, bar.trade_date): float(
            (bar.high_price - bar.low_price) / bar.low_price * 100
        )
        for bar in inputs.table("daily_summary")
        if bar.low_price > 0
    }


def profile_payloads(inputs: Inputs, result):
    payloads = {
        poll.poll_id: parse_object_array(poll.body) for poll in inputs.answered("all")
    }
    assert sorted(row[0] for row in result) == sorted(payloads)
    for poll_id, count, first_symbols, first_items in result:
        if payloads[poll_id] is None:
            assert (count, first_symbols, first_items) == (None, None, None)
            continue
        symbols = [get_symbol(item) for item in payloads[poll_id]]
        assert count == len(symbols)
        assert first_symbols == ",".join(
            symbol for symbol in symbols[:5] if symbol is not None
        )
        assert [item["symbol"] for item in json.loads(first_items)] == symbols[:3]


def approx_distinct_symbols(inputs: Inputs, result):
    quotes = [
        (
            period,
            truncate_to_hour(poll.fetched_at).replace(**overrides),
            get_symbol(item),
        )
        for poll, _, item in inputs.quotes()
        for period, overrides in (("hour", {}), ("day", {"hour": 0}))
        if get_symbol(item) is not None
    ]
    by_period = group_by_key(quotes, lambda quote: quote[:2])
    assert_same_rows(
        [row[:3] for row in result], [(*k, len(v)) for k, v in by_period.items()]
    )
    for period, start, _, estimate in result:
        exact_count = len(set(by_period[period, start]))
        assert estimate >= 1 and abs(estimate - exact_count) <= 0.05 * exact_count + 2


def approx_price_quantiles(inputs: Inputs, result):
    daily_prices = inputs.daily_prices()
    assert_same_rows(
        [row[:3] for row in result], [(*k, len(v)) for k, v in daily_prices.items()]
    )
    for symbol, day, _, *estimates in result:
        assert estimates == sorted(estimates)
        for value, quantile in zip(estimates, (0.05, 0.5, 0.95)):
            assert is_approx_quantile(daily_prices[symbol, day], value, quantile, 0.01)


def approx_latency_percentiles(inputs: Inputs, result):
    successful_runs = [
        run for run in inputs.table("etl_logs") if run.status == "SUCCESS"
    ]
    runs_by_hour = group_by_key(
        (run for run in successful_runs if run.api_latency_ms is not None),
        lambda run: truncate_to_hour(run.run_start),
    )
    assert_same_rows(
        [row[:2] for row in result], [(k, len(v)) for k, v in runs_by_hour.items()]
    )
    for hour, _, *estimates in result:
        latencies = sorted(run.api_latency_ms for run in runs_by_hour[hour])
        assert estimates == sorted(estimates) and estimates[-1] == latencies[-1]
        for value, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert is_approx_quantile(latencies, value, quantile, 0.001)


def calibrate_thresholds(inputs: Inputs, result):
    ticks = [
        tick
        for tick in inputs.table("primary_prices", "observed_at", "id")
        if tick.price > 0
    ]
    abs_returns = {
        symbol: sorted(
            abs(Fraction(b.price) / Fraction(a.price) - 1) for a, b in pairwise(series)
        )
        for symbol, series in group_by_key(ticks, lambda tick: tick.symbol).items()
    }
    expected = [
        (
            symbol,
            len(returns),
            limit := inputs.threshold_of(symbol),
            sum(r > limit for r in returns),
        )
        for symbol, returns in abs_returns.items()
        if returns
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for symbol, *_, suggested in result:
        assert is_approx_quantile(
            abs_returns[symbol], suggested, 0.99, 0.001, margin=1e-9
        )


def volatility_tiers(inputs: Inputs, result):
    by_symbol = group_by_key(bar_ranges(inputs).items(), lambda item: item[0][0])
    medians = {
        symbol: statistics.median(bar[1] for bar in bars)
        for symbol, bars in by_symbol.items()
    }
    assert {row[0]: row[1] for row in result} == pytest.approx(medians, rel=1e-9)
    assert_good_tiers(result)


def assert_good_tiers(result):
    tiers = group_by_key(sorted(result, key=lambda row: row[1]), lambda row: row[2])
    clusters = [[row[1] for row in tier] for tier in tiers.values()]
    assert list(tiers) == [1, 2, 3][: len({row[1] for row in result})]
    assert all(lower[-1] < higher[0] for lower, higher in pairwise(clusters))
    for _, _, tier, centroid, threshold in result:
        assert centroid == pytest.approx(statistics.fmean(clusters[tier - 1]), rel=1e-9)
        assert threshold == STANDARD_THRESHOLDS[tier - 1]
    assert squared_error(clusters) <= 1.25 * min_squared_error(
        [row[1] for row in result]
    )


def anomaly_scores(inputs: Inputs, result):
    expected = [
        (is_rejected, tick.id, tick.symbol)
        for is_rejected, table in ((False, "primary_prices"), (True, "quality_rejects"))
        for tick in inputs.table(table)
        if tick.observed_at >= ANOMALY_CUTOFF
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row[3] <= 1 for row in result)


def volatility_forecast(inputs: Inputs, result):
    ranges = bar_ranges(inputs)
    one_day = timedelta(days=1)
    expected = [
        (symbol, day)
        for symbol, day in ranges
        if day >= FORECAST_CUTOFF and (symbol, day - one_day) in ranges
    ]
    assert_same_rows([row[:2] for row in result], expected)
    for symbol, day, actual, previous, forecast in result:
        assert actual == pytest.approx(ranges[symbol, day], rel=1e-9)
        assert previous == pytest.approx(ranges[symbol, day - one_day], rel=1e-9)
        assert math.isfinite(forecast) and forecast >= 0
