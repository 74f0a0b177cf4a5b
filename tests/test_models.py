"""Tests for held-out model accuracy, data leakage and statistics on edge-case distributions."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import CLUSTER_LIKE_CONF, T0, make_df, rows, settings
from tests.tolerances import assert_good_tiers, is_approx_quantile
from tickwarden import schemas
from tickwarden.functions.decimals import from_units
from tickwarden.models import anomaly, forecast, thresholds
from tickwarden.operators import robust
from tickwarden.queries.learning import ANOMALY_CUTOFF, FORECAST_CUTOFF
from tickwarden.queries.snapshot import Snapshot


@pytest.fixture
def data(spark, data_root):
    return Snapshot(spark, str(data_root / "sf0.01"))


def test_held_out_rejects_score_above_accepted_ticks_without_leakage(data):
    prices_df = data["primary_prices"]
    rejects_df = data["quality_rejects"]
    scored = rows(
        anomaly.score_anomalies(prices_df, rejects_df, ANOMALY_CUTOFF),
        "rejected",
        "score",
    )
    accepted = sorted(score for rejected, score in scored if not rejected)
    rank_sums = (
        bisect_left(accepted, score) + bisect_right(accepted, score)
        for rejected, score in scored
        if rejected
    )
    assert fmean(rank_sums) / (2 * len(accepted)) >= 0.95

    train_rejects_df = rejects_df.where(F.col("observed_at") < ANOMALY_CUTOFF)
    rescored = rows(
        anomaly.score_anomalies(prices_df, train_rejects_df, ANOMALY_CUTOFF), "score"
    )
    assert sorted(row[0] for row in rescored) == accepted


def test_forecast_beats_naive_baseline_without_lookahead(data):
    bars_df = data["daily_summary"]
    change_date = FORECAST_CUTOFF + timedelta(days=2)
    result = rows(forecast.forecast_volatility(bars_df, FORECAST_CUTOFF))
    model_error = fmean(abs(actual - predicted) for *_, actual, _, predicted in result)
    naive_error = fmean(abs(actual - previous) for *_, actual, previous, _ in result)
    assert model_error < naive_error

    high = F.col("high_price")
    perturbed_high = F.when(F.col("trade_date") >= change_date, high * 2).otherwise(
        high
    )
    perturbed_df = bars_df.withColumn("high_price", perturbed_high)
    perturbed_result = rows(forecast.forecast_volatility(perturbed_df, FORECAST_CUTOFF))
    before, after = (
        {
            (symbol, day): predicted
            for symbol, day, *_, predicted in run
            if day <= change_date
        }
        for run in (result, perturbed_result)
    )
    assert before == after


@pytest.mark.parametrize("training_rows", [0, 1, 2, 29, 30])
def test_forecast_handles_small_training_sets(spark, caplog, training_rows):
    """Every symbol's range jumps from 1% to 9%, which only a fitted model can predict."""
    start_dates = [FORECAST_CUTOFF - timedelta(days=2)] * training_rows + [
        FORECAST_CUTOFF
    ]
    bars = [
        {"symbol": str(i), "trade_date": start + timedelta(days=day)}
        | {"low_price": Decimal(100), "high_price": Decimal(high)}
        for i, start in enumerate(start_dates)
        for day, high in enumerate([101, 109])
    ]
    forecast_df = forecast.forecast_volatility(
        make_df(spark, schemas.DAILY_SUMMARY, bars), FORECAST_CUTOFF
    )
    assert rows(forecast_df, "forecast_pct") == [
        (pytest.approx(9 if training_rows else 1, rel=1e-3),)
    ]
    assert ("no bar to train on" in caplog.text) == (training_rows == 0)


RANGES = {
    "one value": [5] * 4,
    "two values": [5, 5, 7],
    "a far outlier": [*range(1, 40), 10**9],
    "a tight group far from the rest": [
        0,
        *(10**6 + Decimal(n).scaleb(-6) for n in range(30)),
    ],
    "heavy tail": [round(1.4**n, 4) for n in range(60)],
}


@pytest.mark.parametrize("shape", RANGES)
def test_volatility_tiers_approximate_optimal_clustering(spark, shape):
    bars = [
        {
            "symbol": str(i),
            "trade_date": date(2025, 11, 1),
            "low_price": Decimal(100),
            "high_price": 100 + Decimal(str(spread)),
        }
        for i, spread in enumerate(RANGES[shape])
    ]
    assert_good_tiers(
        rows(thresholds.volatility_tiers(make_df(spark, schemas.DAILY_SUMMARY, bars)))
    )


def make_single_day_ticks(spark, units):
    prices_df = make_df(
        spark, schemas.columns(units=schemas.LONG), [{"units": n} for n in units]
    )
    return prices_df.select(
        F.lit("AAA").alias("symbol"),
        F.lit(T0).alias("observed_at"),
        from_units(F.col("units")).alias("price"),
    )


def test_high_volume_quantiles_are_observed_prices_beyond_double_precision(spark):
    ticks_df = make_single_day_ticks(spark, range(10**18 - 50_000, 10**18))
    prices = sorted(row[0] for row in rows(ticks_df, "price"))
    (quantiles,) = rows(robust.approx_price_quantiles(ticks_df), "p05", "p50", "p95")
    assert all(
        is_approx_quantile(prices, value, p, 0.01)
        for value, p in zip(quantiles, (0.05, 0.5, 0.95))
    )


def test_clipped_bars_for_skewed_day_match_single_task_result(spark):
    rng = random.Random(5)
    units = [9 * 10**17 + int(rng.paretovariate(1.5) * 100) for _ in range(3000)]
    ticks_df = make_single_day_ticks(spark, [1, *units])
    single_task_result = rows(robust.build_clipped_daily_bars(ticks_df))
    with settings(spark, CLUSTER_LIKE_CONF):
        assert rows(robust.build_clipped_daily_bars(ticks_df)) == single_task_result
    assert single_task_result[0][4] > 5
