"""Suggest quality gate thresholds from historical price moves."""

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.bands import STANDARD_THRESHOLDS
from tickwarden.operators.bars import compute_range_pct
from tickwarden.operators.watchlist import attach_threshold
from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.series import Series
from tickwarden.schemas import THRESHOLD

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
_NEW_EDGES_PER_PASS = 512
# When the within-bin sum of squared errors (SSE) is at most this fraction of a clustering's total
# SSE, that total is within 7% of the optimum.
_BINNING_ERROR_TOLERANCE = 0.001


def calibrate_thresholds(
    prices: DataFrame, watchlist: DataFrame, quantile: float = 0.99
) -> DataFrame:
    """Count threshold breaches per symbol and suggest the ``quantile`` of its tick-to-tick moves."""
    positive_prices = prices.where(F.col("price") > 0).select(
        "symbol", "observed_at", "price"
    )
    price_pairs = (
        Series.of(positive_prices, "symbol", "observed_at")
        .with_previous("previous", F.col("price"))
        .to_frame()
        .where(F.col("previous").isNotNull())
    )
    abs_change = F.abs(F.col("price") - F.col("previous"))
    rel_change = abs_change.cast("double") / F.col("previous").cast("double")
    return (
        attach_threshold(price_pairs, watchlist)
        .groupBy("symbol", "threshold")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(abs_change > F.col("previous") * F.col("threshold")).alias(
                "moves_beyond"
            ),
            F.percentile_approx(rel_change, quantile, _PERCENTILE_ACCURACY).alias(
                "suggested_threshold"
            ),
        )
        .select("symbol", "moves", "threshold", "moves_beyond", "suggested_threshold")
    )


def volatility_tiers(bars: DataFrame) -> DataFrame:
    """Cluster symbols by their median daily range into three tiers, one per standard threshold.

    This is one-dimensional k-means, where clusters are intervals. Lloyd's algorithm can converge to
    a poor local optimum, so Spark builds a histogram and every three-way split of it is evaluated.
    """
    median_range = F.col("typical_range_pct")
    symbols = checkpoint(
        compute_range_pct(bars)
        .groupBy("symbol")
        .agg(F.median("range_pct").alias("typical_range_pct"))
    )
    tiers = _fit_tiers(symbols.select(median_range.alias("value")))
    tier = sum(
        ((median_range >= lower_bound).cast("int") for lower_bound, _ in tiers),
        F.lit(0),
    )
    centroids = F.array(*(F.lit(centroid) for _, centroid in tiers)).cast(
        "array<double>"
    )
    return symbols.withColumns(
        {
            "tier": tier,
            "centre": F.get(centroids, tier - 1),
            "threshold": F.get(F.lit(list(STANDARD_THRESHOLDS)), tier - 1).cast(
                THRESHOLD
            ),
        }
    )


def _fit_tiers(df: DataFrame) -> list[tuple[float, float]]:
    """Return each tier's minimum and mean, refining bins until their SSE is within tolerance."""
    edges: set[float] = set()
    while True:
        counts, means, bin_sse, lows, highs = _compute_histogram(df, edges)
        starts, between_sse = _find_best_splits(counts, means)
        within_sse = bin_sse.sum()
        if within_sse <= _BINNING_ERROR_TOLERANCE * (between_sse + within_sse):
            return [
                (
                    float(lows[start]),
                    float(np.average(means[start:end], weights=counts[start:end])),
                )
                for start, end in zip(starts, [*starts[1:], None])
            ]
        for low, high, sse in zip(lows, highs, bin_sse):
            n_sub_bins = max(
                int(_NEW_EDGES_PER_PASS * sse / within_sse), 2 * (sse == bin_sse.max())
            )
            edges.update(np.linspace(low, high, n_sub_bins + 1)[1:].tolist())


def _compute_histogram(df: DataFrame, edges: set[float]) -> np.ndarray:
    """Return the count, mean, SSE, minimum and maximum of each non-empty bin, in bin order."""
    splits = [-np.inf, *sorted(edges or {0.0}), np.inf]
    bin_stats = (
        Bucketizer(splits=splits, inputCol="value", outputCol="bin")
        .transform(df)
        .groupBy("bin")
        .agg(
            F.count("*"),
            F.avg("value"),
            F.when(
                F.min("value") < F.max("value"), F.var_pop("value") * F.count("*")
            ).otherwise(0),
            F.min("value"),
            F.max("value"),
        )
    )
    return (
        np.array([row[1:] for row in sorted(bin_stats.collect())], dtype=float)
        .reshape(-1, 5)
        .T
    )


def _find_best_splits(counts: np.ndarray, means: np.ndarray) -> tuple[list[int], float]:
    """Find the optimal three-way split. Return each tier's first bin and the between-bin SSE."""
    n_bins = len(counts)
    if n_bins <= len(STANDARD_THRESHOLDS):
        return list(range(n_bins)), 0.0

    def compute_prefix_sse(span: slice) -> np.ndarray:
        """Return the SSE of every candidate tier that starts at the first bin of ``span``."""
        weights = counts[span]
        offsets = means[span] - means[span][0]
        first_moment = np.cumsum(weights * offsets)
        return np.cumsum(weights * offsets**2) - first_moment**2 / np.cumsum(weights)

    low_sse = compute_prefix_sse(slice(None))
    high_sse = compute_prefix_sse(slice(None, None, -1))[::-1]
    candidates = []
    for mid_start in range(1, n_bins - 1):
        total_sse = (
            low_sse[mid_start - 1]
            + compute_prefix_sse(slice(mid_start, -1))
            + high_sse[mid_start + 1 :]
        )
        # Compare in single precision so that Spark's summation order cannot affect tie-breaking.
        best = int(np.argmin(np.sqrt(total_sse).astype(np.float32)))
        candidates.append(
            (
                np.float32(np.sqrt(total_sse[best])),
                mid_start,
                mid_start + 1 + best,
                total_sse[best],
            )
        )
    _, mid_start, high_start, sse = min(candidates)
    return [0, mid_start, high_start], sse
