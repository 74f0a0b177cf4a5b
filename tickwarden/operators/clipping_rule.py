"""Sigma clipping in exact arithmetic, with prices represented as integer units.

This module is pickled by value for the executors and must not import the rest of the package.
"""

import math
import sys
from bisect import bisect_left, bisect_right
from fractions import Fraction

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Outliers lie beyond three standard deviations; the tolerance keeps prices exactly on the boundary.
_SIGMA_THRESHOLD = 3 * (1 + Fraction(1, 10**9))
# Prices are split into two halves of this many bits, as summing full squares overflows in Spark.
HALF_BITS = 30
_RESULT_ARROW_TYPE = pa.struct(
    dict.fromkeys(("kept", "rounds", "low", "high", "mean"), pa.int64())
)
RESULT_SCHEMA = "struct<kept:bigint,rounds:bigint,low:bigint,high:bigint,mean:bigint>"


def compute_inlier_bounds(count: int, total: int, sum_squares: int) -> tuple[int, int]:
    """Return inclusive inlier bounds from the count, sum and sum of squares of the prices."""
    # Scale both the mean and the maximum deviation by count to stay in integer arithmetic.
    scaled_variance = count * sum_squares - total * total
    max_deviation = math.isqrt(
        scaled_variance
        * _SIGMA_THRESHOLD.numerator**2
        // _SIGMA_THRESHOLD.denominator**2
    )
    return -((max_deviation - total) // count), (total + max_deviation) // count


def inlier_ranges(
    counts: pa.Array, sums: pa.Array, lows: pa.Array, highs: pa.Array
) -> pa.Array:
    """Apply :func:`compute_inlier_bounds` to each group, clamping to the group's min and max.

    A group's ``sums`` hold the sums of its prices and of the three products of their bit halves:
    upper * upper, upper * lower and lower * lower.
    """
    bounds = []
    groups = zip(*(column.to_pylist() for column in (counts, sums, lows, highs)))
    for count, group_sums, low, high in groups:
        total, upper_squares, cross_products, lower_squares = map(int, group_sums)
        sum_squares = (
            (upper_squares << 2 * HALF_BITS)
            + (2 * cross_products << HALF_BITS)
            + lower_squares
        )
        lower_bound, upper_bound = compute_inlier_bounds(count, total, sum_squares)
        bounds.append([max(lower_bound, low), min(upper_bound, high)])
    return pa.array(bounds, pa.list_(pa.int64()))


def sigma_clip(prices: list[int]) -> tuple[int, int, int, int, int]:
    """Remove outliers from sorted prices until none remain. Return the ``RESULT_SCHEMA`` fields."""
    start, end, rounds = 0, len(prices), 0
    total = sum(prices)
    sum_squares = math.sumprod(prices, prices)
    while True:
        lower_bound, upper_bound = compute_inlier_bounds(
            end - start, total, sum_squares
        )
        new_start = bisect_left(prices, lower_bound, start, end)
        new_end = bisect_right(prices, upper_bound, start, end)
        outliers = prices[start:new_start] + prices[new_end:end]
        if not outliers:
            n_inliers = end - start
            return (
                n_inliers,
                rounds,
                prices[start],
                prices[end - 1],
                (2 * total + n_inliers) // (2 * n_inliers),
            )
        total = total - sum(outliers)
        sum_squares = sum_squares - math.sumprod(outliers, outliers)
        start = new_start
        end = new_end
        rounds = rounds + 1


def clip_each(groups: pa.Array) -> pa.Array:
    """Apply :func:`sigma_clip` to each sorted price list in an Arrow array."""
    prices = groups.values.to_numpy()
    offsets = groups.offsets.to_pylist()
    spans = zip(offsets, offsets[1:])
    return pa.array(
        [sigma_clip(prices[start:end].tolist()) for start, end in spans],
        _RESULT_ARROW_TYPE,
    )
