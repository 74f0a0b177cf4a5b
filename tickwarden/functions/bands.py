"""Quality gate rule: a price must be positive and within a band around the last accepted price."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwarden.schemas import THRESHOLD

# Maximum price change, as a fraction, for low-, medium- and high-volatility assets.
STANDARD_THRESHOLDS = (Decimal("0.15"), Decimal("0.20"), Decimal("0.25"))
DEFAULT_THRESHOLD = STANDARD_THRESHOLDS[0]

# Reason codes recorded for rejected prices.
NON_POSITIVE = "PRICE_ZERO_OR_NEGATIVE"
DROP = "PRICE_DROP_ANOMALY"
SPIKE = "PRICE_SPIKE_ANOMALY"


def threshold_or_default(
    threshold: Column | str, default: Decimal = DEFAULT_THRESHOLD
) -> Column:
    """Return the per-symbol threshold, falling back to ``default`` when it is null."""
    return F.coalesce(threshold, F.lit(default).cast(THRESHOLD))


def price_band(last_price: Column, threshold: Column) -> tuple[Column, Column]:
    """Return the unrounded lower and upper bounds of the acceptable price range."""
    return last_price - last_price * threshold, last_price + last_price * threshold


def reject_reason(price: Column, low: Column, high: Column) -> Column:
    """Return the rejection reason, or null if valid. Bounds are inclusive and ignored when null."""
    return (
        F.when(price <= 0, NON_POSITIVE)
        .when(price < low, DROP)
        .when(price > high, SPIKE)
    )
