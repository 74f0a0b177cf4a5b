"""Exact price arithmetic. Every result is rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwarden.schemas import PERCENT, PRICE

_UNIT = Decimal("0.00000001")
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


def parse_price(text: Column) -> Column:
    """Parse a decimal string as a price; return null for malformed input, NaN, infinity or overflow.

    A sign, an exponent and surrounding spaces are allowed.
    """
    # Even try_cast throws on extreme exponents, so only cast values that could be in range.
    exponent = F.regexp_extract(text, r"[eE]([+-]?\d+)", 1).try_cast("double")
    rounds_to_zero = (exponent < -F.length(text) - PRICE.scale) | text.rlike(
        r"\A[ +.0-]*[eE]"
    )
    is_safe_exponent = exponent <= F.length(text) + PRICE.precision
    return F.when(text.rlike(rf"\A *{_MANTISSA} *\z"), text.try_cast(PRICE)).when(
        text.rlike(rf"\A *{_MANTISSA}[eE][+-]?\d+ *\z"),
        F.when(rounds_to_zero, F.lit(0).cast(PRICE)).when(
            is_safe_exponent, text.try_cast(PRICE)
        ),
    )


def mean_price(total: Column, count: Column) -> Column:
    """Return the mean price, ``total / count``, or null if ``count`` is zero."""
    return _divide_and_round(total.cast("decimal(34,8)"), count, PRICE.scale).cast(
        PRICE
    )


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to four decimals, or null if ``whole`` is zero."""
    return _divide_and_round(part * F.lit(Decimal(100)), whole, PERCENT.scale).cast(
        PERCENT
    )


def to_units(price: Column) -> Column:
    """Convert a price to a fixed-point integer (units of 1e-8) for code without decimal support."""
    return (price * 10**PRICE.scale).cast("long")


def from_units(units: Column) -> Column:
    """Convert a fixed-point integer back to a price; the inverse of :func:`to_units`."""
    return (units * F.lit(_UNIT)).cast(PRICE)


def _divide_and_round(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round to ``scale`` decimal places without double rounding.

    Spark rounds a quotient to its own scale first, which can turn a near tie into a tie. Subtracting
    the remainder truncates the quotient to ``scale + 1`` places, so that rounding has no effect.
    """
    modulus = denominator * F.lit(Decimal(1).scaleb(-scale - 1))
    return F.round(
        F.try_divide(numerator - F.try_mod(numerator, modulus), denominator), scale
    )
