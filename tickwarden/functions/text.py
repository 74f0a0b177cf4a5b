"""String formatting for reports and exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwarden.functions.decimals import to_units
from tickwarden.schemas import PERCENT, PRICE


def money(amount: Column | str) -> Column:
    """Format an amount like ``$1,234.50``, cast to double then rounded. Null is treated as zero."""
    return F.concat(
        F.lit("$"), F.format_number(F.coalesce(amount, F.lit(0)).cast("double"), 2)
    )


def format_percent(value: Column | str) -> Column:
    """Format a percentage like ``0.0165%``. Null is treated as zero."""
    return F.concat(
        F.coalesce(value, F.lit(0)).cast(PERCENT).cast("string"), F.lit("%")
    )


def plain_price(price: Column) -> Column:
    """Format a price with eight decimals and no scientific notation, regardless of ANSI mode."""
    abs_price = F.abs(price)
    fractional_digits = (to_units(abs_price) % 10**PRICE.scale).cast("string")
    return F.concat(
        F.when(price < 0, "-").otherwise(""),
        F.floor(abs_price).cast("string"),
        F.lit("."),
        F.lpad(fractional_digits, PRICE.scale, "0"),
    )


def format_list(labels: Column | str) -> Column:
    """Format an array of labels like ``['primary', None]``."""
    quote = F.lit("'")
    formatted = F.transform(
        labels, lambda x: F.coalesce(F.concat(quote, x, quote), F.lit("None"))
    )
    return F.concat(F.lit("["), F.array_join(formatted, ", "), F.lit("]"))


def escape_csv_field(text: Column) -> Column:
    """Escape a CSV field, quoting it only if it contains a comma, a quote or a line break."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
