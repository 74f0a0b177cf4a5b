"""Tests comparing column expressions with Python's exact arithmetic and formatting."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward_data import EDGE_CASE_NUMBER_STRINGS, EDGE_CASE_PRICES
from tests.brute_force import HIGH_PRECISION_CONTEXT, to_price
from tests.support import make_df, rows, settings
from tickwarden import Clock
from tickwarden.functions import decimals, payloads, text, times
from tickwarden.operators.divergence import are_apart, diff_pct
from tickwarden.schemas import TIMESTAMP, LONG, PRICE, PRICE_SUM, STRING, columns

A, B = "a", "b"


def evaluate(spark, column_fn, data_types, input_rows):
    column_names = (A, B)[: len(data_types)]
    schema = columns(**dict(zip(column_names, data_types)))
    df = make_df(
        spark, schema, [dict(zip(column_names, values)) for values in input_rows]
    )
    return [row[0] for row in rows(df.select(column_fn(*map(F.col, column_names))))]


def sample_prices(count):
    rng = random.Random(0)
    unscaled_values = (
        rng.randrange(1 - 10**digits, 10**digits) for digits in [*range(1, 19)] * count
    )
    return [Decimal(price) for price in EDGE_CASE_PRICES] + [
        Decimal(value).scaleb(-8) for value in unscaled_values
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parse_price_returns_exact_value_or_null(any_mode):
    raw_prices = [
        *EDGE_CASE_NUMBER_STRINGS,
        *EDGE_CASE_PRICES,
        "1\n",
        "0." + "0" * 60 + "1e61",
        "0" * 50 + "7",
        None,
    ]
    parsed = evaluate(any_mode, decimals.parse_price, [STRING], zip(raw_prices))
    assert parsed == [to_price(raw_price) for raw_price in raw_prices]


EXPONENTS = st.builds(
    lambda sign, magnitude, offset: sign * magnitude + offset,
    st.sampled_from([-1, 1]),
    st.sampled_from([0, 0, 400, 2**31, 2**32, 10**17]),
    st.integers(-25, 25),
)
MANTISSAS = st.from_regex(
    r"[+-]?([0-9]{1,12}(\.[0-9]{0,12})?|\.0{0,20}[0-9])", fullmatch=True
)


@hypothesis.settings(deadline=None, database=None, max_examples=20)
@hypothesis.given(
    st.lists(st.builds("{}e{}".format, MANTISSAS, EXPONENTS), min_size=25)
)
@hypothesis.example(["1e2147483647", "12e2147483646", "1e-2147483648", "0e2147483647"])
def test_parse_price_handles_any_exponent(spark, raw_prices):
    parsed = evaluate(spark, decimals.parse_price, [STRING], zip(raw_prices))
    assert parsed == [to_price(raw_price) for raw_price in raw_prices]


def test_mean_just_below_rounding_midpoint_is_not_rounded_up(any_mode):
    count = 10**12 + 1
    total = count + Decimal(count // 2).scaleb(-8)
    sums_and_counts = [
        (total, count),
        (total + Decimal("1e-8"), count),
        (-total, count),
        (Decimal(1), 0),
    ]
    means = evaluate(any_mode, decimals.mean_price, [PRICE_SUM, LONG], sums_and_counts)
    assert means == [1, Decimal("1.00000001"), -1, None]


def test_percent_avoids_double_rounding(any_mode):
    prices = sample_prices(20)
    near_midpoint = (Decimal("4999.99999999"), Decimal("9999999999.98000001"))
    pairs = [near_midpoint, *zip(prices, random.Random(1).sample(prices, len(prices)))]
    expected = [
        (
            HIGH_PRECISION_CONTEXT.divide(part * 100, total).quantize(
                Decimal("1e-4"), context=HIGH_PRECISION_CONTEXT
            )
            if total
            else None
        )
        for part, total in pairs
    ]
    assert evaluate(any_mode, decimals.percent, [PRICE, PRICE], pairs) == expected


def test_division_free_comparison_matches_rounded_percent(spark):
    secondary_prices = ("101", "101.00004999", "101.00005", "98.99995001", "98.99995")
    pairs = [(Decimal(100), Decimal(price)) for price in secondary_prices]
    exceeds_threshold = evaluate(
        spark, lambda a, b: diff_pct(a, b) > 1, [PRICE, PRICE], pairs
    )
    assert evaluate(spark, are_apart, [PRICE, PRICE], pairs) == exceeds_threshold
    assert exceeds_threshold == [False, False, True, False, True]


def test_money_matches_python_float_formatting(any_mode):
    prices = sample_prices(30) + [
        Decimal(half_cents) / 200 for half_cents in range(-600, 600)
    ]
    formatted = evaluate(any_mode, text.money, [PRICE], zip(prices))
    assert formatted == [f"${float(price):,.2f}" for price in prices]


def test_plain_price_avoids_scientific_notation(any_mode):
    prices = sample_prices(5)
    formatted = evaluate(any_mode, text.plain_price, [PRICE], zip(prices))
    assert formatted == [f"{price:.8f}" for price in prices]


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Helsinki", "Asia/Kathmandu", "America/St_Johns"]
)
def test_dates_and_hours_use_given_time_zone_instead_of_session_time_zone(spark, zone):
    start = datetime(2025, 10, 25, tzinfo=UTC)
    offsets = (
        timedelta(minutes=15 * step, microseconds=-(step % 2)) for step in range(900)
    )
    timestamps = [start + offset for offset in offsets]
    local_times = [ts.astimezone(ZoneInfo(zone)) for ts in timestamps]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in local_times]

    def format_date_and_hour(timestamp_col):
        hour = times.format_local_time(
            times.truncate_to_hour(timestamp_col, zone), zone
        )
        return F.array(times.to_local_date(timestamp_col, zone).cast("string"), hour)

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        actual = evaluate(spark, format_date_and_hour, [TIMESTAMP], zip(timestamps))
    assert actual == [[str(hour.date()), str(hour)] for hour in hours]


def test_clock_day_bounds_account_for_time_zone_and_dst():
    clock = Clock(datetime(2025, 10, 26, 22, 30, tzinfo=UTC), "Europe/Helsinki")
    start, end = clock.bounds(clock.days_ago(1))
    assert (clock.today, end - start) == (date(2025, 10, 27), timedelta(hours=25))
    assert Clock(clock.as_of, "-03:30").today == date(2025, 10, 26)
    with pytest.raises(ValueError, match="time zone"):
        Clock(datetime(2025, 10, 26))


def test_json_parsing_is_strict_and_preserves_numeric_literals(spark):
    # Synthetic responses, most of them intentionally malformed.
    expected = {
        '[{"symbol":"A","price":1.23456789012345678e9}]': [
            ("A", "1.23456789012345678e9")
        ],
        '[{"symbol":"A","symbol":"B"},{"symbol":7,"price":"1"}]': [
            ("B", None),
            (None, "1"),
        ],
        " [ ] ": [],
        '[{"symbol":"A"}] and more': None,
        '[{"symbol":"A"}],[{"price":"0"}]]': None,
        '[]],"sealed":[[],[{"symbol":"A"}]': None,
        '[{"symbol":"A\t,"price":"1"}]': None,
        '[{"symbol":"A","price":"1\n}]': None,
        '[{"symbol":"A"},null]': None,
        '[{"symbol":"A","price":01}]': None,
        '[{"symbol":"A","price":1.}]': None,
        '{"symbol":"A"}': None,
    }
    parsed = evaluate(spark, payloads.ticker_array, [STRING], zip(expected))
    assert [
        quotes and [tuple(quote.values()) for quote in quotes] for quotes in parsed
    ] == [*expected.values()]
