"""Parse the feeds' JSON responses into arrays of quotes.

A quote is ``struct<name, price>``: the symbol or coin id, and the price exactly as written. Every
parser returns null for a body that is malformed JSON or does not match the expected schema.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTES_SCHEMA = "array<struct<name:string,price:string>>"

_CORRUPT_RECORD_COLUMN = "corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_TICKER_SCHEMA = "struct<symbol:string,price:string>"
_COIN_SCHEMA = "struct<usd:string>"
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def ticker_array(body: Column) -> Column:
    """Parse ``[{"symbol": ..., "price": ...}, ...]`` into quotes, preserving order."""
    tickers = _parse_strict_json(
        _normalize_ticker_json(body),
        f"array<{_TICKER_SCHEMA}>",
        seal='[{"price":"#"}]',
        unseal=lambda value: F.get(value, 0)["price"],
    )
    return _evaluate_once(tickers, lambda x: F.when(F.forall(x, F.isnotnull), x)).cast(
        QUOTES_SCHEMA
    )


def ticker_object(body: Column) -> Column:
    """Parse ``{"symbol": ..., "price": ...}`` into an array containing one quote."""
    ticker = _parse_strict_json(
        _normalize_ticker_json(body),
        _TICKER_SCHEMA,
        seal='{"price":"#"}',
        unseal=lambda value: value["price"],
    )
    return _evaluate_once(ticker, lambda x: F.when(x.isNotNull(), F.array(x))).cast(
        QUOTES_SCHEMA
    )


def price_map(body: Column, only_objects: bool = False) -> Column:
    """Parse ``{"coin": {"usd": ...}, ...}`` into quotes, keeping the last value of duplicate keys.

    A non-object value yields a null price, or a null result if ``only_objects`` is set.
    """
    text = _quote_numbers(body, "usd")
    fast_path_coins = _parse_strict_json(
        text,
        f"map<string,{_COIN_SCHEMA}>",
        seal='{"":{"usd":"#"}}',
        unseal=lambda x: x[""]["usd"],
    )

    def to_quotes(entries: Column) -> Column:
        quotes = F.transform(
            entries, lambda entry: F.struct(entry["key"], entry["value"]["usd"])
        )
        return (
            F.when(F.forall(entries["value"], F.isnotnull), quotes)
            if only_objects
            else quotes
        )

    coins = F.coalesce(fast_path_coins, _parse_mixed_type_coins(text))
    return _evaluate_once(
        _evaluate_once(coins, _deduplicate_map_entries), to_quotes
    ).cast(QUOTES_SCHEMA)


def _parse_mixed_type_coins(text: Column) -> Column:
    """Parse each map value separately, with null for non-objects. This is the slower fallback."""
    # Values are read as text. Pad strings that start with a brace to distinguish them from objects.
    padded = F.regexp_replace(text, r'(:\s*")(?=\{|\\u007[bB])', "$1 ")
    raw_map = _parse_strict_json(
        padded, "map<string,string>", seal='{"":"#"}', unseal=lambda x: x[""]
    )
    return F.transform_values(
        raw_map,
        lambda _, value: F.when(
            value.startswith("{"), F.from_json(value, _COIN_SCHEMA)
        ),
    )


def _deduplicate_map_entries(coins: Column) -> Column:
    """Return the entries of a parsed map, keeping only the last occurrence of each key."""
    keys = F.map_keys(coins)
    entries = F.map_entries(coins)
    key_count = F.size(keys)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, key_count), entry["key"])

    has_unique_keys = F.size(F.array_distinct(keys)) == key_count
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def _normalize_ticker_json(body: Column) -> Column:
    """Rewrite a body so that prices are strings and every symbol is a string or null.

    Spark would coerce a non-string symbol to a string, so such values are moved to an unused
    field. Most bodies contain only string values and pass through unchanged.
    """
    may_have_non_strings = F.replace(body, F.lit(':"')).contains(":")
    normalized = F.regexp_replace(
        _quote_numbers(body, "price"),
        _field_prefix_pattern("symbol") + '(?!")',
        '$1null,"":',
    )
    return F.when(may_have_non_strings, normalized).otherwise(body)


def _quote_numbers(body: Column, field: str) -> Column:
    """Quote a field's numeric literals, which Spark would otherwise parse as lossy doubles."""
    return F.regexp_replace(
        body, f"{_field_prefix_pattern(field)}({_JSON_NUMBER})", '$1"$2"'
    )


def _field_prefix_pattern(field: str) -> str:
    """Build a regex group matching a field's name and colon, with or without Unicode escapes."""
    name_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in field)
    return rf'("{name_pattern}"\s*+:\s*+)'


def _parse_strict_json(
    text: Column, data_type: str, seal: str, unseal: Callable[[Column], Column]
) -> Column:
    """Parse text that must contain exactly one JSON value; return null otherwise.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    inside an array, between two sentinels of the same type that contain the text's hash. ``seal``
    is the sentinel template and ``unseal`` extracts the hash. Both sentinels appear at the expected
    indexes only if there is no trailing content. ``from_json`` also continues after some syntax
    errors, which are reported only in its corrupt-record column.
    """
    schema = f"sealed array<{data_type}>, {_CORRUPT_RECORD_COLUMN} string"

    def parse(raw_json: Column) -> Column:
        checksum = F.xxhash64(raw_json).cast("string")
        sentinel = F.replace(F.lit(seal), F.lit("#"), checksum)
        wrapped = F.concat_ws(
            ",", sentinel, F.coalesce(raw_json, F.lit("null")), sentinel
        )

        def extract_if_valid(parsed: Column) -> Column:
            first, value, last = (F.get(parsed["sealed"], index) for index in range(3))
            sentinels_match = (unseal(first) == checksum) & (unseal(last) == checksum)
            return F.when(
                sentinels_match & parsed[_CORRUPT_RECORD_COLUMN].isNull(), value
            )

        document = F.concat(F.lit('{"sealed":['), wrapped, F.lit("]}"))
        return _evaluate_once(
            F.from_json(document, schema, _STRICT_JSON_OPTIONS), extract_if_valid
        )

    return _evaluate_once(text, parse)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]
