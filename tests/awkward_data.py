"""Generate small input tables with a high density of edge cases.

All data is synthetic, including the deliberately malformed responses. Values are sampled from
short lists to produce key collisions, boundary prices and heavy skew towards one symbol.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table
from tickwarden.functions.bands import DROP, NON_POSITIVE, SPIKE
from tickwarden.schemas import BAR_PRICES
from tickwarden.sources.inputs import SCHEMAS

WATCHLIST = [
    ("HOT", 1, "hot", "0.15"),
    ("CALM", 1, "shared", None),
    ("WILD", 1, "shared", "0.25"),
    ("Ž霧", 2, "fog", "0.2"),
    ("\U0001f680", 2, None, "0"),
    ("NEW", 2, "new", "1.5"),
    ("SILENT", 3, "silent", "0.2"),
]
UNWATCHED = ["ＨＯＴ", "hot", " HOT", "", '#a,"b"\r\nc']
SYMBOLS = ["HOT"] * 7 + ["CALM", "WILD", "Ž霧", "\U0001f680", *UNWATCHED]
TYPICAL_PRICES = "100 100 100.5 101 101.00005 99 85 115 116.15 130 140".split()
EDGE_CASE_PRICES = [
    *(
        "0",
        "-1",
        "-0.001",
        "0.00000001",
        "0.005",
        "0.125",
        "2.675",
        "84.99999999",
        "115.00000001",
    ),
    *(
        "9999999999.99999999",
        "9999999999.99999998",
        "-9999999999.99999999",
        "1234567.895",
    ),
]
EDGE_CASE_NUMBER_STRINGS = [
    *(
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "-inf",
        "1,5",
        "1.2.3",
        "1e",
        "0x10",
        "1_0",
        "１２",
        "1d",
    ),
    *(
        " 101 ",
        "+99",
        ".5",
        "5.",
        "1e2",
        "1.15E+2",
        "1e-400",
        "1e-999999999",
        "1e400",
        "0e50",
    ),
    *(
        "0.000000005",
        "-0.000000005",
        "0.0000000049",
        "9999999999.999999995",
        "10000000000",
    ),
]
EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "true",
        "[1]",
        '{"a":1,"a":2}',
        "1e400",
        "1234567890.123456785",
        "-0",
        "1E2",
    ),
    "1.23456789012345678e9",
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "1",
        '""',
        "<html>",
        "[]",
        "{}",
        "[[]]",
        "[null]",
        "[1]",
        "[{}]",
    ),
    *(
        '{"code":-1,"msg":"x"}',
        "[{'symbol':'HOT','price':'1'}]",
        '[{"symbol":"X","price":NaN}]',
    ),
    *(
        '[{"symbol":"HOT","price":01}]',
        '{"hot":"{\\"usd\\":\\"1\\"}"}',
        '{"other":"{}"}',
    ),
    *(
        '{"hot":1,"hot":{"usd":1,"usd":2}}',
        '{"hot":{"usd":1},"hot":null}',
        "[],[]",
        "[]]",
        "{}}",
    ),
]
BOUNDARIES = [
    datetime(*parts, tzinfo=UTC)
    for parts in [
        *((2025, 9, 30, 23, 59), (2025, 10, 25, 21), (2025, 10, 26), (2025, 10, 26, 1)),
        *(
            (2025, 10, 26, 22),
            (2025, 10, 29),
            (2025, 11, 1),
            (2025, 11, 4),
            (2025, 11, 4, 14, 30),
        ),
        *((2025, 11, 5), (2025, 11, 5, 14), (2025, 11, 5, 14, 30)),
    ]
]
AS_OF = BOUNDARIES[-1]


def write(folder: Path, seed: int, size: int = 400) -> Path:
    """Write all input tables as Parquet, with on the order of ``size`` rows per tick table."""
    generator = _DataGenerator(seed, size)
    for name, schema in SCHEMAS.items():
        records = getattr(generator, name)() if size else []
        generator.shuffle(records)
        pq.write_table(arrow_table(schema, records), folder / f"{name}.parquet")
    return folder


class _DataGenerator(random.Random):
    def __init__(self, seed: int, size: int):
        super().__init__(seed)
        self.size = size

    def watchlist(self):
        return [
            dict(
                symbol=symbol,
                list_id=list_id,
                coin_id=coin_id,
                threshold=threshold and Decimal(threshold),
            )
            for symbol, list_id, coin_id, threshold in WATCHLIST
        ]

    def primary_prices(self):
        return self._prices(
            2 * self.size, ["primary"] * 8 + ["Primary", "manual", None]
        )

    def secondary_prices(self):
        return self._prices(self.size // 2, ["secondary"] * 8 + ["primary", None])

    def legacy_prices(self):
        return self._prices(self.size // 4, [None])

    def quality_rejects(self):
        ticks = self._prices(self.size // 4, [None])
        reasons = [NON_POSITIVE, DROP, SPIKE, "BY_HAND"]
        return [
            tick | dict(id=index, reject_reason=self.choice(reasons))
            for index, tick in enumerate(self._with_copies(ticks))
        ]

    def tick_batches(self):
        ticks = [
            dict(
                batch_id=batch * 7 - 50,
                pos=pos,
                symbol=self.choice([*SYMBOLS, "NEW"]),
                price=self._mostly(self._price(), None),
                observed_at=self._arriving_time(batch),
                received_at=AS_OF + timedelta(minutes=batch),
                source=self.choice(["primary"] * 6 + ["secondary"] * 3 + ["manual"]),
            )
            for batch in range(self.size)
            for pos in range(self.randint(1, 7))
        ]
        return self._with_copies(ticks)

    def raw_polls(self):
        polls = []
        for index in range(self.size * 2):
            endpoint = self.choice(
                ["all"] * 5 + ["coins"] * 3 + ["single"] * 2 + ["depth"]
            )
            cluster_timestamps = endpoint != "all" and self.random() < 0.6
            polls.append(
                dict(
                    poll_id=index * 3 - 20,
                    list_id=self.randint(1, 4),
                    endpoint=endpoint,
                    fetched_at=self._arriving_time(
                        index // 60 if cluster_timestamps else index
                    ),
                    landed_at=AS_OF + timedelta(minutes=2 * index),
                    http_status=self._mostly(200, None, 399, 400, 599, 600),
                    error_kind=self._mostly(None, "timeout", "network", "other", ""),
                    error_text=self.choice([None, "", "reset\nby peer"]),
                    latency_ms=self._mostly(self.randint(1, 900), None),
                    body=self._body(endpoint),
                )
            )
        return self._with_copies(polls)

    def price_imports(self):
        timestamps = [
            *(
                "2025-11-05 10:00:00",
                "2025-11-05T10:00:00.5Z",
                "2025-11-05T10:00:00.123456+03:00",
            ),
            *(
                "2024-02-29 23:59:59-09:30",
                "2025-02-29 10:00:00",
                "2025-11-05 24:00:00",
                "",
                None,
            ),
            *(
                "2025-11-05 10:00:60",
                "2025-11-05",
                "2025-11-05 10:00",
                " 2025-11-05 10:00:00",
            ),
            *(
                "2025-11-05 10:00:00.1234567",
                "2025-11-05 10:00:00\n",
                "2025-11-05 10:00:00+25:00",
            ),
        ]
        labels = [None, "", "primary", "\U0001f680" * 20, "x" * 21]
        return [
            dict(
                row_id=index,
                symbol=self.choice(labels),
                price=self.choice(
                    [
                        None,
                        *TYPICAL_PRICES,
                        *EDGE_CASE_PRICES,
                        *EDGE_CASE_NUMBER_STRINGS,
                    ]
                ),
                observed_at=self.choice(timestamps),
                source=self.choice(labels),
            )
            for index in range(self.size)
        ]

    def etl_logs(self):
        return [
            self._run_result()
            | dict(
                id=index,
                list_id=self.choice([1, 1, 1, 2, 3]),
                run_start=self._stored_time(),
                run_end=self._mostly(AS_OF, None),
                status=self.choice(
                    ["SUCCESS"] * 3 + ["FAILED"] * 4 + ["RUNNING", "failed"]
                ),
            )
            for index in range(self.size)
        ]

    def run_events(self):
        events = [
            self._run_result()
            | dict(
                event_id=index,
                run_id=self.randint(self.size - 30, self.size + 90),
                list_id=self.randint(1, 3),
                kind=self.choice(["start", "finish"] * 4 + ["ping"]),
                event_at=AS_OF
                + timedelta(seconds=self.choice([0, 0, 30, 60, 60.000001, 7200])),
                status=self.choice(["SUCCESS", "FAILED", None]),
            )
            for index in range(self.size)
        ]
        return self._with_copies(events)

    def daily_summary(self):
        days = [date(2025, 9, 27) + timedelta(days=offset) for offset in range(42)]
        keys = [
            (symbol, day)
            for symbol in sorted(set(SYMBOLS))
            for day in days
            if self.random() < 0.8
        ]
        sources = [
            [],
            ["primary"],
            ["secondary", "primary", "primary"],
            [None, "it's"],
            [None],
        ]
        return [
            {name: self._price() for name in BAR_PRICES}
            | dict(
                id=index,
                symbol=symbol,
                trade_date=day,
                record_count=self.choice([0, -3, 1, 7, 1440, 2**31 - 1]),
                sources=self.choice(sources),
                created_at=self._mostly(BOUNDARIES[0], None),
                updated_at=self._mostly(BOUNDARIES[1], None),
            )
            for index, (symbol, day) in enumerate(keys)
        ]

    def _mostly(self, default, *edge_cases):
        return default if self.random() < 0.9 else self.choice(edge_cases)

    def _with_copies(self, records):
        return records + self.choices(records, k=len(records) // 10) + records[:1] * 30

    def _price(self):
        return Decimal(self._mostly(self.choice(TYPICAL_PRICES), *EDGE_CASE_PRICES))

    def _stored_time(self):
        offset = timedelta(
            seconds=30 * self.randint(-9, 9), microseconds=self._mostly(0, 1, -1)
        )
        return self.choice(BOUNDARIES) + self._mostly(offset, timedelta())

    def _arriving_time(self, offset_minutes):
        base_time = AS_OF + timedelta(
            minutes=offset_minutes + self.choice([0, 0, 0, 0, -1, -5])
        )
        return self._mostly(
            base_time, self._stored_time(), base_time + timedelta(minutes=15)
        )

    def _prices(self, count, sources):
        keys = sorted(
            {(self.choice(SYMBOLS), self._stored_time()) for _ in range(count)}
        )
        return [
            dict(
                id=index,
                symbol=symbol,
                price=(
                    self._price()
                    if ts < AS_OF
                    else Decimal(self.choice(TYPICAL_PRICES))
                ),
                observed_at=ts,
                created_at=ts
                + timedelta(seconds=self.choice([0, 0, 60, 60.000001, -5, 300_000])),
                source=self.choice(sources),
            )
            for index, (symbol, ts) in enumerate(keys)
        ]

    def _run_result(self):
        timeouts = ["API_TIMEOUT", "API timeout", "APIxTIMEOUT"]
        errors = [*timeouts, "HTTP_429", "HTTP error: 5", " HTTP_"]
        return dict(
            records_processed=self._mostly(5, None, 2**31 - 1),
            records_inserted=self._mostly(4, None),
            error_message=self.choice([None, *errors]),
            api_latency_ms=self._mostly(self.randint(0, 2000), None),
        )

    def _json_price(self):
        well_formed = self.choice(['"{}"', "{}"]).format(f"{self._price():f}")
        return self._mostly(
            well_formed,
            *map(json.dumps, EDGE_CASE_NUMBER_STRINGS),
            *EDGE_CASE_JSON_VALUES,
        )

    def _json_object(self, fields):
        members = (
            f'"{name}"' + self._mostly(":", " :\n ") + value for name, value in fields
        )
        return "{" + ",".join(members) + "}"

    def _ticker(self):
        symbol = self.choice([*SYMBOLS, "NEW", "x" * 21])
        symbol_json = json.dumps(symbol, ensure_ascii=self.random() < 0.5)
        fields = [
            ("symbol", symbol_json),
            (self._mostly("price", "pr\\u0069ce"), self._json_price()),
        ]
        meta_field = ("meta", '{"symbol":"HOT","note":"\\"price\\":1,"}')
        variants = [
            fields[:1],
            fields[1:],
            [meta_field, *fields],
            [("price", "7"), *fields],
        ]
        return self._json_object(
            self._mostly(fields, *variants, [*fields, ("symbol", "5")])
        )

    def _body(self, endpoint):
        if endpoint == "single":
            body = self._ticker()
        elif endpoint == "coins":
            coin_ids = ["hot", "shared", "fog", "new", "Hot", "other"]
            coins = self.choices(coin_ids, k=self.randint(1, 3))
            fields = ([("eur", "1"), ("usd", self._json_price())] for _ in coins)
            entries = map(self._json_object, fields)
            body = self._json_object(
                zip(coins, (self._mostly(entry, "{}", "3") for entry in entries))
            )
        else:
            body = (
                "[" + ",".join(self._ticker() for _ in range(self.randint(1, 6))) + "]"
            )
        if self.random() < 0.1:
            return self.choice(MALFORMED_BODIES)
        return self._mostly(
            body, f"\n {body} ", body + " x", body[: self.randrange(len(body))]
        )
