"""A small test warehouse with edge-case rows, a hot key holding a third of each table, and many ties.

All data is synthetic, including the deliberately corrupted payloads.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.rows import (
    DAY,
    append_rows,
    make_enriched_payload,
    make_raw_payload,
    time_id,
)

NAN, INF = math.nan, math.inf

LOCATIONS = [
    ("OW", "Orrowmere", 17.3, -33.6),
    ("O2", "Orrowmere", 17.31, -33.42),
    ("O3", "Orrowmere", None, -33.5),
    ("OT", "Orrowmere ", 17.3, -33.6),
    ("", "orrowmere", 17.3, -33.6),
    ("é", "Café", 17.3, -33.6),
    ("\U0001f321", "Café", 17.3, -33.6),
    ("Ａ", None, 17.3, -33.6),
    ("E", "East", -0.5, 179.95),
    ("W", "West", -0.52, -179.91),
    ("M", "Meridian", -0.61, 180.0),
    ("N1", "Pole", 89.95, 10.0),
    ("N2", "Pole", 89.93, -171.0),
    ("FAR", "Far away", -60.0, 20.0),
    ("BAD", "Off the globe", 999.0, 0.0),
    ("NAN", "Not a number", NAN, 0.0),
    ("NEVER", "Never reported", 17.4, -33.61),
]
_LOCATION_CODES = [code for code, *_ in LOCATIONS[:-1]] + [
    "ow",
    "OW ",
    "UNLISTED",
    None,
]

# (payload, expected rejection reason) pairs. The reason is None for a valid reading.
RAW_PAYLOADS = [
    (b'{"location": "OW", "temperature": 30, "humidity": 55.5}', None),
    (b'{"location":"E","temperature":-0.25,"humidity":0}', None),
    (b'{"location": "", "temperature": 1, "humidity": 1}', None),
    (b'{"location": "a}, :b", "temperature": 27, "humidity": 40}', None),
    (b'{"location": "say \\"hi\\"", "temperature": 66, "humidity": 40}', None),
    (b' {"humidity": 7.0e1,\n\t"location": "\\u004fW", "temperature": 3E1}\r\n', None),
    (b'{"location": "OW", "temperature": 30, "humidity": 1e200}', None),
    (
        b'{"location": "OW", "temperature": 12345678901234567890123, "humidity": 5}',
        None,
    ),
    (
        b'{"location": "W", "temperature": 30, "humidity": 70, "meta": {"time_id": [1, {"x": null}]}}',
        None,
    ),
    (
        b'{"location": "W", "temperature": 30, "humidity": 70, "warning_level": 9, "n": null, "date_id": [1]}',
        None,
    ),
    (
        '{"location":"é","temperature":9,"humidity":9,"Humidity":"%","a.b":1,"":true,"ü":"}"}'.encode(),
        None,
    ),
    (
        '{"location": "M", "temperature": 9, "humidity": 9, "\U0001f321": 1, "Ａ": 2}'.encode(),
        None,
    ),
    (b"", "empty"),
    (b"\xff", "bad_utf8"),
    (b'{"location": "\xb0", "temperature": 30, "humidity": 55}', "bad_utf8"),
    (b'{"location": "\xed\xa0\x80", "temperature": 30, "humidity": 55}', "bad_utf8"),
    (b" ", "bad_json"),
    (b"{bad", "bad_json"),
    (b"1 2", "bad_json"),
    (b"1,2", "bad_json"),
    (b"[1]]", "bad_json"),
    (b'{"a": {}}}', "bad_json"),
    (b'1,"a":2', "bad_json"),
    (b"{'location': 'OW', 'temperature': 30, 'humidity': 55}", "bad_json"),
    (b'\xef\xbb\xbf{"location": "OW", "temperature": 30, "humidity": 55}', "bad_json"),
    (b'{"location": "OW", "temperature": 30, "humidity": 55}' * 2, "bad_json"),
    (b'{"location": "OW", "temperature": 30, "humidity": 55}\x00', "bad_json"),
    (b'{"location": "OW", "temperature": 30, "humidity": 55,}', "bad_json"),
    (b'{"location": "O\tW", "temperature": 30, "humidity": 55}', "bad_json"),
    (b'{"location": "OW", "temperature": 030, "humidity": 55}', "bad_json"),
    (b'{"location": "OW", "temperature": 30., "humidity": 55}', "bad_json"),
    (b'{"location": "OW", "temperature": NaN, "humidity": 55}', "bad_json"),
    (b'{"location": "OW", "temperature": -Infinity, "humidity": 55}', "bad_json"),
    (
        b'{"location": "OW", "temperature": 1, "temperature": 2, "humidity": 55}',
        "bad_json",
    ),
    (
        b'{"location": "OW", "temperature": 1, "humidity": 5, "meta": {"a": 1, "\\u0061": 2}}',
        "bad_json",
    ),
    (b"null", "not_object"),
    (b'"online"', "not_object"),
    (b'[{"location": "OW", "temperature": 30, "humidity": 55}]', "not_object"),
    (b"{}", "missing_field"),
    (b'{"Location": "OW", "temperature": 30, "humidity": 55}', "missing_field"),
    (b'{"location": 7, "temperature": null, "humidity": 55}', "missing_field"),
    (b'{"location": 7, "temperature": 30, "humidity": 55}', "bad_value"),
    (b'{"location": {"a": 1}, "temperature": 30, "humidity": 55}', "bad_value"),
    (b'{"location": "OW", "temperature": "30", "humidity": 55}', "bad_value"),
    (b'{"location": "OW", "temperature": [30], "humidity": 55}', "bad_value"),
    (b'{"location": "OW", "temperature": 30, "humidity": true}', "bad_value"),
    (b'{"location": "OW", "temperature": 1e999, "humidity": 55}', "bad_value"),
]

# (payload, expected rejection reason) pairs for the loader.
ENRICHED_PAYLOADS = [
    (make_enriched_payload(), None),
    (
        make_enriched_payload(warning_level=-1, time_id="late", date_id="2024-02-29"),
        None,
    ),
    (
        make_enriched_payload(
            warning_level=2**63 - 1, time_id="12:00:30", note="kept out"
        ),
        None,
    ),
    (make_enriched_payload(time_id="12:00:00\n", location="A "), None),
    (make_enriched_payload(warning_level=2**63), "bad_value"),
    (make_enriched_payload(warning_level=2.0), "bad_value"),
    (make_enriched_payload(warning_level="2"), "bad_value"),
    (make_enriched_payload(warning_level=True), "bad_value"),
    (make_enriched_payload(time_id=1200), "bad_value"),
    (make_enriched_payload(date_id="2025-02-29"), "bad_value"),
    (make_enriched_payload(date_id="0000-01-01"), "bad_value"),
    (make_enriched_payload(date_id="2025-1-9"), "bad_value"),
    (make_enriched_payload(date_id="2025-10-19\n"), "bad_value"),
    (make_enriched_payload(date_id="2025-10-19T12:00"), "bad_value"),
    (make_enriched_payload(date_id=None), "missing_field"),
    (make_raw_payload(), "missing_field"),
    (make_enriched_payload(feels_like_temperature=NAN), "bad_json"),
    (None, "empty"),
]


def write_edge_case_warehouse(folder: Path) -> str:
    """Write all nine tables, each as two files in random row order."""
    rng = random.Random(7)
    raw_payloads = [payload for payload, _ in RAW_PAYLOADS]
    tables = {
        "location_dimension": list(LOCATIONS),
        "date_dimension": _make_dates(),
        "time_dimension": [
            (time_id(n), n // 60, None if n == 722 else n % 60)
            for n in range(1440)
            if n != 721
        ],
        "warning_dimension": [
            (level, None if level == 4 else f"Level {level}") for level in range(6)
        ],
        "weather_data": _make_facts(rng),
        "sensor_readings": _make_readings(rng),
        "sensor_payloads": [
            (3 * n - 50, _random_timestamp(rng), payload)
            for n, payload in enumerate(raw_payloads + _make_raw_payloads(rng))
        ],
        "raw_messages": _make_topic_rows(
            rng,
            [
                (_random_timestamp(rng), payload)
                for payload in [None, *raw_payloads, *_make_raw_payloads(rng)]
            ],
        ),
        "enriched_messages": _make_topic_rows(
            rng,
            [(_random_timestamp(rng), p) for p, _ in ENRICHED_PAYLOADS]
            + _make_enriched_messages(rng),
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        append_rows(folder, name, rows[::2])
        append_rows(folder, name, rows[1::2])
    return str(folder)


def _make_dates() -> list[tuple]:
    days = (date(2023, 1, 1) + timedelta(days=n) for n in range(1096))
    rows = {
        day: (day, day.year, day.month, day.day, f"{day:%B}", f"{day:%A}")
        for day in days
    }
    del rows[date(2025, 10, 15)]
    rows[date(2025, 10, 14)] = (
        date(2025, 10, 14),
        2025,
        10,
        None,
        "October",
        "Tuesday",
    )
    rows[date(2025, 10, 13)] = (date(2025, 10, 13), 2025, None, 13, "october", None)
    return [*rows.values(), (date(1969, 12, 31), 1969, 12, 31, "December", "Wednesday")]


def _random_location_code(rng: random.Random) -> str | None:
    return "OW" if rng.random() < 1 / 3 else rng.choice(_LOCATION_CODES)


def _maybe_inject_edge_case(rng: random.Random, normal_value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.03 else normal_value


def _make_facts(rng: random.Random) -> list[tuple]:
    days = [
        DAY - timedelta(days=n)
        for n in (0, 0, 0, *range(1, 14), 30, 31, 34, 90, 150, 200, 250, 365, 366, 731)
    ]
    days += [
        date(2024, 2, 29),
        date(2024, 1, 15),
        date(2025, 3, 9),
        DAY + timedelta(days=1),
    ]
    rows = [("OW", 33.5, 70.0, 45.0, DAY, "09:05:00", 3)] * 1500
    while len(rows) < 9000:
        code = _random_location_code(rng)
        day = _maybe_inject_edge_case(
            rng, rng.choice(days), date(1969, 12, 31), date(2036, 2, 7), None
        )
        minute = rng.choice([0, 130, 715, 1380, rng.randrange(1440)])
        base_temperature = rng.randrange(40, 150) / 4
        level = rng.randrange(6)
        is_sensor_stuck = rng.random() < 0.2
        for _ in range(rng.randint(1, 8)):
            temperature = (
                base_temperature
                if is_sensor_stuck
                else base_temperature + rng.randrange(-4, 5) / 8
            )
            rows.append(
                (
                    code,
                    _maybe_inject_edge_case(
                        rng,
                        temperature,
                        None,
                        NAN,
                        INF,
                        -INF,
                        85.0,
                        -127.0,
                        base_temperature + 10,
                        0.0,
                    ),
                    _maybe_inject_edge_case(rng, 55.0, None, NAN, -0.5, 255.0, 35.9),
                    _maybe_inject_edge_case(rng, temperature + 1, None, NAN, INF, 32.0),
                    day,
                    _maybe_inject_edge_case(
                        rng,
                        time_id(minute % 1440),
                        None,
                        "12:00:30",
                        "24:00:00",
                        "9:05:00",
                        "ab",
                        "12:00:00\n",
                    ),
                    _maybe_inject_edge_case(rng, level, None, 9, -1, 0),
                )
            )
            minute += rng.choice([0, 1, 1, 1, 60, 61])
    rng.shuffle(rows)
    return [(7 * n - 1000, *row) for n, row in enumerate(rows)]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp near midnight or a DST transition, often exactly on a five-minute boundary."""
    start = rng.choice(
        [
            datetime(2025, 10, 24, 23),
            datetime(2025, 10, 25, 23, 30),
            datetime(2025, 3, 9, 1, 30),
        ]
    )
    return start + timedelta(
        minutes=5 * rng.randrange(60),
        microseconds=rng.choice([0, 0, 0, 1, -1, 61_500_000]),
    )


def _make_readings(rng: random.Random) -> list[tuple]:
    rows = [
        (
            5 * n,
            _maybe_inject_edge_case(rng, _random_timestamp(rng), None),
            _random_location_code(rng),
            _maybe_inject_edge_case(
                rng, rng.randrange(100, 140) / 4, None, NAN, INF, 99.0
            ),
            _maybe_inject_edge_case(
                rng, rng.choice([39.0, 40.0, 80.0]), None, NAN, -INF, 1e200
            ),
        )
        for n in range(2500)
    ]
    duplicate_row = (-1, datetime(2025, 10, 25, 0, 1), "OW", 30.0, 50.0)
    return rows + rng.choices(rows, k=100) + [duplicate_row] * 1200


def _make_raw_payloads(rng: random.Random) -> list[bytes]:
    return [
        make_raw_payload(
            location=_random_location_code(rng),
            temperature=rng.randrange(80, 280) / 4,
            humidity=rng.randrange(30, 100),
        )
        for _ in range(1500)
    ]


def _make_enriched_messages(rng: random.Random) -> list[tuple]:
    midnight_rollover_payload = make_enriched_payload(
        time_id="23:59:00", date_id="2025-10-25"
    )
    messages = [(datetime(2025, 10, 25, 0, 0, 1), midnight_rollover_payload)]
    for _ in range(1500):
        sent_at = _random_timestamp(rng)
        key_timestamp = sent_at + timedelta(
            minutes=_maybe_inject_edge_case(rng, 0, -2, -1, 1, 2, -9000)
        )
        keys = {
            "time_id": f"{key_timestamp:%H:%M}:00",
            "date_id": f"{key_timestamp:%Y-%m-%d}",
            "warning_level": rng.randrange(3),
        }
        messages.append(
            (
                sent_at,
                make_enriched_payload(
                    location=_random_location_code(rng),
                    temperature=rng.uniform(-5, 45),
                    **keys,
                ),
            )
        )
    return messages


def _make_topic_rows(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    return [
        (rng.choice([0, 0, 3, -1]), 2**40 + 2 * n, sent_at, payload)
        for n, (sent_at, payload) in enumerate(messages)
    ]
