import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from swelter.functions import clock
from swelter.functions.display import (
    format_bucket_label,
    format_celsius,
    format_percent,
)
from swelter.functions.geo import distance_km
from swelter.functions.heat import to_warning_level
from swelter.operators.enrichment import with_calendar_keys, with_heat_metrics
from tests.rows import make_dataframe

NAN, INF = math.nan, math.inf


def evaluate(spark, expression, values, dtype="double"):
    return [
        row[0]
        for row in make_dataframe(spark, [(value,) for value in values], f"x {dtype}")
        .select(expression)
        .collect()
    ]


def test_heat_index_at_threshold_boundaries(spark):
    cases = [
        (-5, 90, -5, 0),
        (26.99, 99, 26.99, 0),
        (27, 39, 27, 0),
        (27, 40, 26.863173, 0),
        (27, 99, 31.72482, 1),
        (30, 39, 30, 1),
        (30, 40, 29.689165, 1),
        (30, 70, 35.038018, 2),
        (35, 0.6, 35, 2),
        (35, 60, 45.050171, 3),
        (40, 50, 54.767952, 4),
        (60, 99, 334.686512, 5),
        (66, 40, 162.484769, 5),
        (66.01, 40, 66.01, 5),
    ]
    actual = with_heat_metrics(
        make_dataframe(spark, cases, "temperature double, humidity double")
    ).collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx(case, abs=1e-6) for case in cases
    ]


def test_heat_index_is_null_for_invalid_input_and_overflow(spark):
    cases = [
        case
        for invalid in (None, NAN, INF, -INF)
        for case in ((invalid, 50), (5, invalid), (30, invalid))
    ]
    actual = with_heat_metrics(
        make_dataframe(
            spark, [*cases, (30, 1e200)], "temperature double, humidity double"
        )
    ).collect()
    assert {(row.feels_like_temperature, row.warning_level) for row in actual} == {
        (None, None)
    }


def test_warning_level_upper_bounds_are_inclusive(spark):
    upper_bounds = [27, 32, 39, 51, 58]
    values = [*upper_bounds, *[bound + 0.01 for bound in upper_bounds], None, NAN]
    assert evaluate(spark, to_warning_level("x"), values) == [
        0,
        1,
        2,
        3,
        4,
        1,
        2,
        3,
        4,
        5,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("utc", "zone", "keys"),
    [
        (
            datetime(2023, 12, 31, 23, 59, 59, 999999),
            "UTC",
            ("23:59:00", date(2023, 12, 31)),
        ),
        (datetime(2024, 2, 29), "UTC", ("00:00:00", date(2024, 2, 29))),
        (datetime(2025, 3, 9, 2, 30), "UTC", ("02:30:00", date(2025, 3, 9))),
        (
            datetime(2025, 10, 25, 22, 30),
            "Europe/Zurich",
            ("00:30:00", date(2025, 10, 26)),
        ),
        (
            datetime(2025, 10, 26, 0, 30),
            "Europe/Zurich",
            ("02:30:00", date(2025, 10, 26)),
        ),
        (
            datetime(2025, 10, 26, 1, 30),
            "Europe/Zurich",
            ("02:30:00", date(2025, 10, 26)),
        ),
        (None, "Europe/Zurich", (None, None)),
    ],
)
def test_calendar_keys(spark, utc, zone, keys):
    row = with_calendar_keys(
        make_dataframe(spark, [(utc,)], "at timestamp_ntz"), "at", zone
    ).first()
    assert (row.time_id, row.date_id) == keys


def test_calendar_keys_support_processing_time(spark):
    row = with_calendar_keys(spark.range(1), None).first()
    key_timestamp = datetime.fromisoformat(f"{row.date_id} {row.time_id}+00:00")
    assert (
        timedelta(0)
        <= datetime.now(timezone.utc) - key_timestamp
        < timedelta(minutes=2)
    )


def test_timestamp_conversion_is_lossless_and_ignores_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 3, 9, 2, 30, 1, 5),
        datetime(9999, 12, 31),
    ]
    micros = [
        (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for timestamp in timestamps
    ]
    assert (
        evaluate(
            spark, clock.timestamp_to_epoch_micros("x"), timestamps, "timestamp_ntz"
        )
        == micros
    )
    instant = F.timestamp_micros(clock.timestamp_to_epoch_micros("x"))
    assert (
        evaluate(spark, clock.to_utc_ntz(instant), timestamps, "timestamp_ntz")
        == timestamps
    )


def test_is_time_key_accepts_only_valid_whole_minutes(spark):
    valid = ["00:00:00", "23:59:00"]
    invalid = ["24:00:00", "12:60:00", "12:00:30", "9:05:00", "12:00:00\n", ""]
    assert (
        evaluate(spark, clock.is_time_key("x"), valid + invalid, "string")
        == [True] * 2 + [False] * 6
    )


def test_format_celsius_uses_shortest_decimal_representation(spark):
    rng = random.Random(1)
    values = [
        28.0,
        -0.5,
        0.001,
        1e6,
        *[round(rng.uniform(-90, 400), rng.randrange(18)) for _ in range(20_000)],
    ]
    assert evaluate(spark, format_celsius("x"), values) == [
        f"{value!r}°C" for value in values
    ]
    assert evaluate(spark, format_celsius("x"), [None, NAN, INF]) == [None] * 3


def test_format_percent_truncates_toward_zero(spark):
    formatted = evaluate(
        spark, format_percent("x"), [35.9, -1.9, -0.5, 1e30, None, NAN, -INF]
    )
    assert formatted == ["35%", "-1%", "0%", "1.0E30%", None, None, None]


def test_bucket_labels_are_unpadded_by_default(spark):
    fields = ("hour", "minute")
    minutes = make_dataframe(spark, [(9, 5)], "hour int, minute int")
    labels = minutes.select(
        format_bucket_label(fields, ":"), format_bucket_label(fields, ":", padded=True)
    )
    assert tuple(labels.first()) == ("9:5", "09:05")


@pytest.mark.parametrize(
    ("site", "other", "degrees_of_arc"),
    [
        ((5, 5), (5, 5), 0),
        ((0, 179.5), (0, -179.5), 1),
        ((89, 0), (89, 180), 2),
        ((0, 0), (0, 180), 180),
    ],
)
def test_distance_handles_antimeridian_and_poles(spark, site, other, degrees_of_arc):
    sites = [
        F.struct(F.lit(lat).alias("latitude"), F.lit(lon).alias("longitude"))
        for lat, lon in (site, other)
    ]
    assert spark.range(1).select(distance_km(*sites)).first()[0] == pytest.approx(
        6371 * math.radians(degrees_of_arc)
    )
