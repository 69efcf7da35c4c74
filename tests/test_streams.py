"""Streams must produce the same final result regardless of input batching or restarts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from swelter.operators.messages import QUARANTINE_SCHEMA
from swelter.sources.tables import Table
from swelter.sources.warehouse import read_table
from swelter.streaming.sessions import stream_reporting_sessions
from swelter.streaming.windows import stream_closed_hours
from tests.rows import NOON, append_rows, messages


def reading(
    reading_id: int, day: int, hour: int, minute: int, microsecond: int = 0
) -> tuple:
    return (
        reading_id,
        NOON.replace(day=day, hour=hour, minute=minute, microsecond=microsecond),
        "A",
        float(reading_id),
        50.0,
    )


def test_closed_hour_is_emitted_once_and_never_updated(spark, tmp_path):
    def append_and_run(*rows) -> list[tuple]:
        hours = stream_closed_hours(
            spark, append_rows(tmp_path, "sensor_readings", rows), f"{tmp_path}/out"
        ).collect()
        return sorted((row.hour_start.hour, row.readings) for row in hours)

    assert append_and_run(reading(1, 19, 8, 10), reading(2, 19, 10, 59)) == []
    assert append_and_run(reading(3, 19, 8, 59, 1), reading(4, 19, 11, 0)) == [(8, 2)]
    assert append_and_run(reading(5, 19, 8, 30), reading(6, 19, 13, 0)) == [
        (8, 2),
        (10, 1),
    ]


def test_hours_before_unix_epoch_are_closed(spark, tmp_path):
    pre_epoch_reading = 1, datetime(1969, 12, 31, 20, 5), "A", 3.0, 50.0
    source = append_rows(
        tmp_path, "sensor_readings", [pre_epoch_reading, reading(2, 19, 8, 0)]
    )
    assert stream_closed_hours(spark, source).collect() == [
        ("A", datetime(1969, 12, 31, 20), 1, 3.0, 50.0)
    ]


def test_late_reading_merges_two_sessions_across_midnight(spark, tmp_path):
    def append_and_run(*rows) -> list[int]:
        sessions_df = stream_reporting_sessions(
            spark, append_rows(tmp_path, "sensor_readings", rows), f"{tmp_path}/out"
        )
        return [row.readings for row in sessions_df.orderBy("started_at").collect()]

    assert append_and_run(
        reading(1, 19, 23, 50), reading(2, 20, 0, 0), reading(3, 20, 0, 5, 1)
    ) == [1, 1, 1]
    assert append_and_run(reading(4, 19, 23, 55)) == [3, 1]
