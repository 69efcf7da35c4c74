"""Tests for processing a backlog in bounded, separately committed steps, with a source that may grow between runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swelter.operators.messages import QUARANTINE_SCHEMA
from swelter.sources.ledger import STEP_SETTING, iter_new_message_batches
from swelter.sources.tables import Table
from swelter.sources.topics import stream_table
from swelter.sources.warehouse import read_table
from swelter.streaming.runner import Run
from tests.compare import assert_same_rows, run_sql
from tests.rows import NOON, copy_tables, append_rows, messages
from tests.statements import JOBS


def session_with_step_size(spark, step_size: int):
    session = spark.newSession()
    session.conf.set(STEP_SETTING, str(step_size))
    return session


def test_bounded_source_batches_are_not_split(spark, tmp_path):
    source = append_rows(tmp_path, "raw_messages", messages([b""] * 30))
    runner = Run(f"{tmp_path}/progress", bounded_source=True)
    batch_sizes = []
    raw_df = stream_table(
        session_with_step_size(spark, 10), source, "raw_messages", runner.progress
    )
    runner.in_steps(
        raw_df,
        "message_offset",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    ).awaitTermination()
    assert batch_sizes == [30]


def test_closing_hours_in_steps_drops_only_late_readings(spark, small_warehouse):
    count_bounds_sql = """
        SELECT location, date_trunc('hour', read_at), count(*) FILTER (late IS NOT TRUE), count(*)
        FROM (
            SELECT *, max(read_at) OVER (ORDER BY reading_id) >= read_at + INTERVAL 2 HOUR AS late,
                   date_trunc('hour', read_at) + INTERVAL 3 HOUR <= max(read_at) OVER () AS closed
            FROM sensor_readings WHERE location IS NOT NULL AND isfinite(temperature) AND isfinite(humidity)
        )
        WHERE closed GROUP BY ALL
    """
    hours_df = JOBS["stream_closed_hours"](
        session_with_step_size(spark, 300), small_warehouse
    )
    actual_counts = {row[:2]: row.readings for row in hours_df.collect()}
    for location, hour, on_time_count, total_count in map(
        dict.values, run_sql(count_bounds_sql, small_warehouse).to_pylist()
    ):
        assert on_time_count <= actual_counts.pop((location, hour), 0) <= total_count
    assert not actual_counts


def test_messages_are_processed_exactly_once_with_uneven_and_new_partitions(
    spark, tmp_path
):
    session = session_with_step_size(spark, 20)
    consumed_keys = []
    batch_numbers = []
    offsets_per_run = [
        {0: range(50), 1: range(1000, 1005)},
        {},
        {0: range(50, 53), 2: range(-5, 25)},
    ]
    produced_keys = [
        [(partition, offset) for partition in offsets for offset in offsets[partition]]
        for offsets in offsets_per_run
    ]
    for keys in produced_keys:
        source = append_rows(
            tmp_path, "raw_messages", [(*key, NOON, b"") for key in keys]
        )
        for batch_df, batch in iter_new_message_batches(
            read_table(session, source, "raw_messages"), f"{tmp_path}/ledger"
        ):
            consumed_keys.append(
                batch_df.select("topic_partition", "message_offset").collect()
            )
            batch_numbers.append(batch.number)
    assert_same_rows(sum(consumed_keys, []), sum(produced_keys, []))
    assert batch_numbers == [1, 2, 3, 4, 5] and max(map(len, consumed_keys)) <= 20


def run_incrementally(run_job, warehouse: str, folder: Path):
    """Run the job after appending each half of the enriched messages, then once more with no new input."""
    source = copy_tables(warehouse, folder, but=("enriched_messages",))
    rows = pq.read_table(f"{warehouse}/enriched_messages.parquet").sort_by(
        "message_offset"
    )
    for chunk in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        append_rows(folder, "enriched_messages", chunk)
        run_job(source)
    return run_job(source)
