"""Tests for the output and idempotency of jobs that write tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from swelter.plans.ingest.backfill import REJECTED_READINGS_SCHEMA, backfill_facts
from swelter.plans.upkeep.compaction import (
    CompactionError,
    compact,
    compact_fact_table,
    describe_layout,
)
from swelter.plans.upkeep.dimensions import build_date_dimension, build_time_dimension
from swelter.plans.upkeep.recovery import recover_orphan_facts
from swelter.plans.upkeep.repair import repair_derived_values
from swelter.sources.tables import Table
from swelter.sources.warehouse import read_facts, read_table
from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    NOON,
    copy_tables,
    append_rows,
    fact,
    make_dataframe,
    messages,
)


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (build_date_dimension, "date_dimension", 2193),
        (build_time_dimension, "time_dimension", 1440),
    ],
)
def test_dimension_merge_is_complete_and_idempotent(
    spark, awkward_warehouse, tmp_path, job, table, rows
):
    assert job(spark, awkward_warehouse, output=f"{tmp_path}/{table}").count() > 0
    assert job(spark, str(tmp_path), output=f"{tmp_path}/{table}").count() == 0
    assert read_table(spark, str(tmp_path), table).count() == rows


def test_repair_changes_only_reported_values(spark, medium_warehouse, tmp_path):
    corrections = {
        row.id: row
        for row in repair_derived_values(
            spark, medium_warehouse, str(tmp_path)
        ).collect()
    }
    expected = []
    for row in read_facts(spark, medium_warehouse).collect():
        correction = corrections.get(row.id)
        changes = (
            {
                "feels_like_temperature": correction.new_feels_like,
                "warning_level": correction.new_level,
            }
            if correction
            else {}
        )
        expected.append((row.asDict() | changes).values())
    assert_same_rows(read_facts(spark, str(tmp_path)).collect(), expected)
    assert all(
        "/date_id=" in file for file in read_facts(spark, str(tmp_path)).inputFiles()
    )
    assert corrections and repair_derived_values(spark, str(tmp_path)).count() == 0


def test_repair_is_idempotent_when_heat_index_overflows(spark, tmp_path):
    source = append_rows(
        tmp_path, "weather_data", [fact(1, temperature=30.0, humidity=1e200)]
    )
    assert repair_derived_values(spark, source, f"{tmp_path}/out").collect() == [
        (1, 20.0, 0, None, None)
    ]
    assert repair_derived_values(spark, f"{tmp_path}/out").count() == 0


def test_backfill_appends_only_new_readings(spark, tmp_path):
    source = append_rows(tmp_path, "weather_data", [fact(40)])
    readings = [
        (5, NOON, "A", 1.0, 2.0),
        (9, NOON, "A", 1.0, 2.0),
        (7, None, "A", 1.0, 2.0),
    ]
    append_rows(tmp_path, "sensor_readings", readings * 2)

    def run_backfill() -> dict[int, int]:
        return dict(
            backfill_facts(spark, source, f"{tmp_path}/out")
            .select("id", "reading_id")
            .collect()
        )

    assert run_backfill() == run_backfill() == {41: 5, 42: 9}
    append_rows(
        tmp_path,
        "sensor_readings",
        [(6, NOON, "A", 1.0, 2.0), (8, NOON, "A", float("inf"), 2.0)],
    )
    assert run_backfill() == {41: 5, 42: 9, 43: 6}
    rejected_df = (
        Table(spark, f"{tmp_path}/out/quarantine", REJECTED_READINGS_SCHEMA)
        .read()
        .select("reading_id", "reason")
    )
    assert_same_rows(rejected_df.collect(), [(7, "missing_field"), (8, "bad_value")])


def test_backfill_writes_one_file_per_small_date_partition(spark, medium_warehouse):
    facts_df = backfill_facts(spark, medium_warehouse)
    assert (
        len(facts_df.inputFiles()) == facts_df.select("date_id").distinct().count() > 10
    )


def test_compaction_splits_only_large_partitions_and_preserves_facts(spark, tmp_path):
    low_volume_date = date(2024, 2, 29)
    rows = [
        fact(n, day=DAY if n < 900 else low_volume_date if n < 950 else None)
        for n in range(1000)
    ]
    table = compact(
        make_dataframe(spark, rows).repartition(20),
        f"{tmp_path}/facts",
        facts_per_file=200,
    )
    assert dict(describe_layout(table).select("date_id", "files").collect()) == {
        DAY: 5,
        low_volume_date: 1,
        None: 1,
    }
    recompacted_table = compact(table.read(), table.path)
    assert_same_rows(recompacted_table.read().collect(), [tuple(row) for row in rows])
    assert len(recompacted_table.read().inputFiles()) == 3


def test_compaction_fails_if_facts_would_change(spark, tmp_path):
    facts_df = make_dataframe(spark, [fact(n) for n in range(10)])
    table = compact(facts_df, f"{tmp_path}/facts")
    nondeterministic_df = facts_df.withColumn(
        "id", F.col("id") * F.unix_micros(F.current_timestamp())
    )
    with pytest.raises(CompactionError):
        compact(nondeterministic_df, table.path)
    assert_same_rows(table.read().collect(), facts_df.collect())


def test_backfill_is_idempotent_after_compaction(spark, small_warehouse, tmp_path):
    first_run_rows = backfill_facts(spark, small_warehouse, str(tmp_path)).collect()
    compact_fact_table(spark, str(tmp_path), f"{tmp_path}/weather_data")
    assert_same_rows(
        backfill_facts(spark, small_warehouse, str(tmp_path)).collect(), first_run_rows
    )


@pytest.mark.parametrize("while_writing", [False, True])
def test_compaction_fails_on_concurrent_append(
    spark, tmp_path, monkeypatch, while_writing
):
    table = compact(make_dataframe(spark, [fact(1)]), f"{tmp_path}/facts")
    original_rewrite = Table.rewrite
    snapshot_df = table.read()

    def append_and_rewrite(*args) -> None:
        table.append(make_dataframe(spark, [fact(2)]))
        original_rewrite(*args)

    if while_writing:
        monkeypatch.setattr(Table, "rewrite", append_and_rewrite)
    else:
        table.append(make_dataframe(spark, [fact(2)]))
    with pytest.raises(CompactionError):
        compact(snapshot_df, table.path)
    assert sorted(row.id for row in table.read().collect()) == [1, 2]


def test_recovery_updates_only_reported_keys_and_is_idempotent(
    spark, awkward_warehouse, tmp_path
):
    warehouse_copy = copy_tables(
        awkward_warehouse, tmp_path, but=("weather_data", "location_dimension")
    )
    results_by_id = {
        row.id: row
        for row in recover_orphan_facts(
            spark, awkward_warehouse, warehouse_copy
        ).collect()
    }
    expected_facts = [
        (
            row.asDict()
            | {
                key: results_by_id.get(row.id, row)[key]
                for key in ("location_id", "time_id")
            }
        ).values()
        for row in read_facts(spark, awkward_warehouse).collect()
    ]
    expected_locations = read_table(
        spark, awkward_warehouse, "location_dimension"
    ).collect()
    expected_locations.append(("UNLISTED", "UNLISTED", None, None))
    for _ in range(2):
        assert_same_rows(read_facts(spark, warehouse_copy).collect(), expected_facts)
        assert_same_rows(
            read_table(spark, warehouse_copy, "location_dimension").collect(),
            expected_locations,
        )
        remaining_orphans = recover_orphan_facts(
            spark, warehouse_copy, warehouse_copy
        ).collect()
        assert {row.id for row in remaining_orphans} == {
            fact_id for fact_id, row in results_by_id.items() if not row.recovered
        }
        assert not any(row.placeholder or row.recovered for row in remaining_orphans)
