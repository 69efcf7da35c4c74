"""Tests for versioned tables, topics and scratch storage."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from swelter.schemas import LOCATIONS_SCHEMA
from swelter.scratch import CHECKPOINT_SETTING, materialize, get_shared_root
from swelter.sources.files import FileSystem
from swelter.sources.tables import Batch, Table, UpsertTable
from swelter.sources.topics import (
    RAW_TOPIC,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from swelter.sources.warehouse import read_locations
from tests.rows import make_dataframe


def ids(table: Table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/table", "id bigint")


def test_new_table_is_empty(table):
    assert ids(table) == []


def test_append_is_idempotent_per_writer_and_batch(spark, table):
    for row_id, batch in enumerate(
        [Batch("a", 0), Batch("a", 0), Batch("b", 0), Batch("a", 1), Batch("a", 0)]
    ):
        table.append(spark.range(row_id, row_id + 1), batch)
    assert ids(table) == [0, 2, 3]


def test_versions_are_ordered_numerically(spark, table):
    for row_id in range(11):
        table.replace(spark.range(row_id, row_id + 1, numPartitions=1))
    assert ids(table) == [10] and len(table.superseded_folders()) == 10


def test_append_avoids_listing_versions_and_skips_empty_commits(
    spark, table, monkeypatch
):
    table.append(spark.range(1))
    for method_name in ("partition_values", "has_visible_entries"):
        monkeypatch.setattr(
            FileSystem,
            method_name,
            lambda *_: pytest.fail("the table's folder was listed"),
        )
    for row_id in range(1, 6):
        table.append(spark.range(row_id, row_id + 1))
        table.append(spark.range(5).filter("id < 0"))
        assert table.note().version == row_id + 1
    assert ids(table) == list(range(6))


def test_replace_preserves_earlier_snapshots_and_unmanaged_files(
    spark, table, tmp_path
):
    table.append(spark.range(2))
    (tmp_path / "table" / "notes.txt").write_text("not ours")
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    table.append(spark.range(6, 7))
    assert (ids(table), snapshot_df.count()) == ([5, 6], 2)
    assert (tmp_path / "table" / "notes.txt").exists()


def test_table_never_shadows_existing_data(spark, table, tmp_path):
    spark.range(3).write.parquet(table.path)
    with pytest.raises(FileExistsError, match="other data"):
        table.append(spark.range(1))
    for name in ("location_dimension", "location_dimension.parquet"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileNotFoundError, match="found 2"):
        read_locations(spark, str(tmp_path))


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2))
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, Batch("a", 0))
    assert ids(table) == [0, 1] and spark.read.parquet(table.path).count() == 2
    table.append(spark.range(2, 3), Batch("a", 0))
    assert ids(table) == [0, 1, 2]


def test_upsert_rewrites_only_affected_segments(spark, tmp_path):
    table = UpsertTable(spark, f"{tmp_path}/sums", "key string, total bigint")

    def sum_totals(df):
        return df.groupBy("key", "segment").agg(F.sum("total").alias("total"))

    def upsert(batch_number, rows):
        table.upsert(
            make_dataframe(spark, rows, table.schema),
            sum_totals,
            Batch("writer", batch_number),
        )

    upsert(0, [("a", 1, "2024"), ("b", 2, "2025-1"), ("c", 3, "2025-1")])
    upsert(1, [("b", 10, "2025-1"), ("d", 4, "2025-2")])
    upsert(1, [("b", 10, "2025-1")])
    upsert(2, [])
    assert {row.key: row.total for row in table.read().collect()} == {
        "a": 1,
        "b": 12,
        "c": 3,
        "d": 4,
    }
    assert table.note().segments == {"2024": 1, "2025-1": 2, "2025-2": 2}
    assert table.superseded_folders() == []
    upsert(3, [("a", 1, "2024")])
    assert [
        int(folder.rpartition("=")[2]) for folder in table.superseded_folders()
    ] == [1]
    assert table.note().version == 3


@pytest.mark.parametrize("spelling", ["longitude", "longtitude"])
def test_read_locations_accepts_both_longitude_spellings(spark, tmp_path, spelling):
    locations_df = make_dataframe(
        spark,
        [("A", "Name", 1.0, 2.0)],
        LOCATIONS_SCHEMA.replace("longitude", spelling),
    )
    Table(spark, f"{tmp_path}/location_dimension").replace(locations_df)
    assert read_locations(spark, str(tmp_path)).first().longitude == 2.0


def test_materialize_writes_to_shared_root(spark):
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_open_topic_parses_uris():
    # The host names are placeholders.
    assert open_topic("kafka://one:9092,two:9092", RAW_TOPIC) == KafkaTopic(
        "one:9092,two:9092", "RAW-DATA"
    )
    assert open_topic("kafka://one:9092/other", RAW_TOPIC) == KafkaTopic(
        "one:9092", "other"
    )
    assert open_topic("hdfs://store/raw", RAW_TOPIC) == FolderTopic("hdfs://store/raw")


def test_kafka_records_map_to_messages_and_back(spark):
    records_df = spark.sql(
        "SELECT X'6B' AS key, X'7B7D' AS value, 3 AS partition, 9L AS offset, "
        "TIMESTAMP '2025-03-09 02:30:00Z' AS timestamp"
    )
    messages_df = from_kafka_records(records_df)
    assert tuple(messages_df.first()) == (3, 9, datetime(2025, 3, 9, 2, 30), b"{}")
    assert to_kafka_records(messages_df).first().asDict() == {"value": b"{}"}
