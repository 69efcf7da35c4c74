"""Tests for the physical plan properties that determine whether jobs scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from swelter.operators.lookup import join_lookup
from swelter.operators.means import GRAINS, roll_up
from swelter.plans.climate.series import get_latest_facts_as_of
from swelter.plans.upkeep.repair import apply_corrections
from swelter.sources.warehouse import FolderWarehouse, read_facts, read_star, read_table
from tests.compare import assert_same_rows
from tests.rows import DAY, fact, make_dataframe
from tests.settings import sql_settings
from tests.statements import JOBS


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def find_fact_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and "weather_data" in node
    ]


def test_dashboard_scans_facts_once_with_location_pushdown(
    spark, small_warehouse, plan_of
):
    (scan,) = find_fact_scans(
        plan_of(JOBS["dashboard_refresh"](spark, small_warehouse))
    )
    assert re.search(r"PushedFilters: .*In\(location_id", scan)


def test_scans_prune_columns_and_push_down_filters(spark, small_warehouse, plan_of):
    (scan,) = find_fact_scans(plan_of(JOBS["heat_waves"](spark, small_warehouse)))
    assert (
        "ReadSchema: struct<location_id:string,feels_like_temperature:double,date_id:date>"
        in scan
    )
    assert "GreaterThan(feels_like_temperature,32.0)" in scan


def test_decoding_has_no_redundant_parsing_or_shuffle(spark, small_warehouse, plan_of):
    plan = plan_of(JOBS["decode_readings"](spark, small_warehouse))
    # Expect one parse of the raw payload, plus one for each of the two wrapped copies used to detect trailing text.
    payload_parse_count = plan.count("parseJson(") - plan.count("parseJson(lambda")
    assert (
        plan.count("parseJson(concat") == 2
        and payload_parse_count == 3
        and "Exchange" not in plan
    )


def test_rollup_aggregates_before_expanding_grains(spark, small_warehouse, plan_of):
    plan_tree = plan_of(roll_up(read_star(spark, small_warehouse), GRAINS)).split(
        "\n\n"
    )[0]
    assert re.findall(r"Expand \(\d+\)\W+(\w+)", plan_tree) == ["HashAggregate"]


def test_repair_has_no_join_or_shuffle(spark, small_warehouse, plan_of):
    assert not re.search(
        "Join|Exchange", plan_of(apply_corrections(read_facts(spark, small_warehouse)))
    )


@pytest.mark.parametrize(
    "name", ["sort_history", "location_history", "late_facts", "heat_episodes"]
)
def test_ordered_jobs_read_a_fact_at_most_twice(
    spark, medium_warehouse, monkeypatch, name
):
    tracked_id = (
        read_star(spark, medium_warehouse)
        .complete()
        .at("Orrowmere")
        .history()
        .first()
        .id
    )
    read_count = spark.sparkContext.accumulator(0)
    original_table = FolderWarehouse.table

    @F.udf("boolean")
    def count_reads(fact_id):
        read_count.add(int(fact_id == tracked_id))
        return True

    def read_tracked_table(warehouse, table_name: str):
        return original_table(warehouse, table_name).filter(
            count_reads("id") if table_name == "weather_data" else "true"
        )

    monkeypatch.setattr(FolderWarehouse, "table", read_tracked_table)
    JOBS[name](spark, medium_warehouse).write.format("noop").mode("append").save()
    assert 1 <= read_count.value <= 2


def test_current_conditions_has_no_sort(spark, small_warehouse, plan_of):
    assert "Sort" not in plan_of(JOBS["current_conditions"](spark, small_warehouse))


def test_conditions_as_of_uses_hash_aggregation(spark, awkward_warehouse, plan_of):
    plan = plan_of(JOBS["conditions_as_of"](spark, awkward_warehouse))
    assert "HashAggregate" in plan and not re.search(
        "SortAggregate|ObjectHashAggregate", plan
    )


def test_latest_facts_as_of_handles_full_bigint_id_range(spark):
    max_id = 2**63 - 1
    facts = [
        fact(max_id, "A", 1.0, time="11:58:00"),
        fact(-max_id - 1, "A", None, time="11:59:00"),
        fact(max_id - 1, "B", 3.0),
        fact(max_id - 2, "B", 4.0),
        fact(None, "B", 5.0),
        fact(None, "C", 6.0),
    ]
    locations_df = make_dataframe(
        spark, [(code,) for code in "ABCD"], "location_id string"
    )
    latest_df = get_latest_facts_as_of(
        make_dataframe(spark, facts), locations_df, DAY, DAY
    )
    expected = [
        ("A", -max_id - 1, None, 1),
        ("B", max_id - 1, 3.0, 0),
        ("C", None, 6.0, 0),
        ("D", None, None, None),
    ]
    assert_same_rows(
        latest_df.select("location_id", "id", "temperature", "age_minutes").collect(),
        expected,
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, small_warehouse, plan_of):
    assert "row_number(), 100, Partial" in plan_of(
        JOBS["sample_facts_per_location"](spark, small_warehouse)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_are_split_when_lookup_table_is_too_large_to_broadcast(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    skewed_df = spark.range(0, 60_000, numPartitions=40).selectExpr("id", key_expr)
    lookup_df = spark.range(4000).toDF("key")
    shuffle_join_conf = {
        "autoBroadcastJoinThreshold": "1k",
        "adaptive.enabled": "false",
        "shuffle.partitions": "32",
    }
    with sql_settings(spark, shuffle_join_conf):
        joined_rows = (
            join_lookup(skewed_df, lookup_df, ["key"], how)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert max(Counter(row.task for row in joined_rows).values()) < 0.12 * 60_000
    assert_same_rows(
        [row[:-1] for row in joined_rows],
        skewed_df.join(lookup_df, "key", how).collect(),
    )
