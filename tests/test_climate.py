"""Test climate approximations against exact counts, and other parameters and code paths against plain Python."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from swelter.plans.climate import sketches
from swelter.plans.climate.clipping import sigma_clip_monthly
from swelter.plans.climate.trends import smooth_daily
from swelter.plans.sql import DATED_FACTS, TIMED_FACTS, usable
from swelter.sources.warehouse import read_facts
from tests.compare import assert_same_rows, run_sql
from tests.rows import DAY, fact, make_dataframe


@pytest.fixture(params=["medium_warehouse", "awkward_warehouse"])
def warehouse(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_sql_rows(query: str, warehouse_path: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(query, warehouse_path).to_pylist()]


def clip(values: list[float]) -> list[float]:
    while len(set(values)) > 1:
        mean, stddev = statistics.mean(values), statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(values):
            break
        values = inliers
    return values


@pytest.mark.parametrize("max_values_in_row", [0, 12, 10_000])
def test_in_row_and_multi_pass_sigma_clipping_match_reference(spark, max_values_in_row):
    groups = {
        "one per pass": [1.0, 2.0] * 10 + [8.0**power for power in range(1, 13)],
        "both tails": [20.0, 21.0, 22.0] * 20 + [-127.0, 85.0, 26.0],
        "ends equal": [0.1] * 30 + [5.0],
        "all equal": [0.1] * 30,
        "too few": [1.0] * 9 + [1000.0],
        "single": [3.0],
    }
    values = [(name, value) for name, group in groups.items() for value in group]
    facts = make_dataframe(spark, [fact(n, *pair) for n, pair in enumerate(values)])
    actual = (
        sigma_clip_monthly(facts, max_values_in_row=max_values_in_row)
        .drop("month_start")
        .collect()
    )
    assert_same_rows(
        actual,
        [
            (name, len(g), len(clip(g)), statistics.mean(clip(g)))
            for name, g in groups.items()
        ],
    )


@pytest.mark.parametrize("weight", [0.0, 0.001, 0.2, 1.0])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, weight):
    rng = random.Random(6)
    rows = [
        ("A", DAY + timedelta(days=2 * n), rng.uniform(-20, 40)) for n in range(5000)
    ]
    expected = [rows[0][2]]
    for *_, temperature in rows[1:]:
        expected.append(weight * temperature + (1 - weight) * expected[-1])
    smoothed = smooth_daily(
        make_dataframe(
            spark, rows, "location_id string, date_id date, temperature double"
        ),
        weight,
    )
    assert [
        row.smoothed for row in smoothed.orderBy("date_id").collect()
    ] == pytest.approx(expected, abs=1e-9)


def test_approx_quantiles_are_within_rank_error_bound(spark, warehouse):
    groups_sql = f"""
        SELECT location_id, year(date_id), list(feels_like_temperature)
        FROM {DATED_FACTS} WHERE isfinite(feels_like_temperature) GROUP BY ALL
    """
    values_by_group = {
        (code, year): values
        for code, year, values in fetch_sql_rows(groups_sql, warehouse)
    }
    actual = sketches.approx_feels_like_quantiles(spark, warehouse).collect()
    assert len(actual) == len(values_by_group)
    for row in actual:
        values = values_by_group[row.location_id, row.year]
        assert row.facts == len(values) and row.p05 <= row.p50 <= row.p95 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (quantile + 0.01) * row.facts + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (quantile - 0.01) * row.facts - 1
            )


def test_reporting_counts_are_within_five_percent(spark, warehouse):
    counts_sql = f"""
        SELECT grain, date_trunc(grain, date_id)::DATE, count(*), count(DISTINCT location_id),
               count(DISTINCT (location_id, minute_at))
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM {TIMED_FACTS}) GROUP BY ALL
    """
    actual = sorted(sketches.approx_reporting_counts(spark, warehouse).collect())
    for row, expected in zip(
        actual, sorted(fetch_sql_rows(counts_sql, warehouse)), strict=True
    ):
        assert row[:3] == expected[:3] and row[3:] == pytest.approx(
            expected[3:], rel=0.05
        )


def assert_heavy_hitters(actual: list, counts: Counter) -> None:
    total = counts.total()
    assert {code for code, count in counts.items() if count > 0.002 * total} <= {
        row.location for row in actual
    }
    for row in actual:
        assert counts[row.location] >= 0.001 * total and row.total_messages == total
        assert abs(row.messages - counts[row.location]) <= 0.001 * total


def test_busiest_locations(spark, warehouse):
    counts = Counter(
        code
        for (code,) in fetch_sql_rows(
            f"SELECT location FROM {usable('raw_messages')}", warehouse
        )
    )
    assert_heavy_hitters(
        sketches.approx_busiest_locations(spark, warehouse).collect(), counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN concat('near', id % 163) ELSE string(id) END"
    readings = spark.range(0, 300_000, numPartitions=5).select(
        F.expr(code_expr).alias("location")
    )
    counts = Counter(dict(readings.groupBy("location").count().collect()))
    assert_heavy_hitters(sketches.find_heavy_hitters(readings).collect(), counts)


def test_samples_are_stratified_unbiased_and_deterministic(spark, warehouse):
    facts = read_facts(spark, warehouse)
    ranks_sql = """
        SELECT id, location_id, (row_number() OVER (own ORDER BY id) - 0.5e0) / count(*) OVER own
        FROM weather_data WHERE location_id IS NOT NULL WINDOW own AS (PARTITION BY location_id)
    """
    ranked = fetch_sql_rows(ranks_sql, warehouse)
    sample = sketches.sample_facts_per_location(spark, warehouse)
    ids = {row.id for row in sample.collect()}
    group_sizes = Counter(code for _, code, _ in ranked)
    sample_sizes = Counter(code for id, code, _ in ranked if id in ids)
    assert sample_sizes == {code: min(size, 100) for code, size in group_sizes.items()}
    assert abs(
        statistics.mean(rank for id, _, rank in ranked if id in ids) - 0.5
    ) < 2 / math.sqrt(len(ids))
    assert sample.exceptAll(facts).isEmpty()
    assert {
        row.id
        for row in sketches.sample_per_location(
            facts.repartition(5), 100, seed=0
        ).collect()
    } == ids
    assert {
        row.id for row in sketches.sample_per_location(facts, 100, seed=1).collect()
    } != ids


def test_sampling_prefilters_before_ranking_and_selects_lowest_hashes(
    spark, monkeypatch
):
    facts = spark.range(30_000).selectExpr(
        "id", "if(id < 3, 'Rare', string(id % 10)) AS location_id"
    )
    input_counts = []
    original_top_k = sketches.top_k_per_group

    def spy_top_k(df, *args):
        input_counts.append(df.count())
        return original_top_k(df, *args)

    monkeypatch.setattr(sketches, "top_k_per_group", spy_top_k)
    sample = sketches.sample_per_location(facts, 20, seed=7).collect()
    hash_rank = F.expr(
        "row_number() OVER (PARTITION BY location_id ORDER BY xxhash64(7, id))"
    )
    assert_same_rows(
        sample,
        facts.withColumn("place", hash_rank)
        .filter("place <= 20")
        .drop("place")
        .collect(),
    )
    assert len(sample) == 203 and input_counts[0] < 3 * len(sample)
