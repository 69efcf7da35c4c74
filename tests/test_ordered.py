"""Sliced operations must match a sequential pass over each key's rows, regardless of the slice boundaries."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from swelter.operators.ordered import SLICE_COLUMN, Slices
from swelter.operators.top_k import top_k_per_group
from tests.compare import assert_same_rows
from tests.rows import make_dataframe

SCHEMA = "key string, id bigint, value bigint"


def make_rows() -> list[tuple]:
    """Generate rows for many small keys and one hot key with a run of equal values spanning several slices."""
    rng = random.Random(5)
    hot_key_rows = [
        ("hot", n, 1 if 60 < n < 170 else rng.randrange(3)) for n in range(250)
    ]
    return sorted(
        hot_key_rows
        + [
            (f"{rng.choice('agz')}{rng.randrange(9)}", 1000 + n, rng.randrange(2))
            for n in range(150)
        ]
    )


ROWS = make_rows()
ROWS_BY_KEY = [list(rows) for _, rows in groupby(ROWS, key=lambda row: row[0])]


@pytest.fixture(scope="module")
def rows(spark):
    return make_dataframe(spark, random.Random(0).sample(ROWS, len(ROWS)), SCHEMA)


@pytest.fixture(scope="module", params=[1, 2, 13, 500])
def slices(request, rows):
    return Slices.of(rows, ["key"], ["id"], count=request.param)


def test_with_row_number_returns_ordered_rows(rows, slices):
    expected = [
        (*row, n) for group in ROWS_BY_KEY for n, row in enumerate(group, start=1)
    ]
    assert [
        tuple(row) for row in slices.with_row_number(rows, "n").collect()
    ] == expected


def test_previous_value(rows, slices):
    expected = [
        (*row, group[i - 1][2] if i else None)
        for group in ROWS_BY_KEY
        for i, row in enumerate(group)
    ]
    assert_same_rows(
        slices.with_previous(rows, "value", "previous").collect(), expected
    )


def test_prior_max(rows, slices):
    expected = [
        (*row, max((r[2] for r in group[:i]), default=None))
        for group in ROWS_BY_KEY
        for i, row in enumerate(group)
    ]
    assert_same_rows(slices.with_prior_max(rows, "value", "peak").collect(), expected)


def test_neighbours(rows, slices):
    local_minima_df = slices.with_neighbours(
        rows, ["id", "value"], F.expr("value < before.value AND value <= after.value")
    )
    triples = [
        triple for group in ROWS_BY_KEY for triple in zip(group, group[1:], group[2:])
    ]
    expected = [(a[1], b[1], c[1]) for a, b, c in triples if a[2] > b[2] <= c[2]]
    assert_same_rows(
        local_minima_df.select("before.id", "id", "after.id").collect(), expected
    )


@pytest.mark.parametrize("min_length", [1, 3])
def test_runs(rows, slices, min_length):
    actual_df = slices.runs(
        rows,
        ["value"],
        lambda a, b: a.value == b.value,
        F.col("length") >= min_length,
        peaks=["id"],
    )
    runs = [
        list(run)
        for group in ROWS_BY_KEY
        for _, run in groupby(group, key=lambda row: row[2])
    ]
    expected = [
        (run[0][0], run[0][1], run[-1][1], len(run), run[-1][1])
        for run in runs
        if len(run) >= min_length
    ]
    assert_same_rows(
        actual_df.select("key", "first.id", "last.id", "length", "id").collect(),
        expected,
    )


def test_rows_skewed_on_one_key_and_minute_are_partitioned_evenly(spark):
    skewed_columns = [
        "if(id % 3 = 0, 0, id % 50) AS key",
        "if(id % 3 = 0, 7, id % 999) AS minute",
    ]
    df = spark.range(90_000).selectExpr("id", *skewed_columns)
    partition_sizes_df = (
        Slices.of(df, ["key"], ["minute", "id"], count=16)
        .spread(df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 1.4 * 90_000 / 16


def test_slice_boundaries_from_another_table_give_same_result(spark, rows):
    other_df = make_dataframe(
        spark,
        [
            (None, None, 0),
            ("hot", None, 0),
            ("hot", 99, 0),
            ("hot", 99, 0),
            ("zz", 1, 0),
        ],
        SCHEMA,
    )
    slices = Slices.of(other_df, ["key"], ["id"], count=5)
    assert slices.label(rows).select(SLICE_COLUMN).distinct().count() > 1
    row_numbers = [row.n for row in slices.with_row_number(rows, "n").collect()]
    assert row_numbers == [n + 1 for group in ROWS_BY_KEY for n in range(len(group))]


def test_top_k_per_group(rows):
    actual_df = top_k_per_group(
        rows.repartition(7), ["key"], [F.desc("value"), "id"], 3
    )
    ranked = [
        sorted(group, key=lambda row: (-row[2], row[1]))[:3] for group in ROWS_BY_KEY
    ]
    assert_same_rows(
        actual_df.collect(),
        [(*row, rank) for top in ranked for rank, row in enumerate(top, start=1)],
    )
