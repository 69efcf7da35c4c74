import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from swelter.llm.hilbert import hilbert_keys
from swelter.llm.neighbours import Search, find_nearest_neighbours
from swelter.llm.queries import embedding_neighbours, read_corpus
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows):
    ids, vectors = list(zip(*rows)) or ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_neighbours(
    vectors: np.ndarray, query_stride: int, k: int = 10
) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), query_stride):
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest, start=1)
        ]
    return rows


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_small_window_meets_recall_target_on_low_rank_data(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20_000, 4)) @ rng.normal(size=(4, 32)) + rng.normal(
        0, 0.01, (20_000, 32)
    )
    df = embeddings(spark, enumerate(vectors))
    actual = find_nearest_neighbours(
        df, df.filter("vec_id % 100 = 0"), Search(window=40)
    ).collect()
    assert recall(actual, brute_force_neighbours(vectors, 100)) >= 0.9


def test_embedding_neighbours_meets_recall_target_with_exact_distances(
    spark, large_warehouse
):
    df = read_corpus(spark, large_warehouse, "embeddings").orderBy("vec_id")
    vectors = np.array([row.embedding for row in df.collect()])
    result_df = embedding_neighbours(spark, large_warehouse)
    rows = result_df.orderBy("query_id", "rank").collect()
    expected = brute_force_neighbours(vectors, 100)
    assert recall(rows, expected) >= 0.9 and [row[:2] for row in rows] == [
        row[:2] for row in expected
    ]
    exact_distances = [
        np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]) for row in rows
    ]
    assert [row.score for row in rows] == pytest.approx(exact_distances, rel=1e-13)


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(6000, 3))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors))
    assert_same_rows(
        find_nearest_neighbours(df, df.filter("vec_id % 300 = 0")).collect(),
        brute_force_neighbours(vectors, 300),
    )


@pytest.mark.parametrize("count", [6, 25])
def test_small_table_returns_up_to_ten_neighbours(spark, count):
    vectors = np.random.default_rng(count).normal(size=(count, 8))
    df = embeddings(spark, enumerate(vectors))
    assert_same_rows(
        find_nearest_neighbours(df, df).collect(), brute_force_neighbours(vectors, 1)
    )


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 0.1]),
    ]
    df = embeddings(spark, rows + list(enumerate(invalid_vectors, start=10)))
    assert_same_rows(
        find_nearest_neighbours(df, df).collect(), [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, rows)
        ).collect()
        == []
    )
