"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        if path.stem in statement:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection.sql(statement).to_arrow_table()


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert_same_rows(_to_rows(actual.select(expected.column_names)), _to_rows(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, treating NaNs as equal and tolerating floating-point summation error."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, wanted in zip(actual, expected):
        assert row == wanted or (
            len(row) == len(wanted) and all(map(_values_match, row, wanted))
        ), f"{row} is not {wanted}"
    assert len(actual) == len(expected)


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    inexact = [value for value in row if value is None or isinstance(value, float)]
    return exact, ["" if value is None else f"{value + 1e-7:.5e}" for value in inexact]


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(wanted)
        )
    return value == wanted
