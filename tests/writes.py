"""Helpers for inspecting the physical plans of a job's table writes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.settings import sql_settings


def get_plan_text(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def written_plans(spark) -> Iterator[list[str]]:
    """Capture the plans of Parquet writes in the block. Disables AQE so that reused exchanges appear in the plans."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(get_plan_text(writer._df))
        original_parquet(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch, sql_settings(
        spark, {"adaptive.enabled": "false"}
    ):
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def get_shuffle_keys(plan: str) -> list[set[str]]:
    """Return the partitioning columns of each shuffle in the plan."""
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"- Exchange \w+partitioning\((.*)", plan)
    ]
