"""Property-based tests. Each example is a whole table, since a Spark job per value would be slow."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from swelter.functions.heat import to_warning_level
from swelter.operators.enrichment import with_heat_metrics
from swelter.operators.messages import (
    READING_FIELDS,
    filter_accepted,
    decode,
    reading_json,
)
from swelter.plans.ingest.messages import READING_JSON_SCHEMA
from tests.rows import make_dataframe

FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)
MEASUREMENTS = st.floats(0, 100) | FINITE_FLOATS

spark_hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)


def table_strategy(*columns):
    return st.lists(st.tuples(*columns), min_size=50, max_size=200)


@spark_hypothesis_settings
@given(table_strategy(MEASUREMENTS, MEASUREMENTS))
def test_heat_index_equals_temperature_outside_valid_range_and_is_never_infinite(
    spark, rows
):
    for t, h, heat_index, level in with_heat_metrics(
        make_dataframe(spark, rows, "temperature double, humidity double")
    ).collect():
        assert heat_index == t or (h >= 40 and 27 <= t <= 66)
        assert (heat_index is None and level is None) or (
            math.isfinite(heat_index) and 0 <= level <= 5
        )


@spark_hypothesis_settings
@given(table_strategy(MEASUREMENTS))
def test_warning_level_is_monotonic_in_heat_index(spark, rows):
    levels = [
        row[0]
        for row in make_dataframe(spark, sorted(rows), "felt double")
        .select(to_warning_level("felt"))
        .collect()
    ]
    assert levels == sorted(levels)


@spark_hypothesis_settings
@given(table_strategy(st.text(), MEASUREMENTS, MEASUREMENTS))
def test_encode_decode_round_trip(spark, rows):
    encoded_df = make_dataframe(spark, rows, READING_JSON_SCHEMA).select(
        reading_json().cast("binary").alias("payload")
    )
    assert [
        tuple(row)
        for row in filter_accepted(decode(encoded_df)).select(*READING_FIELDS).collect()
    ] == rows
