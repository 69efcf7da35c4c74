"""Correct stored feels-like temperatures and warning levels that differ from their recomputed values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.columns import is_finite
from swelter.functions.heat import feels_like, to_warning_level
from swelter.operators.evaluation import evaluate_once
from swelter.schemas import column_names
from swelter.scratch import make_scratch_path
from swelter.sources.fact_stores import store_by_date
from swelter.sources.tables import Table
from swelter.sources.warehouse import Source, read_facts_with_all_columns

CORRECTIONS_SCHEMA = "id bigint, old_feels_like double, old_level bigint, new_feels_like double, new_level bigint"

# Stored values have two decimal places, so smaller differences are not errors.
FEELS_LIKE_TOLERANCE = 0.01


def find_corrections(facts_df: DataFrame) -> DataFrame:
    """Return the old and new derived values of every fact that has finite measures and needs repair."""
    renames = {"feels_like_temperature": "old_feels_like", "warning_level": "old_level"}
    return (
        _recompute_derived_values(facts_df)
        .filter(_needs_repair())
        .withColumnsRenamed(renames)
        .select(*column_names(CORRECTIONS_SCHEMA))
    )


def apply_corrections(facts_df: DataFrame) -> DataFrame:
    """Return all facts, with corrected values for the rows reported by :func:`find_corrections`."""
    new_columns = {
        "feels_like_temperature": "new_feels_like",
        "warning_level": "new_level",
    }
    updates = {
        name: F.when(_needs_repair(), F.col(new_columns[name])).otherwise(F.col(name))
        for name in new_columns
    }
    return (
        _recompute_derived_values(facts_df)
        .withColumns(updates)
        .select(facts_df.columns)
    )


def _recompute_derived_values(facts_df: DataFrame) -> DataFrame:
    feels_like_df = evaluate_once(
        facts_df, {"new_feels_like": feels_like("temperature", "humidity")}
    )
    return feels_like_df.withColumn("new_level", to_warning_level("new_feels_like"))


def _needs_repair() -> Column:
    stored = F.col("feels_like_temperature")
    is_missing = F.isnull(stored) | F.isnan(stored) | F.isnull("warning_level")
    value_mismatch = F.abs(stored - F.col("new_feels_like")) > FEELS_LIKE_TOLERANCE
    level_mismatch = ~F.equal_null("warning_level", "new_level")
    # When the formula overflows, null is the correct value for both derived columns.
    is_expected_null = F.isnull(F.coalesce(stored, "warning_level", "new_feels_like"))
    return (
        is_finite("temperature", "humidity")
        & (is_missing | value_mismatch | level_mismatch)
        & ~is_expected_null
    )


def repair_derived_values(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the corrections and a repaired copy of the fact table under ``output``, and return the corrections."""
    output = output or make_scratch_path(spark, "repair")
    facts_df = read_facts_with_all_columns(spark, source)
    corrections_table = Table(spark, f"{output}/corrections", CORRECTIONS_SCHEMA)
    corrections_table.replace(find_corrections(facts_df))
    store_by_date(apply_corrections(facts_df), f"{output}/weather_data")
    return corrections_table.read()
