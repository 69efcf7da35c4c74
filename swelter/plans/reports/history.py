"""Fact history joined to the dimensions, for one location or all locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators.ordered import Slices
from swelter.operators.star import HISTORY_COLUMNS, Star, is_complete
from swelter.plans.defaults import DEFAULT_LOCATION
from swelter.scratch import make_scratch_path
from swelter.sources.fact_stores import store_by_date
from swelter.sources.warehouse import Source, read_star


def with_history_position(star: Star) -> DataFrame:
    """Return the joined facts in arrival order, with a 1-based ``position`` computed in parallel."""
    id_slices = Slices.of(star.facts, [], ["id"])
    return id_slices.with_row_number(star.history(), "position").select(
        *HISTORY_COLUMNS, "position"
    )


def summarize_history(history: DataFrame) -> DataFrame:
    """Return the fact count, complete fact count, distinct location name count and id range for each date."""
    return history.groupBy("date_id").agg(
        F.count("*").alias("facts"),
        F.count_if(is_complete(history)).alias("complete_facts"),
        F.count_distinct("location_name").alias("names"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def location_history(
    spark: SparkSession, source: Source, location_name: str = DEFAULT_LOCATION
) -> DataFrame:
    """Return the full history of a location name in arrival order, with calendar fields and warning text."""
    return with_history_position(read_star(spark, source).at(location_name))


def history_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite the analysts' denormalized table of all joined facts and return a per-date summary of it."""
    export = store_by_date(
        read_star(spark, source).history(),
        output or make_scratch_path(spark, "history"),
    )
    return summarize_history(export.read())
