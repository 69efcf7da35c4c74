"""The current conditions of every location."""

from pyspark.sql import DataFrame, SparkSession

from swelter.operators.latest import condition_texts, latest_by_name
from swelter.sources.warehouse import Source, read_star


def current_conditions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest reading and warning for each location name, with formatted display strings."""
    return (
        latest_by_name(read_star(spark, source))
        .drop("date_id", "time_id")
        .withColumns(condition_texts())
    )
