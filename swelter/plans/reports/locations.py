"""Queries for the location picker and the location page header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.sources.warehouse import Source, read_locations


def resolve_names(locations: DataFrame) -> DataFrame:
    """Deduplicate by name, keeping the lowest id, its coordinates and the count of ``locations`` with that name."""
    lowest_id_aggs = [
        F.min_by(name, "location_id").alias(name)
        for name in ("location_id", "latitude", "longitude")
    ]
    grouped_by_name = locations.filter(F.isnotnull("location_name")).groupBy(
        "location_name"
    )
    return grouped_by_name.agg(*lowest_id_aggs, F.count("*").alias("locations"))


def location_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored name and coordinates of every location for the location picker."""
    return read_locations(spark, source).select(
        "location_name", "latitude", "longitude"
    )


def location_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the coordinates shown in the page header for each location name."""
    return resolve_names(read_locations(spark, source))
