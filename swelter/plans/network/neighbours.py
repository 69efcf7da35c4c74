"""Nearest-neighbour search and temperature comparison between neighbouring locations."""

from pyspark.sql import DataFrame, SparkSession

from swelter.operators.facts import daily_temperatures, group_into_date_blocks
from swelter.operators.neighbour_medians import with_neighbour_median
from swelter.operators.spatial import (
    get_valid_sites,
    find_nearest_neighbours,
    build_neighbourhoods,
)
from swelter.plans.defaults import NEIGHBOUR_RADIUS_KM
from swelter.sources.warehouse import Source, read_facts, read_locations


def nearest_locations(
    spark: SparkSession, source: Source, k: int = 3, radius_km: float = 100.0
) -> DataFrame:
    """Return each location's ``k`` nearest neighbours, for use as fallbacks when its sensor stops reporting."""
    return find_nearest_neighbours(
        get_valid_sites(read_locations(spark, source)), k, radius_km
    )


def compare_with_neighbours(
    facts: DataFrame, locations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return each location's daily mean ``temperature``, the count of ``neighbours`` reporting that day and their median."""
    neighbourhoods = build_neighbourhoods(get_valid_sites(locations), radius_km)
    comparison = with_neighbour_median(
        group_into_date_blocks(daily_temperatures(facts)), neighbourhoods
    )
    return comparison.withColumnRenamed("neighbour_median", "neighbour_temperature")


def neighbour_comparison(
    spark: SparkSession, source: Source, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compare each location's daily mean temperature with its neighbours' to detect badly placed or drifting sensors."""
    return compare_with_neighbours(
        read_facts(spark, source), read_locations(spark, source), radius_km
    )
