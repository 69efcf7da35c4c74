"""Reporting steps from the fact table to the report page."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators import means
from swelter.operators.latest import condition_texts, latest_by_name
from swelter.operators.ordered import Slices
from swelter.operators.star import get_trailing_period
from swelter.plans.defaults import DEFAULT_LOCATION, TODAY
from swelter.plans.reports.locations import resolve_names
from swelter.plans.reports.means import mean_by_day
from swelter.schemas import MEASURES
from swelter.sources.warehouse import Source, open_warehouse, read_locations, read_star


def scan_warehouse_table(
    spark: SparkSession, source: Source, table: str = "weather_data"
) -> DataFrame:
    """Read a warehouse table by name, using the schema discovered from storage."""
    return open_warehouse(spark, source).discover(table)


def lookup_location(
    spark: SparkSession, source: Source, location_name: str = DEFAULT_LOCATION
) -> DataFrame:
    """Look up the coordinates of a location name."""
    matching_locations = read_locations(spark, source).filter(
        F.col("location_name") == location_name
    )
    return resolve_names(matching_locations).select(
        "location_name", "latitude", "longitude"
    )


def join_location(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join the facts to the location dimension, adding the name and coordinates."""
    star = read_star(spark, source)
    return star.join_locations(star.facts)


def join_time(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join the facts to the time dimension, adding the hour and minute."""
    star = read_star(spark, source)
    return star.join_times(star.facts)


def join_date(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join the facts to the date dimension, adding the calendar fields."""
    star = read_star(spark, source)
    return star.join_dates(star.facts)


def join_warning(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join the facts to the warning dimension, adding the warning text."""
    star = read_star(spark, source)
    return star.join_warnings(star.facts)


def filter_location(
    spark: SparkSession, source: Source, location_name: str = DEFAULT_LOCATION
) -> DataFrame:
    """Filter the joined facts to one location name."""
    return read_star(spark, source).at(location_name).history()


def filter_day(spark: SparkSession, source: Source, day: date = TODAY) -> DataFrame:
    """Filter the joined facts to one date."""
    return read_star(spark, source).on(day).history()


def filter_date_range(
    spark: SparkSession,
    source: Source,
    start: date = date(2025, 1, 1),
    end: date = TODAY,
) -> DataFrame:
    """Filter the joined facts to an inclusive date range."""
    return read_star(spark, source).between(start, end).history()


def filter_trailing_period(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Filter the joined facts to ``today`` and the preceding 30 days."""
    return read_star(spark, source).between(*get_trailing_period(today)).history()


def drop_incomplete_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Drop joined facts with a null or NaN in any column, as the mean charts do."""
    return read_star(spark, source).complete().history()


def sort_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each joined fact's ``position`` within its location name, ordered by id."""
    facts = (
        read_star(spark, source)
        .history()
        .filter(F.isnotnull("location_name"))
        .select("location_name", "id")
    )
    return Slices.of(facts, ["location_name"], ["id"]).with_row_number(
        facts, "position"
    )


def latest_reading(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three measures of the latest fact for each location name."""
    return latest_by_name(read_star(spark, source)).select("location_name", *MEASURES)


def latest_warning(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest fact's warning for each location name, which is not necessarily the most severe."""
    return latest_by_name(read_star(spark, source)).select(
        "location_name", "warning_level", "warning_text"
    )


def format_conditions(spark: SparkSession, source: Source) -> DataFrame:
    """Format each fact's measures for display on the page."""
    display_texts = condition_texts()
    return (
        read_star(spark, source)
        .facts.withColumns(display_texts)
        .select("id", *display_texts)
    )


def sort_buckets(
    spark: SparkSession, source: Source, grain: str = "month"
) -> DataFrame:
    """Compute each bucket's chart ``position`` per location name over all history, in numeric (not label) order."""
    return means.bucket_means(read_star(spark, source), grain).select(
        "location_name", "label", "position"
    )


def bucket_label(
    spark: SparkSession, source: Source, padded: bool = False
) -> DataFrame:
    """Return each complete fact's bucket label at every grain."""
    labels = [
        means.grain_label(grain, padded).alias(f"{grain}_label")
        for grain in means.GRAINS
    ]
    return read_star(spark, source).complete().history().select("id", *labels)


def select_measures(
    spark: SparkSession, source: Source, measures: tuple[str, ...] = ("humidity",)
) -> DataFrame:
    """Return the trailing period's daily means for the selected measures only."""
    return means.keep_measures(mean_by_day(spark, source), measures)


def display_column_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the trailing period's daily means, with measure columns renamed to their chart legend names."""
    return means.with_display_names(mean_by_day(spark, source))
