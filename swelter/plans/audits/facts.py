"""Fact table audits: orphaned, duplicate and late-arriving facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.columns import any_of
from swelter.operators.enrichment import FACT_VALUE_COLUMNS
from swelter.operators.facts import filter_timed_facts
from swelter.operators.lookup import join_lookup
from swelter.operators.ordered import Slices
from swelter.operators.star import Star
from swelter.sources.warehouse import Source, open_warehouse, read_facts, read_star

ORPHAN_FLAG_KEYS = {
    "no_location": "location_id",
    "no_date": "date_id",
    "no_time": "time_id",
    "no_warning": "warning_level",
}


def with_orphan_flags(star: Star) -> DataFrame:
    """Add the flags in :data:`ORPHAN_FLAG_KEYS` to each fact, marking foreign keys with no dimension match."""
    facts = star.facts
    for (flag, key), dimension in zip(
        ORPHAN_FLAG_KEYS.items(),
        (star.locations, star.dates, star.times, star.warnings),
    ):
        facts = join_lookup(
            facts, dimension.select(key, F.lit(False).alias(flag)), [key], "left"
        )
    return facts.fillna(True, list(ORPHAN_FLAG_KEYS))


def find_orphans(star: Star) -> DataFrame:
    """Return the facts unmatched in at least one dimension, with their four foreign keys and a flag for each."""
    return (
        with_orphan_flags(star)
        .select("id", *ORPHAN_FLAG_KEYS.values(), *ORPHAN_FLAG_KEYS)
        .filter(any_of(map(F.col, ORPHAN_FLAG_KEYS)))
    )


def orphan_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Report the facts that the star join silently drops, and which dimensions have no match."""
    return find_orphans(read_star(spark, source))


def find_duplicates(facts: DataFrame) -> DataFrame:
    """Return one row per group of facts that differ only in ``id``. Uses map-side aggregation, not a self-join."""
    groups = facts.groupBy(*FACT_VALUE_COLUMNS).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("copies"),
    )
    return groups.filter("copies > 1").select(
        "first_id", "last_id", "copies", "location_id", "date_id", "time_id"
    )


def repeated_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate readings, which are double-counted in every mean."""
    return find_duplicates(read_facts(spark, source))


def measure_lateness(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Count each location's facts that arrived after one with a later event time, and compute the maximum delay.

    Dates missing from the date dimension are excluded; otherwise one bad sensor timestamp would mark all others late.
    """
    timed_facts = (
        filter_timed_facts(facts)
        .join(dates, "date_id", "left_semi")
        .select("location_id", "id", "minute")
    )
    arrival_slices = Slices.of(
        facts.filter(F.isnotnull("location_id")), ["location_id"], ["id"]
    )
    delay = F.greatest(F.col("newest_before") - F.col("minute"), F.lit(0))
    with_delay = arrival_slices.with_prior_max(
        timed_facts, "minute", "newest_before"
    ).withColumn("delay", delay)
    return with_delay.groupBy("location_id").agg(
        F.count("*").alias("facts"),
        F.count_if(F.col("delay") > 0).alias("late_facts"),
        F.max("delay").alias("max_delay_minutes"),
        (F.max_by("delay", "id") > 0).alias("latest_is_late"),
    )


def late_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Report out-of-order arrivals per location, including whether the last ingested reading was late."""
    warehouse = open_warehouse(spark, source)
    return measure_lateness(
        warehouse.table("weather_data"), warehouse.dimension("date_dimension")
    )
