"""Sensor audits: reporting gaps, stuck values and spikes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.functions.clock import MINUTES_PER_DAY, epoch_minutes_to_timestamp
from swelter.functions.columns import floor_to_multiple
from swelter.operators.facts import run_columns, filter_timed_facts, timeline
from swelter.operators.star import get_trailing_period
from swelter.plans.defaults import TODAY
from swelter.sources.warehouse import Source, read_facts, read_locations


def measure_coverage(facts: DataFrame, locations: DataFrame, today: date) -> DataFrame:
    """Return the last reporting date, trailing-period fact and day counts, and ``status`` for each of ``locations``."""
    start, _ = get_trailing_period(today)
    period_date = F.when(F.col("date_id") >= start, F.col("date_id")).alias(
        "period_date"
    )
    by_date = facts.filter(F.col("date_id") <= today).groupBy(
        "location_id", period_date
    )
    daily_stats = by_date.agg(
        F.max("date_id").alias("last_date"), F.count("*").alias("facts")
    )
    location_stats = daily_stats.groupBy("location_id").agg(
        F.max("last_date").alias("last_date"),
        F.sum(F.when(F.isnotnull("period_date"), F.col("facts"))).alias("period_facts"),
        F.count("period_date").cast("int").alias("period_days"),
    )
    coverage = locations.select("location_id", "location_name").join(
        location_stats, "location_id", "left"
    )
    status = (
        F.when(F.col("period_days") > 0, "active")
        .when(F.isnotnull("last_date"), "silent")
        .otherwise("never")
    )
    return coverage.fillna(0, ["period_facts", "period_days"]).withColumn(
        "status", status
    )


def location_coverage(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Report which locations are active, silent or have never reported; the last two have a stale or empty page."""
    return measure_coverage(
        read_facts(spark, source), read_locations(spark, source), today
    )


def find_gaps(
    facts: DataFrame, longer_than_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Find gaps of more than ``longer_than_minutes`` between a location's consecutive readings.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last minute
    are shuffled and sorted. The number of rows per location is therefore bounded by the date range.
    """
    time_bucket = floor_to_multiple("minute", longer_than_minutes + 1)
    by_bucket = filter_timed_facts(facts).groupBy("location_id", time_bucket)
    bucket_bounds = by_bucket.agg(
        F.min("minute").alias("first"), F.max("minute").alias("last")
    )
    next_minute = F.lead("first").over(
        Window.partitionBy("location_id").orderBy("first")
    )
    gaps = bucket_bounds.withColumn("resumed", next_minute).withColumn(
        "gap_minutes", F.col("resumed") - F.col("last")
    )
    return gaps.filter(F.col("gap_minutes") > longer_than_minutes).select(
        "location_id",
        epoch_minutes_to_timestamp("last").alias("gap_start"),
        epoch_minutes_to_timestamp("resumed").alias("gap_end"),
        "gap_minutes",
    )


def reporting_gaps(
    spark: SparkSession, source: Source, longer_than_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Report outages in which a location stored no readings for longer than the threshold (one day by default)."""
    return find_gaps(read_facts(spark, source), longer_than_minutes)


def find_stuck_runs(facts: DataFrame, min_facts: int = 5) -> DataFrame:
    """Find runs of at least ``min_facts`` consecutive facts with the same temperature and humidity."""
    value_cols = ["temperature", "humidity"]

    def is_unchanged(previous: Column, current: Column) -> Column:
        return (previous.temperature == current.temperature) & (
            previous.humidity == current.humidity
        )

    timed_facts = filter_timed_facts(facts, *value_cols).select(
        "location_id", "minute", "id", *value_cols
    )
    runs = timeline(facts).runs(
        timed_facts, value_cols, is_unchanged, keep=F.col("length") >= min_facts
    )
    return runs.select(*run_columns(), "first.temperature", "first.humidity")


def stuck_sensors(spark: SparkSession, source: Source, min_facts: int = 5) -> DataFrame:
    """Report runs in which a location repeatedly sent identical values."""
    return find_stuck_runs(read_facts(spark, source), min_facts)


def find_spikes(
    facts: DataFrame, threshold_degrees: float = 10.0, within_minutes: int = 60
) -> DataFrame:
    """Find facts more than ``threshold_degrees`` above or below both adjacent readings, each within ``within_minutes``."""
    before, after, minute, temperature = map(
        F.col, ("before", "after", "minute", "temperature")
    )
    is_close_in_time = (minute - before.minute <= within_minutes) & (
        after.minute - minute <= within_minutes
    )
    deltas = [temperature - before.temperature, temperature - after.temperature]
    exceeds_threshold = (F.least(*deltas) > threshold_degrees) | (
        F.greatest(*deltas) < -threshold_degrees
    )
    timed_facts = filter_timed_facts(facts, "temperature").select(
        "location_id", "minute", "id", "temperature"
    )
    spikes = timeline(facts).with_neighbours(
        timed_facts,
        ["minute", "temperature"],
        keep=is_close_in_time & exceeds_threshold,
    )
    return spikes.select(
        "id",
        "location_id",
        epoch_minutes_to_timestamp(minute).alias("minute_at"),
        "temperature",
        before.temperature.alias("previous_temperature"),
        after.temperature.alias("next_temperature"),
    )


def temperature_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Report isolated readings that deviate sharply from both adjacent readings and so trigger false warnings."""
    return find_spikes(read_facts(spark, source))
