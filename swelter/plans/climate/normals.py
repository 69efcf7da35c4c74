"""Climate normals for each location, aggregated across all years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.clock import epoch_minutes_to_hour
from swelter.functions.columns import sample_stddev
from swelter.operators.facts import filter_dated_facts, filter_timed_facts
from swelter.schemas import MEASURES
from swelter.sources.warehouse import Source, read_facts


def compute_diurnal_profile(facts: DataFrame) -> DataFrame:
    """Compute the count, means and temperature standard deviation per location, month of year and hour of day."""
    time_keys = [
        F.month("date_id").alias("month"),
        epoch_minutes_to_hour("minute").alias("hour"),
    ]
    averages = [F.avg(measure).alias(measure) for measure in MEASURES]
    grouped = filter_timed_facts(facts, *MEASURES).groupBy("location_id", *time_keys)
    return grouped.agg(
        F.count("*").alias("facts"),
        *averages,
        sample_stddev("temperature").alias("temperature_sd")
    )


def diurnal_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each location's average hourly conditions for every month of the year."""
    return compute_diurnal_profile(read_facts(spark, source))


def compute_monthly_normals(facts: DataFrame, min_facts: int = 30) -> DataFrame:
    """Compute ``normal_temperature`` and ``normal_sd`` per location and month of year.

    Groups with fewer than ``min_facts`` facts or a constant temperature are excluded.
    """
    by_month = filter_dated_facts(facts, "temperature").groupBy(
        "location_id", F.month("date_id").alias("month")
    )
    normals = by_month.agg(
        F.avg("temperature").alias("normal_temperature"),
        F.stddev_samp("temperature").alias("normal_sd"),
        (
            (F.count("*") >= min_facts) & (F.min("temperature") < F.max("temperature"))
        ).alias("founded"),
    )
    return normals.filter("founded").drop("founded")
