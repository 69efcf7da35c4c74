"""Fact filters and aggregations shared by the analyses. Location codes are used as stored, even if unknown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.functions.clock import (
    epoch_minutes_to_timestamp,
    is_time_key,
    keys_to_epoch_minutes,
)
from swelter.functions.columns import is_finite, all_not_null
from swelter.operators.means import fact_sum_aggs
from swelter.operators.ordered import Slices
from swelter.schemas import MEASURES

DAYS_PER_BLOCK = 128


def filter_dated_facts(facts: DataFrame, *finite_cols: str) -> DataFrame:
    """Return the facts with a non-null location and date, and finite values in ``finite_cols``."""
    has_keys = all_not_null("location_id", "date_id")
    return facts.filter(has_keys & is_finite(*finite_cols) if finite_cols else has_keys)


def filter_timed_facts(facts: DataFrame, *finite_cols: str) -> DataFrame:
    """Apply :func:`filter_dated_facts`, require a valid time key, and add ``minute`` (minutes since the epoch)."""
    return (
        filter_dated_facts(facts, *finite_cols)
        .filter(is_time_key())
        .withColumn("minute", keys_to_epoch_minutes())
    )


def timeline(facts: DataFrame) -> Slices:
    """Build per-location slices for the output of :func:`filter_timed_facts`, ordered by minute and then id."""
    return Slices.of(
        facts.withColumn("minute", keys_to_epoch_minutes()),
        ["location_id"],
        ["minute", "id"],
    )


def run_columns() -> list[Column]:
    """Return the output columns common to all runs found on the :func:`timeline`."""
    return [
        F.col("first.id").alias("first_id"),
        F.col("location_id"),
        epoch_minutes_to_timestamp("first.minute").alias("started_at"),
        epoch_minutes_to_timestamp("last.minute").alias("ended_at"),
        F.col("length").alias("facts"),
    ]


def daily_sums(facts: DataFrame) -> DataFrame:
    """Compute sums per location and date over the facts whose three measures are finite."""
    return (
        filter_dated_facts(facts, *MEASURES)
        .groupBy("location_id", "date_id")
        .agg(*fact_sum_aggs())
    )


def daily_temperatures(facts: DataFrame) -> DataFrame:
    """Average the finite ``temperature`` values per location and date."""
    by_day = filter_dated_facts(facts, "temperature").groupBy("location_id", "date_id")
    return by_day.agg(F.avg("temperature").alias("temperature"))


def daily_peaks(facts: DataFrame) -> DataFrame:
    """Compute ``peak_feels_like``, the maximum finite feels-like temperature per location and date."""
    by_day = filter_dated_facts(facts, "feels_like_temperature").groupBy(
        "location_id", "date_id"
    )
    return by_day.agg(F.max("feels_like_temperature").alias("peak_feels_like"))


def hot_days(facts: DataFrame, threshold: float) -> DataFrame:
    """Return the :func:`daily_peaks` above ``threshold``. The filter is pushed down to the scan."""
    return daily_peaks(facts.filter(F.col("feels_like_temperature") > threshold))


def group_into_date_blocks(daily: DataFrame) -> DataFrame:
    """Group :func:`daily_temperatures` into one row per location and ``block`` of dates, with a ``days`` array.

    Comparing locations then takes one row per pair and block, instead of one per pair and date.
    """
    block = F.floor(F.unix_date("date_id") / DAYS_PER_BLOCK).alias("block")
    return daily.groupBy("location_id", block).agg(
        F.collect_list(F.struct("date_id", "temperature")).alias("days")
    )
