"""Harmonic regression of each location's yearly and daily temperature cycles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.clock import epoch_minutes_to_hour
from swelter.operators.facts import filter_timed_facts
from swelter.operators.least_squares import fit_least_squares
from swelter.plans.models.features import encode_time_of_day, encode_day_of_year
from swelter.sources.warehouse import Source, read_facts


def fit_harmonics(
    facts: DataFrame, min_months: int = 6, min_hours: int = 6
) -> DataFrame:
    """Fit each location's intercept (``base``) and yearly and daily harmonics by least squares, and report ``rmse``.

    Locations whose facts cover too few months of the year or hours of the day are excluded.
    """
    features = {
        "base": F.lit(1.0),
        **encode_day_of_year(),
        **encode_time_of_day(F.col("minute")),
    }
    samples = filter_timed_facts(facts, "temperature").withColumns(features)
    month_count = _count_distinct_bitmask(F.month("date_id"))
    hour_count = _count_distinct_bitmask(epoch_minutes_to_hour("minute"))
    coverage_aggs = [month_count.alias("months"), hour_count.alias("hours")]
    fits = fit_least_squares(
        samples, ["location_id"], list(features), "temperature", extra=coverage_aggs
    )
    valid_fits = fits.filter(
        (F.col("months") >= min_months) & (F.col("hours") >= min_hours)
    )
    return valid_fits.select(
        "location_id", F.col("cases").alias("facts"), "weights.*", "rmse"
    )


def _count_distinct_bitmask(value: Column) -> Column:
    """Count distinct integers from 0 to 30 with a bitmask aggregate, which avoids a second shuffle."""
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), value)))


def seasonal_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each location's temperature cycles, which give an expected temperature for any date and time."""
    return fit_harmonics(read_facts(spark, source))
