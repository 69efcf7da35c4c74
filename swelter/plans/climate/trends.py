"""Per-location trends: rolling means, year-over-year comparisons and exponential smoothing.

Facts are first aggregated by day or month, so each window partition holds at most one
row per calendar period, regardless of how many facts a location has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.operators.facts import daily_sums, daily_temperatures, filter_dated_facts
from swelter.operators.means import SUM_COLUMNS, means_from_sums, fact_sum_aggs
from swelter.operators.star import TRAILING_DAYS
from swelter.schemas import MEASURES
from swelter.sources.warehouse import Source, read_facts

_PRIOR_YEAR_ALIASES = {
    "facts": "prior_facts",
    "temperature": "prior_temperature",
    "feels_like_temperature": "prior_feels_like",
    "humidity": "prior_humidity",
}

_SCAN_FAN_IN = 8
_POSSIBLE_DATES = 2**32


def compute_rolling_means(
    facts: DataFrame, lookback_days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute means per location and observed date, over that date and the preceding ``lookback_days`` days."""
    window = (
        Window.partitionBy("location_id")
        .orderBy("day_number")
        .rangeBetween(-lookback_days, 0)
    )
    totals = {name: F.sum(name).over(window) for name in SUM_COLUMNS} | {
        "days": F.count("*").over(window).cast("int")
    }
    rolling_sums = (
        daily_sums(facts)
        .withColumn("day_number", F.unix_date("date_id"))
        .withColumns(totals)
    )
    return rolling_sums.select(
        "location_id", "date_id", "days", "facts", *means_from_sums()
    )


def rolling_period_means(spark: SparkSession, source: Source) -> DataFrame:
    """Return each location's trailing-period means as of every observed date, giving a smoothed trend."""
    return compute_rolling_means(read_facts(spark, source))


def compare_with_prior_year(facts: DataFrame) -> DataFrame:
    """Return the count and means per location and month, with those of the same month exactly one year earlier."""
    keys = ["location_id", "year", "month"]
    dated = filter_dated_facts(facts, *MEASURES).withColumns(
        {"year": F.year("date_id"), "month": F.month("date_id")}
    )
    monthly = (
        dated.groupBy(*keys)
        .agg(*fact_sum_aggs())
        .select(*keys, "facts", *means_from_sums())
    )
    prior_year_window = (
        Window.partitionBy("location_id", "month").orderBy("year").rangeBetween(-1, -1)
    )
    prior_cols = {
        prior_name: F.first(name).over(prior_year_window)
        for name, prior_name in _PRIOR_YEAR_ALIASES.items()
    }
    return monthly.withColumns(prior_cols).fillna(0, ["prior_facts"])


def year_over_year_means(spark: SparkSession, source: Source) -> DataFrame:
    """Return each location's monthly means alongside those of the prior year."""
    return compare_with_prior_year(read_facts(spark, source))


def smooth_daily(daily: DataFrame, weight: float = 0.2) -> DataFrame:
    """Add ``smoothed``, the exponential moving average of ``temperature`` with smoothing factor ``weight``.

    Window functions can't express a recurrence, so it is unrolled as a prefix scan. Each row starts with its own
    term, and each pass adds the decayed partial sums of earlier rows, multiplying the number of rows covered.
    Passes stop when the decay factor underflows to zero in double precision, and all share one sort.
    """
    if not 0 <= weight <= 1:
        raise ValueError("weight must lie between 0 and 1")
    decay = 1 - weight
    window = Window.partitionBy("location_id").orderBy("date_id")
    row_weight = F.when(F.row_number().over(window) == 1, 1.0).otherwise(weight)
    df = daily.withColumn("smoothed", row_weight * F.col("temperature"))
    span = 1
    while span < _POSSIBLE_DATES and decay**span > 0:
        offsets = range(span, span * _SCAN_FAN_IN, span)
        lagged = [
            F.lag("smoothed", offset, 0.0).over(window) * decay**offset
            for offset in offsets
            if offset < 2**31
        ]
        df = df.withColumn("smoothed", sum(lagged, F.col("smoothed")))
        span = span * _SCAN_FAN_IN
    return df


def smoothed_daily_temperature(
    spark: SparkSession, source: Source, weight: float = 0.2
) -> DataFrame:
    """Return each location's daily mean temperature with its exponentially smoothed baseline."""
    return smooth_daily(daily_temperatures(read_facts(spark, source)), weight)
