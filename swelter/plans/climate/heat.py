"""Heat analyses: warning level shares, heat episodes, heat waves, daily extremes and location rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.functions.columns import finite_or_null
from swelter.functions.heat import HOT_THRESHOLD, is_valid_level
from swelter.operators.facts import (
    daily_peaks,
    filter_dated_facts,
    hot_days,
    run_columns,
    filter_timed_facts,
    timeline,
)
from swelter.operators.top_k import top_k_per_group
from swelter.sources.warehouse import Source, open_warehouse, read_facts, read_locations


def compute_level_shares(facts: DataFrame, warnings: DataFrame) -> DataFrame:
    """Return the count and share of facts at each level in ``warnings``, per location and month."""
    month_keys = ["location_id", "month_start"]
    monthly = filter_dated_facts(facts).withColumn(
        "month_start", F.trunc("date_id", "month")
    )
    counts = (
        monthly.groupBy(*month_keys, "warning_level")
        .agg(F.count("*").alias("facts"))
        .join(warnings, "warning_level")
    )
    share = F.col("facts") / F.sum("facts").over(Window.partitionBy(*month_keys))
    return counts.select(
        *month_keys, "warning_level", "warning_text", "facts", share.alias("share")
    )


def warning_level_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly distribution of warning levels for each location."""
    warehouse = open_warehouse(spark, source)
    return compute_level_shares(
        warehouse.table("weather_data"), warehouse.dimension("warning_dimension")
    )


def find_heat_episodes(
    facts: DataFrame, min_level: int = 3, max_gap_minutes: int = 60
) -> DataFrame:
    """Find each location's runs at ``min_level`` or above, split by a lower level or a gap over ``max_gap_minutes``."""

    def continues_episode(previous: Column, current: Column) -> Column:
        return (
            previous.hot
            & current.hot
            & (current.minute - previous.minute <= max_gap_minutes)
        )

    timed_facts = filter_timed_facts(facts.filter(is_valid_level())).select(
        "location_id",
        "minute",
        "id",
        (F.col("warning_level") >= min_level).alias("hot"),
        F.col("warning_level").alias("peak_level"),
        finite_or_null("feels_like_temperature").alias("peak_feels_like"),
    )
    peak_cols = ["peak_level", "peak_feels_like"]
    runs = timeline(facts).runs(
        timed_facts,
        ["hot"],
        continues_episode,
        keep=F.col("first.hot"),
        peaks=peak_cols,
    )
    return runs.select(*run_columns(), *peak_cols)


def heat_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group consecutive readings at a high warning level into episodes with a start, end and peak."""
    return find_heat_episodes(read_facts(spark, source))


def find_heat_waves(
    facts: DataFrame, threshold: float = HOT_THRESHOLD, min_days: int = 3
) -> DataFrame:
    """Find each location's runs of ``min_days`` or more consecutive days with peak feels-like above ``threshold``."""
    row_number = F.row_number().over(
        Window.partitionBy("location_id").orderBy("date_id")
    )
    with_wave_id = hot_days(facts, threshold).withColumn(
        "wave", F.unix_date("date_id") - row_number
    )
    waves = with_wave_id.groupBy("location_id", "wave").agg(
        F.min("date_id").alias("start_date"),
        F.max("date_id").alias("end_date"),
        F.count("*").cast("int").alias("days"),
        F.max("peak_feels_like").alias("peak_feels_like"),
        F.min_by("date_id", F.struct(-F.col("peak_feels_like"), "date_id")).alias(
            "peak_date"
        ),
    )
    return waves.filter(F.col("days") >= min_days).drop("wave")


def heat_waves(spark: SparkSession, source: Source) -> DataFrame:
    """Return each location's runs of three or more consecutive hot days."""
    return find_heat_waves(read_facts(spark, source))


def find_extremes(facts: DataFrame) -> DataFrame:
    """Return the min and max temperature and their times per location and date, breaking ties by lowest id."""
    by_day = filter_dated_facts(facts, "temperature").groupBy("location_id", "date_id")
    return by_day.agg(
        F.count("*").alias("facts"),
        F.min("temperature").alias("min_temperature"),
        F.min_by("time_id", F.struct("temperature", "id")).alias("min_time_id"),
        F.max("temperature").alias("max_temperature"),
        F.min_by("time_id", F.struct(-F.col("temperature"), "id")).alias("max_time_id"),
        F.max(F.when(is_valid_level(), F.col("warning_level"))).alias("worst_level"),
    )


def daily_extremes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each location's daily low, high and worst warning level, which means and latest readings don't show."""
    return find_extremes(read_facts(spark, source))


def rank_by_heat(facts: DataFrame, locations: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` known locations per date by peak feels-like temperature, breaking ties by location id."""
    peaks = daily_peaks(facts).join(
        locations.select("location_id", "location_name"), "location_id"
    )
    ranked = top_k_per_group(
        peaks, ["date_id"], [F.desc("peak_feels_like"), "location_id"], top_k
    )
    return ranked.select(
        "date_id", "place", "location_id", "location_name", "peak_feels_like"
    )


def hottest_locations(
    spark: SparkSession, source: Source, top_k: int = 10
) -> DataFrame:
    """Return the locations with the highest feels-like temperature on each date."""
    return rank_by_heat(read_facts(spark, source), read_locations(spark, source), top_k)
