"""Time series for charts and models, built from each location's irregularly spaced readings."""

from datetime import date, time
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    epoch_minutes_to_timestamp,
)
from swelter.functions.columns import floor_to_multiple
from swelter.operators.facts import filter_timed_facts
from swelter.operators.star import get_trailing_period
from swelter.plans.defaults import TODAY
from swelter.schemas import MEASURES
from swelter.sources.warehouse import Source, read_facts, read_locations

NOON = time(12)


def get_latest_facts_as_of(
    facts: DataFrame, locations: DataFrame, start: date, end: date, as_of: time = NOON
) -> DataFrame:
    """Return each known location's latest fact at the ``as_of`` cutoff on every date from ``start`` through ``end``.

    This gives as-of join semantics without a join. Each fact is assigned to the first cutoff at or after it,
    and only the latest per location and cutoff is shuffled. That fact is then forward-filled until the next.
    """
    first_cutoff, last_cutoff = (
        (day - date(1970, 1, 1)).days * MINUTES_PER_DAY
        + as_of.hour * MINUTES_PER_HOUR
        + as_of.minute
        for day in (start, end)
    )
    minute, cutoff = F.col("minute"), F.col("moment")
    valid_from = F.greatest(
        minute + F.pmod(first_cutoff - minute, F.lit(MINUTES_PER_DAY)),
        F.lit(first_cutoff),
    ).alias("moment")
    eligible = filter_timed_facts(facts.filter(F.col("date_id") <= end)).filter(
        minute <= last_cutoff
    )
    value_cols = ["id", *MEASURES, "warning_level"]
    bucketed = eligible.select(
        "location_id",
        valid_from,
        minute,
        *value_cols,
        _recency_sort_key().alias("recency"),
    )
    # Add a placeholder row for every known location. Any fact assigned to the first cutoff takes precedence.
    placeholders = locations.select(
        "location_id", F.lit(first_cutoff).alias("moment"), F.lit(True).alias("listed")
    )
    by_cutoff = bucketed.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "location_id", "moment"
    )
    fact = F.struct(
        F.max(minute).alias("minute"),
        *[F.max_by(name, "recency").alias(name) for name in value_cols],
    )
    latest = by_cutoff.agg(fact.alias("fact"), F.max("listed").alias("listed"))

    window = Window.partitionBy("location_id").orderBy("moment")
    valid_to = (
        F.lead(cutoff, 1, last_cutoff + MINUTES_PER_DAY).over(window) - MINUTES_PER_DAY
    )
    intervals = latest.withColumns(
        {"until": valid_to, "listed": F.max("listed").over(window)}
    )
    cutoffs = F.explode(F.sequence(cutoff, "until", F.lit(MINUTES_PER_DAY)))
    snapshots = intervals.filter("listed AND moment <= until").withColumn(
        "moment", cutoffs
    )
    age = (cutoff - F.col("fact.minute")).alias("age_minutes")
    return snapshots.select(
        "location_id", epoch_minutes_to_timestamp(cutoff).alias("as_of"), "fact.*", age
    ).drop("minute")


def _recency_sort_key() -> Column:
    """Build an exact decimal sort key that orders facts by minute and then id, with null ids first.

    Spark can use hash aggregation for the maximum of a number, but sorts all facts for the maximum of a struct.
    """
    id_or_sentinel = F.coalesce(
        F.col("id").cast("decimal(20)"), F.lit(Decimal(-(2**63) - 1))
    )
    return F.col("minute").cast("decimal(14)") * F.lit(Decimal(2**65)) + id_or_sentinel


def conditions_as_of(
    spark: SparkSession, source: Source, start: date | None = None, end: date = TODAY
) -> DataFrame:
    """Return each location's last known conditions at noon on each date of a period, by default the trailing one."""
    return get_latest_facts_as_of(
        read_facts(spark, source),
        read_locations(spark, source),
        start or get_trailing_period(end)[0],
        end,
    )


def downsample_by_week(facts: DataFrame) -> DataFrame:
    """Keep the first, last, coldest and warmest fact per location and week (M4 aggregation, Jugel et al., 2014)."""
    point = F.struct("minute", "id", "temperature")
    m4_points = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct("temperature", "minute", "id")),
        F.min_by(point, F.struct(-F.col("temperature"), "minute", "id")),
    )
    by_week = filter_timed_facts(facts, "temperature").groupBy(
        "location_id", F.trunc("date_id", "week").alias("week_start")
    )
    downsampled = by_week.agg(F.array_distinct(m4_points).alias("points")).select(
        "location_id", "week_start", F.inline("points")
    )
    return downsampled.select(
        "id",
        "location_id",
        "week_start",
        epoch_minutes_to_timestamp("minute").alias("minute_at"),
        "temperature",
    )


def chart_downsample(spark: SparkSession, source: Source) -> DataFrame:
    """Downsample each location's temperatures to a few points per week, preserving peaks for long-range charts."""
    return downsample_by_week(read_facts(spark, source))


def resample_hourly(facts: DataFrame, max_filled_hours: int = 6) -> DataFrame:
    """Compute hourly means per location, linearly interpolating gaps of up to ``max_filled_hours``.

    Interpolated rows have a ``facts`` count of 0. Each window partition holds one row per observed hour,
    so its size is bounded by the time range for any location.
    """
    value_cols = ["temperature", "humidity"]
    by_hour = filter_timed_facts(facts, *value_cols).groupBy(
        "location_id", floor_to_multiple("minute", MINUTES_PER_HOUR).alias("start")
    )
    observed = by_hour.agg(
        F.count("*").alias("facts"), *[F.avg(name).alias(name) for name in value_cols]
    )
    next_row = F.lead(F.struct("start", *value_cols)).over(
        Window.partitionBy("location_id").orderBy("start")
    )

    step = F.col("step")
    hours_to_next = ((F.col("next.start") - F.col("start")) / MINUTES_PER_HOUR).cast(
        "bigint"
    )
    hours_to_fill = F.when(
        hours_to_next - 1 <= max_filled_hours, hours_to_next - 1
    ).otherwise(0)
    exploded = observed.withColumn("next", next_row).withColumn(
        "step", F.explode(F.sequence(F.lit(0), hours_to_fill))
    )

    def interpolate(name: str) -> Column:
        current = F.col(name)
        return F.when(step == 0, current).otherwise(
            current
            + (F.col("next")[name] - current) * F.try_divide(step, hours_to_next)
        )

    return exploded.select(
        "location_id",
        epoch_minutes_to_timestamp(F.col("start") + step * MINUTES_PER_HOUR).alias(
            "hour_start"
        ),
        F.when(step == 0, F.col("facts")).otherwise(0).alias("facts"),
        *[interpolate(name).alias(name) for name in value_cols],
    )


def hourly_series_filled(
    spark: SparkSession, source: Source, max_filled_hours: int = 6
) -> DataFrame:
    """Resample each location's readings hourly and interpolate short gaps, for consumers that need even spacing."""
    return resample_hourly(read_facts(spark, source), max_filled_hours)
