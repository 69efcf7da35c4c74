"""Sensor fault detection and ranking for maintenance visits.

Each location is scored on seven fault indicators. The first three are relative to its
neighbours, so that shared weather cancels out. The healthy baseline is each indicator's
network-wide median and spread, which are robust to a minority of faulty sensors.

===========  ======================================================================
``drift``    total drift from its neighbours over its history, in °C
``noise``    standard deviation of its detrended daily difference from them, in °C
``sun``      daily amplitude in excess of theirs, e.g. from sun exposure, in °C
``errors``   fraction of its temperatures that are missing or out of range
``stuck``    fraction of its facts from hours with a constant temperature
``clock``    fraction of its facts with a missing, malformed or out-of-range time
``silence``  days since its last fact with a valid time
===========  ======================================================================
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.functions.clock import MINUTES_PER_HOUR, is_time_key, keys_to_epoch_minutes
from swelter.functions.columns import floor_to_multiple, all_not_null
from swelter.operators.areas import with_area_gap
from swelter.operators.least_squares import fit_least_squares
from swelter.operators.ordered import Slices
from swelter.operators.spatial import get_valid_sites
from swelter.plans.defaults import TODAY
from swelter.plans.models.features import (
    encode_time_of_day,
    is_plausible_temperature,
    encode_day_of_year,
)
from swelter.scratch import materialize, materialize_measured
from swelter.sources.warehouse import Source, read_facts, read_locations

# Lower bound on each indicator's spread, so that tiny deviations don't score highly in a very uniform network.
MIN_SPREADS = {
    "drift": 0.6,
    "noise": 0.4,
    "sun": 0.4,
    "errors": 0.01,
    "stuck": 0.02,
    "clock": 0.02,
    "silence": 5.0,
}

AREA_RADIUS_KM = 60.0
# Below these sample sizes an indicator is null, which the location's status reflects.
MIN_HOURS_FOR_SWING = 50
MIN_DAYS_COMPARED = 20
# A clock that was never set starts in this year.
UNSET_CLOCK_YEAR = 1970

SUSPECT_SCORE = 4.0
# Inactivity alone flags a sensor as suspect, but a long-retired sensor shouldn't outrank one that reports wrong values.
MAX_SILENCE_SCORE = SUSPECT_SCORE
# Absolute thresholds at which a sensor is suspect regardless of the network baseline.
FAILURE_THRESHOLDS = {"errors": 0.5, "stuck": 0.5, "clock": 0.5, "silence": 365}

_IQR_PER_SD = 1.349


def compute_fault_indicators(
    facts: DataFrame, locations: DataFrame, today: date
) -> DataFrame:
    """Return each known location's name, fact count and seven indicators, which are null if data is insufficient."""
    hourly = materialize(_summarize_hours(facts, today))

    def fraction_of_facts(condition: Column) -> Column:
        return F.sum(F.col("facts") * condition.cast("int")) / F.sum("facts")

    failure_stats = hourly.groupBy("location_id").agg(
        F.sum("facts").alias("facts"),
        (F.sum("errors") / F.sum("facts")).alias("errors"),
        fraction_of_facts(F.col("frozen")).alias("stuck"),
        fraction_of_facts(F.isnull("start")).alias("clock"),
        F.datediff(F.lit(today), F.max("date_id")).alias("silence"),
    )
    features = {
        "level": F.lit(100.0),
        **encode_day_of_year(),
        **encode_time_of_day(F.col("start") + MINUTES_PER_HOUR // 2),
    }
    valid_hours = hourly.filter(
        all_not_null("start", "temperature") & ~F.col("frozen")
    ).withColumns(features)
    fits = fit_least_squares(
        valid_hours, ["location_id"], list(features), "temperature", ridge=1.0
    )
    harmonics = fits.filter(F.col("cases") >= MIN_HOURS_FOR_SWING).select(
        "location_id", "weights"
    )
    harmonics = materialize(harmonics.join(get_valid_sites(locations), "location_id"))

    indicators = locations.select("location_id", "location_name")
    for metrics in (
        failure_stats,
        _compute_drift_and_noise(valid_hours, harmonics),
        _compute_excess_swing(harmonics),
    ):
        indicators = indicators.join(metrics, "location_id", "left")
    return indicators.fillna(0, "facts").select(
        "location_id", "location_name", "facts", *MIN_SPREADS
    )


def _summarize_hours(facts: DataFrame, today: date) -> DataFrame:
    """Aggregate facts by location and hour in one scan. ``frozen`` requires a constant value for three facts or two hours.

    Facts with missing, malformed or out-of-range keys form one extra row per location, with a null date and ``start``.
    """
    valid_temperature = F.when(is_plausible_temperature(), F.col("temperature"))
    has_valid_time = (
        is_time_key()
        & (F.year("date_id") > UNSET_CLOCK_YEAR)
        & (F.col("date_id") <= today)
    )
    keys = {
        "date_id": F.col("date_id"),
        "start": floor_to_multiple(keys_to_epoch_minutes(), MINUTES_PER_HOUR),
    }
    hourly = facts.groupBy(
        "location_id",
        *[F.when(has_valid_time, key).alias(name) for name, key in keys.items()]
    ).agg(
        F.count("*").alias("facts"),
        F.count_if(F.isnull(valid_temperature)).alias("errors"),
        F.avg(valid_temperature).alias("temperature"),
        F.when(
            F.min(valid_temperature) == F.max(valid_temperature),
            F.min(valid_temperature),
        ).alias("only_value"),
    )
    constant_value = F.when(F.isnotnull("start"), F.col("only_value"))
    matches_previous = constant_value == F.lag(constant_value).over(
        Window.partitionBy("location_id").orderBy("start")
    )
    repeats_in_hour = F.isnotnull(constant_value) & (
        F.col("facts") - F.col("errors") >= 3
    )
    return hourly.withColumn(
        "frozen", F.coalesce(matches_previous | repeats_in_hour, F.lit(False))
    ).drop("only_value")


def _compute_drift_and_noise(hourly: DataFrame, harmonics: DataFrame) -> DataFrame:
    """Compute drift and noise after removing the daily cycle, since neighbours report at different times of day."""
    mean_columns = ("temperature", "day_sin", "day_cos")
    daily = hourly.groupBy("location_id", "date_id").agg(
        *[F.avg(name).alias(name) for name in mean_columns]
    )
    level_expr = (
        "temperature - weights.day_sin * day_sin - weights.day_cos * day_cos AS level"
    )
    levels = daily.join(harmonics, "location_id").selectExpr(
        "location_id", "site", "unix_date(date_id) AS day", level_expr
    )
    deviations = with_area_gap(
        materialize(levels), "level", AREA_RADIUS_KM, per=["day"]
    )

    trend_sd = F.regr_slope("gap", "day") * F.stddev_pop("day")
    # The range of a linear trend is √12 times its standard deviation.
    trends = deviations.groupBy("location_id").agg(
        F.count("*").alias("days"),
        (trend_sd * math.sqrt(12)).alias("drift"),
        F.sqrt(F.greatest(F.var_pop("gap") - trend_sd * trend_sd, F.lit(0.0))).alias(
            "noise"
        ),
    )
    return trends.filter(F.col("days") >= MIN_DAYS_COMPARED).drop("days")


def _compute_excess_swing(harmonics: DataFrame) -> DataFrame:
    amplitudes = harmonics.select(
        "location_id",
        "site",
        F.hypot("weights.day_sin", "weights.day_cos").alias("swing"),
    )
    return with_area_gap(amplitudes, "swing", AREA_RADIUS_KM).selectExpr(
        "location_id", "gap AS sun"
    )


def _robust_z_score(indicator: str, quartiles: list[float] | None) -> Column:
    """Return an indicator's z-score based on the network median and IQR. Only drift is two-sided."""
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    z_score = (F.col(indicator) - median) / max(
        (q3 - q1) / _IQR_PER_SD, MIN_SPREADS[indicator]
    )
    if indicator == "silence":
        # The value is null for a location that never reported; least() skips nulls, so it gets the maximum score.
        z_score = F.least(z_score, F.lit(MAX_SILENCE_SCORE))
    min_score = F.when(
        F.col(indicator) >= FAILURE_THRESHOLDS.get(indicator, math.inf), SUSPECT_SCORE
    ).otherwise(0.0)
    return F.greatest(F.abs(z_score) if indicator == "drift" else z_score, min_score)


def rank_sensors(facts: DataFrame, locations: DataFrame, today: date) -> DataFrame:
    """Rank known locations worst first, with their indicators, the top one (``main_sign``), its ``score`` and a ``status``.

    The status is ``suspect``, otherwise ``too little data`` if any indicator is null, otherwise ``healthy``.
    """
    quartile_aggs = {
        name: F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in MIN_SPREADS
    }
    indicators, quartiles = materialize_measured(
        compute_fault_indicators(facts, locations, today), **quartile_aggs
    )
    scored = indicators.withColumn(
        "scores",
        F.array(*[_robust_z_score(name, quartiles[name]) for name in MIN_SPREADS]),
    )
    score = F.array_max("scores")
    top_indicator = F.element_at(
        F.lit(list(MIN_SPREADS)), F.array_position("scores", score).cast("int")
    )
    is_suspect = score >= SUSPECT_SCORE
    status = (
        F.when(is_suspect, "suspect")
        .when(all_not_null(*MIN_SPREADS), "healthy")
        .otherwise("too little data")
    )
    result_columns = {
        "score": score,
        "main_sign": F.when(score > 0, top_indicator),
        "suspect": is_suspect,
        "status": status,
    }
    classified = scored.withColumns({**result_columns, "health": -score}).drop("scores")
    ranked = Slices.of(classified, [], ["health", "location_id"]).with_row_number(
        classified, "rank"
    )
    return ranked.select("rank", *indicators.columns, *result_columns)


def detect_faulty_sensors(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Rank locations by indicators of drift, sun exposure or failure, to prioritize maintenance visits."""
    return rank_sensors(read_facts(spark, source), read_locations(spark, source), today)
