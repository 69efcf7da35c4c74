"""Next-day forecasts of mean temperature and heat warning probability.

Both models are trained on the dates before the trailing period and applied to that period.
All features come from windows that end the day before the target date, which prevents data leakage.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.clock import keys_to_epoch_minutes
from swelter.functions.columns import clamp, finite_or_null, all_not_null
from swelter.functions.heat import HOT_THRESHOLD, HOT_LEVEL, is_valid_level
from swelter.operators.facts import filter_dated_facts
from swelter.operators.least_squares import fit_shared_weights, predict
from swelter.operators.star import get_trailing_period
from swelter.plans.defaults import TODAY
from swelter.plans.models.features import (
    PLAUSIBLE_CELSIUS,
    encode_time_of_day,
    preceding_days_window,
    is_plausible_temperature,
)
from swelter.scratch import materialize, materialize_measured
from swelter.sources.warehouse import Source, read_facts, read_locations

LOOK_BACK_DAYS = (3, 14)
TEMPERATURE_RIDGE_PENALTY = 10.0

WARNING_LOOK_BACK_DAYS = (1, 7, 30)
# The L2 penalty is divided by the number of training samples, so regularization weakens as history grows.
WARNING_RIDGE_PENALTY = 20.0


def build_temperature_features(
    facts: DataFrame, locations: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return one feature row per known location and date whose previous day has facts, plus the feature names.

    The model predicts the ``change`` from ``anchor``, the previous day's mean excluding implausible values.
    That mean is noisier when based on few facts, and biased if they all come from
    one time of day; the features let the model correct for both.
    """
    valid_temperature = F.when(is_plausible_temperature(), F.col("temperature"))
    time_aggs = {
        name: F.coalesce(F.avg(column), F.lit(0.0))
        for name, column in encode_time_of_day(keys_to_epoch_minutes()).items()
    }
    daily = (
        filter_dated_facts(facts, "temperature")
        .groupBy("location_id", "date_id")
        .agg(
            F.avg("temperature").alias("actual"),
            F.avg(valid_temperature).alias("clean"),
            F.count("*").alias("facts"),
            *[agg.alias(name) for name, agg in time_aggs.items()],
        )
    )
    lagged = _prepare_location_days(daily, locations).withColumns(
        {
            "yesterday": F.first(F.struct("actual", "clean", "facts", *time_aggs)).over(
                preceding_days_window(1)
            )
        }
        | {
            f"usual_{days}": F.avg("clean").over(preceding_days_window(days))
            for days in LOOK_BACK_DAYS
        }
    )
    baseline = F.coalesce(
        "yesterday.clean",
        f"usual_{LOOK_BACK_DAYS[-1]}",
        clamp("yesterday.actual", *PLAUSIBLE_CELSIUS),
    )
    samples = lagged.filter(F.isnotnull("yesterday")).withColumns(
        {"previous": F.col("yesterday.actual"), "anchor": baseline}
    )

    features = {name: F.col("yesterday")[name] for name in time_aggs}
    for days in LOOK_BACK_DAYS:
        features[f"pull_{days}"] = F.coalesce(
            F.col(f"usual_{days}") - F.col("anchor"), F.lit(0.0)
        )
        features[f"doubt_{days}"] = features[f"pull_{days}"] / F.sqrt("yesterday.facts")
    featurized = samples.withColumns(
        {"change": F.col("clean") - F.col("anchor"), **features}
    )
    columns = [
        "location_id",
        "date_id",
        "actual",
        "previous",
        "anchor",
        "change",
        *features,
    ]
    return featurized.select(*columns), list(features)


def forecast_temperatures(
    facts: DataFrame, locations: DataFrame, start: date, end: date
) -> DataFrame:
    """Train a ridge regression on the dates before ``start`` and predict from ``start`` through ``end``."""
    samples, features = build_temperature_features(
        facts.filter(F.col("date_id") <= end), locations
    )
    samples = materialize(samples)
    training = samples.filter((F.col("date_id") < start) & all_not_null("change"))
    weights = fit_shared_weights(
        training, features, "change", TEMPERATURE_RIDGE_PENALTY
    )
    forecast = (F.col("anchor") + predict(features, weights)).alias("forecast")
    return samples.filter(F.col("date_id") >= start).select(
        "location_id", "date_id", "actual", "previous", forecast
    )


def forecast_next_day_temperature(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return each location's forecast, actual and previous-day mean temperatures for the trailing period."""
    return forecast_temperatures(
        read_facts(spark, source),
        read_locations(spark, source),
        *get_trailing_period(today),
    )


def build_warning_features(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the ``warned`` label and ``inputs`` feature array per known location and date whose previous day has facts.

    The features are rolling means of the warning flag and of the daily peak's margin over the threshold.
    """
    margin = clamp(
        F.when(is_plausible_temperature(), finite_or_null("feels_like_temperature"))
        - HOT_THRESHOLD,
        -15.0,
        10.0,
    )
    by_day = (
        filter_dated_facts(facts)
        .filter(is_valid_level())
        .groupBy("location_id", "date_id")
    )
    daily = by_day.agg(
        (F.max("warning_level") >= HOT_LEVEL).alias("warned"),
        F.max(margin).alias("margin"),
    )

    def rolling_mean(value: Column, days: int) -> Column:
        return F.coalesce(F.avg(value).over(preceding_days_window(days)), F.lit(0.0))

    metrics = (F.col("warned").cast("double"), F.col("margin"))
    features = F.array(
        *[
            rolling_mean(metric, days)
            for metric in metrics
            for days in WARNING_LOOK_BACK_DAYS
        ]
    )
    lagged = _prepare_location_days(daily, locations).withColumns(
        {"inputs": features, "follows": F.count("*").over(preceding_days_window(1))}
    )
    return lagged.filter("follows > 0").select(
        "location_id", "date_id", "warned", "inputs"
    )


def predict_warnings(
    facts: DataFrame, locations: DataFrame, start: date, end: date
) -> DataFrame:
    """Train a logistic regression on the dates before ``start`` and predict from ``start`` through ``end``."""
    is_training = F.col("date_id") < start
    samples, counts = materialize_measured(
        build_warning_features(facts.filter(F.col("date_id") <= end), locations),
        cases=F.count_if(is_training),
        warned=F.count_if(is_training & F.col("warned")),
    )
    if 0 < counts["warned"] < counts["cases"]:
        ml_columns = {
            "features": array_to_vector(F.col("inputs")),
            "label": F.col("warned").cast("double"),
        }
        estimator = LogisticRegression(
            regParam=WARNING_RIDGE_PENALTY / counts["cases"],
            maxIter=2**31 - 1,
            tol=1e-5,
        )
        model = estimator.fit(samples.filter(is_training).withColumns(ml_columns))
        odds = F.exp(
            sum(F.col("inputs")[i] * float(w) for i, w in enumerate(model.coefficients))
            + model.intercept
        )
    else:
        # The training data has at most one class, so fall back to the Laplace-smoothed base rate.
        odds = F.lit((counts["warned"] + 1) / (counts["cases"] - counts["warned"] + 1))
    probability = (1 - 1 / (1 + odds)).alias("probability")
    return samples.filter(~is_training).select(
        "location_id", "date_id", "warned", probability
    )


def predict_next_day_warning(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Return the predicted probability of reaching level 2, and the outcome, per location and trailing-period date."""
    return predict_warnings(
        read_facts(spark, source),
        read_locations(spark, source),
        *get_trailing_period(today),
    )


def _prepare_location_days(daily: DataFrame, locations: DataFrame) -> DataFrame:
    return daily.join(locations.select("location_id"), "location_id").withColumn(
        "day_number", F.unix_date("date_id")
    )
