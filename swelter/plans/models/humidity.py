"""Imputation of missing humidity from temperature, season and time of day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.columns import clamp
from swelter.operators.facts import filter_timed_facts
from swelter.operators.least_squares import fit_least_squares, predict
from swelter.operators.lookup import join_lookup
from swelter.plans.models.features import (
    encode_time_of_day,
    is_plausible_temperature,
    encode_day_of_year,
)
from swelter.scratch import materialize_measured
from swelter.sources.warehouse import Source, read_facts, read_locations

# Facts on these days of the month are held out to evaluate the estimates.
TEST_DAYS = (10, 20, 30)

RIDGE_PENALTY = 2.0
NEUTRAL_HUMIDITY = 50.0


def estimate_humidity(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return a humidity ``estimate`` for each known location's facts whose ``kind`` is ``missing`` or ``test``.

    A separate ridge regression is trained on each location's remaining facts. Locations without
    training data fall back to the network mean.
    """
    humidity = F.col("humidity")
    is_valid = F.coalesce(humidity.between(0, 100), F.lit(False))
    kind = F.when(~is_valid, "missing").when(
        F.dayofmonth("date_id").isin(*TEST_DAYS), "test"
    )
    features = {
        # A large constant keeps the ridge penalty on the intercept small.
        "level": F.lit(10.0),
        "warmth": F.when(
            is_plausible_temperature(), (F.col("temperature") - 20) / 5
        ).otherwise(0.0),
        "faulty": (~is_plausible_temperature()).cast("double"),
        **encode_day_of_year(),
        **encode_time_of_day(F.col("minute")),
    }
    derived_columns = {"kind": kind, "excess": humidity - NEUTRAL_HUMIDITY, **features}
    samples = filter_timed_facts(facts, "temperature").withColumns(derived_columns)

    training = samples.filter(F.isnull("kind"))
    excess_sum = F.sum("excess").alias("total")
    fits = fit_least_squares(
        training,
        ["location_id"],
        list(features),
        "excess",
        RIDGE_PENALTY,
        extra=[excess_sum],
    )
    models, network_stats = materialize_measured(
        locations.select("location_id").join(fits, "location_id", "left"),
        excess=F.try_divide(F.sum("total"), F.sum("cases")),
    )
    predicted_excess = F.coalesce(
        predict(list(features), F.col("weights")), F.lit(network_stats["excess"] or 0.0)
    )
    to_predict = join_lookup(
        samples.filter(F.isnotnull("kind")),
        models.select("location_id", "weights"),
        ["location_id"],
    )
    estimate = clamp(predicted_excess + NEUTRAL_HUMIDITY, 0.0, 100.0).alias("estimate")
    return to_predict.select(
        "id",
        "location_id",
        "kind",
        F.when(is_valid, humidity).alias("humidity"),
        estimate,
    )


def impute_humidity(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing humidity so that incomplete facts can be kept. Also return estimates for held-out facts."""
    return estimate_humidity(read_facts(spark, source), read_locations(spark, source))
