"""Recover orphan facts dropped by the star join by normalizing their keys and registering unknown sensors."""

import string
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.columns import any_of
from swelter.operators.lookup import join_lookup
from swelter.operators.star import Star
from swelter.plans.audits.facts import ORPHAN_FLAG_KEYS, find_orphans, with_orphan_flags
from swelter.schemas import LOCATIONS_SCHEMA
from swelter.scratch import materialize, make_scratch_path
from swelter.sources.fact_stores import store_by_date
from swelter.sources.tables import Table
from swelter.sources.warehouse import Source, read_star, read_facts_with_all_columns

_TIME_OF_DAY_PATTERN = r"\A((?:[01][0-9]|2[0-3]):[0-5][0-9]):[0-5][0-9]\z"


def with_normalized_keys(flagged_df: DataFrame) -> DataFrame:
    """Normalize the join keys that :func:`with_orphan_flags` marked as unmatched.

    Location ids are trimmed and upper-cased, and times are truncated to the minute.
    """
    normalized_id = F.nullif(
        F.translate(
            F.trim("location_id"), string.ascii_lowercase, string.ascii_uppercase
        ),
        F.lit(""),
    )
    truncated_time = F.regexp_replace("time_id", _TIME_OF_DAY_PATTERN, "$1:00")
    return flagged_df.withColumns(
        {
            "location_id": F.coalesce(
                F.when(F.col("no_location"), normalized_id), "location_id"
            ),
            "time_id": F.when(F.col("no_time"), truncated_time).otherwise(
                F.col("time_id")
            ),
        }
    )


def build_placeholder_locations(
    normalized_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Build a placeholder for each non-blank location id still unmatched, named by its id and without coordinates."""
    ids_df = (
        normalized_df.filter(F.trim("location_id") != "")
        .select("location_id")
        .distinct()
    )
    return ids_df.join(locations_df, "location_id", "left_anti").withColumn(
        "location_name", F.col("location_id")
    )


def recover_orphan_facts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write repaired copies of the facts and locations under ``output`` and return each orphan's outcome."""
    output = output or make_scratch_path(spark, "recovery")
    star = read_star(spark, source, read_facts_with_all_columns(spark, source))
    orphans_df = materialize(
        with_normalized_keys(find_orphans(star)).drop(*ORPHAN_FLAG_KEYS)
    )
    placeholders_df = materialize(
        build_placeholder_locations(orphans_df, star.locations)
    )

    # Write locations first so that a repaired fact never references a missing placeholder.
    locations_table = Table(spark, f"{output}/location_dimension", LOCATIONS_SCHEMA)
    locations_table.replace(
        star.locations.unionByName(placeholders_df, allowMissingColumns=True)
    )
    store_by_date(
        with_normalized_keys(with_orphan_flags(star)).select(star.facts.columns),
        f"{output}/weather_data",
    )
    return _get_recovery_outcomes(
        replace(star, facts=orphans_df, locations=locations_table.read()),
        placeholders_df,
    )


def _get_recovery_outcomes(
    repaired_star: Star, placeholders_df: DataFrame
) -> DataFrame:
    flagged_df = join_lookup(
        with_orphan_flags(repaired_star), placeholders_df, ["location_id"], "left"
    )
    is_placeholder = F.isnotnull("location_name")
    is_recovered = ~any_of(map(F.col, ORPHAN_FLAG_KEYS))
    return flagged_df.select(
        "id",
        "location_id",
        "time_id",
        is_placeholder.alias("placeholder"),
        is_recovered.alias("recovered"),
    )
