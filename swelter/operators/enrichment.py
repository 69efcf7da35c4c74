"""Enrich readings and convert them to fact rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.functions.clock import date_key, utc_to_local, time_key, to_utc_ntz
from swelter.functions.heat import feels_like, to_warning_level
from swelter.operators.messages import RELAY_REASONS, decode, project_for_cache
from swelter.schemas import FACTS_SCHEMA, column_names

FACT_VALUE_COLUMNS = [name for name in column_names(FACTS_SCHEMA) if name != "id"]


def with_heat_metrics(readings: DataFrame) -> DataFrame:
    """Set ``feels_like_temperature`` and the ``warning_level`` derived from it."""
    with_feels_like = readings.withColumn(
        "feels_like_temperature", feels_like("temperature", "humidity")
    )
    return with_feels_like.withColumn(
        "warning_level", to_warning_level("feels_like_temperature")
    )


def with_calendar_keys(
    readings: DataFrame, timestamp_col: str | None, zone: str = "UTC"
) -> DataFrame:
    """Set ``time_id`` and ``date_id`` from the UTC column ``timestamp_col``, or from processing time if it is None.

    Both keys derive from the same timestamp, so ``23:59:00`` never pairs with the following date.
    """
    local_time = utc_to_local(
        to_utc_ntz(F.current_timestamp()) if timestamp_col is None else timestamp_col,
        zone,
    )
    return readings.withColumns(
        {"time_id": time_key(local_time), "date_id": date_key(local_time)}
    )


def enrich(
    readings: DataFrame, timestamp_col: str | None, zone: str = "UTC"
) -> DataFrame:
    """Set the feels-like temperature, the warning level and both calendar keys, preserving other columns."""
    return with_calendar_keys(with_heat_metrics(readings), timestamp_col, zone)


def parse_and_enrich_payloads(payloads: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse landed payloads into enriched readings, tagging invalid ones with the rejecting ``stage`` and ``reason``.

    If the heat index overflows, it is missing from the enriched message, which the loader would then reject.
    """
    enriched = enrich(decode(payloads), "sent_at", zone)
    stage = (
        F.when(F.col("reason").isin(*RELAY_REASONS), "relay")
        .when(F.isnull("reason"), "load")
        .otherwise("enrich")
    )
    reason = F.coalesce(
        "reason", F.when(F.isnull("feels_like_temperature"), "missing_field")
    )
    return project_for_cache(enriched.withColumns({"stage": stage, "reason": reason}))


def to_fact_rows(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the seven fact value columns, renaming ``location`` to ``location_id``."""
    return enriched.withColumnRenamed("location", "location_id").select(
        *keep, *FACT_VALUE_COLUMNS
    )
