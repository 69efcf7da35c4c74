"""Jobs that compute the enrichment columns for archived readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.clock import utc_to_local
from swelter.operators.enrichment import with_calendar_keys, with_heat_metrics
from swelter.sources.warehouse import Source, read_table


def heat_index(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feels-like temperature and warning level of each archived reading."""
    readings = with_heat_metrics(read_table(spark, source, "sensor_readings"))
    return readings.select("reading_id", "feels_like_temperature", "warning_level")


def local_calendar_keys(
    spark: SparkSession, source: Source, time_zone: str = "Europe/Zurich"
) -> DataFrame:
    """Return each archived reading's local date and minute keys in ``time_zone``.

    The UTC offset disambiguates the hour that repeats when daylight saving time ends.
    """
    readings = with_calendar_keys(
        read_table(spark, source, "sensor_readings"), "read_at", time_zone
    )
    offset = (
        (utc_to_local("read_at", time_zone) - F.col("read_at"))
        .cast("interval minute")
        .cast("int")
    )
    return readings.select(
        "reading_id", "date_id", "time_id", offset.alias("utc_offset_minutes")
    )
