"""Build the date and time dimensions. Facts without matching dimension rows are dropped from every report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.clock import (
    MINUTES_PER_DAY,
    epoch_minutes_to_timestamp,
    time_key,
)
from swelter.schemas import DATES_SCHEMA, TIMES_SCHEMA
from swelter.scratch import make_scratch_path
from swelter.sources.tables import Table
from swelter.sources.warehouse import Source, read_table


def generate_date_rows(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one row per date from ``start`` through ``end``. Month and day names are English in any locale."""
    offsets = spark.range((end - start).days + 1)
    dates = offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_id")
    )
    return dates.withColumns(
        {
            "year": F.year("date_id"),
            "month": F.month("date_id"),
            "day": F.dayofmonth("date_id"),
            "month_name": F.date_format("date_id", "MMMM"),
            "day_name": F.date_format("date_id", "EEEE"),
        }
    )


def generate_time_rows(spark: SparkSession) -> DataFrame:
    """Generate one row per minute, from ``00:00:00`` to ``23:59:00``."""
    timestamp = epoch_minutes_to_timestamp("id")
    columns = [
        time_key(timestamp).alias("time_id"),
        F.hour(timestamp).alias("hour"),
        F.minute(timestamp).alias("minute"),
    ]
    return spark.range(MINUTES_PER_DAY).select(*columns)


def upsert_dimension(
    existing: DataFrame, updates: DataFrame, key: str, target: Table
) -> DataFrame:
    """Upsert ``updates`` into ``existing`` on ``key`` and overwrite ``target`` with the result.

    Returns the new or changed rows, with ``action`` set to ``insert`` or ``update``.
    """
    target.replace(
        existing.join(updates, key, "left_anti").unionByName(updates).hint("rebalance")
    )
    before = existing.select(key, F.struct(*updates.columns).alias("before"))
    changes = updates.join(before, key, "left").filter(
        ~F.struct(*updates.columns).eqNullSafe(F.col("before"))
    )
    return changes.select(
        *updates.columns,
        F.when(F.isnull("before"), "insert").otherwise("update").alias("action")
    )


def build_date_dimension(
    spark: SparkSession,
    source: Source,
    start: date = date(2023, 1, 1),
    end: date = date(2028, 12, 31),
    output: str | None = None,
) -> DataFrame:
    """Write the date dimension with a date range upserted, and return the inserted or updated rows."""
    target = Table(spark, output or make_scratch_path(spark, "dates"), DATES_SCHEMA)
    return upsert_dimension(
        read_table(spark, source, "date_dimension"),
        generate_date_rows(spark, start, end),
        "date_id",
        target,
    )


def build_time_dimension(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the time dimension with every minute of the day upserted, and return the inserted or updated rows."""
    target = Table(spark, output or make_scratch_path(spark, "times"), TIMES_SCHEMA)
    return upsert_dimension(
        read_table(spark, source, "time_dimension"),
        generate_time_rows(spark),
        "time_id",
        target,
    )
