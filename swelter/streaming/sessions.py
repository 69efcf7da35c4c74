"""Sessionize each location's readings with a five-minute inactivity gap.

Spark's ``session_window`` sends all readings of a location to one task, and without a watermark
it rewrites every session in every batch. Here a session is stored as one fragment per date instead.
A late reading then updates only its own date, and fragments are merged across midnight at read time.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros_to_timestamp,
    date_key,
    timestamp_to_epoch_micros,
)
from swelter.functions.columns import finite_or_null, floor_to_multiple, all_not_null
from swelter.operators.means import sum_aggs
from swelter.scratch import make_scratch_path
from swelter.sources.tables import SEGMENT_COLUMN
from swelter.streaming.views import LiveView

SESSION_GAP_MICROS = 300 * MICROS_PER_SECOND

_DAY_MICROS = 86_400 * MICROS_PER_SECOND
_TOTAL_COLUMNS = ("readings", "temperature_count", "temperature_sum")


class ReportingSessions(LiveView):
    """Reporting sessions, stored as fragments spanning ``first`` to ``last`` in epoch microseconds."""

    schema = "location string, first bigint, last bigint, readings bigint, temperature_count bigint, temperature_sum double"

    def reduce(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate readings into five-minute slots and merge the slots into session fragments.

        A slot never spans two sessions, so at most 288 rows per location and date need sorting.
        """
        temperature = finite_or_null("temperature")
        timestamped_df = df.filter(all_not_null("location", "read_at")).withColumns(
            {
                "micros": timestamp_to_epoch_micros("read_at"),
                SEGMENT_COLUMN: date_key("read_at").cast("string"),
            }
        )
        slots_df = timestamped_df.groupBy(
            "location",
            SEGMENT_COLUMN,
            floor_to_multiple("micros", SESSION_GAP_MICROS).alias("slot"),
        ).agg(
            F.min("micros").alias("first"),
            F.max("micros").alias("last"),
            F.count("*").alias("readings"),
            F.count(temperature).alias("temperature_count"),
            F.sum(temperature).alias("temperature_sum"),
        )
        return self.combine(slots_df)

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return _merge_session_fragments(partials_df, ["location", SEGMENT_COLUMN])

    def present(self, state_df: DataFrame) -> DataFrame:
        """Merge fragments across midnight and return one row per session.

        Only fragments near midnight, at most two per date, share a window partition with others of their location.
        """
        first, last = F.col("first"), F.col("last")
        within_date = floor_to_multiple(
            first - SESSION_GAP_MICROS, _DAY_MICROS
        ) == floor_to_multiple(last + SESSION_GAP_MICROS, _DAY_MICROS)
        sessions_df = _merge_session_fragments(
            state_df.withColumn("alone", F.when(within_date, first)),
            ["location", "alone"],
        )
        return sessions_df.select(
            "location",
            epoch_micros_to_timestamp(first).alias("started_at"),
            epoch_micros_to_timestamp(last).alias("ended_at"),
            "readings",
            F.try_divide("temperature_sum", "temperature_count").alias("temperature"),
        )


def _merge_session_fragments(
    fragments_df: DataFrame, partition_columns: list[str]
) -> DataFrame:
    """Merge fragments that overlap or are within the session gap, grouped by ``partition_columns``."""
    window = Window.partitionBy(*partition_columns).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = fragments_df.withColumn(
        "opens", F.col("first") - max_previous_end > SESSION_GAP_MICROS
    )
    sessionized_df = flagged_df.withColumn("session", F.count_if("opens").over(window))
    bound_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    return (
        sessionized_df.groupBy(*partition_columns, "session")
        .agg(*bound_aggs, *sum_aggs(_TOTAL_COLUMNS))
        .drop("session")
    )


def stream_reporting_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return each location's reporting sessions."""
    view = ReportingSessions(spark, output or make_scratch_path(spark, "sessions"))
    return view.follow(source, "sensor_readings", every)
