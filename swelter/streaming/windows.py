"""Event-time window means computed directly from raw readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swelter.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros_to_timestamp,
    date_key,
    timestamp_to_epoch_micros,
)
from swelter.functions.columns import floor_to_multiple, is_finite, all_not_null
from swelter.operators.enrichment import with_heat_metrics
from swelter.operators.means import sum_aggs
from swelter.scratch import make_scratch_path
from swelter.session import cached
from swelter.sources.tables import SEGMENT_COLUMN, Batch, Table
from swelter.sources.topics import stream_table
from swelter.streaming.runner import Run
from swelter.streaming.views import LiveView

CLOSED_HOURS_SCHEMA = "location string, hour_start timestamp_ntz, readings bigint, temperature double, humidity double"

# Running sums, with the window start and latest event time in epoch microseconds.
_OPEN_HOURS_SCHEMA = "location string, start bigint, newest bigint, readings bigint, temperature double, humidity double"
_AVERAGED_COLUMNS = ("temperature", "humidity")
_HOUR_MICROS = 3600 * MICROS_PER_SECOND


def _filter_valid_readings(readings_df: DataFrame) -> DataFrame:
    return readings_df.filter(
        all_not_null("location", "read_at") & is_finite("temperature", "humidity")
    )


def start_hourly_aggregation(
    readings_df: DataFrame,
    output_table: Table,
    runner: Run,
    allowed_lateness: str = "2 hours",
) -> StreamingQuery:
    """Append each location's hourly means once, when event time reaches the hour's end plus ``allowed_lateness``.

    State holds only the sums of open hours, and late readings for closed hours are dropped. Spark's watermark
    is unsuitable here: it drops readings from before 1970, and it advances only between micro-batches,
    whose files may not be in arrival order.
    """
    state_table = Table(
        readings_df.sparkSession, f"{runner.progress}/open-hours", _OPEN_HOURS_SCHEMA
    )
    closes_at = timestamp_to_epoch_micros(
        epoch_micros_to_timestamp(F.col("start") + _HOUR_MICROS)
        + F.lit(allowed_lateness).cast("interval")
    )

    def is_closed(hours_df: DataFrame) -> Column:
        max_event_time = hours_df.agg(F.max("newest")).first()[0]
        return F.lit(False) if max_event_time is None else closes_at <= max_event_time

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        state_df = state_table.read()
        timestamped_df = batch_df.withColumns(
            {"newest": timestamp_to_epoch_micros("read_at"), "readings": F.lit(1)}
        )
        on_time_df = timestamped_df.withColumn(
            "start", floor_to_multiple("newest", _HOUR_MICROS)
        ).filter(~is_closed(state_df))
        hourly_groups = (
            on_time_df.select(state_df.columns)
            .union(state_df)
            .groupBy("location", "start")
        )
        with cached(
            hourly_groups.agg(
                F.max("newest").alias("newest"),
                *sum_aggs(["readings", *_AVERAGED_COLUMNS]),
            )
        ) as sums_df:
            hour_is_closed = is_closed(sums_df)
            means = {
                name: F.col(name) / F.col("readings") for name in _AVERAGED_COLUMNS
            }
            # Append closed hours first: once the state is replaced, a retry has nothing left to publish.
            output_table.append(
                sums_df.filter(hour_is_closed).withColumns(
                    {"hour_start": epoch_micros_to_timestamp("start"), **means}
                ),
                batch,
            )
            state_table.replace(sums_df.filter(~hour_is_closed), batch)

    return runner.in_steps(
        _filter_valid_readings(readings_df), "reading_id", process_batch
    )


def stream_closed_hours(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    allowed_lateness: str = "2 hours",
) -> DataFrame:
    """Publish each location's final hourly means after waiting ``allowed_lateness`` for late readings."""
    output = output or make_scratch_path(spark, "closed-hours")
    output_table = Table(spark, f"{output}/table", CLOSED_HOURS_SCHEMA)
    runner = Run(f"{output}/progress", every)
    readings_df = stream_table(spark, source, "sensor_readings", runner.progress)
    start_hourly_aggregation(
        readings_df, output_table, runner, allowed_lateness
    ).awaitTermination()
    return output_table.read()


class SlidingMeans(LiveView):
    """Mean feels-like temperature and max warning level per location, in one-hour windows sliding by 15 minutes."""

    schema = (
        "location string, window_start timestamp_ntz, readings bigint, "
        "feels_like_count bigint, feels_like_sum double, worst_level bigint"
    )

    def reduce(self, df: DataFrame) -> DataFrame:
        window_groups = with_heat_metrics(_filter_valid_readings(df)).groupBy(
            "location", F.window("read_at", "60 minutes", "15 minutes")
        )
        sums_df = window_groups.agg(
            F.count("*").alias("readings"),
            F.count("feels_like_temperature").alias("feels_like_count"),
            F.sum("feels_like_temperature").alias("feels_like_sum"),
            F.max("warning_level").alias("worst_level"),
        )
        start = F.col("window.start")
        return sums_df.withColumns(
            {"window_start": start, SEGMENT_COLUMN: date_key(start).cast("string")}
        ).drop("window")

    def combine(self, partials_df: DataFrame) -> DataFrame:
        totals = sum_aggs(["readings", "feels_like_count", "feels_like_sum"])
        max_level = F.max("worst_level").alias("worst_level")
        return partials_df.groupBy(SEGMENT_COLUMN, "location", "window_start").agg(
            *totals, max_level
        )

    def present(self, state_df: DataFrame) -> DataFrame:
        mean = F.try_divide("feels_like_sum", "feels_like_count").alias(
            "feels_like_temperature"
        )
        return state_df.select(
            "location", "window_start", "readings", mean, "worst_level"
        )


def stream_sliding_means(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return each location's one-hour moving average of feels-like temperature."""
    view = SlidingMeans(spark, output or make_scratch_path(spark, "sliding"))
    return view.follow(source, "sensor_readings", every)
