"""Streaming deduplication of readings that senders or the transport deliver more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swelter.functions.columns import all_not_null
from swelter.scratch import make_scratch_path
from swelter.sources.tables import Batch, Table
from swelter.sources.topics import BATCH_LIMIT_OPTIONS, stream_table
from swelter.streaming.runner import Run

DEDUP_KEYS = ("location", "read_at", "temperature", "humidity")
UNIQUE_READINGS_SCHEMA = "location string, read_at timestamp_ntz, temperature double, humidity double, reading_id bigint"


def start_deduplication(
    readings: DataFrame, target: Table, runner: Run
) -> StreamingQuery:
    """Append the first occurrence of each reading. State never expires, so arbitrarily late duplicates are dropped.

    ``dropDuplicates`` would shuffle every copy of a reading to one task. An aggregation combines
    duplicates before the shuffle, and a reading counts as new if it has appeared in only one batch.
    """
    timestamped_df = readings.filter(all_not_null("location", "read_at")).withColumn(
        "batch_time", F.current_timestamp()
    )
    deduplicated_df = timestamped_df.groupBy(*DEDUP_KEYS).agg(
        F.min("reading_id").alias("reading_id"),
        (F.min("batch_time") == F.max("batch_time")).alias("new"),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if target.note().holds(batch):
            # The state store is updated only when the batch is evaluated, so a replay must run even though it writes nothing.
            batch_df.write.format("noop").mode("append").save()
        else:
            target.append(batch_df.filter("new"), batch)

    return runner.for_each_batch(deduplicated_df, process_batch, output_mode="update")


def stream_drop_repeats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the sensor readings into a table, and return its contents."""
    output = output or make_scratch_path(spark, "unique")
    target = Table(spark, f"{output}/sensor_readings", UNIQUE_READINGS_SCHEMA)
    runner = Run(f"{output}/progress", every)
    readings = stream_table(
        spark, source, "sensor_readings", runner.progress, BATCH_LIMIT_OPTIONS
    )
    start_deduplication(readings, target, runner).awaitTermination()
    return target.read()
