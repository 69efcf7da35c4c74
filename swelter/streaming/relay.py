"""Streaming job that relays payloads from the gateway's landing zone to the raw topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swelter.operators.messages import (
    QUARANTINE_SCHEMA,
    filter_accepted,
    parse_payloads,
    rejected,
)
from swelter.scratch import make_scratch_path
from swelter.session import cached
from swelter.sources.tables import Batch, Table
from swelter.sources.topics import FolderTopic, Topic, subscribe_payloads
from swelter.sources.warehouse import table_path
from swelter.streaming.runner import Run


def start_relay(
    payloads: DataFrame, target: Topic, quarantine: Table, runner: Run
) -> StreamingQuery:
    """Forward strictly valid UTF-8 JSON payloads byte for byte, regardless of schema, and quarantine the rest."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(parse_payloads(batch_df).drop("plain", "document")) as parsed_df:
            quarantine.append(rejected(parsed_df, "relay"), batch)
            target.publish(filter_accepted(parsed_df), batch)

    return runner.in_steps(payloads, "message_offset", process_batch)


def stream_relay(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Relay the landed payloads into a raw topic folder, and return the published messages."""
    output = output or make_scratch_path(spark, "relay")
    topic = FolderTopic(f"{output}/raw_messages")
    quarantine = Table(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
    runner = Run(f"{output}/progress", every)
    payloads = subscribe_payloads(
        spark, table_path(spark, source, "sensor_payloads"), runner.progress
    )
    start_relay(payloads, topic, quarantine, runner).awaitTermination()
    return topic.read(spark).select(
        F.col("message_offset").alias("payload_id"),
        F.col("sent_at").alias("received_at"),
        F.col("payload").cast("string").alias("message"),
    )
