"""Jobs that decode the raw topic, quarantine invalid messages and replay archived readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.columns import row_index_in_partition
from swelter.operators import messages
from swelter.operators.messages import (
    QUARANTINE_SCHEMA,
    READING_FIELDS,
    filter_accepted,
    decode,
)
from swelter.schemas import MESSAGES_SCHEMA
from swelter.scratch import make_scratch_path
from swelter.sources.tables import Table
from swelter.sources.topics import FolderTopic, Topic
from swelter.sources.warehouse import Source, read_table

READING_JSON_SCHEMA = "location string, temperature double, humidity double"


def decode_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Decode the raw messages and return the valid readings with their three typed fields."""
    readings = filter_accepted(decode(read_table(spark, source, "raw_messages")))
    return readings.select(
        "topic_partition", "message_offset", "sent_at", *READING_FIELDS
    )


def quarantine_messages(
    spark: SparkSession, source: Source, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine invalid raw messages with their payloads, and return each one's size and rejection reason.

    With ``strict``, any invalid message raises an error instead, and nothing is written.
    """
    rejects = messages.rejected(
        decode(read_table(spark, source, "raw_messages")), "enrich"
    )
    if strict:
        messages.raise_on_rejects(rejects)
    quarantine_table = Table(
        spark, output or make_scratch_path(spark, "quarantine"), QUARANTINE_SCHEMA
    )
    quarantine_table.replace(rejects)
    size = F.coalesce(F.length("payload"), F.lit(0)).cast("bigint")
    return quarantine_table.read().select(
        "topic_partition", "message_offset", size.alias("payload_bytes"), "reason"
    )


def replay_readings(readings: DataFrame, topic: Topic) -> None:
    """Publish one JSON message per archived reading. Each input partition becomes a topic partition."""
    topic.publish(
        readings.select(
            F.spark_partition_id().cast("bigint").alias("topic_partition"),
            row_index_in_partition().alias("message_offset"),
            F.col("read_at").alias("sent_at"),
            messages.reading_json().cast("binary").alias("payload"),
            "reading_id",
        )
    )


def encode_readings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay the archive into a topic folder and return each published message with its parsed fields."""
    topic = FolderTopic(output or make_scratch_path(spark, "replay"))
    replay_readings(read_table(spark, source, "sensor_readings"), topic)
    published = Table(spark, topic.path, f"{MESSAGES_SCHEMA}, reading_id bigint").read()
    message = F.col("payload").cast("string")
    parsed = published.withColumns(
        {"message": message, "reading": F.from_json(message, READING_JSON_SCHEMA)}
    )
    return parsed.select("reading_id", "message", "reading.*")
