"""Streaming job that enriches messages from the raw topic and publishes them to the enriched topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swelter.operators import messages
from swelter.operators.enrichment import enrich
from swelter.operators.messages import ENRICHED_FIELDS, QUARANTINE_SCHEMA, decode
from swelter.schemas import MESSAGES_SCHEMA, column_names
from swelter.scratch import make_scratch_path
from swelter.session import cached
from swelter.sources.tables import Batch, Table
from swelter.sources.topics import FolderTopic, Topic, stream_table
from swelter.streaming.runner import Run


def enrich_messages(
    raw_df: DataFrame, processing_clock: bool = False, zone: str = "UTC"
) -> DataFrame:
    """Replace each valid payload with its enriched JSON. Invalid payloads are left unchanged and get a ``reason``.

    The date and time keys use the minute of ``sent_at``, or of the batch's processing time with ``processing_clock``.
    """
    enriched_df = enrich(
        decode(raw_df, without=messages.ADDED_FIELDS),
        None if processing_clock else "sent_at",
        zone,
    )
    payload = F.when(
        F.isnull("reason"), messages.enriched_json().cast("binary")
    ).otherwise(F.col("payload"))
    return enriched_df.withColumn("payload", payload).select(
        *column_names(MESSAGES_SCHEMA), "reason"
    )


def start_enrichment(
    raw_df: DataFrame,
    target: Topic,
    quarantine: Table,
    runner: Run,
    processing_clock: bool = False,
    zone: str = "UTC",
) -> StreamingQuery:
    """Publish each valid reading with its original fields plus the four derived ones, and quarantine the rest."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(enrich_messages(batch_df, processing_clock, zone)) as enriched_df:
            quarantine.append(messages.rejected(enriched_df, "enrich"), batch)
            target.publish(messages.filter_accepted(enriched_df), batch)

    return runner.in_steps(raw_df, "message_offset", process_batch)


def parse_enriched_messages(enriched_df: DataFrame) -> DataFrame:
    """Parse each enriched message into its seven fields, the sorted names of any extra keys, and its raw text."""
    extra_keys = F.array_join(
        F.sort_array(F.map_keys(messages.members_except(ENRICHED_FIELDS))), ","
    )
    return decode(enriched_df, ENRICHED_FIELDS).select(
        "topic_partition",
        "message_offset",
        *ENRICHED_FIELDS,
        F.coalesce(extra_keys, F.lit("")).alias("extra_keys"),
        F.col("payload").cast("string").alias("message"),
    )


def stream_enrich(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    every: str | None = None,
    processing_clock: bool = False,
) -> DataFrame:
    """Enrich the raw messages into a topic folder, and return the published messages with their parsed fields."""
    output = output or make_scratch_path(spark, "enrich")
    topic = FolderTopic(f"{output}/enriched_messages")
    quarantine = Table(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
    runner = Run(f"{output}/progress", every)
    raw_df = stream_table(spark, source, "raw_messages", runner.progress)
    start_enrichment(
        raw_df, topic, quarantine, runner, processing_clock
    ).awaitTermination()
    return parse_enriched_messages(topic.read(spark))
