"""Ingestion steps from a topic to the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions import clock
from swelter.functions.heat import to_warning_level
from swelter.functions.json_values import Fields
from swelter.operators.enrichment import to_fact_rows, enrich
from swelter.operators.fact_ids import MESSAGE_KEY, highest_id
from swelter.operators.messages import (
    ENRICHED_FIELDS,
    READING_FIELDS,
    filter_accepted,
    decode,
    project_for_cache,
    reading_json,
)
from swelter.operators.ordered import Slices
from swelter.scratch import make_scratch_path
from swelter.session import cached
from swelter.sources.fact_stores import FolderFacts
from swelter.sources.ledger import iter_new_message_batches
from swelter.sources.topics import BATCH_LIMIT_OPTIONS, stream_table
from swelter.sources.warehouse import Source, read_facts, read_table
from swelter.streaming.load import append_facts, count_stored, stream_load
from swelter.streaming.runner import run_into_folder


def source_raw_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Consume the raw topic and return its valid messages as typed readings."""
    return _consume_topic(spark, source, "raw_messages", READING_FIELDS, output)


def source_enriched_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Consume the enriched topic and return its valid messages as typed enriched readings."""
    return _consume_topic(spark, source, "enriched_messages", ENRICHED_FIELDS, output)


def _consume_topic(
    spark: SparkSession, source: str, topic: str, fields: Fields, output: str | None
) -> DataFrame:
    output = output or make_scratch_path(spark, "received")
    messages = stream_table(
        spark, source, topic, f"{output}/progress", BATCH_LIMIT_OPTIONS
    )
    return run_into_folder(
        filter_accepted(decode(messages, fields)).select(*MESSAGE_KEY, *fields), output
    )


def sink_json_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the archived readings to a JSON Lines directory, one unkeyed JSON ``message`` per reading."""
    output = output or make_scratch_path(spark, "json-lines")
    readings = stream_table(
        spark, source, "sensor_readings", f"{output}/progress", BATCH_LIMIT_OPTIONS
    )
    return run_into_folder(
        readings.select(reading_json().alias("message")), output, file_format="text"
    )


def warning_level(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each fact's warning level from its stored feels-like temperature."""
    facts = read_facts(spark, source).select("id", "feels_like_temperature")
    return facts.withColumn("warning_level", to_warning_level("feels_like_temperature"))


def time_key(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the time dimension key of each archived reading, in UTC."""
    return read_table(spark, source, "sensor_readings").select(
        "reading_id", clock.time_key("read_at").alias("time_id")
    )


def date_key(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the date dimension key of each archived reading, in UTC."""
    return read_table(spark, source, "sensor_readings").select(
        "reading_id", clock.date_key("read_at").alias("date_id")
    )


def enrich_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Add all four derived columns to the archived readings."""
    return enrich(read_table(spark, source, "sensor_readings"), "read_at")


def project_fact_row(spark: SparkSession, source: Source) -> DataFrame:
    """Project each loadable message to its message key and the seven fact value columns."""
    return to_fact_rows(_read_loadable_messages(spark, source), keep=MESSAGE_KEY)


def assign_fact_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign consecutive ids to the loadable messages in send order, starting after the highest stored fact id."""
    sort_keys = ["sent_at", *MESSAGE_KEY]
    send_order_slices = Slices.of(
        read_table(spark, source, "enriched_messages"), [], sort_keys
    )
    ranked = send_order_slices.with_row_number(
        _read_loadable_messages(spark, source).select(*sort_keys), "id"
    )
    return ranked.withColumn("id", F.col("id") + highest_id(read_facts(spark, source)))


def sink_fact_append(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append new loadable messages to a fact table and return all its rows without the id column."""
    store = FolderFacts(spark, output or make_scratch_path(spark, "facts"))
    for new_messages, batch in iter_new_message_batches(
        read_table(spark, source, "enriched_messages"), f"{store.table.path}/_offsets"
    ):
        with cached(
            filter_accepted(project_for_cache(decode(new_messages, ENRICHED_FIELDS)))
        ) as loadable_messages:
            append_facts(loadable_messages, batch, store)
    return store.read().drop("id")


def stream_drain(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Drain the loader's backlog once, including the final partial batch, and count the stored facts per date."""
    return count_stored(stream_load(spark, source, output))


def _read_loadable_messages(spark: SparkSession, source: Source) -> DataFrame:
    return filter_accepted(
        decode(read_table(spark, source, "enriched_messages"), ENRICHED_FIELDS)
    )
