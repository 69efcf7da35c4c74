"""Audits of the two message topics."""

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.clock import (
    MINUTES_PER_DAY,
    is_time_key,
    timestamp_to_epoch_minutes,
    keys_to_epoch_minutes,
)
from swelter.functions.json_values import json_type, members
from swelter.operators.messages import (
    ENRICHED_FIELDS,
    READING_FIELDS,
    filter_accepted,
    decode,
    parse_payloads,
)
from swelter.operators.ordered import Slices
from swelter.sources.warehouse import Source, read_table

# A message may be enriched just before a minute boundary and sent just after it.
ALLOWED_DRIFT_MINUTES = 1


def count_keys(messages: DataFrame) -> DataFrame:
    """Count JSON object messages per top-level key and value type, with the first and last send times."""
    plain_types = [
        (key, "string" if field_type.quoted else "number")
        for key, field_type in READING_FIELDS.items()
    ]
    parsed_types = F.transform_values(
        members("document"), lambda _, value: json_type(value)
    )
    types = F.when(
        F.col("plain"), F.create_map(*map(F.lit, chain(*plain_types)))
    ).otherwise(parsed_types)
    entries = parse_payloads(messages).select(
        "sent_at", F.explode(types).alias("key_name", "json_type")
    )
    return entries.groupBy("key_name", "json_type").agg(
        F.count("*").alias("messages"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )


def payload_key_census(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the keys and value types in sensor payloads, since the loader silently drops unknown keys."""
    return count_keys(read_table(spark, source, "raw_messages"))


def reconcile_offsets(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return the offset range and the usable, rejected, late and missing counts per topic and partition.

    A message is late if one with a lower offset was sent after it. Only offsets and timestamps are
    shuffled to detect late messages; payloads are parsed once, before any shuffle.
    """
    keys = ["topic", "topic_partition"]
    topics = [
        (raw.withColumn("topic", F.lit("raw")), READING_FIELDS),
        (enriched.withColumn("topic", F.lit("enriched")), ENRICHED_FIELDS),
    ]
    decoded = reduce(
        DataFrame.union,
        [decode(*topic).select(*keys, "message_offset", "reason") for topic in topics],
    )
    counts = decoded.groupBy(*keys).agg(
        F.min("message_offset").alias("first_offset"),
        F.max("message_offset").alias("last_offset"),
        F.count("*").alias("messages"),
        (F.max("message_offset") - F.min("message_offset") - (F.count("*") - 1)).alias(
            "missing"
        ),
        F.count_if(F.isnull("reason")).alias("usable"),
        F.count("reason").alias("rejected"),
    )
    times = reduce(
        DataFrame.union,
        [messages.select(*keys, "message_offset", "sent_at") for messages, _ in topics],
    )
    with_prior_max = Slices.of(times, keys, ["message_offset"]).with_prior_max(
        times, "sent_at", "newest_before"
    )
    late_counts = with_prior_max.groupBy(*keys).agg(
        F.count_if(F.col("sent_at") < F.col("newest_before")).alias("late")
    )
    return counts.join(late_counts, keys)


def topic_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile offsets and message counts for the raw and enriched topics."""
    return reconcile_offsets(
        read_table(spark, source, "raw_messages"),
        read_table(spark, source, "enriched_messages"),
    )


def find_calendar_key_mismatches(enriched: DataFrame) -> DataFrame:
    """Return loadable messages whose calendar keys don't match ``sent_at`` within the allowed drift.

    ``midnight_split`` indicates a producer that read its clock twice, getting the time before
    midnight and the date after it.
    """
    drift = F.col("drift_minutes")
    problem = (
        F.when(F.isnull(drift), "bad_time")
        .when(
            (F.col("time_id") == "23:59:00") & (drift == MINUTES_PER_DAY - 1),
            "midnight_split",
        )
        .otherwise("wrong_clock")
    )
    loadable = filter_accepted(decode(enriched, ENRICHED_FIELDS))
    with_drift = loadable.select(
        "topic_partition", "message_offset", "sent_at", "date_id", "time_id"
    ).withColumn(
        "drift_minutes",
        F.when(
            is_time_key(),
            keys_to_epoch_minutes() - timestamp_to_epoch_minutes("sent_at"),
        ),
    )
    return with_drift.filter(
        F.isnull(drift) | (F.abs(drift) > ALLOWED_DRIFT_MINUTES)
    ).withColumn("problem", problem)


def clock_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return enriched messages whose date and time keys don't match their send time."""
    return find_calendar_key_mismatches(read_table(spark, source, "enriched_messages"))
