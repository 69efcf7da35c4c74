"""Decode, validate and encode the JSON messages exchanged by sensors and jobs.

Decoders keep every input row and add a ``reason`` column, which is null for valid messages. A bad payload
therefore never fails the job, and each row ends up in exactly one of :func:`filter_accepted` and :func:`rejected`.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.functions import json_values as js
from swelter.functions import unusual_json
from swelter.functions.columns import finite_or_null, all_not_null
from swelter.functions.json_values import Fields
from swelter.operators.evaluation import evaluate_once
from swelter.schemas import MESSAGES_SCHEMA, column_names

READING_FIELDS: Fields = {
    "location": js.STRING,
    "temperature": js.NUMBER,
    "humidity": js.NUMBER,
}
ADDED_FIELDS: Fields = {
    "feels_like_temperature": js.NUMBER,
    "warning_level": js.INTEGER,
    "time_id": js.STRING,
    "date_id": js.DATE,
}
ENRICHED_FIELDS: Fields = {**READING_FIELDS, **ADDED_FIELDS}

QUARANTINE_SCHEMA = f"{MESSAGES_SCHEMA}, stage string, reason string"

# Payload-level rejection reasons used by the relay; all other reasons come from field validation.
RELAY_REASONS = ("empty", "bad_utf8", "bad_json")


def payloads_to_messages(payloads: DataFrame) -> DataFrame:
    """Convert landed payloads to messages of a single-partition topic, using ``payload_id`` as the offset."""
    return payloads.select(
        F.lit(0).cast("bigint").alias("topic_partition"),
        F.col("payload_id").alias("message_offset"),
        F.col("received_at").alias("sent_at"),
        "payload",
    )


def parse_payloads(
    messages: DataFrame, fields: Fields = READING_FIELDS, without: Collection[str] = ()
) -> DataFrame:
    """Validate each payload as strict UTF-8 JSON and add a rejection ``reason`` if it is invalid.

    ``plain`` flags simple objects that contain only ``fields`` and can skip parsing. Every other valid
    payload is parsed into the variant column ``document``. For objects that contain any key in ``without``,
    ``rest`` holds the JSON text with those keys removed. Only these objects, and payloads that Spark's
    parser can't validate, fall back to Python.
    """
    with_text = messages.withColumn(
        "text", F.try_validate_utf8(F.col("payload").cast("string"))
    )
    flagged = with_text.withColumn("plain", js.is_plain_object("text", fields))
    parsed = evaluate_once(
        flagged, {"document": F.when(~F.col("plain"), js.parse_strict("text"))}
    )
    needs_fallback = js.needs_fallback_parse("text", "document")
    if without:
        needs_fallback |= F.arrays_overlap(
            F.map_keys(js.members("document")), F.lit(list(without))
        )
    fallback_input = parsed.withColumn(
        "unusual", F.when(~F.col("plain") & needs_fallback, F.col("text"))
    )
    reparsed = fallback_input.withColumn(
        "exact", unusual_json.read_exactly(F.col("unusual"), without)
    )
    document = F.when(F.isnull("unusual"), F.col("first")).otherwise(
        unusual_json.to_variant_document("exact")
    )
    output_columns = (
        {"document": document, "rest": F.col("exact.rest")}
        if without
        else {"document": document}
    )
    parsed = evaluate_once(
        reparsed.withColumnRenamed("document", "first"), output_columns
    )
    reason = (
        F.when(F.col("plain") | F.isnotnull("document"), None)
        .when(F.isnull("payload") | (F.length("payload") == 0), "empty")
        .when(F.isnull("text"), "bad_utf8")
        .otherwise("bad_json")
    )
    return parsed.withColumn("reason", reason).drop("text", "first", "unusual", "exact")


def decode(
    messages: DataFrame, fields: Fields = READING_FIELDS, without: Collection[str] = ()
) -> DataFrame:
    """Add a typed column for each of ``fields``, and a ``reason`` column with the first validation failure."""
    is_plain = F.col("plain")
    tokens = F.when(is_plain, F.split(F.col("payload").cast("string"), '"'))
    plain_values = js.extract_plain_fields("pieces", fields)
    parsed_values = js.extract_document_fields("document", fields)
    values = {key: F.coalesce(plain_values[key], parsed_values[key]) for key in fields}
    typed = evaluate_once(
        parse_payloads(messages, fields, without).withColumn("pieces", tokens), values
    )
    reason = (
        F.when(all_not_null(*fields), None)
        .when(F.isnotnull("reason"), F.col("reason"))
        .when(is_plain, "bad_value")
        .when(~js.is_object(F.col("document")), "not_object")
        .when(js.has_missing_fields("document", fields), "missing_field")
        .otherwise("bad_value")
    )
    return typed.withColumn("reason", reason).drop("plain", "pieces")


def project_for_cache(decoded: DataFrame) -> DataFrame:
    """Prune decoded messages for caching: keep the typed fields, and the raw payload only for rejected rows."""
    return decoded.drop("document").withColumn(
        "payload", F.when(F.isnotnull("reason"), F.col("payload"))
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return decoded.filter(F.isnull("reason")).drop("reason")


def rejected(decoded: DataFrame, stage: str | Column) -> DataFrame:
    """Return the invalid messages with their raw payloads, conforming to :data:`QUARANTINE_SCHEMA`."""
    return (
        decoded.filter(F.isnotnull("reason"))
        .withColumn("stage", F.lit(stage))
        .select(*column_names(QUARANTINE_SCHEMA))
    )


class RejectedMessageError(ValueError):
    """Raised when a job in strict mode encounters an invalid message."""


def raise_on_rejects(rejects: DataFrame) -> None:
    """Raise :class:`RejectedMessageError` identifying one rejected message, if there are any."""
    for reject in rejects.select("topic_partition", "message_offset", "reason").take(1):
        raise RejectedMessageError(
            f"message {reject.message_offset} of partition {reject.topic_partition} is unusable: {reject.reason}"
        )


def reading_json() -> Column:
    """Serialize a reading as a single-line JSON object. NaN and infinity are not valid JSON and become null."""
    measures = [
        finite_or_null(name).alias(name) for name in ("temperature", "humidity")
    ]
    return F.to_json(F.struct("location", *measures), {"ignoreNullFields": "false"})


def enriched_json() -> Column:
    """Return a decoded message's JSON with the :data:`ADDED_FIELDS` appended from the matching columns.

    The message must have been decoded with these fields in ``without``. The new fields are inserted before
    the closing brace, so the sender's original fields are preserved verbatim.
    """
    original_json = F.coalesce(
        "rest", F.btrim(F.col("payload").cast("string"), F.lit(js.JSON_WHITESPACE))
    )
    added_json = F.to_json(F.struct(*ADDED_FIELDS), {"ignoreNullFields": "false"})
    return F.concat(
        F.regexp_replace(original_json, r"\}\z", ","), F.substr(added_json, F.lit(2))
    )


def members_except(fields: Fields) -> Column:
    """Return a map of the ``document`` members not in ``fields``; null for a plain object, which has no extras."""
    return F.map_filter(js.members("document"), lambda key, _: ~key.isin(*fields))
