"""DuckDB reference queries for the ingest jobs. The serialized text of encoded messages is excluded."""

from swelter.plans.sql import (
    FACT_VALUES,
    LOADABLE_MESSAGES,
    MEAN_AGGREGATES,
    build_bucket_means_sql,
    build_decode_sql,
    enriched,
    usable,
)

DECODE_READINGS = f"""
SELECT topic_partition, message_offset, sent_at, location, temperature, humidity FROM {usable("raw_messages")}
"""

QUARANTINE_MESSAGES = f"""
SELECT topic_partition, message_offset, coalesce(octet_length(payload), 0) AS payload_bytes,
       CASE WHEN payload_bytes = 0 THEN 'empty'
            WHEN text IS NULL THEN 'bad_utf8'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN (document ->> '$.location') IS NULL OR (document ->> '$.temperature') IS NULL
                 OR (document ->> '$.humidity') IS NULL THEN 'missing_field'
            ELSE 'bad_value'
       END AS reason
FROM {build_decode_sql("raw_messages")}
WHERE location IS NULL OR temperature IS NULL OR humidity IS NULL
"""

ENCODE_READINGS = """
SELECT reading_id, location, CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
       CASE WHEN isfinite(humidity) THEN humidity END AS humidity
FROM sensor_readings
"""

HEAT_INDEX = f"SELECT reading_id, feels_like_temperature, warning_level FROM {enriched('sensor_readings', 'read_at')}"

LOCAL_CALENDAR_KEYS = """
SELECT reading_id, local::DATE AS date_id, strftime(local, '%H:%M:00') AS time_id,
       date_sub('minute', read_at, local)::INT AS utc_offset_minutes
FROM (SELECT *, timezone('Europe/Zurich', timezone('UTC', read_at)) AS local FROM sensor_readings)
"""

_VALID_READINGS = """(
    SELECT DISTINCT * FROM sensor_readings
    WHERE read_at IS NOT NULL AND location IS NOT NULL AND isfinite(temperature) AND isfinite(humidity)
)"""

BACKFILL_FACTS = f"""
SELECT reading_id, (SELECT coalesce(max(id), 0) FROM weather_data) + row_number() OVER (ORDER BY reading_id) AS id,
       {FACT_VALUES}
FROM {enriched(_VALID_READINGS, "read_at")}
"""

PAYLOADS_TO_HOURLY_REPORT = f"""
WITH weather_data AS (SELECT payload_id AS id, {FACT_VALUES} FROM {enriched(usable("sensor_payloads"), "received_at")})
SELECT * FROM {build_bucket_means_sql("date_id, hour")}
"""

LOAD_DATABASE_TABLE = f"""
SELECT location AS location_id, date_id, warning_level, count(*) AS facts, {MEAN_AGGREGATES} FROM {LOADABLE_MESSAGES} GROUP BY ALL
"""
