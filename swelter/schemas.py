"""Spark DDL schemas for the feeds and the star schema tables.

Timestamps have no time zone and represent UTC. Temperatures are in degrees Celsius and humidity is in percent.
"""

MEASURES = ("temperature", "feels_like_temperature", "humidity")

PAYLOADS_SCHEMA = "payload_id bigint, received_at timestamp_ntz, payload binary"
MESSAGES_SCHEMA = "topic_partition bigint, message_offset bigint, sent_at timestamp_ntz, payload binary"
READINGS_SCHEMA = "reading_id bigint, read_at timestamp_ntz, location string, temperature double, humidity double"

FACTS_SCHEMA = (
    "id bigint, location_id string, temperature double, humidity double, "
    "feels_like_temperature double, date_id date, time_id string, warning_level bigint"
)
LOCATIONS_SCHEMA = (
    "location_id string, location_name string, latitude double, longitude double"
)
DATES_SCHEMA = (
    "date_id date, year int, month int, day int, month_name string, day_name string"
)
TIMES_SCHEMA = "time_id string, hour int, minute int"
WARNINGS_SCHEMA = "warning_level bigint, warning_text string"

# Existing warehouses store the longitude under this name; readers accept either spelling.
LEGACY_LONGITUDE_COLUMN = "longtitude"

STAR_TABLE_SCHEMAS = {
    "weather_data": FACTS_SCHEMA,
    "location_dimension": LOCATIONS_SCHEMA,
    "time_dimension": TIMES_SCHEMA,
    "date_dimension": DATES_SCHEMA,
    "warning_dimension": WARNINGS_SCHEMA,
}
FEED_TABLE_SCHEMAS = {
    "sensor_payloads": PAYLOADS_SCHEMA,
    "raw_messages": MESSAGES_SCHEMA,
    "enriched_messages": MESSAGES_SCHEMA,
    "sensor_readings": READINGS_SCHEMA,
}
TABLE_SCHEMAS = STAR_TABLE_SCHEMAS | FEED_TABLE_SCHEMAS


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into a mapping of column name to data type, in schema order."""
    return dict(column.split() for column in schema.split(","))


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema."""
    return list(parse_column_types(schema))
