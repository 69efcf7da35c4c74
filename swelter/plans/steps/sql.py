"""DuckDB reference queries for the individual pipeline steps."""

from swelter.plans.reports.sql import (
    LOCATION_LOOKUP,
    MEAN_BY_DAY,
    build_chart_means_sql,
)
from swelter.plans.sql import (
    COMPLETE_FACTS,
    CONDITION_TEXTS,
    FACT_VALUES,
    JOINED_FACTS,
    LATEST_FACTS,
    LOADABLE_MESSAGES,
    TRAILING_PERIOD,
    enriched,
    usable,
)
from swelter.streaming.sql import STREAM_CALENDAR_ROLLUPS, STREAM_INTRADAY_ROLLUPS

SOURCE_RAW_STREAM = f"""
SELECT topic_partition, message_offset, location, temperature, humidity FROM {usable("raw_messages")}
"""

SOURCE_ENRICHED_STREAM = f"""
SELECT topic_partition, message_offset, location, temperature, humidity,
       feels_like_temperature, warning_level, time_id, date_id
FROM {LOADABLE_MESSAGES}
"""

WARNING_LEVEL = """
SELECT id, feels_like_temperature,
       CASE WHEN isfinite(feels_like_temperature)
            THEN len(list_filter([27, 32, 39, 51, 58], lambda ceiling: feels_like_temperature > ceiling))
       END AS warning_level
FROM weather_data
"""

TIME_KEY = (
    "SELECT reading_id, strftime(read_at, '%H:%M:00') AS time_id FROM sensor_readings"
)
DATE_KEY = "SELECT reading_id, read_at::DATE AS date_id FROM sensor_readings"
ENRICH_READINGS = f"SELECT * FROM {enriched('sensor_readings', 'read_at')}"
PROJECT_FACT_ROW = (
    f"SELECT topic_partition, message_offset, {FACT_VALUES} FROM {LOADABLE_MESSAGES}"
)
SINK_FACT_APPEND = PROJECT_FACT_ROW

ASSIGN_FACT_IDS = f"""
SELECT sent_at, topic_partition, message_offset,
       (SELECT coalesce(max(id), 0) FROM weather_data)
       + row_number() OVER (ORDER BY sent_at, topic_partition, message_offset) AS id
FROM {LOADABLE_MESSAGES}
"""

STREAM_DRAIN = f"""
SELECT date_id, count(*) AS facts, count(*) AS distinct_ids, avg(temperature) AS temperature
FROM {LOADABLE_MESSAGES}
GROUP BY date_id
"""

SCAN_WAREHOUSE_TABLE = "SELECT * FROM weather_data"

LOOKUP_LOCATION = f"""
SELECT location_name, latitude, longitude FROM ({LOCATION_LOOKUP}) WHERE location_name = 'Orrowmere'
"""

JOIN_LOCATION = """
SELECT * RENAME (longtitude AS longitude) FROM weather_data JOIN location_dimension USING (location_id)
"""

JOIN_TIME = "SELECT * FROM weather_data JOIN time_dimension USING (time_id)"
JOIN_DATE = "SELECT * FROM weather_data JOIN date_dimension USING (date_id)"
JOIN_WARNING = "SELECT * FROM weather_data JOIN warning_dimension USING (warning_level)"

FILTER_LOCATION = f"SELECT * FROM {JOINED_FACTS} WHERE location_name = 'Orrowmere'"
FILTER_DAY = f"SELECT * FROM {JOINED_FACTS} WHERE date_id = DATE '2025-10-19'"
FILTER_DATE_RANGE = f"SELECT * FROM {JOINED_FACTS} WHERE date_id BETWEEN DATE '2025-01-01' AND DATE '2025-10-19'"
FILTER_TRAILING_PERIOD = f"SELECT * FROM {JOINED_FACTS} WHERE {TRAILING_PERIOD}"
DROP_INCOMPLETE_ROWS = f"SELECT * FROM {COMPLETE_FACTS}"

SORT_HISTORY = f"""
SELECT location_name, id, row_number() OVER (PARTITION BY location_name ORDER BY id) AS position
FROM {JOINED_FACTS}
WHERE location_name IS NOT NULL
"""

LATEST_READING = f"SELECT location_name, temperature, feels_like_temperature, humidity FROM {LATEST_FACTS}"
LATEST_WARNING = (
    f"SELECT location_name, warning_level, warning_text FROM {LATEST_FACTS}"
)
FORMAT_CONDITIONS = f"SELECT id, {CONDITION_TEXTS} FROM weather_data"
SORT_BUCKETS = f"SELECT location_name, label, position FROM ({build_chart_means_sql('year, month', 'true', '-')})"

BUCKET_LABEL = f"""
SELECT id, year::VARCHAR AS year_label, year || '-' || month AS month_label,
       year || '-' || month || '-' || day AS day_label,
       hour::VARCHAR AS hour_label, hour || ':' || minute AS minute_label
FROM {COMPLETE_FACTS}
"""

SELECT_MEASURES = (
    f"SELECT * EXCLUDE (temperature, feels_like_temperature) FROM ({MEAN_BY_DAY})"
)

DISPLAY_COLUMN_NAMES = f"""
SELECT * RENAME (
    temperature AS "Temperature", feels_like_temperature AS "Feels_like_temperature", humidity AS "Humidity"
)
FROM ({MEAN_BY_DAY})
"""

STREAM_ROLLUPS = f"""
SELECT * FROM ({STREAM_INTRADAY_ROLLUPS}) UNION ALL BY NAME SELECT * FROM ({STREAM_CALENDAR_ROLLUPS})
"""
