"""DuckDB reference SQL for each streaming job's output after all input is processed.

Columns with implementation-defined values, such as fact ids and JSON formatting, are omitted.
"""

from datetime import date

from swelter.plans.reports.sql import (
    LOCATION_LOOKUP,
    PERIOD_MEANS_ALL_HISTORY,
    build_chart_means_sql,
)
from swelter.plans.sql import (
    DATED_FACTS,
    FACT_VALUES,
    LATEST_FACTS,
    LOADABLE_MESSAGES,
    build_bucket_means_sql,
    enriched,
    build_parse_sql,
    usable,
)

_READINGS_WITH_LOCATION_AND_TIME = (
    "(SELECT * FROM sensor_readings WHERE location IS NOT NULL AND read_at IS NOT NULL)"
)
_VALID_READINGS = f"(SELECT * FROM {_READINGS_WITH_LOCATION_AND_TIME} WHERE isfinite(temperature) AND isfinite(humidity))"

STREAM_RELAY = f"""
SELECT payload_id, received_at, document AS message FROM {build_parse_sql("sensor_payloads")} WHERE document IS NOT NULL
"""

STREAM_ENRICH = f"""
SELECT topic_partition, message_offset, location, temperature, humidity,
       feels_like_temperature, warning_level, time_id, date_id,
       coalesce(array_to_string(list_sort(list_filter(json_keys(document), lambda name: name NOT IN (
           'location', 'temperature', 'humidity', 'feels_like_temperature', 'warning_level', 'time_id', 'date_id'
       ))), ','), '') AS extra_keys
FROM {enriched(usable("raw_messages"), "sent_at")}
"""

STREAM_LOAD = (
    f"SELECT topic_partition, message_offset, {FACT_VALUES} FROM {LOADABLE_MESSAGES}"
)

INGEST_END_TO_END = f"""
SELECT payload_id, {FACT_VALUES} FROM {enriched(usable("sensor_payloads"), "received_at")}
WHERE feels_like_temperature IS NOT NULL
"""

STREAM_LATEST_CONDITIONS = f"""
SELECT location_name, id, date_id, time_id, temperature, feels_like_temperature, humidity, warning_level, warning_text
FROM {LATEST_FACTS}
"""

STREAM_INTRADAY_ROLLUPS = " UNION ALL ".join(
    build_bucket_means_sql(
        f"date_id, '{grain}' AS grain, concat_ws(':', {fields}) AS label"
    )
    for grain, fields in (("hour", "hour"), ("minute", "hour, minute"))
)

STREAM_CALENDAR_ROLLUPS = " UNION ALL ".join(
    build_bucket_means_sql(f"'{grain}' AS grain, concat_ws('-', {fields}) AS label")
    for grain, fields in (
        ("year", "year"),
        ("month", "year, month"),
        ("day", "year, month, day"),
    )
)

STREAM_ROLLUPS = (
    f"({STREAM_INTRADAY_ROLLUPS}) UNION ALL BY NAME ({STREAM_CALENDAR_ROLLUPS})"
)

FOLLOW_FACTS = f"""
({STREAM_CALENDAR_ROLLUPS})
UNION ALL BY NAME
SELECT location_name, 'latest' AS grain, '' AS label, temperature, feels_like_temperature, humidity, id, warning_text
FROM {LATEST_FACTS}
"""


def build_page_panels_sql(today: date) -> str:
    """Build the SQL for the current, daily, period and history panels of every location name."""
    measures = "temperature, feels_like_temperature, humidity"
    return f"""
        SELECT location_name, 'current' AS panel, '' AS label, 1 AS position, {measures},
               warning_text, named.latitude, named.longitude
        FROM {LATEST_FACTS} JOIN ({LOCATION_LOOKUP}) named USING (location_name)
        UNION ALL BY NAME
        SELECT location_name, 'daily' AS panel, label, position, {measures}
        FROM ({build_chart_means_sql("hour", f"date_id = DATE '{today}'", ":")})
        UNION ALL BY NAME
        SELECT location_name, 'period' AS panel, label, position, {measures}
        FROM ({build_chart_means_sql("year, month, day", f"date_id BETWEEN DATE '{today}' - 30 AND DATE '{today}'", "-")})
        UNION ALL BY NAME
        SELECT location_name, 'history' AS panel, label, {measures},
               row_number() OVER (PARTITION BY location_name ORDER BY split(label, '-')::INT[])::INT AS position
        FROM ({PERIOD_MEANS_ALL_HISTORY}) WHERE grain = 'day'
    """


STREAM_PAGES = build_page_panels_sql(date(2025, 10, 19))

STREAM_CLOSED_HOURS = f"""
SELECT location, date_trunc('hour', read_at) AS hour_start, count(*) AS readings,
       avg(temperature) AS temperature, avg(humidity) AS humidity
FROM {_VALID_READINGS}
WHERE date_trunc('hour', read_at) + INTERVAL 3 HOUR <= (SELECT max(read_at) FROM {_VALID_READINGS})
GROUP BY ALL
"""

STREAM_SLIDING_MEANS = f"""
SELECT location, time_bucket(INTERVAL 15 MINUTE, read_at) - to_minutes(back) AS window_start, count(*) AS readings,
       avg(feels_like_temperature) AS feels_like_temperature, max(warning_level) AS worst_level
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {enriched(_VALID_READINGS, "read_at")})
GROUP BY ALL
"""

STREAM_DROP_REPEATS = f"""
SELECT location, read_at, temperature, humidity, min(reading_id) AS reading_id FROM {_READINGS_WITH_LOCATION_AND_TIME} GROUP BY ALL
"""

STREAM_WARNING_CHANGES = """
SELECT id, location_id, date_id, time_id,
       lag(warning_level, 1, 0) OVER (PARTITION BY location_id ORDER BY id) AS previous_level,
       warning_level, if(warning_level > previous_level, 'up', 'down') AS direction
FROM weather_data
WHERE location_id IS NOT NULL AND warning_level BETWEEN 0 AND 5
QUALIFY warning_level <> previous_level
"""

STREAM_REPORTING_SESSIONS = f"""
WITH marked AS (
    SELECT *, read_at > lag(read_at) OVER (PARTITION BY location ORDER BY read_at) + INTERVAL 300 SECOND AS opens
    FROM {_READINGS_WITH_LOCATION_AND_TIME}
)
SELECT location, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS readings,
       avg(temperature) FILTER (isfinite(temperature)) AS temperature
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location ORDER BY read_at) AS session FROM marked)
GROUP BY location, session
"""

STREAM_UNUSUAL_READINGS = f"""
SELECT reading_id, location, read_at, temperature, normal_temperature, normal_sd
FROM sensor_readings
JOIN (
    SELECT location_id, month(date_id) AS month,
           avg(temperature) AS normal_temperature, stddev_samp(temperature) AS normal_sd
    FROM {DATED_FACTS} WHERE isfinite(temperature)
    GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT temperature) > 1
) ON location_id = location AND month = month(read_at)
WHERE isfinite(temperature) AND abs(temperature - normal_temperature) > 3 * normal_sd
"""
