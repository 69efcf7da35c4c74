"""DuckDB reference queries for the audit plans."""

from swelter.plans.sql import (
    LOADABLE_MESSAGES,
    TIMED_FACTS,
    TRAILING_PERIOD,
    VALID_TIME,
    build_parse_sql,
    usable,
)

PAYLOAD_KEY_CENSUS = f"""
SELECT member.key AS key_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(member.type)
            ELSE 'number'
       END AS json_type,
       count(*) AS messages, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM {build_parse_sql("raw_messages")} AS message, LATERAL json_each(message.document) AS member
WHERE json_type(document) = 'OBJECT'
GROUP BY ALL
"""

TOPIC_RECONCILIATION = " UNION ALL ".join(
    f"""
    SELECT '{topic}' AS topic, topic_partition, min(message_offset) AS first_offset, max(message_offset) AS last_offset,
           count(*) AS messages, last_offset - first_offset + 1 - messages AS missing,
           count(good) AS usable, messages - usable AS rejected, count(*) FILTER (sent_at < newest) AS late
    FROM (
        SELECT *, max(sent_at) OVER (PARTITION BY topic_partition ORDER BY message_offset) AS newest
        FROM {topic}_messages
    )
    LEFT JOIN (SELECT topic_partition, message_offset, true AS good FROM {valid_sql}) USING (topic_partition, message_offset)
    GROUP BY topic_partition
    """
    for topic, valid_sql in (
        ("raw", usable("raw_messages")),
        ("enriched", LOADABLE_MESSAGES),
    )
)

CLOCK_KEY_AUDIT = f"""
SELECT *, CASE WHEN drift_minutes IS NULL THEN 'bad_time'
               WHEN time_id = '23:59:00' AND drift_minutes = 1439 THEN 'midnight_split'
               ELSE 'wrong_clock'
          END AS problem
FROM (
    SELECT topic_partition, message_offset, sent_at, date_id, time_id,
           CASE WHEN {VALID_TIME}
                THEN date_diff('minute', date_trunc('minute', sent_at), date_id + try_cast(time_id AS TIME))
           END AS drift_minutes
    FROM {LOADABLE_MESSAGES}
)
WHERE drift_minutes IS NULL OR abs(drift_minutes) > 1
"""

ORPHAN_FACTS = """
SELECT * FROM (
    SELECT id, location_id, date_id, time_id, warning_level,
           (location_id IN (SELECT location_id FROM location_dimension)) IS NOT TRUE AS no_location,
           (date_id IN (SELECT date_id FROM date_dimension)) IS NOT TRUE AS no_date,
           (time_id IN (SELECT time_id FROM time_dimension)) IS NOT TRUE AS no_time,
           (warning_level IN (SELECT warning_level FROM warning_dimension)) IS NOT TRUE AS no_warning
    FROM weather_data
)
WHERE no_location OR no_date OR no_time OR no_warning
"""

REPEATED_FACTS = """
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS copies, location_id, date_id, time_id
FROM weather_data
GROUP BY location_id, temperature, humidity, feels_like_temperature, date_id, time_id, warning_level
HAVING count(*) > 1
"""

LATE_FACTS = f"""
SELECT location_id, count(*) AS facts, count(*) FILTER (delay > 0) AS late_facts,
       max(delay) AS max_delay_minutes, arg_max(delay, id) > 0 AS latest_is_late
FROM (
    SELECT *, date_diff('minute', minute_at, max(minute_at) OVER (PARTITION BY location_id ORDER BY id)) AS delay
    FROM {TIMED_FACTS} WHERE date_id IN (SELECT date_id FROM date_dimension)
)
GROUP BY location_id
"""

LOCATION_COVERAGE = f"""
SELECT location_id, location_name, max(date_id) AS last_date, count(*) FILTER ({TRAILING_PERIOD}) AS period_facts,
       (count(DISTINCT date_id) FILTER ({TRAILING_PERIOD}))::INT AS period_days,
       CASE WHEN period_facts > 0 THEN 'active' WHEN last_date IS NOT NULL THEN 'silent' ELSE 'never' END AS status
FROM location_dimension
LEFT JOIN (SELECT * FROM weather_data WHERE date_id <= DATE '2025-10-19') USING (location_id)
GROUP BY location_id, location_name
"""

REPORTING_GAPS = f"""
SELECT *, date_diff('minute', gap_start, gap_end) AS gap_minutes
FROM (
    SELECT location_id, minute_at AS gap_start,
           lead(minute_at) OVER (PARTITION BY location_id ORDER BY minute_at) AS gap_end
    FROM {TIMED_FACTS}
)
WHERE gap_minutes > 1440
"""

STUCK_SENSORS = f"""
WITH marked AS (
    SELECT *, (temperature = lag(temperature) OVER timeline
               AND humidity = lag(humidity) OVER timeline) IS NOT TRUE AS opens
    FROM {TIMED_FACTS} WHERE isfinite(temperature) AND isfinite(humidity)
    WINDOW timeline AS (PARTITION BY location_id ORDER BY minute_at, id)
)
SELECT first(id ORDER BY minute_at, id) AS first_id, location_id, min(minute_at) AS started_at,
       max(minute_at) AS ended_at, count(*) AS facts, min(temperature) AS temperature, min(humidity) AS humidity
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY location_id ORDER BY minute_at, id) AS run FROM marked)
GROUP BY location_id, run
HAVING count(*) >= 5
"""

TEMPERATURE_SPIKES = f"""
SELECT id, location_id, minute_at, temperature,
       lag(temperature) OVER timeline AS previous_temperature, lead(temperature) OVER timeline AS next_temperature
FROM {TIMED_FACTS}
WHERE isfinite(temperature)
WINDOW timeline AS (PARTITION BY location_id ORDER BY minute_at, id)
QUALIFY date_diff('minute', lag(minute_at) OVER timeline, minute_at) <= 60
    AND date_diff('minute', minute_at, lead(minute_at) OVER timeline) <= 60
    AND (temperature - previous_temperature > 10 AND temperature - next_temperature > 10
         OR temperature - previous_temperature < -10 AND temperature - next_temperature < -10)
"""
