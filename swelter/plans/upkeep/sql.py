"""DuckDB reference queries for the results of the maintenance jobs."""

from swelter.plans.audits.sql import ORPHAN_FACTS
from swelter.plans.sql import (
    ALL_FINITE,
    DATED_FACTS,
    FACT_VALUES,
    LOADABLE_MESSAGES,
    MEAN_AGGREGATES,
    enriched,
)

BUILD_DATE_DIMENSION = """
SELECT *, CASE WHEN date_id IN (SELECT date_id FROM date_dimension) THEN 'update' ELSE 'insert' END AS action
FROM (
    SELECT moment::DATE AS date_id, year(moment)::INT AS year, month(moment)::INT AS month, day(moment)::INT AS day,
           monthname(moment) AS month_name, dayname(moment) AS day_name
    FROM generate_series(DATE '2023-01-01', DATE '2028-12-31', INTERVAL 1 DAY) AS days(moment)
    EXCEPT SELECT * FROM date_dimension
)
"""

BUILD_TIME_DIMENSION = """
SELECT *, CASE WHEN time_id IN (SELECT time_id FROM time_dimension) THEN 'update' ELSE 'insert' END AS action
FROM (
    SELECT printf('%02d:%02d:00', n // 60, n % 60) AS time_id, (n // 60)::INT AS hour, (n % 60)::INT AS minute
    FROM range(1440) AS minutes(n)
    EXCEPT SELECT * FROM time_dimension
)
"""

WAREHOUSE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position,
           replace(replace(lower(unnest(types)), 'varchar', 'string'), 'integer', 'int') AS data_type, row_count,
           row_count - unnest(filled) AS null_count, if(data_type = 'double', unnest(nans), 0) AS nan_count
    FROM (
        SELECT list(column_name) AS names, list(column_type) AS types,
               (SELECT count(*) FROM {table}) AS row_count,
               (SELECT [*COLUMNS(*)] FROM (SELECT count(COLUMNS(*)) FROM {table})) AS filled,
               (SELECT [*COLUMNS(*)] FROM (
                   SELECT count(CASE WHEN COLUMNS(*)::VARCHAR IN ('nan', '-nan') THEN 1 END) FROM {table}
               )) AS nans
        FROM (DESCRIBE {table})
    )
    """
    for table in (
        "weather_data",
        "location_dimension",
        "time_dimension",
        "date_dimension",
        "warning_dimension",
    )
)

MERGE_DAILY_ROLLUP = f"""
SELECT location_id, date_id, count(*) AS facts, {MEAN_AGGREGATES},
       CASE WHEN bool_and(stored) THEN 'kept' WHEN bool_or(stored) THEN 'update' ELSE 'insert' END AS action
FROM (
    SELECT *, true AS stored FROM {DATED_FACTS} WHERE {ALL_FINITE}
    UNION ALL BY NAME
    SELECT {FACT_VALUES}, false AS stored FROM {LOADABLE_MESSAGES}
)
GROUP BY location_id, date_id
"""

_MEASURED_FACTS = """(
    SELECT id, temperature, humidity, feels_like_temperature AS old_feels_like, warning_level AS old_level
    FROM weather_data WHERE isfinite(temperature) AND isfinite(humidity)
)"""

REPAIR_DERIVED_VALUES = f"""
SELECT id, old_feels_like, old_level, feels_like_temperature AS new_feels_like, warning_level AS new_level
FROM {enriched(_MEASURED_FACTS, "NULL::TIMESTAMP")}
WHERE (old_feels_like IS NULL OR isnan(old_feels_like) OR abs(old_feels_like - new_feels_like) > 0.01e0
       OR old_level IS NULL OR old_level IS DISTINCT FROM new_level)
  AND (old_feels_like IS DISTINCT FROM new_feels_like OR old_level IS DISTINCT FROM new_level)
"""

COMPACT_FACT_TABLE = """
SELECT date_id, count(*) AS facts, count(DISTINCT location_id) AS locations,
       min(id) AS first_id, max(id) AS last_id
FROM weather_data
GROUP BY date_id
"""

RECOVER_ORPHAN_FACTS = f"""
WITH mended AS (
    SELECT id, no_date, no_warning,
           CASE WHEN no_location AND trim(location_id, ' ') <> ''
                THEN translate(trim(location_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                ELSE location_id END AS location_id,
           CASE WHEN no_time AND regexp_full_match(time_id, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN time_id[:6] || '00' ELSE time_id END AS time_id
    FROM ({ORPHAN_FACTS})
),
looked_up AS (
    SELECT *, (location_id IN (SELECT location_id FROM location_dimension)) IS TRUE AS listed,
           (time_id IN (SELECT time_id FROM time_dimension)) IS TRUE AS timed
    FROM mended
)
SELECT id, location_id, time_id, (NOT listed AND trim(location_id, ' ') <> '') IS TRUE AS placeholder,
       (listed OR placeholder) AND timed AND NOT no_date AND NOT no_warning AS recovered
FROM looked_up
"""

# Expected output of the expiry job, computed from the fact table before any facts were archived.
RETAINED_AND_EXPIRED_MEANS = """
SELECT location_id, date_trunc('month', date_id)::DATE AS month_start,
       count(*) FILTER (date_id IS NULL OR date_id >= DATE '2025-10-19' - 365) AS kept_facts,
       count(*) FILTER (date_id < DATE '2025-10-19' - 365) AS expired_facts,
       avg(temperature) FILTER (isfinite(temperature)) AS temperature,
       avg(feels_like_temperature) FILTER (isfinite(feels_like_temperature)) AS feels_like_temperature,
       avg(humidity) FILTER (isfinite(humidity)) AS humidity
FROM weather_data
GROUP BY ALL
"""
