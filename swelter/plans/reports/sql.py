"""DuckDB reference queries for the reports with their default parameters."""

from swelter.plans.sql import (
    COMPLETE_FACTS,
    CONDITION_TEXTS,
    JOINED_FACTS,
    LATEST_FACTS,
    NO_NAN,
    TRAILING_PERIOD,
    build_bucket_means_sql,
)

_CALENDAR_FIELDS = ("year", "month", "day", "hour", "minute")


def build_chart_means_sql(
    fields: str, condition: str, separator: str | None = None
) -> str:
    """Build a query for bucket means, numbered per location name and labelled if ``separator`` is given."""
    label = f"concat_ws('{separator}', {fields}) AS label," if separator else ""
    return f"""
        SELECT location_name, {fields}, {label}
               row_number() OVER (PARTITION BY location_name ORDER BY {fields})::INT AS position,
               temperature, feels_like_temperature, humidity
        FROM {build_bucket_means_sql(fields, condition)}
    """


LOCATION_LIST = (
    "SELECT location_name, latitude, longtitude AS longitude FROM location_dimension"
)

LOCATION_LOOKUP = """
SELECT location_name, location_id, latitude, longtitude AS longitude, count(*) OVER named AS locations
FROM location_dimension
WHERE location_name IS NOT NULL
WINDOW named AS (PARTITION BY location_name)
QUALIFY location_id = min(location_id) OVER named
"""

LOCATION_HISTORY = f"""
SELECT *, row_number() OVER (ORDER BY id) AS position FROM {JOINED_FACTS} WHERE location_name = 'Orrowmere' ORDER BY id
"""

HISTORY_EXPORT = f"""
SELECT date_id, count(*) AS facts, count(*) FILTER (id IN (SELECT id FROM {COMPLETE_FACTS})) AS complete_facts,
       count(DISTINCT location_name) AS names, min(id) AS first_id, max(id) AS last_id
FROM {JOINED_FACTS}
GROUP BY date_id
"""

CURRENT_CONDITIONS = f"""
SELECT location_name, id, temperature, feels_like_temperature, humidity, warning_level, warning_text, {CONDITION_TEXTS}
FROM {LATEST_FACTS}
"""

MEAN_BY_MINUTE = build_chart_means_sql(
    "hour, minute", "date_id = DATE '2025-10-19'", ":"
)
MEAN_BY_HOUR = build_chart_means_sql("hour", "date_id = DATE '2025-10-19'")
MEAN_BY_DAY = build_chart_means_sql("year, month, day", TRAILING_PERIOD, "-")
MEAN_BY_MONTH = build_chart_means_sql(
    "year, month", "date_id BETWEEN DATE '2024-01-15' AND DATE '2025-09-15'", "-"
)
MEAN_BY_YEAR = build_chart_means_sql(
    "year", "date_id BETWEEN DATE '2023-11-01' AND DATE '2025-10-19'"
)

TEMPERATURE_CHART = f"""
SELECT label, position, temperature AS "Temperature", feels_like_temperature AS "Feels_like_temperature"
FROM ({build_chart_means_sql("year, month, day", "date_id BETWEEN DATE '2025-01-01' AND DATE '2025-10-19'", "-")})
WHERE location_name = 'Orrowmere'
ORDER BY position
"""

PERIOD_MEANS_ALL_HISTORY = " UNION ALL ".join(f"""
    SELECT * FROM (
        SELECT location_name, '{grain}' AS grain, '' || {" || '-' || ".join(_CALENDAR_FIELDS[:depth])} AS label,
               avg(temperature) FILTER (NOT isnan(temperature)) AS temperature,
               avg(feels_like_temperature) FILTER (NOT isnan(feels_like_temperature)) AS feels_like_temperature,
               avg(humidity) FILTER (NOT isnan(humidity)) AS humidity
        FROM {JOINED_FACTS}
        GROUP BY ALL
    )
    WHERE COLUMNS(*) IS NOT NULL AND {NO_NAN}
    """ for depth, grain in enumerate(_CALENDAR_FIELDS[:3], start=1))

ROLLUP_ALL_GRAINS = " UNION ALL ".join(
    build_bucket_means_sql(
        f"'{grain}' AS grain, concat_ws('-', {', '.join(_CALENDAR_FIELDS[:depth])}) AS bucket"
    )
    for depth, grain in enumerate(_CALENDAR_FIELDS, start=1)
)

DASHBOARD_REFRESH = f"""
SELECT * EXCLUDE (location_name) FROM (
    SELECT location_name, 'location' AS panel, '' AS label, unnest(['latitude', 'longitude']) AS measure,
           unnest([latitude, longitude]) AS amount, NULL::VARCHAR AS shown
    FROM ({LOCATION_LOOKUP})
    UNION ALL
    SELECT location_name, 'current', '', unnest(['temperature', 'feels_like_temperature', 'humidity', 'warning_level']),
           unnest([temperature, feels_like_temperature, humidity, warning_level]),
           unnest([temperature_text, feels_like_text, humidity_text, warning_text])
    FROM ({CURRENT_CONDITIONS})
    UNION ALL
    SELECT location_name, panel, label, unnest(['temperature', 'feels_like_temperature', 'humidity']),
           unnest([temperature, feels_like_temperature, humidity]), NULL
    FROM (
        SELECT *, 'daily' AS panel, hour::VARCHAR AS label FROM ({MEAN_BY_HOUR})
        UNION ALL BY NAME
        SELECT *, 'period' AS panel FROM ({MEAN_BY_DAY})
    )
)
WHERE location_name = 'Orrowmere'
"""
