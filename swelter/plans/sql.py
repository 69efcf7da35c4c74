"""DuckDB subqueries shared by the reference queries in all packages.

The reference queries define each job's expected output and are not designed to scale. They share no code
with the Spark jobs, so the tests compare two independent implementations.
"""

MEAN_AGGREGATES = ", ".join(
    f"avg({name}) AS {name}"
    for name in ("temperature", "feels_like_temperature", "humidity")
)
NO_NAN = "NOT (isnan(temperature) OR isnan(feels_like_temperature) OR isnan(humidity))"
ALL_FINITE = (
    "isfinite(temperature) AND isfinite(feels_like_temperature) AND isfinite(humidity)"
)
VALID_TIME = "regexp_full_match(time_id, '([01][0-9]|2[0-3]):[0-5][0-9]:00')"
FACT_VALUES = "location AS location_id, temperature, humidity, feels_like_temperature, date_id, time_id, warning_level"
TRAILING_PERIOD = "date_id BETWEEN DATE '2025-09-19' AND DATE '2025-10-19'"

JOINED_FACTS = """(
    SELECT id, temperature, humidity, feels_like_temperature, location_name, latitude, longtitude AS longitude,
           date_id, year, month, day, month_name, day_name, time_id, hour, minute, warning_level, warning_text
    FROM weather_data
    JOIN location_dimension USING (location_id)
    JOIN time_dimension USING (time_id)
    JOIN date_dimension USING (date_id)
    JOIN warning_dimension USING (warning_level)
)"""

COMPLETE_FACTS = f"""(
    SELECT * FROM {JOINED_FACTS}
    WHERE COLUMNS(*) IS NOT NULL AND {NO_NAN} AND NOT isnan(latitude) AND NOT isnan(longitude)
)"""

LATEST_FACTS = f"""(
    SELECT * FROM {JOINED_FACTS}
    WHERE location_name IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY location_name)
)"""

DATED_FACTS = (
    "(SELECT * FROM weather_data WHERE location_id IS NOT NULL AND date_id IS NOT NULL)"
)

TIMED_FACTS = f"(SELECT *, date_id + try_cast(time_id AS TIME) AS minute_at FROM {DATED_FACTS} WHERE {VALID_TIME})"

DAILY_TEMPERATURES = f"""(
    SELECT location_id, date_id, avg(temperature) AS temperature
    FROM {DATED_FACTS} WHERE isfinite(temperature) GROUP BY ALL
)"""

CONDITION_TEXTS = """
    CASE WHEN isfinite(temperature) THEN temperature || '°C' END AS temperature_text,
    CASE WHEN isfinite(feels_like_temperature) THEN feels_like_temperature || '°C' END AS feels_like_text,
    try_cast(trunc(humidity) AS BIGINT) || '%' AS humidity_text
"""


def build_bucket_means_sql(keys: str, condition: str = "true") -> str:
    """Build a subquery for the count and means per location name and ``keys``, excluding buckets with a NaN mean."""
    return f"""(
        SELECT * FROM (
            SELECT location_name, {keys}, count(*) AS facts, {MEAN_AGGREGATES}
            FROM {COMPLETE_FACTS} WHERE {condition} GROUP BY ALL
        )
        WHERE {NO_NAN}
    )"""


def build_parse_sql(table: str) -> str:
    """Build a subquery adding ``text`` (null unless the payload is UTF-8) and ``document`` (null unless strict JSON).

    DuckDB accepts NaN, Infinity, trailing commas and duplicate keys, so these are rejected explicitly.
    """
    return rf"""(
        SELECT * EXCLUDE (lenient), CASE WHEN NOT EXISTS (
            SELECT 1 FROM json_tree(lenient) AS node GROUP BY node.parent, node.key HAVING count(*) > 1
        ) THEN lenient END AS document
        FROM (
            SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
                regexp_replace(text, '"([^"\\]|\\.)*"|true|false|null', '0', 'g'), '[^-+.0-9eE:,{{}}\[\]\s]|,\s*[}}\]]'
            ) THEN text END AS lenient
            FROM (SELECT *, try(decode(payload)) AS text FROM {table})
        )
    )"""


def _extract_json_string(key: str) -> str:
    return f"CASE WHEN json_type(document, '$.{key}') = 'VARCHAR' THEN document ->> '$.{key}' END"


def _extract_json_number(key: str) -> str:
    value = f"try_cast(document ->> '$.{key}' AS DOUBLE)"
    return f"CASE WHEN json_type(document, '$.{key}') <> 'VARCHAR' AND isfinite({value}) THEN {value} END"


def build_decode_sql(table: str) -> str:
    """Extend :func:`build_parse_sql` with the three reading fields, each null unless it has the expected type."""
    return f"""(
        SELECT *, {_extract_json_string("location")} AS location,
               {_extract_json_number("temperature")} AS temperature, {_extract_json_number("humidity")} AS humidity
        FROM {build_parse_sql(table)}
    )"""


def usable(table: str) -> str:
    """Filter :func:`build_decode_sql` to rows where all three reading fields are non-null."""
    return f"(SELECT * FROM {build_decode_sql(table)} WHERE COLUMNS(['location', 'temperature', 'humidity']) IS NOT NULL)"


LOADABLE_MESSAGES = rf"""(
    SELECT * FROM (
        SELECT *, {_extract_json_number("feels_like_temperature")} AS feels_like_temperature, {_extract_json_string("time_id")} AS time_id,
               CASE WHEN json_type(document, '$.warning_level') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(document ->> '$.warning_level' AS BIGINT) END AS warning_level,
               CASE WHEN regexp_full_match({_extract_json_string("date_id")}, '\d{{4}}-\d\d-\d\d')
                    THEN try_cast(document ->> '$.date_id' AS DATE) END AS date_id
        FROM {usable("enriched_messages")}
    )
    WHERE COLUMNS(['feels_like_temperature', 'time_id', 'warning_level']) IS NOT NULL AND date_id >= DATE '0001-01-01'
)"""


def enriched(readings: str, timestamp_col: str) -> str:
    """Build a subquery adding feels-like temperature, warning level, and date and time keys from ``timestamp_col``."""
    return f"""(
        SELECT * EXCLUDE (t, h, felt),
               CASE WHEN isfinite(t) AND isfinite(h) AND isfinite(felt) THEN felt END AS feels_like_temperature,
               CASE WHEN feels_like_temperature <= 27 THEN 0 WHEN feels_like_temperature <= 32 THEN 1
                    WHEN feels_like_temperature <= 39 THEN 2 WHEN feels_like_temperature <= 51 THEN 3
                    WHEN feels_like_temperature <= 58 THEN 4 WHEN feels_like_temperature > 58 THEN 5
               END::BIGINT AS warning_level,
               strftime({timestamp_col}, '%H:%M:00') AS time_id, {timestamp_col}::DATE AS date_id
        FROM (
            SELECT *, temperature AS t, humidity AS h,
                   CASE WHEN h < 40 OR t < 27 OR t > 66 THEN t
                        ELSE -8.78469475556e0 + 1.61139411e0 * t + 2.33854883889e0 * h - 0.14611605e0 * t * h
                             - 0.012308094e0 * t * t - 0.0164248277778e0 * h * h + 0.002211732e0 * t * t * h
                             + 0.00072546e0 * t * h * h - 0.000003582e0 * t * t * h * h
                   END AS felt
            FROM {readings}
        )
    )"""
