"""DuckDB reference queries for the exact climate analyses."""

from swelter.plans.sql import (
    ALL_FINITE,
    DAILY_TEMPERATURES,
    DATED_FACTS,
    MEAN_AGGREGATES,
    TIMED_FACTS,
)

_DAILY_PEAKS = f"""(
    SELECT location_id, date_id, max(feels_like_temperature) AS peak
    FROM {DATED_FACTS} WHERE isfinite(feels_like_temperature) GROUP BY ALL
)"""

WARNING_LEVEL_SHARES = f"""
SELECT *, facts / sum(facts) OVER (PARTITION BY location_id, month_start) AS share
FROM (
    SELECT location_id, date_trunc('month', date_id)::DATE AS month_start,
           warning_level, warning_text, count(*) AS facts
    FROM {DATED_FACTS} JOIN warning_dimension USING (warning_level)
    GROUP BY ALL
)
"""

HEAT_EPISODES = f"""
WITH marked AS (
    SELECT *, (lag(warning_level) OVER timeline >= 3
               AND date_diff('minute', lag(minute_at) OVER timeline, minute_at) <= 60) IS NOT TRUE AS opens
    FROM {TIMED_FACTS} WHERE warning_level BETWEEN 0 AND 5
    WINDOW timeline AS (PARTITION BY location_id ORDER BY minute_at, id)
    QUALIFY warning_level >= 3
)
SELECT first(id ORDER BY minute_at, id) AS first_id, location_id, min(minute_at) AS started_at,
       max(minute_at) AS ended_at, count(*) AS facts, max(warning_level) AS peak_level,
       max(feels_like_temperature) FILTER (isfinite(feels_like_temperature)) AS peak_feels_like
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY location_id ORDER BY minute_at, id) AS episode FROM marked)
GROUP BY location_id, episode
"""

HEAT_WAVES = f"""
SELECT location_id, min(date_id) AS start_date, max(date_id) AS end_date, count(*)::INT AS days,
       max(peak) AS peak_feels_like, first(date_id ORDER BY peak DESC, date_id) AS peak_date
FROM (
    SELECT *, date_id - row_number() OVER (PARTITION BY location_id ORDER BY date_id)::INT AS wave
    FROM {_DAILY_PEAKS} WHERE peak > 32
)
GROUP BY location_id, wave
HAVING count(*) >= 3
"""

DAILY_EXTREMES = f"""
SELECT location_id, date_id, count(*) AS facts,
       min(temperature) AS min_temperature, first(time_id ORDER BY temperature, id) AS min_time_id,
       max(temperature) AS max_temperature, first(time_id ORDER BY temperature DESC, id) AS max_time_id,
       max(warning_level) FILTER (warning_level BETWEEN 0 AND 5) AS worst_level
FROM {DATED_FACTS}
WHERE isfinite(temperature)
GROUP BY location_id, date_id
"""

HOTTEST_LOCATIONS = f"""
SELECT date_id, row_number() OVER (PARTITION BY date_id ORDER BY peak DESC, location_id)::INT AS place,
       location_id, location_name, peak AS peak_feels_like
FROM {_DAILY_PEAKS} JOIN location_dimension USING (location_id)
QUALIFY place <= 10
"""

ROLLING_PERIOD_MEANS = f"""
SELECT location_id, date_id, count(DISTINCT date_id) OVER period::INT AS days, count(*) OVER period AS facts,
       avg(temperature) OVER period AS temperature, avg(feels_like_temperature) OVER period AS feels_like_temperature,
       avg(humidity) OVER period AS humidity
FROM {DATED_FACTS}
WHERE {ALL_FINITE}
WINDOW period AS (PARTITION BY location_id ORDER BY date_id RANGE INTERVAL 30 DAY PRECEDING)
QUALIFY id = min(id) OVER (PARTITION BY location_id, date_id)
"""

YEAR_OVER_YEAR_MEANS = f"""
WITH monthly AS (
    SELECT location_id, year(date_id)::INT AS year, month(date_id)::INT AS month, count(*) AS facts, {MEAN_AGGREGATES}
    FROM {DATED_FACTS} WHERE {ALL_FINITE} GROUP BY ALL
)
SELECT this.*, coalesce(prior.facts, 0) AS prior_facts, prior.temperature AS prior_temperature,
       prior.feels_like_temperature AS prior_feels_like, prior.humidity AS prior_humidity
FROM monthly AS this
LEFT JOIN monthly AS prior
       ON prior.location_id = this.location_id AND prior.month = this.month AND prior.year = this.year - 1
"""

SMOOTHED_DAILY_TEMPERATURE = f"""
SELECT *, list_reduce(
    list(temperature) OVER (PARTITION BY location_id ORDER BY date_id), lambda before, own: 0.2e0 * own + 0.8e0 * before
) AS smoothed
FROM {DAILY_TEMPERATURES}
"""

CONDITIONS_AS_OF = f"""
SELECT asked.*, id, temperature, feels_like_temperature, humidity, warning_level,
       date_diff('minute', minute_at, as_of) AS age_minutes
FROM (
    SELECT location_id,
           unnest(generate_series(TIMESTAMP '2025-09-19 12:00', TIMESTAMP '2025-10-19 12:00', INTERVAL 1 DAY)) AS as_of
    FROM location_dimension
) AS asked
ASOF LEFT JOIN (SELECT * FROM {TIMED_FACTS} QUALIFY id = max(id) OVER (PARTITION BY location_id, minute_at)) AS fact
    ON fact.location_id = asked.location_id AND fact.minute_at <= asked.as_of
"""

CHART_DOWNSAMPLE = f"""
SELECT id, location_id, date_trunc('week', date_id)::DATE AS week_start, minute_at, temperature
FROM {TIMED_FACTS}
WHERE isfinite(temperature)
WINDOW week AS (PARTITION BY location_id, date_trunc('week', date_id))
QUALIFY 1 IN (
    row_number() OVER (week ORDER BY minute_at, id), row_number() OVER (week ORDER BY minute_at DESC, id DESC),
    row_number() OVER (week ORDER BY temperature, minute_at, id),
    row_number() OVER (week ORDER BY temperature DESC, minute_at, id)
)
"""

HOURLY_SERIES_FILLED = f"""
WITH observed AS (
    SELECT location_id, date_trunc('hour', minute_at) AS hour_start, count(*) AS facts,
           avg(temperature) AS temperature, avg(humidity) AS humidity
    FROM {TIMED_FACTS} WHERE isfinite(temperature) AND isfinite(humidity) GROUP BY ALL
), holes AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER timeline) AS hours,
           lead(temperature) OVER timeline AS next_temperature, lead(humidity) OVER timeline AS next_humidity
    FROM observed
    WINDOW timeline AS (PARTITION BY location_id ORDER BY hour_start)
    QUALIFY hours BETWEEN 2 AND 7
)
SELECT * FROM observed
UNION ALL
SELECT location_id, hour_start + to_hours(step), 0, temperature + (next_temperature - temperature) * step / hours,
       humidity + (next_humidity - humidity) * step / hours
FROM (SELECT *, unnest(range(1, hours)) AS step FROM holes)
"""

DIURNAL_PROFILE = f"""
SELECT location_id, month(minute_at)::INT AS month, hour(minute_at)::INT AS hour, count(*) AS facts, {MEAN_AGGREGATES},
       stddev_samp(temperature) AS temperature_sd
FROM {TIMED_FACTS}
WHERE {ALL_FINITE}
GROUP BY ALL
"""

CLIPPED_MEANS = f"""
WITH RECURSIVE passes AS (
    SELECT location_id, date_trunc('month', date_id)::DATE AS month_start, count(*) AS facts, list(temperature) AS rest
    FROM {DATED_FACTS} WHERE isfinite(temperature) GROUP BY ALL
    UNION ALL
    SELECT location_id, month_start, facts, survivors FROM (
        SELECT *, list_filter(rest, lambda value: abs(value - mean) <= 3 * sd) AS survivors
        FROM (SELECT *, list_avg(rest) AS mean, list_stddev_samp(rest) AS sd FROM passes)
    )
    WHERE list_min(rest) < list_max(rest) AND len(survivors) < len(rest)
)
SELECT location_id, month_start, facts, min(len(rest)) AS kept, arg_min(list_avg(rest), len(rest)) AS temperature
FROM passes
GROUP BY ALL
"""
