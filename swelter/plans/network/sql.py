"""DuckDB reference queries for the network analyses that have exact results."""

from swelter.plans.sql import (
    ALL_FINITE,
    DAILY_TEMPERATURES,
    DATED_FACTS,
    MEAN_AGGREGATES,
)

_PLACES = "(SELECT * FROM location_dimension WHERE abs(latitude) <= 90 AND abs(longtitude) <= 180)"


def neighbours(radius_km: int) -> str:
    """Build a subquery for each location's neighbours within the radius. A degree of latitude is more than 111 km."""
    return f"""(
        SELECT a.location_id, b.location_id AS neighbour_id,
               2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                   + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * pow(sin(radians(b.longtitude - a.longtitude) / 2), 2)))) AS distance_km
        FROM {_PLACES} AS a
        JOIN {_PLACES} AS b
          ON b.latitude BETWEEN a.latitude - {radius_km} / 111 AND a.latitude + {radius_km} / 111
        WHERE a.location_id <> b.location_id AND distance_km <= {radius_km}
    )"""


NEAREST_LOCATIONS = f"""
SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY distance_km, neighbour_id)::INT AS place,
       neighbour_id, distance_km
FROM {neighbours(100)}
QUALIFY place <= 3
"""

NEIGHBOUR_COMPARISON = f"""
SELECT location_id, date_id, own.temperature, count(near.temperature) AS neighbours,
       median(near.temperature) AS neighbour_temperature
FROM {DAILY_TEMPERATURES} AS own
SEMI JOIN {_PLACES} USING (location_id)
LEFT JOIN (
    SELECT pair.location_id, date_id, temperature
    FROM {neighbours(25)} AS pair JOIN {DAILY_TEMPERATURES} AS daily ON daily.location_id = neighbour_id
) AS near USING (location_id, date_id)
GROUP BY ALL
"""

GRID_CELL_MEANS = f"""
SELECT floor(latitude)::INT AS cell_latitude, if(longtitude = 180, -180, floor(longtitude))::INT AS cell_longitude,
       date_id, count(*) AS locations, sum(facts)::BIGINT AS facts, {MEAN_AGGREGATES}
FROM (SELECT location_id, date_id, count(*) AS facts, {MEAN_AGGREGATES} FROM {DATED_FACTS} WHERE {ALL_FINITE} GROUP BY ALL)
JOIN {_PLACES} USING (location_id)
GROUP BY ALL
"""

HEAT_REGIONS = f"""
WITH RECURSIVE hot AS (
    SELECT DISTINCT date_id, location_id FROM {DATED_FACTS} SEMI JOIN {_PLACES} USING (location_id)
    WHERE isfinite(feels_like_temperature) AND feels_like_temperature > 32
), links AS MATERIALIZED (
    SELECT date_id, location_id, neighbour_id FROM hot JOIN {neighbours(25)} USING (location_id)
), reached AS (
    SELECT date_id, location_id, location_id AS origin FROM hot
    UNION
    SELECT links.date_id, links.location_id, origin
    FROM reached JOIN links ON links.date_id = reached.date_id AND links.neighbour_id = reached.location_id
    WHERE origin < links.location_id
)
SELECT *, count(*) OVER (PARTITION BY date_id, region_id) AS region_size
FROM (SELECT date_id, location_id, min(origin) AS region_id FROM reached GROUP BY ALL)
"""

PAIR_DIFFERENCES = f"""
SELECT pair.location_id AS node, neighbour_id AS other, avg(own.temperature - theirs.temperature) AS difference
FROM {neighbours(25)} AS pair
JOIN {DAILY_TEMPERATURES} AS own ON own.location_id = pair.location_id
JOIN {DAILY_TEMPERATURES} AS theirs ON theirs.location_id = neighbour_id AND theirs.date_id = own.date_id
WHERE pair.location_id < neighbour_id
GROUP BY ALL
HAVING count(*) >= 10
"""
