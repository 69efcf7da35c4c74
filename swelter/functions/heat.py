"""Feels-like temperature and heat warning levels."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from swelter.functions.columns import (
    ColumnOrName,
    as_column,
    finite_or_null,
    is_finite,
    sum_of,
)

# Rothfusz (1990) heat index regression terms for °C: (coefficient, power of T, power of H).
HEAT_INDEX_TERMS = (
    (-8.78469475556, 0, 0),
    (1.61139411, 1, 0),
    (2.33854883889, 0, 1),
    (-0.14611605, 1, 1),
    (-0.012308094, 2, 0),
    (-0.0164248277778, 0, 2),
    (0.002211732, 2, 1),
    (0.00072546, 1, 2),
    (-0.000003582, 2, 2),
)
# Minimum humidity and temperature range for which the regression is valid (inclusive).
HEAT_INDEX_MIN_HUMIDITY = 40.0
HEAT_INDEX_TEMPERATURES = (27.0, 66.0)

# Inclusive upper bounds on feels-like temperature for warning levels 0 to 4; anything higher is level 5.
LEVEL_UPPER_BOUNDS = (27.0, 32.0, 39.0, 51.0, 58.0)
MAX_WARNING_LEVEL = len(LEVEL_UPPER_BOUNDS)

# Minimum warning level for a day to be classified as hot.
HOT_LEVEL = 2
HOT_THRESHOLD = LEVEL_UPPER_BOUNDS[HOT_LEVEL - 1]


def feels_like(temperature: ColumnOrName, humidity: ColumnOrName) -> Column:
    """Compute the heat index in °C, falling back to air temperature outside the regression's valid range.

    The result is not rounded or clamped. Returns null if the result or either input is not finite.
    """
    t, h = as_column(temperature), as_column(humidity)
    heat_index = sum_of(
        math.prod([t] * i + [h] * j, start=coefficient)
        for coefficient, i, j in HEAT_INDEX_TERMS
    )
    in_valid_range = (h >= HEAT_INDEX_MIN_HUMIDITY) & t.between(
        *HEAT_INDEX_TEMPERATURES
    )
    return F.when(in_valid_range, finite_or_null(heat_index)).when(is_finite(t, h), t)


def to_warning_level(feels_like_temperature: ColumnOrName) -> Column:
    """Return the warning level (0 to 5) as the number of thresholds exceeded. Null if the input is not finite."""
    value = as_column(feels_like_temperature)
    return F.when(
        is_finite(value),
        sum_of((value > threshold).cast("bigint") for threshold in LEVEL_UPPER_BOUNDS),
    )


def is_valid_level(level: ColumnOrName = "warning_level") -> Column:
    """Check whether a warning level is within the valid range."""
    return as_column(level).between(0, MAX_WARNING_LEVEL)
