"""Feature engineering helpers shared by several models."""

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from swelter.functions.clock import MINUTES_PER_DAY

DAYS_PER_YEAR = 365.25

# No air temperature has ever been recorded outside this range, so other values are sensor errors.
PLAUSIBLE_CELSIUS = (-90.0, 60.0)


def is_plausible_temperature() -> Column:
    """Return whether ``temperature`` is a plausible air temperature; false for NaN."""
    return F.col("temperature").between(*PLAUSIBLE_CELSIUS)


def encode_day_of_year() -> dict[str, Column]:
    """Encode the day of year of ``date_id`` as cyclical sine and cosine features."""
    angle = F.unix_date("date_id") * (2 * math.pi / DAYS_PER_YEAR)
    return {"year_sin": F.sin(angle), "year_cos": F.cos(angle)}


def encode_time_of_day(epoch_minute: Column) -> dict[str, Column]:
    """Encode the time of day of ``epoch_minute`` as cyclical sine and cosine features."""
    angle = F.pmod(epoch_minute, F.lit(MINUTES_PER_DAY)) * (
        2 * math.pi / MINUTES_PER_DAY
    )
    return {"day_sin": F.sin(angle), "day_cos": F.cos(angle)}


def preceding_days_window(days: int) -> WindowSpec:
    """Return a per-location range window over the preceding ``days`` days, excluding the current ``day_number``."""
    return (
        Window.partitionBy("location_id").orderBy("day_number").rangeBetween(-days, -1)
    )
