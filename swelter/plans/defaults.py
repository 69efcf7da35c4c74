"""Default report parameters, fixed so that a run without arguments is reproducible."""

from datetime import date

TODAY = date(2025, 10, 19)
DEFAULT_LOCATION = "Orrowmere"

# Locations within this distance are assumed to have similar weather.
NEIGHBOUR_RADIUS_KM = 25.0
