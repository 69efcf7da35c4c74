"""Compare locations with their surrounding area. Cost is linear in the number of locations, regardless of density."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swelter.functions.geo import position_km
from swelter.operators.lookup import join_lookup
from swelter.scratch import materialize

_AXES = ["x", "y", "z"]


def with_area_gap(
    df: DataFrame, value_col: str, spacing_km: float, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``gap``: how far ``value_col`` exceeds the median around the row's ``site``, within its ``per`` group.

    An area is a cube extending ``spacing_km`` to each side of a point on a grid with that spacing. Each
    row contributes to the eight areas that contain it and is compared with the one whose center is
    nearest, which avoids boundary effects. A row that is alone in its area is dropped.
    """
    grid_coords = {axis: km / spacing_km for axis, km in position_km("site").items()}
    assigned = df.withColumns(
        {axis: F.floor(coord + 0.5) for axis, coord in grid_coords.items()}
    )
    exploded = df
    for axis, coord in grid_coords.items():
        exploded = exploded.withColumn(
            axis, F.explode(F.array(F.floor(coord), F.floor(coord) + 1))
        )
    exploded = join_lookup(
        exploded, materialize(assigned.select(_AXES).distinct()), _AXES, "left_semi"
    )

    median_bounds = F.percentile_approx(value_col, [0.4999, 0.5001])
    members = F.col("members")
    areas = exploded.groupBy(*_AXES, *per).agg(
        ((median_bounds[0] + median_bounds[1]) / 2).alias("median"),
        F.count("*").alias("members"),
    )
    joined = join_lookup(
        assigned, materialize(areas.filter(members > 1)), [*_AXES, *per]
    )
    # Scale by n / (n - 1), because a row's own value biases the median of a small area towards it.
    return joined.select(
        *df.columns,
        ((F.col(value_col) - F.col("median")) * members / (members - 1)).alias("gap")
    )
