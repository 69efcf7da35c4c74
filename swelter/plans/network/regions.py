"""Connected regions of neighbouring locations that are hot on the same date.

Locations are bucketed into a 3D grid of cubes small enough that all locations in a cube are neighbours.
The graph has one node per hot cube and date rather than per location, so each date's graph is bounded
by the size of the Earth regardless of network density. Location pairs are never enumerated.

Per-date tables use sort-merge join hints. They grow with both network size and history,
but compress so well that Spark would otherwise broadcast them.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.columns import sum_of
from swelter.functions.geo import (
    EARTH_RADIUS_KM,
    chord_km,
    distance_km,
    grid_cell,
    position_km,
)
from swelter.functions.heat import HOT_THRESHOLD
from swelter.operators.components import connected_components
from swelter.operators.facts import hot_days
from swelter.operators.spatial import get_valid_sites, join_within_radius
from swelter.plans.defaults import NEIGHBOUR_RADIUS_KM
from swelter.scratch import materialize, workspace
from swelter.sources.warehouse import Source, read_facts, read_locations


def find_heat_regions(
    facts: DataFrame,
    locations: DataFrame,
    threshold: float = HOT_THRESHOLD,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Return ``region_id`` (the region's lowest location ID) and ``region_size`` per date and hot location."""
    sites = get_valid_sites(locations).withColumn(
        "node", _cube_id(chord_km(radius_km) / math.sqrt(3))
    )
    hot_locations = materialize(
        hot_days(facts, threshold)
        .select("location_id", "date_id")
        .join(sites, "location_id")
    )
    with workspace(facts.sparkSession) as work:
        roots = materialize(
            connected_components(
                _find_connected_cubes(hot_locations, sites, radius_km),
                work,
                ["date_id"],
            )
        )
    members = hot_locations.join(
        roots.hint("merge"), ["date_id", "node"], "left"
    ).withColumn("root", F.coalesce("root", "node"))
    regions = members.groupBy("date_id", "root").agg(
        F.min("location_id").alias("region_id"), F.count("*").alias("region_size")
    )
    labelled = members.join(materialize(regions).hint("merge"), ["date_id", "root"])
    return labelled.select("date_id", "location_id", "region_id", "region_size")


def _cube_id(edge_km: float) -> Column:
    """Encode the cube containing ``site`` as one integer, which is cheaper to sort and compare than three coordinates."""
    cubes_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / edge_km) + 2
    if cubes_per_axis**3 >= 2**63:
        raise ValueError("the radius is too small to number the cubes")
    cube = grid_cell("site", edge_km)
    return (cube["x"] * cubes_per_axis + cube["y"]) * cubes_per_axis + cube["z"]


def _find_candidate_cubes(sites: DataFrame, radius_km: float) -> DataFrame:
    """For each ``site``, find the cubes with a lower ID (``near_node``) whose sites' bounding box is within the radius."""
    position = position_km("site")
    bbox_aggs = [
        agg(coord).alias(f"{agg.__name__}_{axis}")
        for axis, coord in position.items()
        for agg in (F.min, F.max)
    ]
    cubes = sites.groupBy(F.col("node").alias("near_node")).agg(
        F.min("site").alias("other"), *bbox_aggs
    )
    # A whole cube is within the radius of any of its sites, so searching twice the radius finds every candidate.
    nearby = join_within_radius(
        sites.select("site", "node").distinct(), materialize(cubes), 2 * radius_km
    )
    nearest_point = {
        axis: F.least(F.greatest(coord, f"min_{axis}"), f"max_{axis}")
        for axis, coord in position.items()
    }
    within_radius = (
        sum_of(
            F.pow(nearest_point[axis] - coord, 2) for axis, coord in position.items()
        )
        <= radius_km**2
    )
    return nearby.filter(within_radius & (F.col("near_node") < F.col("node"))).select(
        "site", "near_node"
    )


def _find_connected_cubes(
    hot_locations: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return the edges (``node``, ``other``) between cubes with a pair of hot sites within the radius on ``date_id``.

    Each site needs only one match per candidate cube, so a left semi join is used to stop at the first.
    """
    hot_sites = hot_locations.select("date_id", "node", "site").distinct()
    candidates = hot_sites.join(
        materialize(_find_candidate_cubes(sites, radius_km)), "site"
    )
    other_sites = hot_sites.toDF("their_date", "their_node", "their_site").hint("merge")
    same_cube_and_date = F.expr("date_id = their_date AND near_node = their_node")
    edges = candidates.join(
        other_sites,
        same_cube_and_date & (distance_km("site", "their_site") <= radius_km),
        "left_semi",
    )
    return edges.select("date_id", "node", F.col("near_node").alias("other")).distinct()


def heat_regions(
    spark: SparkSession, source: Source, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Group each date's hot locations into connected regions for regional warnings."""
    return find_heat_regions(
        read_facts(spark, source), read_locations(spark, source), radius_km=radius_km
    )
