"""Distance-based spatial joins.

Locations with identical coordinates are deduplicated into one *site* and matched once.
Sites are joined on grid cell, and skewed cells are salted across multiple tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swelter.functions.geo import (
    distance_km,
    grid_cell,
    has_valid_coordinates,
    position_km,
)
from swelter.operators.lookup import join_lookup
from swelter.operators.top_k import top_k_per_group
from swelter.scratch import materialize
from swelter.session import get_shuffle_partitions

SITES_PER_SHARD = 256
SITES_PER_SEARCH_CELL = 128
RADIUS_GROWTH_FACTOR = 4
MIN_RADIUS_KM = 1e-7


def get_valid_sites(locations: DataFrame) -> DataFrame:
    """Return ``location_id`` and ``site`` for the locations with valid coordinates."""
    return locations.filter(has_valid_coordinates()).select(
        "location_id", F.struct("latitude", "longitude").alias("site")
    )


def join_within_radius(
    probes: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Join ``probes`` to ``targets`` where the probe's ``site`` is at most ``radius_km`` from the target's ``other``.

    The result has the columns of both sides plus ``distance_km``. Each target is assigned to one cell of a
    3D grid with a cell size of twice the radius, and each probe is replicated to the at most eight cells in range.
    """
    if radius_km <= 0:
        raise ValueError("the radius must be positive")
    cell_size_km = 2 * radius_km
    cell_cols = ["x", "y", "z"]
    target_cells = targets.withColumn("cell", grid_cell("other", cell_size_km)).select(
        *targets.columns, "cell.*"
    )
    shard_counts = target_cells.groupBy(*cell_cols).agg(
        F.ceil(F.count("*") / SITES_PER_SHARD).alias("shards")
    )
    skewed_cells = materialize(shard_counts.filter("shards > 1"))
    num_shards = F.coalesce("shards", F.lit(1))
    target_shard = F.pmod(F.xxhash64(*targets.columns), num_shards)
    target_cells = join_lookup(
        target_cells, skewed_cells, cell_cols, "left"
    ).withColumn("shard", target_shard)

    probe_cells = probes
    for axis, coordinate in position_km("site").items():
        cell_range = F.sequence(
            F.floor((coordinate - radius_km) / cell_size_km),
            F.floor((coordinate + radius_km) / cell_size_km),
        )
        probe_cells = probe_cells.withColumn(axis, F.explode(cell_range))
    all_shards = F.explode(F.sequence(F.lit(0), num_shards - 1))
    probe_cells = join_lookup(probe_cells, skewed_cells, cell_cols, "left").withColumn(
        "shard", all_shards
    )

    # Small inputs can still produce many pairs, so prevent both a broadcast join and partition coalescing.
    join_keys = [*cell_cols, "shard"]
    pairs = probe_cells.repartition(
        get_shuffle_partitions(probes.sparkSession), *join_keys
    ).join(target_cells.hint("merge"), join_keys)
    with_distance = pairs.select(
        *probes.columns,
        *targets.columns,
        distance_km("site", "other").alias("distance_km")
    )
    return with_distance.filter(F.col("distance_km") <= radius_km)


def build_neighbourhoods(location_sites: DataFrame, radius_km: float) -> DataFrame:
    """Materialize the sites within the radius of each location from :func:`get_valid_sites`, including its ``own``."""
    pairs = join_within_radius(
        location_sites,
        location_sites.select(F.col("site").alias("other")).distinct(),
        radius_km,
    )
    return materialize(
        pairs.selectExpr("location_id", "other AS site", "site = other AS own")
    )


def find_nearest_neighbours(
    location_sites: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Find each location's ``k`` nearest neighbours within the radius, ordered by distance and then by ID.

    Only the ``k + 1`` lowest IDs at a site can be neighbours, and all locations at a site share one
    ranking. The search starts at a radius small enough that no grid cell is dense, and expands only
    for sites that still have too few neighbours. Those sites are far apart, so the cost in dense
    areas is linear rather than quadratic in the number of sites.
    """
    lowest_ids = top_k_per_group(location_sites, ["site"], ["location_id"], k + 1)
    candidates = materialize(
        lowest_ids.withColumnsRenamed({"site": "other", "location_id": "neighbour_id"})
    )
    pending_sites = candidates.filter("place = 1").select(F.col("other").alias("site"))
    distance_window = Window.partitionBy("site").orderBy("distance_km", "neighbour_id")

    def find_nearest_candidates(sites: DataFrame, search_radius_km: float) -> DataFrame:
        pairs = join_within_radius(sites, candidates.drop("place"), search_radius_km)
        return pairs.withColumn("place", F.row_number().over(distance_window)).filter(
            F.col("place") <= k + 1
        )

    resolved_matches = []
    for search_radius_km in _get_search_radii(pending_sites, radius_km):
        matches = materialize(find_nearest_candidates(pending_sites, search_radius_km))
        resolved_sites = matches.filter(F.col("place") == k + 1).select("site")
        resolved_matches.append(matches.join(resolved_sites, "site", "left_semi"))
        pending_sites = materialize(
            pending_sites.join(resolved_sites, "site", "left_anti")
        )
    ranked = find_nearest_candidates(pending_sites, radius_km)
    for batch in resolved_matches:
        ranked = ranked.unionByName(batch)

    neighbours = join_lookup(location_sites, materialize(ranked), ["site"]).filter(
        "neighbour_id <> location_id"
    )
    rank = F.row_number().over(Window.partitionBy("location_id").orderBy("place"))
    return neighbours.select(
        "location_id", rank.alias("place"), "neighbour_id", "distance_km"
    ).filter(F.col("place") <= k)


def _get_search_radii(sites: DataFrame, radius_km: float) -> list[float]:
    """Return the ascending radii to search before ``radius_km``, starting at the largest with no dense grid cell."""
    radii = [radius_km]
    while radii[0] > MIN_RADIUS_KM:
        cell_counts = sites.groupBy(grid_cell("site", 2 * radii[0])).count()
        if cell_counts.filter(F.col("count") > SITES_PER_SEARCH_CELL).isEmpty():
            break
        radii.insert(0, radii[0] / RADIUS_GROWTH_FACTOR)
    return radii[:-1]
