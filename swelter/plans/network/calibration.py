"""Cross-calibration of neighbouring sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators.evaluation import evaluate_once
from swelter.operators.facts import daily_temperatures, group_into_date_blocks
from swelter.operators.laplacian import fit_node_values
from swelter.operators.spatial import get_valid_sites, join_within_radius
from swelter.plans.defaults import NEIGHBOUR_RADIUS_KM
from swelter.scratch import materialize
from swelter.sources.warehouse import Source, read_facts, read_locations


def compute_pair_differences(
    facts: DataFrame,
    locations: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_days: int = 10,
) -> DataFrame:
    """Return the mean ``difference`` in daily means over common dates for each neighbour pair (``node``, ``other``)."""
    sites = get_valid_sites(locations)
    nearby = join_within_radius(
        sites, sites.toDF("neighbour_id", "other"), radius_km
    ).filter("location_id < neighbour_id")
    pairs = materialize(nearby.select("location_id", "neighbour_id"))
    by_date = F.map_from_entries("days").alias("ours")
    blocks = materialize(
        group_into_date_blocks(daily_temperatures(facts)).select(
            "location_id", "block", by_date
        )
    )
    neighbour_blocks = blocks.toDF("neighbour_id", "block", "theirs")
    paired_blocks = blocks.join(pairs, "location_id").join(
        neighbour_blocks, ["neighbour_id", "block"]
    )
    differences = F.array_compact(
        F.map_values(
            F.map_zip_with("ours", "theirs", lambda _, left, right: left - right)
        )
    )
    total = F.aggregate("gaps", F.lit(0.0), lambda acc, x: acc + x)
    by_pair = evaluate_once(paired_blocks, {"gaps": differences}).groupBy(
        "location_id", "neighbour_id"
    )
    sums = by_pair.agg(F.sum(total).alias("total"), F.sum(F.size("gaps")).alias("days"))
    valid_pairs = sums.filter(F.col("days") >= max(min_days, 1))
    return valid_pairs.selectExpr(
        "location_id AS node", "neighbour_id AS other", "total / days AS difference"
    )


def sensor_offsets(
    spark: SparkSession,
    source: Source,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    ridge: float = 0.5,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Fit a constant temperature offset per sensor from its pairwise differences with its neighbours.

    ``ridge`` shrinks offsets toward 0, which makes the solution unique. Each is accurate to ``tolerance`` °C.
    """
    differences = compute_pair_differences(
        read_facts(spark, source), read_locations(spark, source), radius_km
    )
    return fit_node_values(differences, ridge, tolerance).toDF(
        "location_id", "neighbours", "offset_celsius"
    )
