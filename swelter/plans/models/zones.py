"""Zones of similar climate."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.columns import is_finite, sample_stddev, sum_of
from swelter.scratch import materialize_measured
from swelter.sources.warehouse import Source, read_facts

PROFILE_FEATURES = ("temperature", "temperature_sd", "humidity")

# The fit ends when no centre moves further than this, in standard deviations.
TOLERANCE = 1e-3
# A spread this small beside the values themselves is only the noise of floating-point sums.
NEGLIGIBLE_SPREAD = 1e-12


def build_climate_profiles(facts: DataFrame, min_facts: int = 30) -> DataFrame:
    """The mean and spread of temperature, and the mean humidity, of each location with enough facts."""
    measured = facts.filter(
        F.isnotnull("location_id") & is_finite("temperature", "humidity")
    )
    profiles = measured.groupBy("location_id").agg(
        F.count("*").alias("facts"),
        F.avg("temperature").alias("temperature"),
        sample_stddev("temperature").alias("temperature_sd"),
        F.avg("humidity").alias("humidity"),
    )
    return profiles.filter(F.col("facts") >= min_facts).drop("facts")


def assign_zones(profiles: DataFrame, zones: int = 4, seed: int = 0) -> DataFrame:
    """Add ``zone``, by k-means on the profiles scaled to mean 0 and variance 1.

    The fit runs until it has settled. No zone stays empty while a profile lies off its own zone's centre.
    """
    statistics = {
        f"{name}_{f.__name__}": f(name)
        for name in PROFILE_FEATURES
        for f in (F.avg, F.stddev_pop)
    }
    stored, seen = materialize_measured(profiles, locations=F.count("*"), **statistics)
    if zones == 1 or not seen["locations"]:
        return stored.withColumn("zone", F.lit(0))

    def scaled(name: str) -> Column:
        centre = seen[f"{name}_avg"]
        spread = seen[f"{name}_stddev_pop"]
        return (
            (F.col(name) - centre) / spread
            if spread > NEGLIGIBLE_SPREAD * abs(centre)
            else F.lit(0.0)
        )

    points = stored.withColumn("point", F.array(*map(scaled, PROFILE_FEATURES)))
    learner = KMeans(k=zones, seed=seed, maxIter=2**31 - 1, tol=TOLERANCE)
    model = learner.fit(
        points.select(array_to_vector(F.col("point")).alias("features"))
    )
    centres = refine_centroids(
        points,
        {zone: centre.tolist() for zone, centre in enumerate(model.clusterCenters())},
        zones,
    )
    return points.withColumn("zone", _nearest_centroid(centres)["zone"]).drop("point")


def refine_centroids(
    points: DataFrame, centres: dict[int, list[float]], zones: int
) -> dict[int, list[float]]:
    """Go on with k-means on ``point`` from the given centres, giving an empty zone the point that lies farthest out."""
    while True:
        assigned = points.select(
            "point", _nearest_centroid(centres).alias("nearest")
        ).select("point", "nearest.*")
        found = assigned.groupBy("zone").agg(
            F.array(
                *[F.avg(F.col("point")[axis]) for axis in range(len(PROFILE_FEATURES))]
            ).alias("centre"),
            F.when(
                F.min("point") < F.max("point"), F.max(F.struct("distance", "point"))
            ).alias("farthest"),
        )
        rows = found.collect()
        moved, outliers = {row.zone: row.centre for row in rows}, [
            row.farthest for row in rows if row.farthest
        ]
        if outliers and len(moved) < zones:
            moved[min(set(range(zones)) - moved.keys())] = max(outliers).point
        elif all(
            math.dist(centre, centres[zone]) <= TOLERANCE
            for zone, centre in moved.items()
        ):
            return centres
        if moved == centres:
            return centres
        centres = moved


def _nearest_centroid(centres: dict[int, list[float]]) -> Column:
    def to(zone: int) -> Column:
        distance = sum_of(
            F.pow(F.col("point")[axis] - at, 2) for axis, at in enumerate(centres[zone])
        )
        return F.struct(distance.alias("distance"), F.lit(zone).alias("zone"))

    return F.array_min(F.array(*map(to, centres)))


def climate_zones(
    spark: SparkSession, source: Source, zones: int = 4, seed: int = 0
) -> DataFrame:
    """The locations grouped into zones of similar climate, each with its profile."""
    return assign_zones(build_climate_profiles(read_facts(spark, source)), zones, seed)
