"""Sampling and approximate aggregations. Bounded-size sketches are built before the shuffle and merged after it."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.operators.facts import filter_dated_facts, filter_timed_facts
from swelter.operators.lookup import join_lookup
from swelter.operators.messages import filter_accepted, decode
from swelter.operators.top_k import top_k_per_group
from swelter.scratch import materialize, make_scratch_path
from swelter.sources.tables import Table
from swelter.sources.warehouse import Source, read_facts, read_table

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

DAILY_SKETCHES = "date_id date, facts bigint, locations binary, location_minutes binary"
# 2**14 registers give a standard error of 0.8 %.
HLL_PRECISION = 14

# Frequent-item sketches are merged in this many groups first, so that no task merges one per input partition.
MERGE_GROUPS = 256


def compute_yearly_quantiles(facts: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the :data:`QUANTILES` of feels-like temperature per location and year. Each is an observed value."""
    estimates = F.percentile_approx(
        "feels_like_temperature", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    by_year = filter_dated_facts(facts, "feels_like_temperature").groupBy(
        "location_id", F.year("date_id").alias("year")
    )
    summaries = by_year.agg(F.count("*").alias("facts"), estimates.alias("estimates"))
    return summaries.withColumns(
        {name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)}
    ).drop("estimates")


def approx_feels_like_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and tail feels-like temperatures per location and year, within a small rank error."""
    return compute_yearly_quantiles(read_facts(spark, source))


def build_daily_sketches(facts: DataFrame) -> DataFrame:
    """Compute the fact count and HyperLogLog sketches of locations and location-minutes for each date.

    Location ids are hashed first, because the sketch ignores empty strings.
    """
    by_date = filter_timed_facts(facts).groupBy("date_id")
    return by_date.agg(
        F.count("*").alias("facts"),
        F.hll_sketch_agg(F.xxhash64("location_id"), HLL_PRECISION).alias("locations"),
        F.hll_sketch_agg(F.xxhash64("location_id", "minute"), HLL_PRECISION).alias(
            "location_minutes"
        ),
    )


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into counts per day, month and year."""
    starts = {
        "day": F.col("date_id"),
        "month": F.trunc("date_id", "month"),
        "year": F.trunc("date_id", "year"),
    }
    sketch_cols = ["locations", "location_minutes"]
    periods = sketches.withColumns(starts).unpivot(
        ["facts", *sketch_cols], list(starts), "grain", "period_start"
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in sketch_cols
    ]
    return periods.groupBy("grain", "period_start").agg(
        F.sum("facts").alias("facts"), *estimates
    )


def approx_reporting_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write daily sketches, then estimate distinct locations and location-minutes from the sketches alone."""
    sketch_table = Table(
        spark, output or make_scratch_path(spark, "sketches"), DAILY_SKETCHES
    )
    sketch_table.replace(build_daily_sketches(read_facts(spark, source)))
    return estimate_period_counts(sketch_table.read())


def find_heavy_hitters(readings: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every ``location`` with more than ``share`` of the readings, and none with less than half of that.

    The sketch tracks 20 / ``share`` locations, which keeps its error under a quarter of ``share``.
    A threshold of three quarters of ``share`` therefore satisfies both guarantees.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    groups = readings.withColumn(
        "merge_group", F.spark_partition_id() % MERGE_GROUPS
    ).groupBy("merge_group")
    partial = groups.agg(
        F.expr(f"approx_top_k_accumulate(location, {max_items_tracked}) AS sketch"),
        F.count("*").alias("seen"),
    )
    # Group by a constant so that empty input yields no rows; Spark would fail on an empty sketch.
    merged = partial.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("seen").alias("total"),
    )
    frequent_items = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total"
    )
    candidates = frequent_items.toDF("location", "messages", "total_messages")
    return candidates.filter(
        F.col("messages") >= 0.75 * share * F.col("total_messages")
    )


def approx_busiest_locations(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find the highest-volume locations in the raw topic, using bounded memory regardless of cardinality."""
    return find_heavy_hitters(
        filter_accepted(decode(read_table(spark, source, "raw_messages"))), share
    )


def sample_per_location(facts: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` facts per location, selecting the ids with the lowest seeded hashes."""
    hashed = facts.filter(F.isnotnull("location_id")).withColumn(
        "lot", F.xxhash64(F.lit(seed), "id")
    )
    return top_k_per_group(
        _prefilter_sample_candidates(hashed, size), ["location_id"], ["lot", "id"], size
    ).select(*facts.columns)


def _prefilter_sample_candidates(hashed: DataFrame, size: int) -> DataFrame:
    """Return a small superset of each location's ``size`` lowest-hash facts, to avoid sorting the rest.

    Hashes (``lot``) are counted in buckets that double in width. Each location keeps its buckets through the
    first whose cumulative count reaches ``size``, so no fact that could be sampled is dropped.
    """
    positive_hash = F.shiftright("lot", 11) + 2**52 + 1
    bucketed = hashed.withColumn("band", F.floor(F.log2(positive_hash)))
    running_count = F.sum("count").over(
        Window.partitionBy("location_id").orderBy("band")
    )
    histogram = (
        bucketed.groupBy("location_id", "band")
        .count()
        .withColumn("earlier", running_count - F.col("count"))
    )
    cutoffs = (
        histogram.filter(F.col("earlier") >= size)
        .groupBy("location_id")
        .agg(F.min("band").alias("first_unneeded"))
    )
    joined = join_lookup(bucketed, materialize(cutoffs), ["location_id"], "left")
    return joined.filter(
        F.isnull("first_unneeded") | (F.col("band") < F.col("first_unneeded"))
    ).select(*hashed.columns)


def sample_facts_per_location(
    spark: SparkSession, source: Source, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of up to ``size`` facts per location, so busy ones don't dominate."""
    return sample_per_location(read_facts(spark, source), size, seed)
