"""Compute the exact median temperature of each location's neighbours per date.

The values in a site's neighbourhood are ranked once, including those of its own locations. Excluding one
value shifts the median by at most one rank, so the three middle values give the leave-one-out median for
every location at the site without a self-join.

Sparse neighbourhoods are fully sorted. Dense ones are never collected in full: a quantile sketch
brackets the median, and only the few values inside the bracket are collected.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swelter.operators.lookup import join_lookup
from swelter.scratch import materialize, materialize_measured

MAX_SORTED_LOCATIONS = 600

SKETCH_ACCURACY = 10_000
# Bracket half-widths around the median, as a fraction of the value count. The first safe margin is used.
BRACKET_MARGINS = (0.0003, 0.005)

_SITE = ["latitude", "longitude"]
_SITE_BLOCK = [*_SITE, "block"]


def with_neighbour_median(
    blocks: DataFrame, neighbourhoods: DataFrame, max_sorted: int = MAX_SORTED_LOCATIONS
) -> DataFrame:
    """Return ``temperature``, the count of ``neighbours`` with data and ``neighbour_median`` per location and date.

    ``blocks`` holds daily means from :func:`~swelter.operators.facts.group_into_date_blocks`. Locations missing
    from ``neighbourhoods`` (see :func:`~swelter.operators.spatial.build_neighbourhoods`) are dropped.
    """
    neighbourhoods = neighbourhoods.select("location_id", "site.*", "own")
    site_counts = neighbourhoods.groupBy(*_SITE).count()
    dense_sites, metrics = materialize_measured(
        site_counts.filter(F.col("count") > max_sorted).select(_SITE),
        sites=F.count("*"),
    )
    if not metrics["sites"]:
        return _median_by_sorting(blocks.join(neighbourhoods, "location_id"))
    blocks = materialize(blocks)
    sparse, dense = (
        join_lookup(neighbourhoods, dense_sites, _SITE, how)
        for how in ("left_anti", "left_semi")
    )
    return _median_by_sorting(blocks.join(sparse, "location_id")).union(
        _median_by_bracketing(blocks.join(dense, "location_id"))
    )


def compute_median_brackets(neighbour_blocks: DataFrame) -> DataFrame:
    """Return the median bracket per site and date: its bounds, the values ``inside``, and counts to rank them."""
    quantiles = [0.5 + sign * margin for margin in BRACKET_MARGINS for sign in (-1, 1)]
    value = F.col("temperature")
    total = F.col("total")
    by_site_date = neighbour_blocks.select(*_SITE_BLOCK, F.inline("days")).groupBy(
        *_SITE_BLOCK, "date_id"
    )
    approx_bounds = F.percentile_approx(value, quantiles, SKETCH_ACCURACY)
    sketches = by_site_date.agg(F.count("*").alias("total"), approx_bounds.alias("at"))
    safe_brackets = [
        F.when(total * (margin - 1 / SKETCH_ACCURACY) >= 3, F.slice("at", 2 * i + 1, 2))
        for i, margin in enumerate(BRACKET_MARGINS)
    ]
    entries = F.collect_list(
        F.struct("date_id", F.coalesce(*safe_brackets, F.lit([-math.inf, math.inf])))
    )
    brackets = materialize(
        sketches.groupBy(_SITE_BLOCK).agg(F.map_from_entries(entries).alias("brackets"))
    )

    days_with_bounds = F.expr(
        "transform(days, day -> struct(day.date_id, day.temperature, brackets[day.date_id] AS ends))"
    )
    daily_values = join_lookup(neighbour_blocks, brackets, _SITE_BLOCK).select(
        *_SITE_BLOCK, F.inline(days_with_bounds).alias("date_id", "temperature", "ends")
    )
    low, high = F.col("ends")[0], F.col("ends")[1]
    return daily_values.groupBy(
        *_SITE_BLOCK, "date_id", low.alias("low"), high.alias("high")
    ).agg(
        (F.count("*") - 1).alias("neighbours"),
        F.count_if(value <= low).alias("up_to_low"),
        F.sort_array(
            F.collect_list(F.when((value > low) & (value < high), value))
        ).alias("inside"),
    )


def _median_by_sorting(neighbour_blocks: DataFrame) -> DataFrame:
    """Compute medians with a full sort. Blocks are shuffled whole and exploded into daily rows only afterwards."""
    daily_values = neighbour_blocks.repartition(*_SITE_BLOCK).select(
        *_SITE_BLOCK, "location_id", "own", F.inline("days")
    )
    window = Window.partitionBy(*_SITE_BLOCK, "date_id").orderBy("temperature")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = daily_values.withColumns(
        {
            "rank": F.row_number().over(window),
            "neighbours": F.count("*").over(full_window) - 1,
        }
    )
    middle_values = [
        F.max(F.when(F.col("rank") == rank, F.col("temperature"))).over(full_window)
        for rank in _middle_ranks()
    ]
    return _leave_one_out_median(
        ranked.withColumn("middle", F.array(*middle_values)).filter("own")
    )


def _median_by_bracketing(neighbour_blocks: DataFrame) -> DataFrame:
    def get_value_at_rank(rank: Column) -> Column:
        index = (rank - F.col("up_to_low") - 1).cast("int")
        return F.when(index < 0, F.col("low")).otherwise(
            F.coalesce(F.get("inside", index), "high")
        )

    middle_values = F.array(*map(get_value_at_rank, _middle_ranks())).alias("middle")
    site_stats = materialize(
        compute_median_brackets(neighbour_blocks).select(
            *_SITE, "date_id", "neighbours", middle_values
        )
    )
    own_values = neighbour_blocks.filter("own").select(
        *_SITE, "location_id", F.inline("days")
    )
    return _leave_one_out_median(
        join_lookup(own_values, site_stats, [*_SITE, "date_id"])
    )


def _middle_ranks() -> list[Column]:
    return [F.floor((F.col("neighbours") + 1) / 2) + offset for offset in range(3)]


def _leave_one_out_median(df: DataFrame) -> DataFrame:
    """Compute the median excluding each row's own value. Ranks at or above that value map to the next value."""
    own_value = F.col("temperature")
    middle_values = F.col("middle")
    neighbour_count = F.col("neighbours")
    lower, upper = (
        F.when(own_value <= middle_values[i], middle_values[i + 1]).otherwise(
            middle_values[i]
        )
        for i in range(2)
    )
    median = F.when(neighbour_count % 2 == 1, lower).when(
        neighbour_count > 0, lower / 2 + upper / 2
    )
    return df.select(
        "location_id",
        "date_id",
        "temperature",
        "neighbours",
        median.alias("neighbour_median"),
    )
