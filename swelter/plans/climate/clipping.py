"""Sigma-clipped monthly means that are robust to sensor error values.

Each iteration removes values that lie too many standard deviations from the mean of the remaining
values, until none are removed. The remaining values always form a range, which each iteration narrows.

A typical location-month is small enough to be clipped as an array in a single row. Larger groups
are never collected into arrays; they are clipped together using distributed aggregations.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators.evaluation import evaluate_once
from swelter.operators.facts import filter_dated_facts
from swelter.operators.lookup import join_lookup
from swelter.scratch import Workspace, materialize, materialize_measured, workspace
from swelter.session import get_shuffle_partitions
from swelter.sources.warehouse import Source, read_facts

MAX_VALUES_IN_ROW = 100_000

_GROUP_KEYS = ["location_id", "month_start"]

# Every iteration but the last removes a value, so one fold step per value is enough to converge. Spark
# copies the accumulator at each step, so it holds the bounds rather than the remaining values.
# ``transform`` over a single-element array acts as a let binding, so the value is computed only once.
_SIGMA_CLIP_EXPR = """
aggregate(
    values,
    struct(double('-inf') AS low, double('inf') AS high, 0 AS kept, 0d AS mean, true AS shrinks),
    (state, _) -> CASE WHEN NOT state.shrinks THEN state ELSE
        transform(array(filter(values, x -> x >= state.low AND x <= state.high)), rest ->
        transform(array(aggregate(rest, 0d, (total, x) -> total + x) / size(rest)), mean ->
        transform(array(aggregate(rest, 0d, (total, x) -> total + pow(x - mean, 2))), squares ->
        transform(array(deviations * sqrt(squares / greatest(size(rest) - 1, 1))), reach -> struct(
            greatest(state.low, mean - reach) AS low,
            least(state.high, mean + reach) AS high,
            size(rest) AS kept,
            mean AS mean,
            array_min(rest) < array_max(rest) AND reach < double('inf')
                AND (array_min(rest) < mean - reach OR array_max(rest) > mean + reach) AS shrinks
        ))[0])[0])[0])[0]
    END
)
"""


def sigma_clip_monthly(
    facts: DataFrame,
    deviations: float = 3.0,
    max_values_in_row: int = MAX_VALUES_IN_ROW,
) -> DataFrame:
    """Return the total (``facts``) and retained (``kept``) counts and clipped mean temperature per location-month."""
    if deviations < 1:
        raise ValueError(
            "deviations must be at least 1, or a group could lose all its values"
        )
    dated = filter_dated_facts(facts, "temperature")
    values = dated.select(
        "location_id", F.trunc("date_id", "month").alias("month_start"), "temperature"
    )
    sizes = values.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("facts"))
    large_groups, metrics = materialize_measured(
        sizes.filter(F.col("facts") > max_values_in_row), groups=F.count("*")
    )
    if not metrics["groups"]:
        return _clip_in_arrays(values, deviations)
    small_group_rows, large_group_rows = (
        join_lookup(values, large_groups, _GROUP_KEYS, how)
        for how in ("left_anti", "left_semi")
    )
    with workspace(facts.sparkSession) as scratch:
        clipped = materialize(
            _clip_iteratively(large_group_rows, large_groups, deviations, scratch)
        )
    return _clip_in_arrays(small_group_rows, deviations).unionByName(clipped)


def _clip_in_arrays(values: DataFrame, deviations: float) -> DataFrame:
    # Clipping is CPU-intensive relative to the data size, so prevent AQE from coalescing partitions.
    repartitioned = values.repartition(
        get_shuffle_partitions(values.sparkSession), *_GROUP_KEYS
    )
    groups = repartitioned.groupBy(*_GROUP_KEYS).agg(
        F.count("*").alias("facts"), F.collect_list("temperature").alias("values")
    )
    final_state = {"last": F.expr(_SIGMA_CLIP_EXPR)}
    clipped = evaluate_once(
        groups.withColumn("deviations", F.lit(float(deviations))), final_state
    )
    return clipped.selectExpr(
        *_GROUP_KEYS, "facts", "bigint(last.kept) AS kept", "last.mean AS temperature"
    )


def _clip_iteratively(
    values: DataFrame, groups: DataFrame, deviations: float, scratch: Workspace
) -> DataFrame:
    """Sigma-clip large groups. Each iteration reads only a value histogram and materializes one row per group."""
    histogram = scratch.materialize(
        values.groupBy(*_GROUP_KEYS, F.col("temperature").alias("value")).count()
    )
    value, count, mean, low, high = map(
        F.col, ("value", "count", "temperature", "low", "high")
    )
    aggs = [
        F.sum(count).alias("kept"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sqrt(
            F.try_divide(F.sum(F.pow(value - mean, 2) * count), F.sum(count) - 1)
        ).alias("sd"),
    ]
    tolerance = F.when(
        (low < high) & (F.col("sd") < math.inf), deviations * F.col("sd")
    )
    updates = {
        "low": F.greatest(low, mean - tolerance),
        "high": F.least(high, mean + tolerance),
    }
    updates["shrinks"] = (updates["low"] > low) | (updates["high"] < high)

    bounds = groups.withColumns({"low": F.lit(-math.inf), "high": F.lit(math.inf)})
    while True:
        inliers = histogram.join(
            bounds.select(*_GROUP_KEYS, "facts", low, high), _GROUP_KEYS
        ).filter(value.between(low, high))
        means = inliers.groupBy(*_GROUP_KEYS).agg(
            (F.sum(value * count) / F.sum(count)).alias("temperature")
        )
        stats = (
            inliers.join(scratch.materialize(means), _GROUP_KEYS)
            .groupBy(*_GROUP_KEYS, "facts", mean)
            .agg(*aggs)
        )
        bounds, metrics = scratch.materialize_measured(
            stats.withColumns(updates), shrinking=F.count_if("shrinks")
        )
        if not metrics["shrinking"]:
            return bounds.select(*_GROUP_KEYS, "facts", "kept", "temperature")


def clipped_means(
    spark: SparkSession, source: Source, deviations: float = 3.0
) -> DataFrame:
    """Return each location's monthly mean temperature after iteratively removing outliers."""
    return sigma_clip_monthly(read_facts(spark, source), deviations)
