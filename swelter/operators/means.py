"""Means of the three measures per calendar bucket.

Means are represented as *sums*: a ``facts`` count and one ``<measure>_sum`` per measure. Sums are additive across
locations, grains and micro-batches, so every fact has equal weight and no result is a mean of means.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swelter.functions.columns import all_not_null
from swelter.functions.display import format_bucket_label
from swelter.operators.days import summarize_days
from swelter.operators.star import Star
from swelter.schemas import MEASURES, column_names

Grains = dict[str, tuple[str, ...]]

DAILY_GRAINS = {"hour": ("hour",), "minute": ("hour", "minute")}
PERIOD_GRAINS = {
    "year": ("year",),
    "month": ("year", "month"),
    "day": ("year", "month", "day"),
}
GRAINS = PERIOD_GRAINS | DAILY_GRAINS
# The grains of the stored rollups, where each hour or minute bucket belongs to a specific date.
DATED_GRAINS = PERIOD_GRAINS | {
    grain: PERIOD_GRAINS["day"] + fields for grain, fields in DAILY_GRAINS.items()
}

SUM_COLUMNS = ("facts", *(f"{measure}_sum" for measure in MEASURES))
SUMS_SCHEMA = "facts bigint, " + ", ".join(
    f"{measure}_sum double" for measure in MEASURES
)

# Lenient sums include incomplete rows, so each measure has its own count and total of non-null, non-NaN values.
LENIENT_SUMS_SCHEMA = ", ".join(
    f"{measure}_count bigint, {measure}_total double" for measure in MEASURES
)
LENIENT_COLUMNS = tuple(column_names(LENIENT_SUMS_SCHEMA))


def grain_fields(grain: str, allowed: Grains = GRAINS) -> tuple[str, ...]:
    """Return the dimension columns that identify a bucket of this grain."""
    if grain not in allowed:
        raise ValueError(f"unknown grain {grain!r}: choose from {', '.join(allowed)}")
    return allowed[grain]


def grain_label(grain: str, padded: bool = False) -> Column:
    """Format a bucket's label, separating time fields with a colon and date fields with hyphens."""
    return format_bucket_label(
        grain_fields(grain), ":" if grain in DAILY_GRAINS else "-", padded
    )


def resolve_measures(measures: Sequence[str]) -> list[str]:
    """Validate the requested measures and return them in canonical order."""
    if unknown := sorted(set(measures) - set(MEASURES)):
        raise ValueError(
            f"unknown measure {unknown[0]!r}: choose from {', '.join(MEASURES)}"
        )
    return [measure for measure in MEASURES if measure in measures]


def fact_sum_aggs() -> list[Column]:
    """Return the aggregate expressions that reduce facts to sums."""
    return [
        F.count("*").alias("facts"),
        *(F.sum(measure).alias(f"{measure}_sum") for measure in MEASURES),
    ]


def sum_aggs(columns: Sequence[str] = SUM_COLUMNS) -> list[Column]:
    """Return the aggregate expressions that merge partial sums."""
    return [F.sum(name).alias(name) for name in columns]


def means_from_sums() -> list[Column]:
    """Return the three mean expressions, each aliased to its measure's name."""
    return [
        F.try_divide(f"{measure}_sum", "facts").alias(measure) for measure in MEASURES
    ]


def lenient_sum_aggs() -> list[Column]:
    """Return the aggregate expressions that reduce facts to the :data:`LENIENT_SUMS_SCHEMA` columns."""
    values = {
        measure: F.when(~F.isnan(measure), F.col(measure)) for measure in MEASURES
    }
    aggs = {"count": F.count, "total": F.sum}
    return [
        aggs[suffix](value).alias(f"{measure}_{suffix}")
        for measure, value in values.items()
        for suffix in aggs
    ]


def lenient_means() -> list[Column]:
    """Return the three mean expressions for :data:`LENIENT_SUMS_SCHEMA`, each aliased to its measure's name."""
    return [
        F.try_divide(f"{measure}_total", f"{measure}_count").alias(measure)
        for measure in MEASURES
    ]


def to_means(sums: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and the three means, dropping buckets with a null or NaN mean."""
    return sums.select(*columns, *means_from_sums()).dropna(subset=list(MEASURES))


def sum_by_location_name(star: Star, fields: Sequence[str]) -> DataFrame:
    """Return partial sums of complete rows, with ``location_name`` and ``fields``, for the caller to aggregate.

    Facts are pre-aggregated per location code before the locations are joined, which keeps that join
    small and free of hot keys. Minute buckets hold too few facts to benefit, so at that grain each fact
    becomes its own partial sum.
    """
    star = star.complete()
    if "minute" in fields:
        per_fact_sums = {f"{measure}_sum": F.col(measure) for measure in MEASURES}
        return star.history().withColumns({"facts": F.lit(1), **per_fact_sums})
    return star.with_names(
        star.by_code().groupBy("location_id", *fields).agg(*fact_sum_aggs())
    )


def sum_by_grain(
    sums: DataFrame,
    keys: Sequence[str],
    grains: Grains,
    sum_cols: Sequence[str] = SUM_COLUMNS,
) -> DataFrame:
    """Aggregate ``sum_cols`` per ``keys``, ``grain`` and its fields, covering nested grains in one shuffle.

    A row with a null calendar field is excluded from the grains that use that field.
    """
    fields = max(grains.values(), key=len)
    grouped = sums.groupingSets(
        [[*keys, *grain_cols] for grain_cols in grains.values()], *keys, *fields
    )
    aggregated = grouped.agg(
        F.bit_count(F.grouping_id()).alias("unused_fields"), *sum_aggs(sum_cols)
    )
    grain_names = [
        F.when(
            (F.col("unused_fields") == len(fields) - len(grain_cols))
            & all_not_null(*grain_cols),
            grain,
        )
        for grain, grain_cols in grains.items()
    ]
    return (
        aggregated.withColumn("grain", F.coalesce(*grain_names))
        .filter(F.isnotnull("grain"))
        .drop("unused_fields")
    )


def roll_up(star: Star, grains: Collection[str]) -> DataFrame:
    """Sum complete rows per location name and :data:`DATED_GRAINS` bucket. Fields a grain doesn't use are null.

    Facts are aggregated to minutes once. Minutes roll up to hours, and hours to the calendar
    grains, so facts are never duplicated per grain. Hour and minute rows also have a ``date_id``.
    If ``grains`` includes either, each partition spans few months and can be written without repartitioning.
    """
    periods = {
        grain: fields for grain, fields in PERIOD_GRAINS.items() if grain in grains
    }
    if DAILY_GRAINS.keys().isdisjoint(grains):
        return _add_missing_fields(
            sum_by_grain(
                sum_by_location_name(star, PERIOD_GRAINS["day"]),
                ["location_name"],
                periods,
            )
        )
    sums = summarize_days(
        sum_by_location_name(star, DATED_GRAINS["minute"]), _roll_up_to_days
    )
    requested = sums.filter(F.col("grain").isin(*grains))
    periods.pop("day", None)
    if not periods:
        return requested
    coarser = sum_by_grain(
        sums.filter(F.col("grain") == "day"), ["location_name"], periods
    )
    return requested.unionByName(
        coarser.hint("rebalance", *max(periods.values(), key=len)),
        allowMissingColumns=True,
    )


def _roll_up_to_days(sums: DataFrame) -> DataFrame:
    """Return the union of minute, hour and day sums, each rolled up from the previous grain."""
    rollups = []
    for grain in ("minute", "hour", "day"):
        keys = (
            ["location_name", "date_id"] if grain in DAILY_GRAINS else ["location_name"]
        )
        sums = sums.groupBy(*keys, *DATED_GRAINS[grain]).agg(*sum_aggs())
        rollups.append(_add_missing_fields(sums.withColumn("grain", F.lit(grain))))
    return reduce(DataFrame.unionByName, rollups)


def _add_missing_fields(sums: DataFrame) -> DataFrame:
    types = {"date_id": "date", "hour": "int", "minute": "int"}
    return sums.select(
        "*",
        *[
            F.lit(None).cast(types[name]).alias(name)
            for name in types
            if name not in sums.columns
        ],
    )


def bucket_means(star: Star, grain: str, padded: bool = False) -> DataFrame:
    """Compute the means of complete rows per ``location_name`` and bucket. See :func:`to_mean_series`."""
    return to_mean_series(
        sum_by_location_name(star, grain_fields(grain)), grain, padded
    )


def to_mean_series(
    sums: DataFrame, grain: str, padded: bool = False, lenient: bool = False
) -> DataFrame:
    """Aggregate partial sums (lenient sums if ``lenient``) into means per ``location_name`` and bucket.

    ``position`` orders each location name's buckets numerically; an unpadded ``label`` would sort 10 before 9.
    Buckets with a null field, or with a null or NaN mean, are dropped.
    """
    fields = grain_fields(grain)
    sum_cols, averages = (
        (LENIENT_COLUMNS, lenient_means())
        if lenient
        else (SUM_COLUMNS, means_from_sums())
    )
    means = (
        sums.groupBy("location_name", *fields)
        .agg(*sum_aggs(sum_cols))
        .select("location_name", *fields, *averages)
    )
    position = (
        F.row_number()
        .over(Window.partitionBy("location_name").orderBy(*fields))
        .alias("position")
    )
    label = grain_label(grain, padded).alias("label")
    return means.dropna().select("location_name", *fields, label, position, *MEASURES)


def lenient_daily_sums(star: Star) -> DataFrame:
    """Return partial sums (:data:`LENIENT_SUMS_SCHEMA`) of all joined facts, with ``location_name`` and day fields."""
    return star.with_names(
        star.by_code()
        .groupBy("location_id", *PERIOD_GRAINS["day"])
        .agg(*lenient_sum_aggs())
    )


def keep_measures(means: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop the measure columns not listed in ``measures``, keeping all rows."""
    selected = resolve_measures(measures)
    return means.drop(*[measure for measure in MEASURES if measure not in selected])


def with_display_names(means: DataFrame) -> DataFrame:
    """Rename the measure columns to their chart legend labels, e.g. ``Feels_like_temperature``."""
    return means.withColumnsRenamed(
        {measure: measure.capitalize() for measure in MEASURES}
    )
