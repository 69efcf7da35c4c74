"""Window operations that stay parallel under key skew.

A window partitioned by location sends all rows of a hot location to one task. This module instead
range-partitions the full sort order into evenly sized *slices*, so a boundary can fall within a
location or even within one minute. Each slice is processed independently, and results that cross a
boundary are corrected using about one summary row per slice. The output is identical to a regular window's.

Key and order columns must not be null, and the order must be unique within a key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from swelter.functions.columns import row_index_in_partition
from swelter.session import cached, get_shuffle_partitions

SLICE_COLUMN = "_slice"

MIN_ROWS_PER_SLICE = 1_000
MAX_ROWS_PER_SLICE = 20_000_000
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 200
MAX_SAMPLES = 1_000_000
FULLY_SAMPLED_ROWS = 1_000


@dataclass(frozen=True)
class Slices:
    """Range boundaries over ``keys`` followed by ``order``, stored as the ``levels`` of a binary search tree.

    The boundaries are literals, so a retried task sees the same rows in its slice.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    count: int = 1
    levels: tuple[Column, ...] = ()
    cheap_to_reread: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        count: int | None = None,
    ) -> "Slices":
        """Compute slice boundaries from a sample of bounded size.

        Boundaries only affect load balancing, so ``df`` may be a cheaper table with a distribution
        similar to the one being processed.
        """
        keys, order = tuple(keys), tuple(order)
        sort_keys = df.select(F.struct(*keys, *order).alias("point"))
        boundaries = [] if count == 1 else _compute_range_boundaries(sort_keys, count)
        steps = [2**bit for bit in reversed(range(len(boundaries).bit_length()))]
        level_type = ArrayType(sort_keys.schema["point"].dataType)
        levels = [
            F.from_json(
                F.lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]"), level_type
            )
            for step in steps
        ]
        return cls(keys, order, len(boundaries) + 1, tuple(levels))

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by key and slice, sorted by the order columns."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID: the number of boundaries at or before it, found by binary search."""
        df = df.withColumn(SLICE_COLUMN, F.lit(0))
        sort_key = F.struct(*self.keys, *self.order)
        node = F.col(SLICE_COLUMN)
        for boundaries in self.levels:
            df = df.withColumn(
                SLICE_COLUMN,
                node * 2 + F.when(F.get(boundaries, node) <= sort_key, 1).otherwise(0),
            )
        return df

    def spread(self, df: DataFrame) -> DataFrame:
        """Add slice IDs and repartition into one partition per slice."""
        return self.label(df).repartitionById(self.count, SLICE_COLUMN)

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based bigint row number within each key. The result is in sort order."""
        partitioned = self.spread(df)
        partial = partitioned.withColumn(
            output_col, F.row_number().over(self.window).cast("bigint")
        )
        row_counts = self._summaries(df, F.count("*"))
        return self._carry(
            partial,
            row_counts,
            F.sum,
            output_col,
            lambda row_num, offset: row_num + F.coalesce(offset, F.lit(0)),
        )

    def with_previous(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the lag of the non-null column ``value_col`` within each key; null for the key's first row."""
        partitioned = self.spread(df)
        last_values = self._summaries(
            df,
            F.max_by(
                value_col, F.struct(*self.order) if self.order[1:] else self.order[0]
            ),
        )
        return self._carry(
            partitioned.withColumn(output_col, F.lag(value_col).over(self.window)),
            last_values,
            F.last,
            output_col,
            F.coalesce,
        )

    def with_prior_max(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the maximum of ``value_col`` over all preceding rows of the key; null for the key's first row."""
        partitioned = self.spread(df)
        partial = partitioned.withColumn(
            output_col, F.max(value_col).over(_preceding_rows_window(self.window))
        )
        return self._carry(
            partial,
            self._summaries(df, F.max(value_col)),
            F.max,
            output_col,
            F.greatest,
        )

    def with_neighbours(
        self, df: DataFrame, value_cols: Sequence[str], keep: Column
    ) -> DataFrame:
        """Filter rows by ``keep``, a predicate that can reference ``value_cols`` of the previous and next rows.

        These are exposed as the structs ``before`` and ``after``, whose fields are null if the key has no such row.
        """
        current = F.struct(*value_cols)
        # A key's boundary rows (at most two per slice) share a window partition. Every other row gets its own.
        boundary_window = Window.partitionBy(
            *self.keys, F.when(~_is_boundary_row(), F.struct(*self.order))
        ).orderBy(*self.order)
        corrected_columns = {
            "before": F.when(
                F.col("_opens"), F.lag(current).over(boundary_window)
            ).otherwise(F.col("before")),
            "after": F.when(
                F.col("_closes"), F.lead(current).over(boundary_window)
            ).otherwise(F.col("after")),
        }
        candidates = self._with_adjacent(df, value_cols).filter(
            _is_boundary_row() | keep
        )
        return (
            candidates.withColumns(corrected_columns)
            .filter(keep)
            .select(*df.columns, *corrected_columns)
        )

    def runs(
        self,
        df: DataFrame,
        value_cols: Sequence[str],
        is_same_run: Callable[[Column, Column], Column],
        keep: Column,
        peaks: Sequence[str] = (),
    ) -> DataFrame:
        """Group consecutive rows into maximal runs (gaps and islands) and return the runs that satisfy ``keep``.

        ``is_same_run(previous, current)`` tests whether two adjacent rows belong to one run; both arguments
        are structs of the order columns and ``value_cols``. Each run has its keys, ``first`` and ``last``
        structs of the same shape, its ``length``, and the maximum of each column in ``peaks``.
        """
        fields = [*self.order, *value_cols]
        current = F.struct(*fields)
        single_row_runs = self._with_adjacent(df, fields).withColumns(
            {
                "first": current,
                "last": current,
                "length": F.lit(1).cast("bigint"),
                "_joins": is_same_run(F.col("before"), current),
            }
        )
        # Most rows are single-row runs that fail the predicate, so filter them out before merging.
        single_row_runs = single_row_runs.filter(
            _is_boundary_row()
            | keep
            | F.col("_joins")
            | is_same_run(current, F.col("after"))
        )
        agg_funcs = {"first": F.min, "last": F.max, "length": F.sum} | dict.fromkeys(
            peaks, F.max
        )
        partial_runs = _merge_adjacent_runs(
            single_row_runs,
            self.window,
            [*self.keys, SLICE_COLUMN],
            agg_funcs | {"_opens": F.max, "_closes": F.max},
        )

        # Only runs at a slice boundary can be merged further. Every other run gets its own window partition.
        run_start = F.struct(*[f"first.{name}" for name in self.order])
        partial_runs = partial_runs.filter(_is_boundary_row() | keep).withColumn(
            "_alone", F.when(~_is_boundary_row(), run_start)
        )
        boundary_window = Window.partitionBy(*self.keys, "_alone").orderBy("first")
        linked_runs = partial_runs.withColumn(
            "_joins",
            F.col("_opens")
            & is_same_run(F.lag("last").over(boundary_window), F.col("first")),
        )
        return (
            _merge_adjacent_runs(
                linked_runs, boundary_window, [*self.keys, "_alone"], agg_funcs
            )
            .filter(keep)
            .drop("_alone")
        )

    def _with_adjacent(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add the ``before`` (lag) and ``after`` (lead) structs within each slice, and flag the boundary rows."""
        window = self.window
        return self.spread(df).withColumns(
            {
                "before": F.struct(
                    *[F.lag(name).over(window).alias(name) for name in fields]
                ),
                "after": F.struct(
                    *[F.lead(name).over(window).alias(name) for name in fields]
                ),
                "_opens": F.isnull(F.lag(SLICE_COLUMN).over(window)),
                "_closes": F.isnull(F.lead(SLICE_COLUMN).over(window)),
            }
        )

    def _summaries(self, df: DataFrame, agg_expr: Column) -> DataFrame:
        """Aggregate per key and slice, rescanning the input if that is cheap and otherwise reusing the window's shuffle.

        Selecting whole rows prevents column pruning and keeps the two exchanges identical, so Spark runs only one.
        """
        labelled = self.label(df)
        if not self.cheap_to_reread:
            labelled = labelled.repartitionById(self.count, SLICE_COLUMN).selectExpr(
                "inline_outer(array(struct(*)))"
            )
        return labelled.groupBy(*self.keys, SLICE_COLUMN).agg(agg_expr.alias("_carry"))

    def _carry(
        self,
        partial: DataFrame,
        summaries: DataFrame,
        accumulate: Callable[[str], Column],
        output_col: str,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Combine the per-slice result in ``output_col`` with the key's running aggregate over preceding slices.

        Only one key can span each boundary, so the broadcast side has fewer rows than there are slices.
        """
        if self.count == 1:
            return partial.drop(SLICE_COLUMN)
        preceding_window = _preceding_rows_window(
            Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        )
        running_aggs = summaries.withColumn(
            "_carry", accumulate("_carry").over(preceding_window)
        ).filter(F.isnotnull("_carry"))
        joined = partial.join(
            F.broadcast(running_aggs), [*self.keys, SLICE_COLUMN], "left"
        )
        return joined.withColumn(
            output_col, combine(F.col(output_col), F.col("_carry"))
        ).drop(SLICE_COLUMN, "_carry")


def _compute_range_boundaries(sort_keys: DataFrame, count: int | None) -> list[str]:
    """Compute up to ``count - 1`` boundaries that split the sort order evenly, in a single pass over the input.

    Each task keeps its first rows and then samples at a decreasing rate, weighting rows by the inverse of that
    rate. Boundaries are returned as JSON so that many can be packed into one literal regardless of their types.
    """
    num_partitions = get_shuffle_partitions(sort_keys.sparkSession)
    weight = F.col("weight")
    weighted = sort_keys.withColumn(
        "weight", F.greatest(row_index_in_partition() / FULLY_SAMPLED_ROWS, F.lit(1.0))
    )
    with cached(weighted.filter(F.rand(0) * weight < 1)) as initial_sample:
        estimated_rows = int(initial_sample.agg(F.sum(weight)).first()[0] or 0)
        count = count or min(
            max(num_partitions, estimated_rows // MAX_ROWS_PER_SLICE),
            estimated_rows // MIN_ROWS_PER_SLICE,
            MAX_SLICES,
        )
        if count <= 1 or estimated_rows == 0:
            return []
        min_weight = estimated_rows / min(count * SAMPLES_PER_SLICE, MAX_SAMPLES)
        sample = initial_sample.filter(F.rand(1 << 40) * min_weight < weight)
        sample = sample.withColumn("weight", F.greatest(weight, F.lit(min_weight)))
        cumulative_weight = F.sum(weight).over(
            Window.orderBy("point").rowsBetween(Window.unboundedPreceding, 0)
        )
        tiles = sample.withColumn(
            "tile",
            F.floor(
                (cumulative_weight - weight)
                * count
                / F.sum(weight).over(Window.orderBy())
            ),
        )
        flagged = tiles.withColumn(
            "starts", F.col("tile") > F.lag("tile").over(Window.orderBy("point"))
        )
        return [
            row[0]
            for row in flagged.filter("starts").select(F.to_json("point")).collect()
        ]


def _is_boundary_row() -> Column:
    return F.col("_opens") | F.col("_closes")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    window: WindowSpec,
    group_cols: list[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each run whose ``_joins`` is true into the preceding run. Needs no shuffle beyond the window's."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_run_id = partial_runs.withColumn(
        "_run", F.count_if(~F.col("_joins").eqNullSafe(True)).over(running_window)
    )
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return with_run_id.groupBy(*group_cols, "_run").agg(*agg_exprs).drop("_run")
