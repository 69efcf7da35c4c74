"""Per-location report pages, updated incrementally and served without rescanning the fact table."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.operators import means
from swelter.operators.days import summarize_days
from swelter.operators.latest import keep_highest_id
from swelter.operators.means import (
    LENIENT_COLUMNS,
    LENIENT_SUMS_SCHEMA,
    SUM_COLUMNS,
    SUMS_SCHEMA,
    sum_aggs,
    to_mean_series,
)
from swelter.operators.star import is_complete, get_trailing_period
from swelter.plans.defaults import TODAY
from swelter.plans.reports.locations import resolve_names
from swelter.plans.reports.page import Page
from swelter.schemas import MEASURES, column_names
from swelter.scratch import make_scratch_path
from swelter.sources.tables import SEGMENT_COLUMN
from swelter.sources.warehouse import Source, open_warehouse
from swelter.streaming.reports import StarView

_DATE_SCHEMA = "location_name string, date_id date, year int, month int, day int"
_BUCKET_SCHEMA = f"{_DATE_SCHEMA}, hour int, minute int"
_LATEST_SCHEMA = "id bigint, temperature double, feels_like_temperature double, humidity double, warning_level bigint"


class LivePages(StarView):
    """A materialized view of all page data, stored in one table so that each refresh reads a consistent snapshot.

    Each row aggregates a location name's complete facts by minute or, if hour and minute are null, by date.
    Daily rows also hold lenient sums over all facts, and the latest fact. Minute rows are partitioned by week
    and daily rows by month, each sorted by name, so a page reads only a few row groups.
    """

    schema = f"{_BUCKET_SCHEMA}, {SUMS_SCHEMA}, {LENIENT_SUMS_SCHEMA}, {_LATEST_SCHEMA}"
    clustered = True

    def reduce(self, facts: DataFrame) -> DataFrame:
        history = self.star(facts).history().filter(F.isnotnull("location_name"))
        # Evaluate completeness before the shuffle, so that columns used only by this check are pruned.
        return summarize_days(
            history.withColumn("complete", is_complete(history)),
            _aggregate_by_date_and_minute,
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(SEGMENT_COLUMN, *column_names(_BUCKET_SCHEMA)).agg(
            *sum_aggs(SUM_COLUMNS + LENIENT_COLUMNS), *_build_latest_aggregates()
        )

    def present(self, aggregates_df: DataFrame) -> DataFrame:
        return aggregates_df

    def serve(self, page: Page) -> DataFrame:
        """Return one location's page, formatted by :meth:`Page.lay_out`."""
        aggregates_df = self.read().filter(F.col("location_name") == page.location_name)
        panels = _union_panels(
            current=self._current(aggregates_df),
            daily=_build_daily_chart(aggregates_df, page.day, page.daily_grain),
            period=_build_period_chart(aggregates_df, page.period, page.period_grain),
        )
        return page.lay_out(panels, self._dimension("location_dimension"))

    def all_panels(self, today: date) -> DataFrame:
        """Return each location name's ``current`` conditions with coordinates, default charts and daily ``history``."""
        aggregates_df = self.read()
        coordinates = resolve_names(self._dimension("location_dimension"))
        panels = _union_panels(
            current=self._current(aggregates_df).join(
                coordinates, "location_name", "left"
            ),
            daily=_build_daily_chart(aggregates_df, today, "hour"),
            period=_build_period_chart(
                aggregates_df, get_trailing_period(today), "day"
            ),
            history=_build_period_chart(aggregates_df, None, "day"),
        )
        key_columns = ["location_name", "panel", "label", "position"]
        return panels.select(
            *key_columns, *MEASURES, "warning_text", "latitude", "longitude"
        )

    def _current(self, aggregates_df: DataFrame) -> DataFrame:
        latest_df = keep_highest_id(
            _filter_daily_rows(aggregates_df).select(
                "location_name", *column_names(_LATEST_SCHEMA)
            ),
            "location_name",
        )
        joined_df = latest_df.join(
            self._dimension("warning_dimension"), "warning_level", "left"
        )
        return joined_df.withColumns({"label": F.lit(""), "position": F.lit(1)})

    def _dimension(self, name: str) -> DataFrame:
        return open_warehouse(self.table.spark, self.dimensions).dimension(name)


def _aggregate_by_date_and_minute(history: DataFrame) -> DataFrame:
    """Aggregate all facts by date, and ``complete`` facts also by minute, in a single ``groupBy``."""
    complete = F.col("complete")
    is_date = F.col("is_date")
    day = F.col("date_id")
    grain_flags = F.when(complete, F.lit([True, False])).otherwise(F.lit([True]))
    exploded_df = history.withColumn("is_date", F.explode(grain_flags))
    time_columns = [
        F.when(~is_date, F.col(name)).alias(name) for name in ("hour", "minute")
    ]
    sums = [
        F.sum(F.when(complete, F.col(measure))).alias(f"{measure}_sum")
        for measure in MEASURES
    ]
    aggregates_df = exploded_df.groupBy(
        *column_names(_DATE_SCHEMA), *time_columns, is_date
    ).agg(
        F.count_if(complete).alias("facts"),
        *sums,
        *means.lenient_sum_aggs(),
        *_build_latest_aggregates(),
    )
    daily_only_columns = {
        name: F.when(is_date, F.col(name))
        for name in (*LENIENT_COLUMNS, *column_names(_LATEST_SCHEMA))
    }
    segment = F.when(is_date, _dates_segment(day)).otherwise(_minutes_segment(day))
    return aggregates_df.withColumns(
        {**daily_only_columns, SEGMENT_COLUMN: segment}
    ).drop("is_date")


def _build_latest_aggregates() -> list[Column]:
    return [F.max_by(name, "id").alias(name) for name in column_names(_LATEST_SCHEMA)]


def _minutes_segment(day: Column) -> Column:
    return F.concat(F.lit("minutes-"), F.trunc(day, "week").cast("string"))


def _dates_segment(day: Column) -> Column:
    return F.concat(F.lit("dates-"), F.trunc(day, "month").cast("string"))


def _filter_daily_rows(aggregates_df: DataFrame) -> DataFrame:
    return aggregates_df.filter(F.col(SEGMENT_COLUMN).startswith("dates-"))


def _build_daily_chart(aggregates_df: DataFrame, day: date, grain: str) -> DataFrame:
    return to_mean_series(
        aggregates_df.filter(
            (F.col(SEGMENT_COLUMN) == _minutes_segment(F.lit(day)))
            & (F.col("date_id") == day)
        ),
        grain,
    )


def _build_period_chart(
    aggregates_df: DataFrame, period: tuple[date, date] | None, grain: str
) -> DataFrame:
    if period is None:
        # Each location name has only one row per date, so one shuffle by name serves both aggregation and row numbering.
        return to_mean_series(
            _filter_daily_rows(aggregates_df).repartition("location_name"),
            grain,
            lenient=True,
        )
    partition_filter = F.col(SEGMENT_COLUMN).between(
        *[_dates_segment(F.lit(day)) for day in period]
    )
    return to_mean_series(
        aggregates_df.filter(partition_filter & F.col("date_id").between(*period)),
        grain,
    )


def _union_panels(**panels: DataFrame) -> DataFrame:
    panel_dfs = [df.withColumn("panel", F.lit(name)) for name, df in panels.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), panel_dfs)


def stream_pages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Refresh the materialized pages for all locations, and return all their panels."""
    pages = LivePages(spark, output or make_scratch_path(spark, "pages"), source)
    pages.follow(source, "weather_data", every)
    return pages.all_panels(today)
