"""Build a location's report page from a single scan of its facts, or serve it from the live pages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.functions.columns import all_not_null
from swelter.operators import means
from swelter.operators.star import Star, is_complete, get_trailing_period
from swelter.plans.defaults import DEFAULT_LOCATION, TODAY
from swelter.plans.reports.page import Page
from swelter.schemas import MEASURES
from swelter.sources.warehouse import Source, read_star
from swelter.streaming.pages import LivePages

_LATEST_FACT_COLUMNS = ("id", *MEASURES, "warning_level")


def compute_page_values(star: Star, page: Page) -> DataFrame:
    """Compute all page values. Panels share one fact scan, so they stay consistent while the loader appends."""
    location_star = star.at(page.location_name)
    measure_exprs = {
        measure: F.when(F.col("panel") == "current", F.col(measure)).otherwise(mean)
        for measure, mean in zip(MEASURES, means.lenient_means())
    }
    panels = (
        _aggregate_panel_buckets(location_star, page)
        .withColumns(measure_exprs)
        .join(location_star.warnings, "warning_level")
    )
    return page.lay_out(panels, location_star.locations)


def _aggregate_panel_buckets(star: Star, page: Page) -> DataFrame:
    """Compute the sums and latest fact for each chart bucket, and for the full history as panel ``current``."""
    history = star.history()
    complete = is_complete(history)
    day = F.col("date_id")
    in_period = (
        day.between(*page.period) & complete
        if page.period
        else all_not_null(*means.GRAINS[page.period_grain])
    )
    labels = {
        "current": F.lit(""),
        "daily": F.when(
            (day == page.day) & complete, means.grain_label(page.daily_grain)
        ),
        "period": F.when(in_period, means.grain_label(page.period_grain)),
    }
    latest_aggs = [F.max_by(name, "id").alias(name) for name in _LATEST_FACT_COLUMNS]
    sum_columns = means.LENIENT_COLUMNS
    preaggregated = (
        history.withColumns(labels)
        .groupBy(*labels)
        .agg(*means.lenient_sum_aggs(), *latest_aggs)
    )
    by_panel = preaggregated.unpivot(
        [*sum_columns, *_LATEST_FACT_COLUMNS], list(labels), "panel", "label"
    )
    return (
        by_panel.filter(F.isnotnull("label"))
        .groupBy("panel", "label")
        .agg(*means.sum_aggs(sum_columns), *latest_aggs)
    )


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    location_name: str = DEFAULT_LOCATION,
    today: date = TODAY,
    day: date | None = None,
    start: date | None = None,
    end: date | None = None,
    daily_grain: str = "hour",
    period_grain: str = "day",
    daily_measures: Sequence[str] = MEASURES,
    period_measures: Sequence[str] = MEASURES,
    all_history: bool = False,
    pages: str | None = None,
) -> DataFrame:
    """Refresh a location's page: coordinates, current conditions, daily chart and period chart.

    The day defaults to ``today``, and the period to the 31 days ending on ``today``. With ``all_history``,
    the period chart covers the full history, including incomplete rows. If ``pages`` points to the output of
    :func:`~swelter.streaming.pages.stream_pages`, the page is served from there without reading any facts.
    """
    default_start, default_end = get_trailing_period(today)
    period = None if all_history else (start or default_start, end or default_end)
    page = Page(
        location_name,
        day or today,
        period,
        daily_grain,
        period_grain,
        daily_measures,
        period_measures,
    )
    return (
        LivePages(spark, pages, source).serve(page)
        if pages
        else compute_page_values(read_star(spark, source), page)
    )
