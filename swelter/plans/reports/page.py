"""User-selected options and output layout for a location's report page."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.operators import means
from swelter.operators.latest import condition_texts
from swelter.operators.star import is_complete
from swelter.plans.reports.locations import resolve_names
from swelter.schemas import MEASURES


@dataclass(frozen=True)
class Page:
    """Report page options. If ``period`` is None, the period chart covers all history, including incomplete rows."""

    location_name: str
    day: date
    period: tuple[date, date] | None
    daily_grain: str = "hour"
    period_grain: str = "day"
    daily_measures: Sequence[str] = MEASURES
    period_measures: Sequence[str] = MEASURES

    def __post_init__(self) -> None:
        means.grain_fields(self.daily_grain, means.DAILY_GRAINS)
        means.grain_fields(self.period_grain, means.PERIOD_GRAINS)
        means.resolve_measures([*self.daily_measures, *self.period_measures])

    def lay_out(self, panels: DataFrame, locations: DataFrame) -> DataFrame:
        """Return one row per page value: ``panel``, ``label``, ``measure``, ``amount`` and display text ``shown``.

        ``panels`` holds the three measures per ``panel`` and ``label``: the latest fact and its warning in
        ``current``, and the chart means in ``daily`` and ``period``. The coordinates are added as panel ``location``.
        """
        coordinates = F.array(
            *[_measure_struct(name) for name in ("latitude", "longitude")]
        )
        header = resolve_names(
            locations.filter(F.col("location_name") == self.location_name)
        ).select(
            F.lit("location").alias("panel"),
            F.lit("").alias("label"),
            F.inline(coordinates),
        )
        display_texts = dict(zip(MEASURES, condition_texts().values())) | {
            "warning_level": F.col("warning_text")
        }
        current_values = F.array(
            *map(_measure_struct, display_texts, display_texts.values())
        )
        chart_values = F.array(*map(_measure_struct, MEASURES))
        panel = F.col("panel")
        values = F.when(panel == "current", current_values).when(
            is_complete(panels.select(*MEASURES)), chart_values
        )
        is_selected = (
            F.when(panel == "daily", F.col("measure").isin(*self.daily_measures))
            .when(panel == "period", F.col("measure").isin(*self.period_measures))
            .otherwise(True)
        )
        return header.unionByName(
            panels.select("panel", "label", F.inline(values)).filter(is_selected)
        )


def _measure_struct(measure: str, shown: Column | None = None) -> Column:
    amount = F.col(measure).cast("double")
    text = F.lit(shown).cast("string")
    return F.struct(
        F.lit(measure).alias("measure"), amount.alias("amount"), text.alias("shown")
    )
