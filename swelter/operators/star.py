"""The star schema: the fact table, its four dimensions, and the filters that reports apply to them."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swelter.functions.columns import any_of, all_not_null
from swelter.operators.lookup import join_lookup
from swelter.schemas import MEASURES

TRAILING_DAYS = 30
MAX_PUSHDOWN_CODES = 1_000

HISTORY_COLUMNS = (
    "id",
    "temperature",
    "humidity",
    "feels_like_temperature",
    "location_name",
    "latitude",
    "longitude",
    "date_id",
    "year",
    "month",
    "day",
    "month_name",
    "day_name",
    "time_id",
    "hour",
    "minute",
    "warning_level",
    "warning_text",
)


def get_trailing_period(today: date) -> tuple[date, date]:
    """Return the default reporting period: ``today`` and the preceding 30 days."""
    return today - timedelta(days=TRAILING_DAYS), today


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true for rows with no null or NaN in any column. It never evaluates to null."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return all_not_null(*df.columns) & ~any_of(F.isnan(name) for name in double_cols)


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions. All joins are inner, so facts with a null or unmatched key are dropped.

    Filters are applied before any join, so they are pushed down to the scans. The date, time and warning
    dimensions have a fixed size and are broadcast automatically. The location dimension grows with the sensor
    network, so it is joined last; ``few_locations`` means it was counted and is small enough to broadcast.
    """

    facts: DataFrame
    locations: DataFrame
    times: DataFrame
    dates: DataFrame
    warnings: DataFrame
    few_locations: bool = False

    def at(self, location_name: str) -> "Star":
        """Filter to the locations with exactly this name.

        A name usually maps to one or two IDs, which are collected eagerly and pushed down to the fact
        table scan. Above :data:`MAX_PUSHDOWN_CODES` IDs, the facts are filtered by the join instead.
        """
        matching_locations = self.locations.filter(
            F.col("location_name") == location_name
        )
        location_ids = [
            row.location_id
            for row in matching_locations.select("location_id").take(
                MAX_PUSHDOWN_CODES + 1
            )
        ]
        if len(location_ids) > MAX_PUSHDOWN_CODES:
            return replace(self, locations=matching_locations)
        facts = self.facts.filter(F.col("location_id").isin(location_ids))
        return replace(
            self, facts=facts, locations=matching_locations, few_locations=True
        )

    def between(self, start: date, end: date) -> "Star":
        """Filter to the facts dated from ``start`` to ``end``, inclusive."""
        return replace(
            self, facts=self.facts.filter(F.col("date_id").between(start, end))
        )

    def on(self, day: date) -> "Star":
        return replace(self, facts=self.facts.filter(F.col("date_id") == day))

    def complete(self) -> "Star":
        """Filter the tables so that joined rows have no null or NaN in any fact or dimension column."""
        dimensions = (
            table.dropna()
            for table in (self.locations, self.times, self.dates, self.warnings)
        )
        return Star(
            self.facts.dropna(subset=list(MEASURES)), *dimensions, self.few_locations
        )

    def join_locations(self, df: DataFrame) -> DataFrame:
        """Join the location dimension to unaggregated facts, which may be skewed by location."""
        if self.few_locations:
            return df.join(F.broadcast(self.locations), "location_id")
        return join_lookup(df, self.locations, ["location_id"])

    def with_names(self, summaries: DataFrame) -> DataFrame:
        """Replace ``location_id`` with the non-null ``location_name`` in rows already aggregated by ID and period."""
        names = self.locations.select("location_id", "location_name").filter(
            F.isnotnull("location_name")
        )
        return summaries.join(names, "location_id").drop("location_id")

    def join_times(self, df: DataFrame) -> DataFrame:
        return df.join(self.times, "time_id")

    def join_dates(self, df: DataFrame) -> DataFrame:
        return df.join(self.dates, "date_id")

    def join_warnings(self, df: DataFrame) -> DataFrame:
        return df.join(self.warnings, "warning_level")

    def by_code(self) -> DataFrame:
        """Join the facts to the three fixed-size dimensions, for aggregation ahead of the location join."""
        return self.join_warnings(self.join_dates(self.join_times(self.facts)))

    def history(self) -> DataFrame:
        """Join the facts to all dimensions and select the :data:`HISTORY_COLUMNS`."""
        return self.join_locations(self.by_code()).select(*HISTORY_COLUMNS)
