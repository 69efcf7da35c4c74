"""Tests for the reports, using a dataset small enough to verify by hand."""

from datetime import date

import pytest
from swelter.operators.means import bucket_means
from swelter.operators.star import HISTORY_COLUMNS, MAX_PUSHDOWN_CODES, Star
from swelter.plans.audits.facts import find_orphans
from swelter.plans.reports.dashboard import Page, compute_page_values
from swelter.plans.reports.history import (
    history_export,
    location_history,
    with_history_position,
)
from swelter.plans.upkeep.dimensions import generate_date_rows, generate_time_rows
from swelter.schemas import LOCATIONS_SCHEMA, MEASURES, WARNINGS_SCHEMA
from swelter.sources.tables import Table
from tests.compare import assert_same_rows
from tests.rows import fact, make_dataframe

NEW_YEAR = date(2024, 1, 1)
JANUARY = (NEW_YEAR, date(2024, 1, 31))

PLACES = [
    ("F", "Ford", 50.1, 8.7),
    ("M", "Mill", 48.0, 11.5),
    ("E", "Empty", 52.5, 13.5),
]
FACTS = [
    (1, "F", 10, 50, 10, date(2023, 12, 31), "23:59:00", 0),
    (2, "F", 20, 30, 20, NEW_YEAR, "09:05:00", 0),
    (3, "F", 30, 70, 35, NEW_YEAR, "09:05:00", 2),
    (4, "F", 16, 20, 16, NEW_YEAR, "09:30:00", 0),
    (5, "F", 24, 60, 24, NEW_YEAR, "10:00:00", 0),
    (6, "F", 26, None, 26, NEW_YEAR, "10:00:00", 0),
    (7, "F", 12, 80, 12, date(2024, 2, 29), "00:00:00", 0),
    (8, "F", 28, 35.9, 28, date(2024, 1, 2), "12:00:00", 1),
    (9, "M", 40, 50, 55, NEW_YEAR, "09:05:00", 4),
    (10, "X", 5, 5, 5, NEW_YEAR, "09:05:00", 0),
    (11, "F", 5, 5, 5, date(2030, 1, 1), "09:05:00", 0),
    (12, "F", 5, 5, 5, NEW_YEAR, "09:05:30", 0),
    (13, "F", 5, 5, 5, NEW_YEAR, "09:05:00", 9),
]


@pytest.fixture(scope="module")
def star(spark) -> Star:
    return Star(
        facts=make_dataframe(spark, FACTS),
        locations=make_dataframe(spark, PLACES, LOCATIONS_SCHEMA),
        times=generate_time_rows(spark),
        dates=generate_date_rows(spark, date(2023, 1, 1), date(2025, 12, 31)),
        warnings=make_dataframe(
            spark, [(level, f"Level {level}") for level in range(6)], WARNINGS_SCHEMA
        ),
    )


def test_every_fact_is_either_joined_or_an_orphan(star):
    assert [row.id for row in with_history_position(star.at("Ford")).collect()] == list(
        range(1, 9)
    )
    assert sorted(row.id for row in find_orphans(star).collect()) == [10, 11, 12, 13]
    assert star.at("ford").history().count() == star.at("Empty").history().count() == 0


@pytest.mark.parametrize(
    ("grain", "expected"),
    [
        (
            "minute",
            [
                ("9:5", 1, 25.0, 27.5, 50.0),
                ("9:30", 2, 16.0, 16.0, 20.0),
                ("10:0", 3, 24.0, 24.0, 60.0),
            ],
        ),
        ("hour", [("9", 1, 22.0, 71 / 3, 40.0), ("10", 2, 24.0, 24.0, 60.0)]),
        ("day", [("2024-1-1", 1, 22.5, 23.75, 45.0)]),
    ],
)
def test_bucket_means_weight_complete_facts_equally(star, grain, expected):
    means_df = bucket_means(star.at("Ford").on(NEW_YEAR), grain)
    assert_same_rows(
        means_df.select("label", "position", *MEASURES).collect(), expected
    )


@pytest.mark.parametrize(
    "choice",
    [{"daily_grain": "day"}, {"period_grain": "hour"}, {"daily_measures": ["wind"]}],
)
def test_page_rejects_unknown_options(choice):
    with pytest.raises(ValueError, match="unknown"):
        Page("Ford", NEW_YEAR, JANUARY, **choice)


def test_page_uses_selected_grains_and_measures(star):
    page = Page(
        "Ford",
        NEW_YEAR,
        JANUARY,
        "minute",
        "year",
        daily_measures=["humidity"],
        period_measures=[],
    )
    actual_df = (
        compute_page_values(star, page)
        .filter("panel IN ('daily', 'period')")
        .select("panel", "label", "measure", "amount")
    )
    humidities = {"9:5": 50.0, "9:30": 20.0, "10:0": 60.0}
    assert_same_rows(
        actual_df.collect(),
        [("daily", label, "humidity", mean) for label, mean in humidities.items()],
    )


@pytest.mark.parametrize(
    ("name", "panels"), [("Empty", {"location"}), ("Nowhere", set())]
)
def test_page_without_facts(star, name, panels):
    assert {
        row.panel
        for row in compute_page_values(star, Page(name, NEW_YEAR, JANUARY)).collect()
    } == panels


def test_location_filter_keeps_all_codes_above_pushdown_limit(spark, star):
    codes = [f"C{n}" for n in range(MAX_PUSHDOWN_CODES + 50)]
    shared_name_star = Star(
        make_dataframe(spark, [fact(n, code) for n, code in enumerate(codes)]),
        make_dataframe(
            spark, [(code, "Shared", 0.0, 0.0) for code in codes], LOCATIONS_SCHEMA
        ),
        star.times,
        star.dates,
        star.warnings,
    )
    assert shared_name_star.at("Shared").history().count() == len(codes)


@pytest.mark.parametrize("job", [location_history])
def test_series_are_ordered_by_position(spark, medium_warehouse, job):
    positions = [row.position for row in job(spark, medium_warehouse).collect()]
    assert len(positions) > 200 and positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize("job", [history_export])
def test_rerun_replaces_output_table(spark, small_warehouse, tmp_path, job):
    first_run_rows = job(spark, small_warehouse, f"{tmp_path}/out").collect()
    assert_same_rows(
        job(spark, small_warehouse, f"{tmp_path}/out").collect(), first_run_rows
    )
    if job is history_export:
        assert tuple(Table(spark, f"{tmp_path}/out").read().columns) == HISTORY_COLUMNS
