"""Test the models against dense reference solutions, synthetic ground truth and holdout accuracy baselines."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from swelter.operators.least_squares import fit_least_squares
from swelter.operators.star import get_trailing_period
from swelter.plans.models import forecast
from swelter.plans.models.faults import detect_faulty_sensors, rank_sensors
from swelter.plans.models.humidity import estimate_humidity, impute_humidity
from swelter.plans.models.seasonal import seasonal_model
from swelter.plans.models.zones import (
    PROFILE_FEATURES,
    assign_zones,
    climate_zones,
    refine_centroids,
)
from swelter.plans.sql import (
    DAILY_TEMPERATURES,
    DATED_FACTS,
    TIMED_FACTS,
    TRAILING_PERIOD,
)
from swelter.schemas import LOCATIONS_SCHEMA
from swelter.sources.warehouse import read_facts, read_locations
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.rows import DAY, fact, make_dataframe, time_id

REALISTIC_WAREHOUSES = ["small_warehouse", "medium_warehouse"]


@pytest.fixture(params=[*REALISTIC_WAREHOUSES, "awkward_warehouse"])
def warehouse(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def weather_like(warehouse, awkward_warehouse) -> bool:
    return warehouse != awkward_warehouse


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def test_least_squares_handles_collinear_and_all_zero_features(spark):
    rows = [("A", 1.0, float(x), 2.0 * x, 0.0, 3.0 + 4 * x) for x in range(9)]
    training_data = make_dataframe(
        spark,
        rows,
        "key string, one double, x double, twice double, zero double, y double",
    )
    fit = fit_least_squares(
        training_data, ["key"], ["one", "x", "twice", "zero"], "y"
    ).first()
    assert (*fit.weights, fit.rmse) == pytest.approx((3, 4, 0, 0, 0), abs=1e-6)


def test_seasonal_model_matches_numpy(spark, warehouse):
    groups_sql = f"""
        SELECT location_id, list(epoch(minute_at) / 60) AS minutes, list(temperature) AS values
        FROM {TIMED_FACTS} WHERE isfinite(temperature) GROUP BY ALL
        HAVING count(DISTINCT month(minute_at)) >= 6 AND count(DISTINCT hour(minute_at)) >= 6
    """
    expected = []
    for group in run_sql(groups_sql, warehouse).to_pylist():
        days, minutes = np.divmod(group["minutes"], 1440)
        year_phase = 2 * np.pi * days / 365.25
        day_phase = 2 * np.pi * minutes / 1440
        design = np.column_stack(
            [
                np.ones(len(days)),
                np.sin(year_phase),
                np.cos(year_phase),
                np.sin(day_phase),
                np.cos(day_phase),
            ]
        )
        weights = np.linalg.lstsq(design, group["values"])[0]
        expected.append(
            (
                group["location_id"],
                len(days),
                *weights,
                rmse(design @ weights - group["values"]),
            )
        )
    assert expected
    assert_same_rows(seasonal_model(spark, warehouse).collect(), expected)


def test_locations_are_assigned_to_nearest_centroid(spark, warehouse):
    profiles_sql = """
        SELECT location_id, avg(temperature) AS temperature, stddev_samp(temperature) AS temperature_sd,
               avg(humidity) AS humidity
        FROM weather_data WHERE location_id IS NOT NULL AND isfinite(temperature) AND isfinite(humidity)
        GROUP BY ALL HAVING count(*) >= 30
    """
    assignments = climate_zones(spark, warehouse)
    assert_same_table(assignments.drop("zone"), run_sql(profiles_sql, warehouse))
    matrix = np.array(assignments.select(*PROFILE_FEATURES, "zone").collect())
    points = (matrix[:, :3] - matrix[:, :3].mean(0)) / matrix[:, :3].std(0)
    zones = matrix[:, 3]
    assert set(zones) == {0, 1, 2, 3}
    centroids = np.array([points[zones == zone].mean(0) for zone in range(4)])
    assert (
        np.mean(np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1) == zones)
        >= 0.98
    )


@pytest.mark.parametrize("different", [1, 3, 4])
def test_assigns_one_zone_per_distinct_profile(spark, different):
    temperatures = [0.0] * 200 + [1000.0, 1000.001, 5.0][: different - 1]
    rows = [
        (f"L{n}", temperature, 0.1, 50.0) for n, temperature in enumerate(temperatures)
    ]
    profiles = make_dataframe(
        spark,
        rows,
        "location_id string, temperature double, temperature_sd double, humidity double",
    )
    pairs = set(assign_zones(profiles).select("temperature", "zone").collect())
    assert sorted(zone for _, zone in pairs) == list(range(different))


def test_kmeans_reseeds_empty_cluster_with_farthest_point_and_converges(spark):
    points = spark.range(101).selectExpr(
        "array(if(id = 100, 1000d, id), 0d, 0d) AS point"
    )
    centroids = refine_centroids(
        points, {0: [0.0, 0.0, 0.0], 1: [1.0, 0.0, 0.0], 2: [-1e6, 0.0, 0.0]}, zones=3
    )
    assert [centroids[zone][0] for zone in range(3)] == pytest.approx(
        [24.5, 74.5, 1000], abs=0.5
    )


def test_forecast_outperforms_persistence_baseline(spark, warehouse, weather_like):
    holdout_sql = f"""
        SELECT location_id, date_id, temperature AS actual, previous
        FROM {DAILY_TEMPERATURES} SEMI JOIN location_dimension USING (location_id)
        JOIN (SELECT location_id, date_id + 1 AS date_id, temperature AS previous FROM {DAILY_TEMPERATURES})
        USING (location_id, date_id) WHERE {TRAILING_PERIOD}
    """
    result = forecast.forecast_next_day_temperature(spark, warehouse)
    assert_same_table(result.drop("forecast"), run_sql(holdout_sql, warehouse))
    rows = result.collect()
    assert all(math.isfinite(row.forecast) for row in rows)
    if weather_like:
        assert rmse(row.forecast - row.actual for row in rows) < rmse(
            row.previous - row.actual for row in rows
        )


def test_warning_probabilities_outperform_base_rate(
    spark, warehouse, weather_like, medium_warehouse
):
    labels_sql = f"""
        SELECT location_id, date_id, max(warning_level) >= 2 AS warned
        FROM {DATED_FACTS} SEMI JOIN location_dimension USING (location_id)
        WHERE warning_level BETWEEN 0 AND 5 GROUP BY location_id, date_id
        QUALIFY lag(date_id) OVER (PARTITION BY location_id ORDER BY date_id) = date_id - 1
    """
    result = forecast.predict_next_day_warning(spark, warehouse)
    holdout = run_sql(
        f"SELECT * FROM ({labels_sql}) WHERE {TRAILING_PERIOD}", warehouse
    )
    assert_same_table(result.drop("probability"), holdout)
    rows = result.collect()
    assert all(0 <= row.probability <= 1 for row in rows)
    if weather_like:
        training = run_sql(
            f"SELECT warned FROM ({labels_sql}) WHERE date_id < DATE '2025-09-19'",
            warehouse,
        )
        baseline = rmse(np.mean(training["warned"]) - row.warned for row in rows)
        # The model must beat the base rate on any realistic dataset, and halve its RMSE given 10,000 examples.
        max_error_ratio = 0.5 if warehouse == medium_warehouse else 1.0
        assert (
            rmse(row.probability - row.warned for row in rows)
            < max_error_ratio * baseline
        )


@pytest.mark.parametrize(
    "model", [forecast.forecast_temperatures, forecast.predict_warnings]
)
def test_future_facts_do_not_leak_into_predictions(spark, small_warehouse, model):
    facts = read_facts(spark, small_warehouse)
    locations = read_locations(spark, small_warehouse)
    is_future = F.col("date_id") >= date(2025, 10, 1)
    overrides = {
        "temperature": F.col("temperature") + 9,
        "feels_like_temperature": F.lit(45.0),
        "warning_level": F.lit(3),
    }
    perturbed = facts.withColumns(
        {
            name: F.when(is_future, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    results = [
        model(df, locations, *get_trailing_period(DAY)) for df in (facts, perturbed)
    ]
    before, after = (
        {row[:2]: row[-1] for row in result.filter("date_id <= '2025-10-01'").collect()}
        for result in results
    )
    assert len(before) > 50 and {key: after[key] for key in before} == pytest.approx(
        before
    )


def test_humidity_estimates_outperform_location_mean(spark, warehouse, weather_like):
    expected_sql = f"""
        SELECT id, location_id, kind, humidity,
               avg(humidity) FILTER (kind IS NULL) OVER (PARTITION BY location_id) AS usual
        FROM (
            SELECT * REPLACE (CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS humidity),
                   CASE WHEN (humidity BETWEEN 0 AND 100) IS NOT TRUE THEN 'missing'
                        WHEN day(date_id) IN (10, 20, 30) THEN 'test' END AS kind
            FROM {TIMED_FACTS} SEMI JOIN location_dimension USING (location_id) WHERE isfinite(temperature)
        )
        QUALIFY kind IS NOT NULL
    """
    expected = run_sql(expected_sql, warehouse)
    result = impute_humidity(spark, warehouse)
    assert_same_table(result.drop("estimate"), expected.drop_columns("usual"))
    assert all(0 <= row.estimate <= 100 for row in result.collect())
    if weather_like:
        baseline = rmse(
            row["usual"] - row["humidity"]
            for row in expected.to_pylist()
            if row["kind"] == "test"
        )
        assert (
            rmse(
                row.estimate - row.humidity
                for row in result.filter("kind = 'test'").collect()
            )
            < 0.95 * baseline
        )


def test_holdout_targets_do_not_leak_into_humidity_estimates(spark, small_warehouse):
    facts = read_facts(spark, small_warehouse)
    locations = read_locations(spark, small_warehouse)
    is_holdout = F.dayofmonth("date_id").isin(10, 20, 30)
    masked_columns = ("humidity", "feels_like_temperature", "warning_level")
    perturbed = facts.withColumns(
        {name: F.when(is_holdout, 1).otherwise(F.col(name)) for name in masked_columns}
    )
    before, after = (
        estimate_humidity(df, locations).select("id", "estimate")
        for df in (facts, perturbed)
    )
    assert_same_rows(after.collect(), before.collect())


def test_models_return_predictions_without_training_data(spark):
    previous_day_fact = fact(
        1, day=DAY - timedelta(days=1), temperature=85.0, humidity=None
    )
    facts = make_dataframe(spark, [previous_day_fact, fact(2, humidity=None)])
    locations = make_dataframe(spark, [("A", None, None, None)], LOCATIONS_SCHEMA)
    assert math.isfinite(
        forecast.forecast_temperatures(facts, locations, *get_trailing_period(DAY))
        .first()
        .forecast
    )
    assert (
        forecast.predict_warnings(facts, locations, *get_trailing_period(DAY))
        .first()
        .probability
        == 0.5
    )
    assert [row.estimate for row in estimate_humidity(facts, locations).collect()] == [
        50.0,
        50.0,
    ]


def test_detects_injected_faults_without_flagging_regional_weather(spark):
    """Simulate 40 sensors in eight regions, with six injected faults and a real warming trend in one region."""
    rng = random.Random(8)
    faults = {
        0: "drift",
        5: "sun",
        10: "noise",
        15: "errors",
        20: "stuck",
        25: "silence",
    }
    rows = []
    for days_ago in range(730):
        regional_noise = [rng.gauss(0, 1.5) for _ in range(8)]
        for sensor in list(range(40)) * 3:
            minute = rng.randrange(1440)
            fault = faults.get(sensor)
            value = (
                15
                + 8 * math.cos(days_ago / 58.13)
                + 4 * math.cos((minute - 900) / 229.2)
                + regional_noise[sensor // 5]
            )
            value += rng.gauss(0, 6 if fault == "noise" else 0.3)
            value -= 2.5 * days_ago / 365 if fault == "drift" or sensor >= 35 else 0
            value += 6 if fault == "sun" and 720 <= minute < 1020 else 0
            value = -127.0 if fault == "errors" and days_ago % 7 == 0 else value
            value = 15.0 if fault == "stuck" and days_ago % 20 < 4 else value
            if fault != "silence" or days_ago > 60:
                rows.append(
                    fact(
                        len(rows),
                        f"S{sensor}",
                        value,
                        day=DAY - timedelta(days=days_ago),
                        time=time_id(minute),
                    )
                )
    locations = make_dataframe(
        spark,
        [(f"S{n}", None, 10.0 * (n // 5), 0.05 * n) for n in range(40)],
        LOCATIONS_SCHEMA,
    )
    ranking = rank_sensors(make_dataframe(spark, rows), locations, DAY).collect()
    assert [row["rank"] for row in ranking] == list(range(1, 41))
    assert {row.location_id: row.main_sign for row in ranking if row.suspect} == {
        f"S{n}": faults[n] for n in faults
    }


def test_flags_inactive_sensors_and_invalid_timestamps(spark):
    rows = [
        fact(1, "NEW"),
        fact(2, "GONE", day=date(2022, 3, 1)),
        fact(3, "SECONDS", time="12:00:30"),
    ]
    rows += [
        fact(4, "CLOCK", day=date(1970, 1, 1)),
        fact(5, "CLOCK", day=date(2036, 2, 7)),
    ]
    codes = ["NEW", "GONE", "SECONDS", "CLOCK", "NEVER"]
    locations = make_dataframe(
        spark, [(code, code, 1.0, 1.0) for code in codes], LOCATIONS_SCHEMA
    )
    ranking = rank_sensors(make_dataframe(spark, rows), locations, DAY).collect()
    expected_faults = {
        "GONE": "silence",
        "NEVER": "silence",
        "SECONDS": "clock",
        "CLOCK": "clock",
    }
    assert {
        row.location_id: row.main_sign for row in ranking if row.suspect
    } == expected_faults
    assert (ranking[-1].location_id, ranking[-1].status) == ("NEW", "too little data")


def test_every_location_has_finite_score_and_complete_fact_count(spark, warehouse):
    counts_sql = "SELECT location_id, count(id) AS facts FROM location_dimension LEFT JOIN weather_data USING (location_id)"
    result = detect_faulty_sensors(spark, warehouse)
    assert_same_table(
        result.select("location_id", "facts"),
        run_sql(f"{counts_sql} GROUP BY ALL", warehouse),
    )
    scores = [row.score for row in result.collect()]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))
