"""Test spatial jobs against brute-force results on dense, sparse and degenerate layouts."""

import random
import re
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from swelter.operators.components import connected_components
from swelter.operators.facts import daily_temperatures, group_into_date_blocks
from swelter.operators.laplacian import fit_node_values
from swelter.operators.neighbour_medians import compute_median_brackets
from swelter.operators.spatial import join_within_radius
from swelter.plans.network.calibration import sensor_offsets
from swelter.plans.network.neighbours import compare_with_neighbours
from swelter.plans.network.sql import PAIR_DIFFERENCES
from swelter.schemas import LOCATIONS_SCHEMA
from swelter.scratch import workspace
from tests.compare import assert_same_rows, run_sql
from tests.rows import DAY, append_rows, fact, make_dataframe
from tests.statements import JOBS
from tests.writes import get_plan_text, written_plans


@pytest.fixture(scope="module")
def crowded_warehouse(tmp_path_factory) -> str:
    """Build a spatially skewed warehouse.

    A third of the locations share the same coordinates and another third lie within a few kilometres.
    The rest are sparse, including some around the North Pole.
    """
    rng = random.Random(11)
    sites = [(10.0, 20.0)] * 400
    sites += [(rng.gauss(10, 0.01), rng.gauss(20, 0.01)) for _ in range(400)]
    sites += [(rng.gauss(10, 1), rng.gauss(20, 1)) for _ in range(200)]
    sites += [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(100)]
    sites += [
        (-30 + rng.uniform(0, 0.01), (350 + 0.2 * n) % 360 - 180) for n in range(100)
    ]
    codes = rng.sample([f"L{n}" for n in range(len(sites))], len(sites))
    warehouse_dir = tmp_path_factory.mktemp("crowded")
    append_rows(
        warehouse_dir,
        "location_dimension",
        [(code, code, *site) for code, site in zip(codes, sites)],
    )
    location_days = [
        (code, days_ago)
        for code in codes
        for days_ago in range(3)
        if days_ago == 0 or rng.random() < 0.8
    ]
    facts = [
        fact(
            n,
            code,
            rng.randrange(20),
            feels_like=rng.uniform(33 - 4 * days_ago, 40),
            day=DAY - timedelta(days=days_ago),
        )
        for n, (code, days_ago) in enumerate(location_days)
    ]
    return append_rows(warehouse_dir, "weather_data", facts)


def test_colocated_sensors_get_exact_medians_from_small_brackets(spark):
    values = np.random.default_rng(3).normal(15, 5, (3, 4000))
    values[1] = values[1].round()
    values_by_day = {
        DAY - timedelta(days=days_ago): day_values[days_ago // 2 :].tolist()
        for days_ago, day_values in enumerate(values)
    }
    facts = make_dataframe(
        spark,
        [
            fact(0, f"L{n}", value, day=day)
            for day in values_by_day
            for n, value in enumerate(values_by_day[day])
        ],
    )
    locations = make_dataframe(
        spark, [(f"L{n}", None, 10.0, 20.0) for n in range(4000)], LOCATIONS_SCHEMA
    )
    expected = [
        (
            f"L{n}",
            day,
            value,
            len(day_values) - 1,
            float(np.median(np.delete(day_values, n))),
        )
        for day, day_values in zip(values_by_day, map(np.array, values_by_day.values()))
        for n, value in enumerate(day_values.tolist())
    ]
    assert_same_rows(compare_with_neighbours(facts, locations).collect(), expected)
    brackets = compute_median_brackets(
        group_into_date_blocks(daily_temperatures(facts)).join(locations, "location_id")
    )
    assert brackets.agg(F.max(F.size("inside"))).first()[0] < 50


def test_spatial_join_distributes_skewed_cell_across_partitions(spark):
    sites = spark.range(3000).selectExpr(
        "named_struct('latitude', 10 + id / 1e7, 'longitude', 20d) AS site"
    )
    pairs = join_within_radius(sites, sites.toDF("other"), 25.0)
    partition_sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000**2 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


def test_connected_components_on_long_chains_and_random_graphs(spark):
    rng = random.Random(2)
    shuffled = rng.sample(range(300), 300)
    graphs = {
        "rising": list(zip(range(300), range(1, 301))),
        "shuffled": list(zip(shuffled, shuffled[1:])),
        "random": [(rng.randrange(400), rng.randrange(400)) for _ in range(250)],
        "peak": [(1, 9), (9, 2), (9, 2), (5, 5)],
    }
    expected = set()
    for name, edges in graphs.items():
        components = {}
        for a, b in edges:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
        expected |= {
            (name, node, min(component))
            for node, component in components.items()
            if node != min(component)
        }
    rows = [(name, *edge) for name in graphs for edge in graphs[name]]
    edges = make_dataframe(spark, rows, "graph string, node int, other int")
    with workspace(spark) as scratch:
        assert sorted(
            map(tuple, connected_components(edges, scratch, ["graph"]).collect())
        ) == sorted(expected)


def solve_dense_system(
    edges: list[tuple], ridge: float
) -> dict[str, tuple[int, float]]:
    node_index = {
        node: i
        for i, node in enumerate(sorted({node for edge in edges for node in edge[:2]}))
    }
    incidence = np.zeros((len(edges), len(node_index)))
    for row, (a, b, _) in enumerate(edges):
        incidence[row, node_index[a]], incidence[row, node_index[b]] = 1, -1
    laplacian = incidence.T @ incidence
    values = np.linalg.solve(
        laplacian + ridge * np.eye(len(node_index)),
        incidence.T @ [edge[2] for edge in edges],
    )
    return {
        node: (laplacian[i, i], pytest.approx(values[i], abs=5e-4))
        for node, i in node_index.items()
    }


def test_node_values_match_dense_solution_on_clique_with_long_chain(spark):
    rng = random.Random(4)
    pairs = [(a, b) for a in range(40) for b in range(a)] + [
        (n, n + 1) for n in range(39, 100)
    ]
    edges = [(f"N{a}", f"N{b}", rng.gauss(0, 3)) for a, b in pairs] + [("X", "Y", 0.0)]
    actual = fit_node_values(
        make_dataframe(spark, edges, "node string, other string, difference double"),
        0.5,
        5e-4,
    )
    assert {
        row.node: (row.degree, row.value) for row in actual.collect()
    } == solve_dense_system(edges, 0.5)


@pytest.mark.parametrize("warehouse", ["medium_warehouse", "awkward_warehouse"])
def test_sensor_offsets_match_dense_solution(spark, request, warehouse):
    source = request.getfixturevalue(warehouse)
    edges = [
        tuple(row.values()) for row in run_sql(PAIR_DIFFERENCES, source).to_pylist()
    ]
    actual = {
        row.location_id: (row.neighbours, row.offset_celsius)
        for row in sensor_offsets(spark, source).collect()
    }
    assert len(actual) > 10 and actual == solve_dense_system(edges, 0.5)


def test_large_compressible_graph_is_not_broadcast(spark):
    edges = spark.range(60_000).selectExpr("2 * id + 1 AS node", "2 * id AS other")
    with workspace(spark) as scratch, written_plans(spark) as plans:
        roots = connected_components(edges, scratch)
        assert roots.count() == roots.filter("root = node - 1").count() == 60_000
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_heat_regions_membership_join_is_not_broadcast(spark, awkward_warehouse):
    assert not re.search(
        "BroadcastHashJoin .*date_id",
        get_plan_text(JOBS["heat_regions"](spark, awkward_warehouse)),
    )
