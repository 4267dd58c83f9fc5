"""Test capacity-constrained plans against sequential greedy assignment and the exact optimum."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from ebbroute.kernels.transport import Auction
from ebbroute.operators import allocation
from ebbroute.operators.allocation import assign_nearest_first
from ebbroute.operators.transport import assign_min_cost
from ebbroute.plans.capacity import capacity_limited_plan, least_travel_plan
from ebbroute.workspace import BLOCK_ROWS_CONF
from tests import brute_force
from tests.comparing import assert_same_rows, reference_rows, as_tuples

REACH, PENALTY = 0.1, 0.2

# Places per block, covering both a single block and multiple small blocks.
BLOCK_SIZES = [100_000, 40, 12]


def places_and_cities(data_dir):
    populated = [
        place
        for place in reference_rows("place_register", data_dir)
        if place["population"]
    ]
    return [p for p in populated if p["unsafe"]], [
        p for p in populated if p["safe_city"]
    ]


def random_problem(seed, largest, width=24):
    """Generate places and cities on a grid to force distance ties, with capacity near demand."""
    rng = random.Random(seed)

    def generate_places(count, max_population):
        coords = [
            (rng.randrange(12) / 64, rng.randrange(width) / 64) for _ in range(count)
        ]
        return [
            {
                "id": place_id,
                "lat": lat,
                "lon": lon,
                "population": rng.randint(1, max_population),
            }
            for place_id, (lat, lon) in enumerate(coords)
        ]

    return generate_places(90, largest), generate_places(30, 3 * largest + 2)


def crowded_problem():
    """Generate 6,000 places and 400 cities in two adjacent cells, with capacity equal to demand."""
    rng = random.Random(4)
    return (
        [
            {
                "id": n,
                "lat": rng.random() / 256,
                "lon": rng.random() / 128,
                "population": population,
            }
            for n in range(count)
        ]
        for count, population in ((6000, 100), (400, 1500))
    )


def as_frames(spark, places, cities):
    return (
        spark.createDataFrame([tuple(row.values()) for row in rows], schema)
        for rows, schema in (
            (places, "id bigint, lat double, lon double, people bigint"),
            (cities, "destination_id bigint, lat double, lon double, room bigint"),
        )
    )


def assert_nearly_optimal(assignments, places, cities):
    distances = {
        (p, c): distance
        for distance, p, c in brute_force.pairs_in_reach(places, cities, REACH)
    }
    outflow, inflow = Counter(), Counter()
    for place, city, people, distance in assignments:
        assert people > 0 and distance == distances.pop((place, city))
        outflow[place] += people
        inflow[city] += people
    assert all(outflow[place["id"]] <= place["population"] for place in places)
    assert all(inflow[city["id"]] <= city["population"] for city in cities)
    unassigned = sum(place["population"] for place in places) - outflow.total()
    cost = unassigned * PENALTY + sum(
        people * distance for _, _, people, distance in assignments
    )
    optimal_cost = brute_force.min_transport_cost(places, cities, REACH, PENALTY)
    assert optimal_cost * (1 - 1e-9) <= cost <= 1.05 * optimal_cost


def test_capacity_limited_plan(spark, tables):
    expected = brute_force.nearest_first(*places_and_cities(tables), REACH)
    assert_same_rows(capacity_limited_plan(spark, tables), expected)


def test_least_travel_plan(spark, tables):
    places, cities = places_and_cities(tables)
    plan = as_tuples(least_travel_plan(spark, tables))
    people_by_place = Counter()
    for place, _, people, _ in plan:
        people_by_place[place] += people
    assert people_by_place == {place["id"]: place["population"] for place in places}
    assert_nearly_optimal([row for row in plan if row[1] is not None], places, cities)


@pytest.mark.parametrize("block_rows", BLOCK_SIZES)
def test_nearest_first_matches_brute_force_across_block_sizes(
    spark, configured, block_rows
):
    places, cities = random_problem(seed=2, largest=50)
    settings = {
        BLOCK_ROWS_CONF: block_rows,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(settings):
        assignments = assign_nearest_first(*as_frames(spark, places, cities), REACH)
    expected = brute_force.nearest_first(places, cities, REACH)
    assert_same_rows(assignments, [row for row in expected if row[1] is not None])


def test_nearest_first_converges_in_few_passes_on_dense_input(
    spark, configured, monkeypatch
):
    places, cities = crowded_problem()
    expected = brute_force.nearest_first(places, cities, REACH)
    for block_rows, max_passes in ((200_000, 1), (1500, 30)):
        monkeypatch.setattr(
            allocation, "_claim", claim_spy := Mock(wraps=allocation._claim)
        )
        with configured({BLOCK_ROWS_CONF: block_rows}):
            assert_same_rows(
                assign_nearest_first(*as_frames(spark, places, cities), REACH), expected
            )
        assert claim_spy.call_count <= max_passes


@pytest.mark.parametrize(("largest", "width"), [(1, 24), (5000, 24), (50, 120)])
def test_min_cost_is_near_optimal_and_deterministic_across_configs(
    spark, configured, largest, width
):
    places, cities = random_problem(seed=3, largest=largest, width=width)
    assignments = assign_min_cost(
        *as_frames(spark, places, cities), REACH, PENALTY, 0.05
    )
    assert_nearly_optimal(as_tuples(assignments), places, cities)
    with configured({BLOCK_ROWS_CONF: 12, "spark.sql.shuffle.partitions": 3}):
        reversed_dfs = as_frames(spark, places[::-1], cities[::-1])
        assert_same_rows(
            assign_min_cost(*reversed_dfs, REACH, PENALTY, 0.05), assignments
        )


def test_min_cost_is_feasible_and_near_optimal_on_dense_input(spark):
    places, cities = crowded_problem()
    assignments = as_tuples(
        assign_min_cost(*as_frames(spark, places, cities), REACH, PENALTY, 0.05)
    )
    place_ids, city_ids, people, distances = map(np.array, zip(*assignments))
    assert (
        np.bincount(place_ids, people).max() == 100
        and np.bincount(city_ids, people).max() == 1500
    )
    cost = people @ distances + (600_000 - people.sum()) * PENALTY

    # By weak duality, any non-negative prices give a lower bound on the cost of every plan.
    origins, destinations = (
        np.array([[row["lat"], row["lon"]] for row in rows])
        for rows in (places, cities)
    )
    prices, _ = Auction(
        origins, np.full(6000, 100), destinations, np.full(400, 1500), REACH, PENALTY
    ).solve(0.02)
    adjusted_costs = np.linalg.norm(origins[:, None] - destinations, axis=2) + prices
    assert prices.min() >= 0
    assert cost <= 1.05 * (
        100 * adjusted_costs.min(axis=1).clip(max=PENALTY).sum() - 1500 * prices.sum()
    )


@pytest.mark.parametrize("seed", range(12))
def test_auction_cost_is_within_tolerance_of_optimum(seed):
    places, cities = random_problem(
        seed, largest=[1, 9, 5000][seed % 3], width=[3, 24][seed % 2]
    )
    places, cities = places[:30], cities[: 1 + 2 * seed]
    columns = (
        (
            np.array([[row["lat"], row["lon"]] for row in rows]),
            np.array([r["population"] for r in rows]),
        )
        for rows in (places, cities)
    )
    (origins, demand), (destinations, capacity) = columns
    _, (_, _, distances, flows) = Auction(
        origins, demand, destinations, capacity, REACH, PENALTY
    ).solve(1e-3)
    cost = flows @ distances + (demand.sum() - flows.sum()) * PENALTY
    assert cost == pytest.approx(
        brute_force.min_transport_cost(places, cities, REACH, PENALTY), rel=1e-3
    )


def test_min_cost_distributes_colocated_places_across_cities(spark):
    places = [
        {"id": n, "lat": 0.0, "lon": 0.0, "population": 10 + n % 7} for n in range(120)
    ]
    cities = [
        {"id": n, "lat": 0.01, "lon": n / 9000, "population": 30} for n in range(60)
    ]
    assignments = assign_min_cost(
        *as_frames(spark, places, cities), REACH, PENALTY, 0.05
    )
    assert_nearly_optimal(as_tuples(assignments), places, cities)
