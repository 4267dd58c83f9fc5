"""Capacity-constrained plans that cap each safe city's arrivals at its existing population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ebbroute.defaults import SEA_LEVEL
from ebbroute.maps.places import stage_register
from ebbroute.operators.allocation import assign_nearest_first, subtract_moves
from ebbroute.operators.transport import assign_min_cost
from ebbroute.plans.corrected import safe_cities

# Maximum evacuation distance, in degrees.
MAX_DISTANCE = 0.1


def _places_and_cities(register: DataFrame) -> tuple[DataFrame, DataFrame]:
    inhabited = register.filter("population > 0").withColumn(
        "people", expr("bigint(population)")
    )
    places = inhabited.filter("unsafe").select("id", "lat", "lon", "people")
    return places, safe_cities(inhabited, "people AS room")


def _with_unplaced(assignments: DataFrame, places: DataFrame) -> DataFrame:
    """Append a row with a null destination for each place that has unassigned evacuees."""
    unassigned = subtract_moves(places, "id", "people", assignments).selectExpr(
        "id", "people AS num_evacuees"
    )
    return assignments.unionByName(unassigned, allowMissingColumns=True)


def capacity_limited_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    reach: float = MAX_DISTANCE,
) -> DataFrame:
    """Greedily assign evacuees to nearby safe cities, closest pair first, and report the remainder."""
    places, cities = _places_and_cities(stage_register(spark, data_dir, sea_level))
    return _with_unplaced(assign_nearest_first(places, cities, reach), places)


def least_travel_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    reach: float = MAX_DISTANCE,
    penalty: float = 0.2,
    tolerance: float = 0.05,
) -> DataFrame:
    """Assign evacuees to nearby safe cities, approximately minimising total travel distance.

    Each unassigned evacuee costs `penalty` degrees of travel. The plan's cost is guaranteed to be
    within `tolerance` of the optimum.
    """
    places, cities = _places_and_cities(stage_register(spark, data_dir, sea_level))
    return _with_unplaced(
        assign_min_cost(places, cities, reach, penalty, tolerance), places
    )
