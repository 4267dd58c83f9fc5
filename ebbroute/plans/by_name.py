"""The classic plan, which routes evacuees per place name.

Its rules are preserved exactly so that results stay comparable with historical plans:

* Among unsafe rows with the same name, only those nearest to a safe city are routed, with ties
  broken by distance to a harbour. Null names form a single group.
* Remaining ties and duplicate rows are all kept, and fan out in joins.
* If the harbour is strictly closer than the city, a share leaves by sea and the rest goes to
  the city, both rounded toward zero. Otherwise the number of evacuees is null.

See `ebbroute.plans.corrected` for the plan that counts everyone exactly once.

Duplicate rows are collapsed into one row with a `copies` count and expanded only on output.
Functions that take a `scenario` column plan each scenario independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, expr, when

from ebbroute.defaults import SEA_DESTINATION, SEA_LEVEL, SEA_SHARE
from ebbroute.functions.aggregates import total
from ebbroute.maps.places import places_with_elevation
from ebbroute.operators.nearest import join_nearest
from ebbroute.operators.ordered import min_rows_per_group, repeat_rows
from ebbroute.workspace import stage


def is_safe_city(sea_level: int | Column) -> Column:
    """Return a predicate matching cities above `sea_level`."""
    return col("city") & (col("elevation") > sea_level)


def is_unsafe(sea_level: int | Column) -> Column:
    """Return a predicate matching places at or below `sea_level`, excluding harbours."""
    return ~col("harbour") & (col("elevation") <= sea_level)


def _scenario_columns(scenario: str | None) -> list[str]:
    return [scenario] if scenario else []


def _join_nearest_city_positions(
    places: DataFrame, sea_level: int | Column, scenario: str | None
) -> DataFrame:
    """Join each distinct unsafe row to the nearest safe city coordinates, keeping ties."""
    position_cols = [*_scenario_columns(scenario), "lat", "lon"]
    city_positions = (
        places.filter(is_safe_city(sea_level)).select(*position_cols).distinct()
    )
    unsafe = (
        places.filter(is_unsafe(sea_level))
        .withColumnsRenamed({"name": "place", "population": "num_evacuees"})
        .groupBy(*position_cols, "place", "num_evacuees")
        .agg(count("*").alias("copies"), F.hash("place", "num_evacuees").alias("id"))
    )
    targets = city_positions.selectExpr("*", "lat AS site_lat", "lon AS site_lon")
    matches = join_nearest(
        unsafe, targets, keep_ties=True, layer=scenario, distance="distance_to_city"
    )
    return matches.filter("distance_to_city IS NOT NULL")


def _join_destination_names(
    routes: DataFrame, places: DataFrame, sea_level: int | Column, scenario: str | None
) -> DataFrame:
    """Join each route to every distinct safe city at its destination coordinates."""
    join_keys = [*_scenario_columns(scenario), "site_lat", "site_lon"]
    column_mapping = {
        "lat": "site_lat",
        "lon": "site_lon",
        "name": "destination",
        "population": "old_population",
    }
    cities = (
        places.filter(is_safe_city(sea_level))
        .withColumnsRenamed(column_mapping)
        .groupBy(*join_keys, "destination", "old_population")
        .agg(count("*").alias("city_copies"))
    )
    joined = routes.join(cities, join_keys).withColumn(
        "copies", expr("copies * city_copies")
    )
    return joined.drop("site_lat", "site_lon", "city_copies")


def routes_to_cities(places: DataFrame, sea_level: int = SEA_LEVEL) -> DataFrame:
    """Return the (unsafe row, safe city) pairs with the minimum distance for each place name.

    `places` holds extracted places with their elevation and is scanned several times.
    """
    candidates = _join_nearest_city_positions(places, sea_level, None)
    shortest_routes = min_rows_per_group(candidates, ["place"], ["distance_to_city"])
    return _join_destination_names(shortest_routes, places, sea_level, None)


def decide_routes(
    places: DataFrame,
    sea_level: int | Column = SEA_LEVEL,
    sea_share: float = SEA_SHARE,
    scenario: str | None = None,
    harbours: DataFrame | None = None,
) -> DataFrame:
    """Return the `routes_to_cities` routes nearest to a harbour, with harbour and city shares.

    `harbours` is shared by all scenarios and defaults to the harbour rows in `places`.
    The result is empty if there is no safe city or no harbour.
    """
    harbours = places.filter("harbour") if harbours is None else harbours
    harbour_positions = harbours.groupBy("lat", "lon").agg(
        count("*").alias("quay_copies")
    )
    city_routes = _join_nearest_city_positions(places, sea_level, scenario)
    candidates = (
        join_nearest(
            city_routes,
            harbour_positions,
            keep_ties=True,
            distance="distance_to_harbour",
        )
        .filter("distance_to_harbour IS NOT NULL")
        .withColumn("copies", expr("copies * quay_copies"))
    )
    shortest_routes = min_rows_per_group(
        candidates,
        [*_scenario_columns(scenario), "place"],
        ["distance_to_city", "distance_to_harbour"],
    )
    is_harbour_closer = expr("distance_to_harbour < distance_to_city")
    evacuees = when(is_harbour_closer, col("num_evacuees"))
    return _join_destination_names(
        shortest_routes, places, sea_level, scenario
    ).withColumns(
        {
            "go_to_harbour": is_harbour_closer,
            "harbour_share": (evacuees * sea_share).cast("int"),
            "city_share": (evacuees * (1 - sea_share)).cast("int"),
        }
    )


def split_into_legs(
    routes: DataFrame,
    sea_destination: str = SEA_DESTINATION,
    scenario: str | None = None,
) -> DataFrame:
    """Explode each route into a city leg and, if the harbour is closer, a `by_sea` leg."""
    by_sea = col("by_sea")
    legs = routes.selectExpr(
        "*", "explode(if(go_to_harbour, array(false, true), array(false))) AS by_sea"
    )
    return legs.select(
        *_scenario_columns(scenario),
        "by_sea",
        "place",
        expr("if(by_sea, harbour_share, city_share) AS num_evacuees"),
        when(by_sea, sea_destination)
        .otherwise(col("destination"))
        .alias("destination"),
        expr("if(by_sea, 0, old_population) AS old_population"),
        "copies",
    )


def plan_rows(legs: DataFrame) -> DataFrame:
    """Expand staged legs into (place, num_evacuees, destination) rows, restoring duplicates."""
    return repeat_rows(legs.drop("by_sea", "old_population"))


def destination_rows(legs: DataFrame, scenario: str | None = None) -> DataFrame:
    """Sum arrivals per destination, dropping cities whose total is null."""
    return (
        legs.groupBy(
            *_scenario_columns(scenario), "by_sea", "destination", "old_population"
        )
        .agg(expr("sum(num_evacuees * copies) AS new_population"))
        .filter("by_sea OR new_population IS NOT NULL")
        .drop("by_sea")
    )


def count_evacuees(
    places: DataFrame, sea_level: int | Column = SEA_LEVEL, scenario: str | None = None
) -> DataFrame:
    """Count unsafe rows and sum their population, including rows that get no route."""
    unsafe = places.filter(is_unsafe(sea_level)).groupBy(*_scenario_columns(scenario))
    return unsafe.agg(
        count("*").alias("unsafe_rows"), F.sum("population").alias("total_evacuees")
    )


def flood_classification(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Return one row per extracted place and role: safe city, unsafe place or harbour."""
    roles = array(
        when(is_safe_city(sea_level), "safe_city"),
        when(is_unsafe(sea_level), "unsafe"),
        when(col("harbour"), "harbour"),
    )
    place_cols = ("id", "name", "population", "lat", "lon", "elevation")
    role = explode(array_compact(roles)).alias("role")
    return places_with_elevation(spark, data_dir).select(role, *place_cols)


def total_evacuees(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Return a single row with the total population to evacuate."""
    return count_evacuees(places_with_elevation(spark, data_dir), sea_level)


def nearest_safe_city(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Find the nearest safe city for each unsafe place name, keeping ties."""
    routes = routes_to_cities(stage(places_with_elevation(spark, data_dir)), sea_level)
    place_cols = ("place", "num_evacuees", "lat", "lon")
    city_cols = ("destination", "old_population")
    return repeat_rows(
        stage(routes.select(*place_cols, *city_cols, "distance_to_city", "copies"))
    )


def harbour_decision(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Report per route whether a harbour is closer than the city, and how evacuees are split."""
    routes = decide_routes(stage(places_with_elevation(spark, data_dir)), sea_level)
    route_cols = (
        "place",
        "num_evacuees",
        "destination",
        "distance_to_city",
        "distance_to_harbour",
    )
    decision_cols = ("go_to_harbour", "harbour_share", "city_share")
    return repeat_rows(stage(routes.select(*route_cols, *decision_cols, "copies")))


def plan_reconciliation(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Report per place name how many people the classic plan omits or counts more than once."""
    places = stage(places_with_elevation(spark, data_dir))
    unsafe = places.filter(is_unsafe(sea_level)).selectExpr(
        "name AS place", "population", "1 AS unsafe_row"
    )
    legs = split_into_legs(decide_routes(places, sea_level)).select(
        "place", "num_evacuees", "copies"
    )
    return (
        unsafe.unionByName(legs, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            count("unsafe_row").alias("unsafe_rows"),
            total("population").alias("must_move"),
            total("copies").alias("plan_rows"),
            total(expr("num_evacuees * copies")).alias("planned"),
        )
        .withColumn("difference", expr("planned - must_move"))
    )
