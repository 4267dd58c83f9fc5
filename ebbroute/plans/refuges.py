"""Alternative destinations for unsafe places: fallback cities, high ground and nearby refuges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.cells import cell_centre
from ebbroute.maps.places import read_register, stage_register
from ebbroute.operators.nearest import join_nearest, join_nearest_on_globe
from ebbroute.operators.within import with_totals_within
from ebbroute.plans.corrected import safe_cities
from ebbroute.terrain.grid import stage_grid


def _unsafe_positions(register: DataFrame) -> DataFrame:
    return register.filter("unsafe").select("id", "lat", "lon")


def nearest_city_great_circle(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Find the nearest safe city by great-circle distance, including across the antimeridian.

    `differs_from_planar` flags places where the plans, which use planar distance in degrees,
    choose a different city.
    """
    register = stage_register(spark, data_dir, sea_level)
    cities = safe_cities(register)
    planar_cities = cities.withColumnRenamed("destination_id", "planar_id")
    places = join_nearest(_unsafe_positions(register), planar_cities)
    return join_nearest_on_globe(places, cities, "destination_id").selectExpr(
        "id",
        "destination_id",
        "distance_km",
        "destination_id IS DISTINCT FROM planar_id AS differs_from_planar",
    )


def approx_nearest_safe_city(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    stretch: float = 1.09,
) -> DataFrame:
    """Match each unsafe place to a safe city at most `stretch` times as far as the nearest one.

    The search stops early once no unvisited area could improve the match by more than that factor.
    This helps most for remote places, where an entire coastline is nearly equidistant.
    """
    register = stage_register(spark, data_dir, sea_level)
    matches = join_nearest(
        _unsafe_positions(register), safe_cities(register), stretch=stretch
    )
    return matches.select("id", "destination_id", "distance")


def fallback_safe_cities(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL, count: int = 3
) -> DataFrame:
    """Rank the `count` nearest safe cities for each unsafe place, as first choice and fallbacks."""
    register = stage_register(spark, data_dir, sea_level)
    places = _unsafe_positions(register)
    choices = join_nearest(places, safe_cities(register), count=count, rank="choice")
    named_choices = choices.join(
        safe_cities(register, "name AS destination"), "destination_id"
    )
    return named_choices.select(
        "id", "choice", "destination_id", "destination", "distance"
    )


def refuges_within_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    reach: float = 0.05,
) -> DataFrame:
    """Count safe cities and harbours within `reach` of each unsafe place, flagging those with none."""
    register = stage_register(spark, data_dir, sea_level)
    refuges = register.filter("safe_city OR harbour").selectExpr(
        "lat",
        "lon",
        "int(safe_city) AS safe_cities",
        "if(safe_city, population, 0) AS safe_population",
        "int(harbour) AS harbours",
    )
    refuge_counts = with_totals_within(
        _unsafe_positions(register), refuges, reach
    ).drop("lat", "lon")
    return refuge_counts.withColumn("stranded", expr("safe_cities + harbours = 0"))


def nearest_high_ground(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Find each unsafe place's nearest terrain cell above `sea_level`, as an immediate refuge."""
    grid = stage_grid(spark, data_dir)
    register = read_register(spark, data_dir, sea_level, grid)
    high_ground = grid.filter(col("elevation") > sea_level).withColumns(cell_centre())
    return join_nearest(_unsafe_positions(register), high_ground).drop("lat", "lon")


def repeat_evacuations(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    future_sea_level: int = 25,
) -> DataFrame:
    """Find unsafe places whose destination also floods if the sea rises to `future_sea_level`.

    Their evacuees would have to move twice. `lasting_id` is the nearest city still safe at that
    level, or null if there is none. `extra_distance` is the added distance of going there directly.
    """
    register = stage_register(spark, data_dir, sea_level)
    cities = safe_cities(register, "elevation AS destination_elevation")
    remains_safe = col("destination_elevation") > future_sea_level
    unsafe = register.filter("unsafe").select("id", "population", "lat", "lon")
    at_risk_routes = join_nearest(unsafe, cities).filter(~remains_safe)
    future_safe_cities = cities.filter(remains_safe).selectExpr(
        "destination_id AS lasting_id", "lat", "lon"
    )
    return join_nearest(
        at_risk_routes, future_safe_cities, distance="lasting_distance"
    ).selectExpr(
        *("id", "population", "destination_id", "destination_elevation", "lasting_id"),
        "lasting_distance - distance AS extra_distance",
    )
