"""The corrected plan: every unsafe place gets one safe city, and everyone is counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, floor, when

from ebbroute.defaults import SEA_DESTINATION, SEA_LEVEL, SEA_SHARE
from ebbroute.functions.aggregates import total
from ebbroute.functions.cells import SQUARE, square_columns
from ebbroute.maps.places import stage_register
from ebbroute.operators.nearest import join_nearest
from ebbroute.operators.ordered import top_n_per_group
from ebbroute.sources.datasets import overwrite_dataset
from ebbroute.workspace import work_folder


def safe_cities(register: DataFrame, *extra_cols: str) -> DataFrame:
    """Select safe cities as search targets, with `destination_id`, coordinates and `extra_cols`."""
    return register.filter("safe_city").selectExpr(
        "id AS destination_id", "lat", "lon", *extra_cols
    )


def route_evacuees(
    register: DataFrame, sea_share: float = SEA_SHARE, scenario: str | None = None
) -> DataFrame:
    """Route each unsafe place to its nearest safe city, adding a `by_sea` leg if a harbour is closer.

    Each leg has the place's register columns, `num_evacuees`, `destination_id` (null for sea legs
    or if there is no safe city), and the nearest `harbour_id` with its `harbour_distance`.
    `register` is scanned several times. If a `scenario` column is given, `register` must contain
    a complete register for each scenario.
    """
    scenario_cols = [scenario] if scenario else []
    harbours = register.filter("harbour").selectExpr(
        "id AS harbour_id", "lat", "lon", *scenario_cols
    )
    places = join_nearest(
        register.filter("unsafe"), safe_cities(register, *scenario_cols), layer=scenario
    )
    places = join_nearest(places, harbours, distance="harbour_distance", layer=scenario)

    has_sea_leg = expr(
        "coalesce(harbour_distance < distance, harbour_distance IS NOT NULL)"
    )
    by_sea_flags = when(has_sea_leg, expr("array(false, true)")).otherwise(
        expr("array(false)")
    )
    sea_evacuees = floor(
        col("population") * when(has_sea_leg, sea_share).otherwise(0.0)
    ).cast("int")
    land_evacuees = col("population") - sea_evacuees
    return places.withColumn("by_sea", explode(by_sea_flags)).withColumns(
        {
            "num_evacuees": when(col("by_sea"), sea_evacuees).otherwise(land_evacuees),
            "destination_id": expr("if(by_sea, NULL, destination_id)"),
        }
    )


def aggregate_arrivals(legs: DataFrame, *scenario_cols: str) -> DataFrame:
    """Count origin `places` and sum their evacuees as `new_population` for each destination."""
    return legs.groupBy(*scenario_cols, "by_sea", "destination_id").agg(
        F.count("*").alias("places"), F.sum("num_evacuees").alias("new_population")
    )


def with_destination(
    df: DataFrame, register: DataFrame, *scenario_cols: str
) -> DataFrame:
    """Add the `destination` name and `old_population` based on `destination_id` and `by_sea`."""
    cities = register.filter("place_class = 'city'").selectExpr(
        "id AS destination_id",
        "name AS destination",
        "population AS old_population",
        *scenario_cols,
    )
    return df.join(cities, ["destination_id", *scenario_cols], "left").withColumns(
        {
            "destination": when(col("by_sea"), SEA_DESTINATION).otherwise(
                col("destination")
            ),
            "old_population": expr("if(by_sea, 0, old_population)"),
        }
    )


def evacuation_plan_corrected(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corrected plan, which counts each unsafe place and evacuee exactly once.

    The plan is committed in a single write. `read_dataset` rejects partial output if it fails.
    """
    register = stage_register(spark, data_dir, sea_level)
    plan = with_destination(route_evacuees(register), register).selectExpr(
        "id", "by_sea", "name AS place", "num_evacuees", "destination_id", "destination"
    )
    return overwrite_dataset(
        plan, f"{work_folder(spark, output_dir)}/corrected_plan.orc", "orc"
    )


def destination_population_corrected(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the arrivals and the resulting population of each destination of the corrected plan."""
    register = stage_register(spark, data_dir, sea_level)
    destinations = with_destination(
        aggregate_arrivals(route_evacuees(register)), register
    ).selectExpr(
        *(
            "by_sea",
            "destination_id",
            "destination",
            "old_population",
            "places",
            "new_population",
        ),
        "old_population + new_population AS total_population",
    )
    path = f"{work_folder(spark, output_dir)}/corrected_destinations.orc"
    return overwrite_dataset(destinations, path, "orc")


def harbour_loads(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Report the number of evacuees embarking at each harbour and their maximum distance to it."""
    register = stage_register(spark, data_dir, sea_level)
    loads = (
        route_evacuees(register)
        .filter("by_sea")
        .groupBy("harbour_id")
        .agg(
            F.count("*").alias("places"),
            total("num_evacuees").alias("evacuees"),
            F.max("harbour_distance").alias("farthest"),
        )
    )
    harbours = register.filter("harbour").selectExpr("id AS harbour_id", "name")
    return harbours.join(loads, "harbour_id", "left").fillna(0, ["places", "evacuees"])


def most_burdened_destinations(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL, count: int = 10
) -> DataFrame:
    """Return the top `count` safe cities per one-degree square, ranked by arrivals per resident."""
    register = stage_register(spark, data_dir, sea_level)
    cities = safe_cities(
        register, "name AS destination", "population AS old_population"
    )
    burden_ratios = (
        aggregate_arrivals(route_evacuees(register))
        .join(cities.withColumns(square_columns()), "destination_id")
        .filter("old_population > 0 AND new_population > 0")
        .withColumn("burden", expr("new_population / old_population"))
    )
    ranked = top_n_per_group(
        burden_ratios, SQUARE, [desc("burden"), "destination_id"], count, "burden_rank"
    )
    city_cols = ("destination_id", "destination", "old_population")
    return ranked.select(*SQUARE, "burden_rank", *city_cols, "new_population", "burden")
