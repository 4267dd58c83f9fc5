"""What-if analyses for different sea levels, cell sizes and map versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.aggregates import total
from ebbroute.functions.cells import CELL, CELLS_PER_DEGREE, cell_columns
from ebbroute.maps.elements import union_edits
from ebbroute.maps.places import (
    with_flood_flags,
    get_current_places,
    read_places,
    read_register,
    stage_register,
)
from ebbroute.operators.lookup import look_up
from ebbroute.plans.corrected import (
    aggregate_arrivals,
    route_evacuees,
    with_destination,
)
from ebbroute.sources.datasets import overwrite_dataset
from ebbroute.sources.inputs import read_table
from ebbroute.terrain.grid import explode_coarser_cells, valid_samples, with_terrain
from ebbroute.workspace import (
    limit_partition_size,
    discard,
    stage,
    stage_table,
    work_folder,
)


def sweep_levels(register: DataFrame, lowest: int, highest: int) -> DataFrame:
    """Count evacuees and safe cities at each integer sea level in a range, in a single pass.

    Places are aggregated by the level that first floods them, so the cumulative sums process one
    row per metre regardless of the number of places.
    """
    flood_level = expr(
        f"int(least(greatest(ceil(elevation), {lowest - 1}), {highest + 1}))"
    )
    places = register.filter("elevation IS NOT NULL").select(
        flood_level.alias("sea_level"), "harbour", "place_class", "population"
    )
    levels = register.sparkSession.range(lowest, highest + 1, numPartitions=1)
    is_not_harbour = expr("NOT harbour")
    is_city = expr("place_class = 'city'")
    level_deltas = (
        places.unionByName(
            levels.selectExpr("int(id) AS sea_level"), allowMissingColumns=True
        )
        .groupBy("sea_level")
        .agg(
            count_if(is_not_harbour).alias("added_places"),
            total("population", is_not_harbour).alias("added_evacuees"),
            count_if(is_city).alias("lost_cities"),
            total("population", is_city).alias("lost_population"),
        )
    )
    flooded_window = Window.orderBy("sea_level").rowsBetween(
        Window.unboundedPreceding, 0
    )
    safe_window = Window.orderBy(desc("sea_level")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return level_deltas.select(
        "sea_level",
        F.sum("added_places").over(flooded_window).alias("unsafe_places"),
        F.sum("added_evacuees").over(flooded_window).alias("evacuees"),
        "added_evacuees",
        coalesce(F.sum("lost_cities").over(safe_window), lit(0)).alias("safe_cities"),
        coalesce(F.sum("lost_population").over(safe_window), lit(0)).alias(
            "safe_population"
        ),
    ).filter(col("sea_level").between(lowest, highest))


def sea_level_sweep(
    spark: SparkSession, data_dir: str, *, lowest: int = -5, highest: int = 300
) -> DataFrame:
    """Report evacuees and remaining safe cities for each metre of sea level."""
    return sweep_levels(read_register(spark, data_dir), lowest, highest)


def destinations_by_sea_level(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_levels: Sequence[int] = (12, 100, 300),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corrected plan's arrivals per destination for several sea levels in one run.

    Output is partitioned by sea level, so a rerun overwrites only the requested levels.
    """
    sea_levels = sorted(set(sea_levels))
    register = stage_register(spark, data_dir)
    scenarios = register.withColumn("sea_level", explode(lit(sea_levels)))
    legs = route_evacuees(
        with_flood_flags(scenarios, col("sea_level")), scenario="sea_level"
    )
    destinations = stage(
        with_destination(aggregate_arrivals(legs, "sea_level"), register)
    )
    columns = ("by_sea", "destination_id", "destination", "places", "new_population")
    output_path = f"{work_folder(spark, output_dir)}/destinations_by_sea_level.orc"

    # Write each partition separately so that an empty result still overwrites stale data.
    def write_partition(sea_level: int) -> DataFrame:
        partition_df = destinations.filter(col("sea_level") == sea_level).select(
            *columns
        )
        written_df = overwrite_dataset(
            partition_df, f"{output_path}/sea_level={sea_level}", "orc"
        )
        return written_df.select(lit(sea_level).alias("sea_level"), *columns)

    return reduce(DataFrame.unionByName, map(write_partition, sea_levels))


def cell_size_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    sizes: Sequence[int] = (16, 64, 256, 1024),
) -> DataFrame:
    """Compare flood metrics across grid resolutions, given in cells per degree.

    `changed_places` counts the places that are classified differently than on the standard grid.
    Sizes are powers of two, so one scan assigns each sample to its cell in every grid. Fine grids
    have nearly as many cells as samples, so cells without a place are dropped before aggregation.
    """
    size = col("cells_per_degree")
    all_sizes = sorted({*sizes, CELLS_PER_DEGREE})
    finest_cell = cell_columns(all_sizes[-1])
    all_cells = explode_coarser_cells(all_sizes[-1], all_sizes)
    samples = read_table(spark, data_dir, "elevation_samples")
    places = stage_table(read_places(spark, data_dir).drop("name"))

    join_keys = ["cells_per_degree", *CELL]
    flags = struct("safe_city", "unsafe")
    baseline_flags = F.max(when(size == CELLS_PER_DEGREE, flags)).over(
        Window.partitionBy("id")
    )
    with limit_partition_size(spark, samples.count() + places.count() * len(all_sizes)):
        places_with_elevation = look_up(
            places.withColumns(finest_cell).select(
                *places.drop("lat", "lon").columns, all_cells
            ),
            valid_samples(samples)
            .withColumns(finest_cell)
            .select("elevation", all_cells),
            join_keys,
            lambda matches: matches.groupBy(*join_keys).agg(
                avg("elevation").alias("elevation")
            ),
        )
        metrics = stage_table(
            with_flood_flags(places_with_elevation, sea_level)
            .withColumn("changed", flags != baseline_flags)
            .groupBy("cells_per_degree")
            .agg(
                count_if(isnull("elevation")).alias("without_elevation"),
                count_if("safe_city").alias("safe_cities"),
                count_if("unsafe").alias("unsafe_places"),
                total("population", col("unsafe")).alias("evacuees"),
                count_if("changed").alias("changed_places"),
            )
        )
    discard(places)
    requested_sizes = spark.tvf.explode(lit(sorted(set(sizes)))).toDF(
        "cells_per_degree"
    )
    return requested_sizes.join(metrics, "cells_per_degree", "left").fillna(0)


def plan_changes_after_edits(
    spark: SparkSession, data_dir: str, *, sea_level: int = SEA_LEVEL
) -> DataFrame:
    """Return the corrected plan's orders that are added, changed or removed by the map edits.

    Both plans are computed in full, because editing one city can reroute unedited places.
    They share a single scan of the elevation samples.
    """
    elements = read_table(spark, data_dir, "map_elements")
    edited_elements = union_edits(elements, read_table(spark, data_dir, "map_edits"))
    old_places, new_places = (
        get_current_places(versions).withColumn("edition", lit(edition))
        for edition, versions in enumerate((elements, edited_elements))
    )
    places = with_terrain(old_places.unionByName(new_places), data_dir)
    legs = route_evacuees(
        stage(with_flood_flags(places, sea_level)), scenario="edition"
    )
    change_kind_sql = (
        "if(count(*) = 2, 'changed', if(max(edition) = 1, 'added', 'removed'))"
    )
    comparison_columns = [
        expr(f"max(if(edition = {edition}, {column}, NULL)) AS {prefix}_{name}")
        for column, name in (
            ("destination_id", "destination_id"),
            ("num_evacuees", "evacuees"),
        )
        for edition, prefix in enumerate(("old", "new"))
    ]
    return (
        legs.groupBy("id", "by_sea")
        .agg(expr(change_kind_sql).alias("change_kind"), *comparison_columns)
        .filter(
            "change_kind != 'changed' OR old_destination_id IS DISTINCT FROM new_destination_id "
            "OR old_evacuees IS DISTINCT FROM new_evacuees"
        )
    )
