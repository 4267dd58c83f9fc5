"""Places that are mapped as outlines instead of points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, avg, count

from ebbroute.functions.cells import CELL
from ebbroute.functions.tags import parse_population, is_place, tag, tag_is
from ebbroute.maps.elements import get_current_elements, explode_way_points
from ebbroute.sources.inputs import read_table
from ebbroute.terrain.grid import with_terrain


def extract_way_places(elements: DataFrame) -> DataFrame:
    """Return settlement and harbour ways, each at the mean position of its distinct valid nodes."""
    ways = get_current_elements(
        elements,
        "way",
        is_place(),
        tag("name").alias("name"),
        parse_population().alias("population"),
        tag_is("harbour", "yes").alias("harbour"),
        array_distinct("nds.ref").alias("nodes"),
    )
    return (
        explode_way_points(ways, elements)
        .groupBy("id", "name", "population", "harbour")
        .agg(
            count("lat").alias("points"),
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
        )
    )


def area_place_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centre and elevation of settlements and harbours mapped as outlines.

    A way has no coordinates of its own, so these places would otherwise be excluded from planning.
    """
    centres = extract_way_places(read_table(spark, data_dir, "map_elements"))
    return with_terrain(centres, data_dir).drop(*CELL)
