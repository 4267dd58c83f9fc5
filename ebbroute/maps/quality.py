"""Data quality checks to run on a map extract before planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    every,
    expr,
    inline,
    isnull,
    lit,
    lower,
    max_by,
    struct,
    trim,
    when,
)

from ebbroute.defaults import SETTLEMENT_CLASSES
from ebbroute.functions.cells import SquareGrid
from ebbroute.functions.geometry import has_valid_position
from ebbroute.functions.tags import normalise_name, is_place, tag
from ebbroute.maps.elements import (
    ELEMENT_KEY,
    get_current_elements,
    is_deleted,
    references,
)
from ebbroute.maps.places import is_settlement, place_columns, read_places
from ebbroute.operators.lookup import join_summary
from ebbroute.operators.within import join_within_radius
from ebbroute.sources.datasets import overwrite_dataset
from ebbroute.sources.inputs import read_map_extract, read_table
from ebbroute.terrain.grid import read_valid_samples, with_elevation, with_terrain
from ebbroute.workspace import stage, work_folder


def ingest_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an ORC map extract, skipping corrupt files, and report ingest metrics per element type."""
    counts = {
        "row_count": lit(1),
        "with_position": expr("int(lat IS NOT NULL AND lon IS NOT NULL)"),
        "tag_entries": expr("greatest(size(tags), 0)"),
        "node_refs": expr("greatest(size(nds), 0)"),
        "member_refs": expr("greatest(size(members), 0)"),
        "deleted_rows": is_deleted().cast("int"),
    }
    row_count, *other_sums = (
        F.sum(count).alias(name) for name, count in counts.items()
    )
    id_count = count_distinct("id").alias("ids")
    max_timestamp = F.max("timestamp").alias("newest")
    return (
        read_map_extract(spark, path)
        .groupBy("type")
        .agg(row_count, id_count, *other_sums, max_timestamp)
    )


def validate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current settlement and harbour candidates, each with an array of `problems`."""
    elements = read_table(spark, data_dir, "map_elements")
    place = tag("place")
    harbour = tag("harbour")
    population = tag("population")
    settlement = lower(trim(place)).isin(*SETTLEMENT_CLASSES)
    value_columns = [name for name in elements.columns if name not in ELEMENT_KEY]
    candidates = get_current_elements(
        elements, None, settlement | harbour.isNotNull(), *value_columns
    )

    def flag_problem(
        name: str, condition: Column, raw_value: Column | None = None
    ) -> Column:
        value = lit(raw_value).cast("string").alias("raw_value")
        return when(condition, struct(lit(name).alias("problem"), value))

    problems = array(
        flag_problem("no_position", ~has_valid_position()),
        flag_problem("no_elevation", has_valid_position() & isnull("elevation")),
        flag_problem("harbour_not_yes", harbour != "yes", harbour),
        flag_problem(
            "class_spelling", settlement & ~place.isin(*SETTLEMENT_CLASSES), place
        ),
        flag_problem(
            "no_name", settlement & (trim(coalesce(tag("name"), lit(""))) == "")
        ),
        flag_problem("no_population", settlement & population.isNull()),
        flag_problem(
            "odd_population",
            settlement & ~population.rlike(r"\A[0-9]{1,9}\z"),
            population,
        ),
    )
    enriched = with_terrain(candidates, data_dir)
    return enriched.select(*elements.columns, array_compact(problems).alias("problems"))


def place_quality_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List the settlements and harbours that planning would drop or misread, and why.

    Invalid rows are quarantined with their problems, and valid rows are written to a clean dataset.
    """
    validated = stage(validate_places(spark, data_dir))
    work_dir = work_folder(spark, output_dir)
    valid_places = validated.filter("size(problems) = 0").drop("problems")
    overwrite_dataset(valid_places, f"{work_dir}/clean_places.parquet")
    invalid_places = validated.filter("size(problems) > 0")
    quarantined = overwrite_dataset(
        invalid_places, f"{work_dir}/quarantined_places.parquet"
    )
    return quarantined.select("type", "id", inline("problems"))


def duplicate_place_pairs(
    spark: SparkSession, data_dir: str, *, reach: float = 0.01
) -> DataFrame:
    """Find duplicate settlements: pairs within `reach` that have the same name but different ids.

    Their population would be double-counted in an evacuation plan.
    """
    settlements = read_places(spark, data_dir).filter(is_settlement())
    name = normalise_name(col("name")).alias("name")
    named_settlements = stage(settlements.select("id", name, "lat", "lon")).filter(
        "name != ''"
    )
    left, right = (
        named_settlements.withColumnRenamed("id", f"id_{side}") for side in "ab"
    )
    pairs = join_within_radius(left, right, reach, on=["name"]).filter("id_a < id_b")
    return pairs.select("id_a", "id_b", "name", "distance")


def swapped_place_positions(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 16
) -> DataFrame:
    """Find places whose latitude and longitude look swapped, and propose corrected coordinates.

    A place is flagged if its coarse grid cell has no elevation samples but the cell at the swapped
    coordinates does. Until it is corrected, its population is excluded from planning.
    """
    elements = read_table(spark, data_dir, "map_elements")
    candidates = get_current_elements(
        elements, "node", is_place(), *place_columns()
    ).selectExpr(
        *("id", "name", "population"),
        "stack(2, false, lat, lon, true, lon, lat) AS (swapped, lat, lon)",
    )
    samples = read_valid_samples(spark, data_dir)
    return (
        with_elevation(
            candidates.filter(has_valid_position()),
            samples,
            SquareGrid(cells_per_degree),
        )
        .filter("elevation IS NOT NULL")
        .groupBy("id", "name", "population")
        .agg(
            every("swapped").alias("only_swapped"),
            F.min("lat").alias("proposed_lat"),
            F.min("lon").alias("proposed_lon"),
        )
        .filter("only_swapped")
        .drop("only_swapped")
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ways and relations that reference missing or deleted elements.

    Each such reference leaves a gap in a road, or drops a building or a district from the reports.
    Missing elements suggest a badly clipped extract, and deleted ones a partially applied update.
    """
    elements = read_table(spark, data_dir, "map_elements")
    states = elements.groupBy(*ELEMENT_KEY).agg(
        max_by(is_deleted(), "version").alias("deleted")
    )
    refs = references().alias("refs")
    parents = get_current_elements(
        elements.filter("type != 'node'"), None, lit(True), refs
    )
    child_refs = parents.selectExpr(
        "type AS owner_type", "id AS owner_id", "inline(refs) AS (type, id)"
    )
    return (
        join_summary(child_refs, states, ELEMENT_KEY)
        .groupBy(col("owner_type").alias("type"), col("owner_id").alias("id"))
        .agg(
            F.count("*").alias("refs"),
            count_if(isnull("deleted")).alias("missing_refs"),
            count_if("deleted").alias("deleted_refs"),
        )
        .filter("missing_refs + deleted_refs > 0")
    )
