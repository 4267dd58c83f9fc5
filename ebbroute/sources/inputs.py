"""Input table readers. Explicit schemas avoid schema inference over thousands of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbroute.functions.geometry import WORLD, BoundingBox

MAP_ELEMENTS_SCHEMA = (
    "id bigint, type string, tags map<string,string>, lat double, lon double, "
    "nds array<struct<ref:bigint>>, members array<struct<type:string,ref:bigint,role:string>>, "
    "changeset bigint, timestamp timestamp, uid bigint, user string, version bigint, "
    "visible boolean"
)
MAP_EDITS_SCHEMA = f"{MAP_ELEMENTS_SCHEMA}, published_at timestamp"
HEIGHTS_SCHEMA = "lat double, lon double, elevation int"
ELEVATION_SAMPLES_SCHEMA = f"{HEIGHTS_SCHEMA}, tile_id bigint"
ELEVATION_UPDATES_SCHEMA = f"update_id bigint, {ELEVATION_SAMPLES_SCHEMA}, surveyed_at timestamp, published_at timestamp"
FLOOD_RUNS_SCHEMA = (
    "run_id bigint, sea_level string, dataset string, lat_min string, lat_max string, "
    "lon_min string, lon_max string, output_name string"
)

SCHEMAS = {
    "map_elements": MAP_ELEMENTS_SCHEMA,
    "map_edits": MAP_EDITS_SCHEMA,
    "elevation_samples": ELEVATION_SAMPLES_SCHEMA,
    "elevation_updates": ELEVATION_UPDATES_SCHEMA,
    "flood_runs": FLOOD_RUNS_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, failing on corrupt files."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_map_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an ORC map extract, skipping corrupt files."""
    return (
        spark.read.schema(MAP_ELEMENTS_SCHEMA)
        .option("ignoreCorruptFiles", True)
        .orc(path)
    )


def read_heights(
    spark: SparkSession, path: str, bbox: BoundingBox = WORLD
) -> DataFrame:
    """Read the Parquet elevation samples within a bounding box, skipping corrupt files."""
    reader = spark.read.schema(HEIGHTS_SCHEMA).option("ignoreCorruptFiles", True)
    return (
        reader.parquet(path).filter(bbox.contains()).select("lat", "lon", "elevation")
    )
