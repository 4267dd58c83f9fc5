"""Audit regional runs for errors caused by excluding elevation data outside the bounding box."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from ebbroute.functions.aggregates import total
from ebbroute.functions.cells import STANDARD_GRID, Grid
from ebbroute.functions.geometry import BoundingBox
from ebbroute.maps.places import with_flood_flags, get_current_places, read_places
from ebbroute.operators.lookup import look_up
from ebbroute.operators.nearest import join_nearest
from ebbroute.plans.batch import RUNS_PER_WAVE
from ebbroute.plans.corrected import safe_cities
from ebbroute.plans.job import MAP_DATASET
from ebbroute.plans.requests import validate_requests
from ebbroute.sources.datasets import make_folder, overwrite_dataset
from ebbroute.sources.inputs import read_map_extract, read_table
from ebbroute.terrain.grid import read_valid_samples
from ebbroute.workspace import discard, stage, stage_table, work_folder

log = logging.getLogger(__name__)

_COUNT_COLUMNS = [
    "unsafe_places",
    "missed_places",
    "misrouted_places",
    "misrouted_people",
]
_METRICS_SCHEMA = (
    "run_id bigint, unsafe_places bigint, missed_places bigint, misrouted_places bigint, "
    "misrouted_people bigint, south double, north double, west double, east double"
)
_FINDING_COLUMNS = [
    "id",
    "name",
    "population",
    "missed",
    "regional_destination_id",
    "world_destination_id",
]


def _compare_plans(
    runs: Sequence[Row], places: DataFrame, samples: DataFrame, grid: Grid
) -> DataFrame:
    """Return each run's in-scope places that either plan evacuates, with both destinations."""
    boxes = [
        BoundingBox(*(run[bound] for bound in BoundingBox._fields)) for run in runs
    ]
    regional_means = array(
        *(avg(when(box.contains(), col("elevation"))) for box in boxes)
    )

    def aggregate_elevation(matched_samples: DataFrame) -> DataFrame:
        world_mean = avg("elevation").alias("elevation")
        return matched_samples.groupBy(*grid.key).agg(
            world_mean, regional_means.alias("means")
        )

    enriched = look_up(
        grid.assign(places), grid.assign(samples), grid.key, aggregate_elevation
    )
    all_places = stage(enriched.drop(*grid.key))
    sea_level = col("sea_level")
    run_structs = (
        struct(
            lit(run["run_id"]).cast("bigint").alias("run_id"),
            lit(run["sea_level"]).cast("int").alias("sea_level"),
            box.contains().alias("inside"),
            col("means")[index].alias("seen"),
        )
        for index, (run, box) in enumerate(zip(runs, boxes))
    )
    in_scope = all_places.select("*", inline(array(*run_structs))).filter(
        "inside OR seen IS NOT NULL"
    )
    regional_input = with_flood_flags(in_scope, sea_level).withColumns(
        {"truly_unsafe": col("unsafe"), "elevation": col("seen")}
    )
    regional = stage(with_flood_flags(regional_input, sea_level).drop("means", "seen"))
    sea_levels = explode(lit(sorted({run["sea_level"] for run in runs})))
    worldwide = with_flood_flags(
        all_places.withColumn("sea_level", sea_levels), sea_level
    )

    unsafe = regional.filter("unsafe OR truly_unsafe")
    routed = join_nearest(unsafe, safe_cities(regional, "run_id"), layer="run_id")
    routed = routed.drop("distance").withColumnRenamed(
        "destination_id", "regional_destination_id"
    )
    world_cities = safe_cities(
        worldwide, "sea_level", "lat AS city_lat", "lon AS city_lon"
    )
    destination_differs = (
        "regional_destination_id IS DISTINCT FROM world_destination_id"
    )
    return (
        join_nearest(routed, world_cities, layer="sea_level")
        .withColumnRenamed("destination_id", "world_destination_id")
        .withColumn("missed", expr("inside AND truly_unsafe AND NOT unsafe"))
        .withColumn(
            "misrouted", expr(f"unsafe AND truly_unsafe AND {destination_differs}")
        )
    )


def _aggregate_metrics(comparison: DataFrame) -> DataFrame:
    is_unsafe_in_box = expr("inside AND truly_unsafe")
    return comparison.groupBy("run_id").agg(
        count_if("unsafe").alias("unsafe_places"),
        count_if("missed").alias("missed_places"),
        count_if("misrouted").alias("misrouted_places"),
        total("population", col("misrouted")).alias("misrouted_people"),
        F.min(when(is_unsafe_in_box, least("lat", "city_lat"))).alias("south"),
        F.max(when(is_unsafe_in_box, greatest("lat", "city_lat"))).alias("north"),
        F.min(when(is_unsafe_in_box, least("lon", "city_lon"))).alias("west"),
        F.max(when(is_unsafe_in_box, greatest("lon", "city_lon"))).alias("east"),
    )


def evacuation_box_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Grid = STANDARD_GRID,
    extract_root: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare each valid run request with a worldwide run and report missed or misrouted places.

    The returned bounds enclose the box's unsafe places and their destinations in the worldwide run.
    Findings are written to `run_<id>.parquet`. If `extract_root` is set, the map is read from the
    ORC dataset under it that the requests name.
    """
    if extract_root is None:
        places = stage(read_places(spark, data_dir))
    else:
        places = stage(
            get_current_places(
                read_map_extract(spark, f"{extract_root}/{MAP_DATASET}.orc")
            )
        )
    requests = validate_requests(
        read_table(spark, data_dir, "flood_runs"), [MAP_DATASET]
    )
    runs = requests.filter("problem IS NULL")
    samples = read_valid_samples(spark, data_dir)
    findings_dir = work_folder(spark, output_dir)
    metrics_dir = work_folder(spark)
    make_folder(spark, metrics_dir)
    for batch in batched(runs.toLocalIterator(), RUNS_PER_WAVE):
        comparison = stage_table(
            _compare_plans(batch, places, samples, grid), folders=["run_id"]
        )
        _aggregate_metrics(comparison).write.mode("append").parquet(metrics_dir)
        for run in batch:
            findings = comparison.filter(col("run_id") == run["run_id"]).filter(
                "missed OR misrouted"
            )
            overwrite_dataset(
                findings[_FINDING_COLUMNS],
                path := f"{findings_dir}/run_{run['run_id']}.parquet",
            )
            log.info("Wrote %s", path)
        discard(comparison)
    metrics = spark.read.schema(_METRICS_SCHEMA).parquet(metrics_dir)
    return (
        runs.select("run_id").join(metrics, "run_id", "left").fillna(0, _COUNT_COLUMNS)
    )
