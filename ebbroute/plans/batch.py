"""Batch execution of the evacuation job, sharing input scans across runs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched
from operator import or_

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, lit, struct, when

from ebbroute.functions.aggregates import total
from ebbroute.functions.cells import STANDARD_GRID, Grid
from ebbroute.functions.geometry import BoundingBox
from ebbroute.maps.places import extract_places
from ebbroute.operators.lookup import look_up
from ebbroute.operators.ordered import get_latest_rows
from ebbroute.plans import by_name
from ebbroute.plans.job import MAP_DATASET, JobSettings, write_destinations, write_plan
from ebbroute.plans.requests import validate_requests
from ebbroute.sources.datasets import make_folder
from ebbroute.sources.inputs import (
    read_heights,
    read_map_extract,
    read_table,
    table_path,
)
from ebbroute.workspace import stage, work_folder

SCENARIO_COLUMNS = ["sea_level", *BoundingBox._fields]

# Maximum number of runs per batch. Each batch shares one scan of the elevation samples.
RUNS_PER_WAVE = 32
_CONCURRENT_WRITES = 8

_METRICS_SCHEMA = "total_evacuees bigint, plan_rows bigint, destination_rows bigint"
_SCENARIO_SCHEMA = (
    "sea_level int, lat_min double, lat_max double, lon_min double, lon_max double"
)


def run_requests(
    requests: DataFrame,
    settings: JobSettings,
    dataset: str = MAP_DATASET,
    elements: DataFrame | None = None,
) -> DataFrame:
    """Plan and publish each valid request for `dataset`, using `elements` or else its ORC extract.

    Returns one row per request with its status and metrics. Requests with the same sea level and
    bounding box are planned once. For duplicate output names, the highest `run_id` is published.
    """
    spark = requests.sparkSession
    if elements is None:
        elements = read_map_extract(spark, f"{settings.input_root}/{dataset}.orc")
    places = stage(extract_places(elements, settings.classes))
    requests = validate_requests(requests, [dataset])
    valid = requests.filter("problem IS NULL")
    published = get_latest_rows(valid, ["output_name"], ["run_id"]).select(
        *SCENARIO_COLUMNS, "output_name"
    )
    unpublished = (
        valid.select(*SCENARIO_COLUMNS)
        .distinct()
        .join(published, SCENARIO_COLUMNS, "left_anti")
    )
    runs = published.unionByName(unpublished, allowMissingColumns=True)

    metrics_dir = work_folder(spark)
    make_folder(spark, metrics_dir)
    for batch in batched(
        runs.orderBy(*BoundingBox._fields).toLocalIterator(), RUNS_PER_WAVE
    ):
        _run_batch(batch, places, settings).write.mode("append").parquet(metrics_dir)
    metrics = spark.read.schema(f"{_SCENARIO_SCHEMA}, {_METRICS_SCHEMA}").parquet(
        metrics_dir
    )

    results = requests.join(
        metrics.dropDuplicates(SCENARIO_COLUMNS), SCENARIO_COLUMNS, "left"
    )
    return results.selectExpr(
        "run_id",
        "coalesce(problem, 'done') AS status",
        "if(problem IS NULL, total_evacuees, NULL) AS total_evacuees",
        "if(problem IS NULL, coalesce(plan_rows, 0), NULL) AS plan_rows",
        "if(problem IS NULL, coalesce(destination_rows, 0), NULL) AS destination_rows",
    )


def _get_scenario(run: Row) -> tuple[int, BoundingBox]:
    return run["sea_level"], BoundingBox(*(run[bound] for bound in BoundingBox._fields))


def _run_batch(
    runs: Sequence[Row], places: DataFrame, settings: JobSettings
) -> DataFrame:
    """Plan a batch of runs together, write their outputs and return metrics per scenario."""
    spark = places.sparkSession
    output_root = settings.output_root
    scenarios = list(dict.fromkeys(map(_get_scenario, runs)))
    boxes = list(dict.fromkeys(box for _, box in scenarios))
    places = stage(_with_elevation_per_box(places, settings, boxes))

    scenario_structs = ", ".join(
        f"struct({index} AS scenario, int({sea_level}) AS sea_level, "
        f"elevation_{boxes.index(box)} AS elevation)"
        for index, (sea_level, box) in enumerate(scenarios)
    )
    scenario_places = places.selectExpr("*", f"inline(array({scenario_structs}))")
    sea_level = col("sea_level")
    harbours = places.filter("harbour")
    routes = by_name.decide_routes(
        scenario_places,
        sea_level,
        settings.sea_share,
        scenario="scenario",
        harbours=harbours,
    )
    legs = stage(
        by_name.split_into_legs(routes, settings.sea_destination, scenario="scenario")
    )
    plans = by_name.plan_rows(legs)
    arrivals = stage(by_name.destination_rows(legs, "scenario"))

    def write_outputs(run: Row) -> None:
        in_scenario = col("scenario") == scenarios.index(_get_scenario(run))
        write_plan(
            plans.filter(in_scenario).drop("scenario"), output_root, run["output_name"]
        )
        write_destinations(
            arrivals.filter(in_scenario).drop("scenario"),
            output_root,
            run["output_name"],
        )

    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        runs_to_write = [run for run in runs if run["output_name"]]
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_outputs), run)
            for run in runs_to_write
        ]
        for future in futures:
            future.result()

    totals = by_name.count_evacuees(scenario_places, sea_level, "scenario")
    scenario_params = array(
        *(struct(*map(lit, (level, *box))) for level, box in scenarios)
    )
    return (
        totals.unionByName(legs.select("scenario", "copies"), allowMissingColumns=True)
        .unionByName(
            arrivals.selectExpr("scenario", "1 AS listed"), allowMissingColumns=True
        )
        .groupBy("scenario")
        .agg(
            F.max("total_evacuees").alias("total_evacuees"),
            total("copies").alias("plan_rows"),
            count("listed").alias("destination_rows"),
        )
        .withColumn(
            "scenario",
            get(scenario_params, "scenario").cast(f"struct<{_SCENARIO_SCHEMA}>"),
        )
        .select("scenario.*", "total_evacuees", "plan_rows", "destination_rows")
    )


def _with_elevation_per_box(
    places: DataFrame, settings: JobSettings, boxes: list[BoundingBox]
) -> DataFrame:
    """Add a mean elevation column `elevation_<n>` per bounding box, scanning the samples once."""
    grid = settings.grid
    in_any_box = reduce(or_, (box.contains() for box in boxes))
    unbounded_box = BoundingBox(-math.inf, math.inf, -math.inf, math.inf)
    samples = read_heights(places.sparkSession, settings.elevation_path, unbounded_box)
    mean_elevations = [
        avg(when(box.contains(), col("elevation"))).alias(f"elevation_{index}")
        for index, box in enumerate(boxes)
    ]
    return look_up(
        grid.assign(places),
        grid.assign(samples.filter(in_any_box)),
        grid.key,
        lambda df: df.groupBy(*grid.key).agg(*mean_elevations),
    )


def evacuation_batch_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Grid = STANDARD_GRID,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the table of run requests and run the classic job for each valid one.

    Invalid requests write no output and do not block the others.
    """
    elevation_path = table_path(data_dir, "elevation_samples")
    return run_requests(
        read_table(spark, data_dir, "flood_runs"),
        JobSettings(data_dir, elevation_path, work_folder(spark, output_dir), grid),
        elements=read_table(spark, data_dir, MAP_DATASET),
    )
