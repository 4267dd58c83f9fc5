"""The evacuation job: read map and elevation data, write two ORC datasets and count evacuees."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbroute.defaults import SEA_DESTINATION, SEA_LEVEL, SEA_SHARE, SETTLEMENT_CLASSES
from ebbroute.functions.cells import STANDARD_GRID, Grid
from ebbroute.functions.geodesic import GeodesicGrid
from ebbroute.functions.geometry import LOWLANDS, WORLD, BoundingBox
from ebbroute.maps.places import extract_places
from ebbroute.plans import by_name
from ebbroute.plans.requests import RunRequest
from ebbroute.sources.datasets import overwrite_dataset
from ebbroute.sources.inputs import (
    read_heights,
    read_map_extract,
    read_table,
    table_path,
)
from ebbroute.terrain.grid import with_elevation
from ebbroute.workspace import stage, work_folder

log = logging.getLogger(__name__)

# Downstream consumers depend on these output dataset suffixes.
PLAN_SUFFIX = "_excellent1.orc"
DESTINATIONS_SUFFIX = "_excellent2.orc"

MAP_DATASET = "map_elements"


@dataclass(frozen=True)
class JobSettings:
    """Configuration shared across runs: data paths and planning assumptions."""

    input_root: str
    elevation_path: str
    output_root: str
    grid: Grid = STANDARD_GRID
    classes: Sequence[str] = SETTLEMENT_CLASSES
    sea_share: float = SEA_SHARE
    sea_destination: str = SEA_DESTINATION


def write_plan(plan: DataFrame, output_root: str, output_name: str) -> DataFrame:
    """Overwrite a run's plan (both city and sea rows) in a single write and read it back."""
    return overwrite_dataset(plan, f"{output_root}/{output_name}{PLAN_SUFFIX}", "orc")


def write_destinations(
    arrivals: DataFrame, output_root: str, output_name: str
) -> DataFrame:
    """Overwrite a run's arrivals per destination in a single write and read them back."""
    return overwrite_dataset(
        arrivals, f"{output_root}/{output_name}{DESTINATIONS_SUFFIX}", "orc"
    )


class EvacuationRun:
    """A single request, planned with the classic rules and ready to publish.

    The constructor reads each input once and writes no output. Each dataset is fully
    overwritten, so writes are idempotent and an interrupted run can be recovered by rerunning it.
    """

    def __init__(self, spark: SparkSession, request: RunRequest, settings: JobSettings):
        self.request, self.settings = request, settings
        elements = read_map_extract(
            spark, f"{settings.input_root}/{request.dataset}.orc"
        )
        samples = read_heights(spark, settings.elevation_path, request.box)
        places = with_elevation(
            extract_places(elements, settings.classes), samples, settings.grid
        )
        places = stage(places.drop(*settings.grid.key))
        routes = by_name.decide_routes(places, request.sea_level, settings.sea_share)
        self.legs = stage(by_name.split_into_legs(routes, settings.sea_destination))
        self.total = by_name.count_evacuees(places, request.sea_level)

    def write_plan(self) -> DataFrame:
        """Write the plan: evacuee counts with their origin and destination."""
        plan = by_name.plan_rows(self.legs)
        return write_plan(plan, self.settings.output_root, self.request.output_name)

    def write_destinations(self) -> DataFrame:
        """Write the number of arrivals at each destination."""
        arrivals = by_name.destination_rows(self.legs)
        return write_destinations(
            arrivals, self.settings.output_root, self.request.output_name
        )

    def publish(self) -> DataFrame:
        """Log the total, write both datasets and return the union of all three, tagged by `dataset`."""
        log.info("Sea level rise: %s m", self.request.sea_level)
        log.info("People who must move: %s", self.total.first()["total_evacuees"])
        plan = self.write_plan().withColumn("dataset", lit("plan"))
        log.info("Wrote %s%s", self.request.output_name, PLAN_SUFFIX)
        destinations = self.write_destinations().withColumn(
            "dataset", lit("destinations")
        )
        log.info("Wrote %s%s", self.request.output_name, DESTINATIONS_SUFFIX)
        total = self.total.selectExpr(
            "total_evacuees AS num_evacuees", "'total' AS dataset"
        )
        output_cols = (
            "place",
            "num_evacuees",
            "destination",
            "old_population",
            "new_population",
        )
        return (
            plan.unionByName(destinations, allowMissingColumns=True)
            .unionByName(total, allowMissingColumns=True)
            .select("dataset", *output_cols)
        )


def run_job(
    spark: SparkSession, args: Sequence[str], settings: JobSettings
) -> DataFrame:
    """Run the full job from seven CLI arguments. Invalid arguments raise before any data is read."""
    return EvacuationRun(spark, RunRequest.parse(args), settings).publish()


def settings_for_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Grid = STANDARD_GRID,
) -> JobSettings:
    """Build job settings for a directory of Parquet tables, converting its map table to ORC."""
    input_root = work_folder(spark)
    read_table(spark, data_dir, MAP_DATASET).write.orc(
        f"{input_root}/{MAP_DATASET}.orc"
    )
    elevation_path = table_path(data_dir, "elevation_samples")
    return JobSettings(input_root, elevation_path, work_folder(spark, output_dir), grid)


def _create_worldwide_run(
    spark: SparkSession, sea_level: int, settings: JobSettings
) -> EvacuationRun:
    return EvacuationRun(
        spark, RunRequest(sea_level, MAP_DATASET, WORLD, "output"), settings
    )


def evacuation_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the classic worldwide plan: evacuee counts with their origin and destination."""
    settings = settings_for_tables(spark, data_dir, output_dir)
    return _create_worldwide_run(spark, sea_level, settings).write_plan()


def destination_population(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the classic worldwide plan's arrivals for each city and for the sea destination."""
    settings = settings_for_tables(spark, data_dir, output_dir)
    return _create_worldwide_run(spark, sea_level, settings).write_destinations()


def evacuation_job_regional(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    box: BoundingBox = LOWLANDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full job for one region and return the union of its plan, destinations and total."""
    args = [str(sea_level), MAP_DATASET, *map(str, box), "output"]
    return run_job(spark, args, settings_for_tables(spark, data_dir, output_dir))


def evacuation_job_geodesic(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full job worldwide on H3 cells, which unlike lat/lon cells do not shrink at the poles."""
    settings = settings_for_tables(spark, data_dir, output_dir, GeodesicGrid())
    return _create_worldwide_run(spark, sea_level, settings).publish()
