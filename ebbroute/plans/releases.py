"""Weekly releases of the corrected plan, built from the map edit and elevation update feeds.

Edition 0 is the baseline plan without feeds, and edition n is the nth release. All editions are
computed together, so the samples are scanned twice regardless of the number of weeks.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
)

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.cells import CELL, STANDARD_GRID
from ebbroute.functions.geometry import POSITION
from ebbroute.maps.elements import is_deleted
from ebbroute.maps.places import with_flood_flags, is_registrable, place_columns
from ebbroute.operators.boxes import MAX_FAN_OUT
from ebbroute.operators.lookup import join_summary, filter_by_keys, prefilter_by_keys
from ebbroute.plans.corrected import route_evacuees, with_destination
from ebbroute.sources.datasets import overwrite_dataset
from ebbroute.sources.inputs import read_table
from ebbroute.terrain.grid import valid_samples
from ebbroute.workspace import (
    limit_partition_size,
    discard,
    stage,
    stage_table,
    work_folder,
)

log = logging.getLogger(__name__)

_EPOCH_MONDAY = datetime(1970, 1, 5, tzinfo=UTC)
_WEEK = timedelta(weeks=1)


def _release_week() -> Column:
    """Return the first Monday after `published_at`, in weeks since `_EPOCH_MONDAY`."""
    elapsed_seconds = unix_seconds("published_at") - _EPOCH_MONDAY.timestamp()
    return floor(elapsed_seconds / _WEEK.total_seconds()) + 1


def _explode_later_editions(df: DataFrame, last_edition: int) -> DataFrame:
    return df.withColumn("edition", explode(sequence("edition", lit(last_edition))))


def _places_by_edition(versions: DataFrame, last_edition: int) -> DataFrame:
    """Return the places in each edition, breaking node version ties by earliest edition."""
    place = when(~is_deleted() & is_registrable(), struct(*place_columns())).alias(
        "place"
    )
    state = struct("version", -col("edition"), place).alias("state")
    nodes = versions.filter("type = 'node'").select("id", "edition", state)
    place_ids = stage(nodes.filter("state.place IS NOT NULL").select("id").distinct())
    latest_state = F.max("state").alias("state")
    changes = (
        filter_by_keys(nodes, place_ids, ["id"])
        .groupBy("id", "edition")
        .agg(latest_state)
    )
    states = (
        _explode_later_editions(changes, last_edition)
        .groupBy("id", "edition")
        .agg(latest_state)
    )
    return states.filter("state.place IS NOT NULL").select(
        "id", "edition", "state.place.*"
    )


def _elevation_by_edition(
    samples: DataFrame, updates: DataFrame, last_edition: int
) -> DataFrame:
    """Compute mean elevation per cell and edition from per-position sum and count deltas.

    Samples are pre-aggregated by cell during the scan. Only those that the staged `updates` may
    replace are shuffled, by position, which avoids skew from densely surveyed cells.
    """
    sum_and_count = F.sum("elevation").alias("metres"), count("*").alias("samples")
    candidate_samples = prefilter_by_keys(samples, updates, POSITION)
    readings = candidate_samples.unionByName(updates, allowMissingColumns=True)
    position_window = Window.partitionBy(*POSITION).orderBy("edition")
    states = (
        readings.groupBy(*CELL, *POSITION, "surveyed_at", "update_id", "edition")
        .agg(*sum_and_count)
        .groupBy(*CELL, *POSITION, "edition")
        .agg(expr("max(struct(surveyed_at, update_id, metres, samples)) AS state"))
        .withColumn("state", F.max("state").over(position_window))
        .withColumn("before", lag("state").over(position_window))
    )
    delta_sql = (
        f"sum(state.{n} - coalesce(before.{n}, 0)) AS {n}"
        for n in ("metres", "samples")
    )
    deltas = (
        states.filter("edition > 0")
        .groupBy(*CELL, "edition")
        .agg(*map(expr, delta_sql))
    )
    deltas = deltas.unionByName(samples.groupBy(*CELL, "edition").agg(*sum_and_count))
    mean = expr("sum(metres) / sum(samples) AS elevation")
    return (
        _explode_later_editions(deltas, last_edition)
        .groupBy(*CELL, "edition")
        .agg(mean)
    )


def _register_by_edition(
    versions: DataFrame,
    samples: DataFrame,
    updates: DataFrame,
    last_edition: int,
    sea_level: int,
) -> DataFrame:
    """Build and stage the place register for each edition."""
    places = stage_table(
        STANDARD_GRID.assign(_places_by_edition(versions, last_edition))
    )
    cells = stage_table(places.select(*CELL).distinct())

    def prefilter_to_place_cells(readings: DataFrame) -> DataFrame:
        return prefilter_by_keys(
            STANDARD_GRID.assign(valid_samples(readings)), cells, CELL
        )

    updates = stage_table(prefilter_to_place_cells(updates).distinct())
    elevations = _elevation_by_edition(
        prefilter_to_place_cells(samples), updates, last_edition
    )
    register = join_summary(places, elevations, [*CELL, "edition"])
    register = stage_table(with_flood_flags(register.drop(*CELL), sea_level))
    discard(places, cells, updates)
    return register


def _build_validity_periods(legs: DataFrame, releases: list[datetime]) -> DataFrame:
    """Return one validity period per order and run of consecutive editions (gaps and islands)."""
    order_key = ["id", "by_sea", "destination_id", "num_evacuees"]
    run_id = col("edition") - row_number().over(
        Window.partitionBy(*order_key).orderBy("edition")
    )
    release_times = array(lit(None).cast("timestamp"), *map(lit, releases))
    return (
        legs.withColumn("run", run_id)
        .groupBy(*order_key, "run")
        .agg(
            get(release_times, F.min("edition")).alias("valid_from"),
            get(release_times, F.max("edition") + 1).alias("valid_to"),
        )
        .select(
            "id", "by_sea", "valid_from", "valid_to", "destination_id", "num_evacuees"
        )
    )


def evacuation_order_history(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    only_release: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a plan for each week with feed data and build the order history (SCD Type 2).

    Each release includes only data published before its cutoff, Monday at 00:00 UTC. Its plan is
    written to `plans/<date>.orc`, and the baseline without feeds to `plans/base.orc`. Set
    `only_release` to a release date to overwrite only that plan. Open-ended validity periods
    have a null `valid_from` or `valid_to`.
    """
    edits = read_table(spark, data_dir, "map_edits")
    updates = read_table(spark, data_dir, "elevation_updates")
    publish_times = edits.select("published_at").union(updates.select("published_at"))
    weeks = sorted(publish_times.agg(collect_set(_release_week())).first()[0])
    releases = [_EPOCH_MONDAY + week * _WEEK for week in weeks]
    release_names = ["base", *(release.date().isoformat() for release in releases)]
    if only_release not in (None, *release_names):
        raise ValueError(f"There is no release {only_release}.")

    def with_editions(table: str, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
        edition = array_position(
            lit(weeks).cast("array<bigint>"), _release_week()
        ).cast("int")
        base = read_table(spark, data_dir, table).withColumn("edition", lit(0))
        return base, feed.withColumn("edition", edition)

    elements, edits = with_editions("map_elements", edits)
    samples, updates = with_editions("elevation_samples", updates)
    versions = elements.unionByName(edits, allowMissingColumns=True)
    with limit_partition_size(
        spark, sum(df.count() for df in (versions, samples, updates))
    ):
        register = _register_by_edition(
            versions, samples, updates, len(weeks), sea_level
        )

    # Allow for join fan-out: each search pairs a place with a few dozen candidates.
    estimated_rows = register.agg(
        count("*") + MAX_FAN_OUT * count_if("unsafe")
    ).first()[0]
    with limit_partition_size(spark, estimated_rows):
        legs = with_destination(
            route_evacuees(register, scenario="edition"), register, "edition"
        )
        columns = [
            "id",
            "by_sea",
            "place",
            "num_evacuees",
            "destination_id",
            "destination",
        ]
        plans = legs.withColumnRenamed("name", "place").select(*columns, "edition")
        plans = stage_table(plans, folders=["edition"])
        discard(register)

        base_dir = work_folder(spark, output_dir)
        for edition, name in enumerate(release_names):
            if only_release in (None, name):
                plan = plans.filter(col("edition") == edition).select(*columns)
                overwrite_dataset(plan, path := f"{base_dir}/plans/{name}.orc", "orc")
                log.info("Wrote %s", path)
        history = _build_validity_periods(plans, releases)
        if only_release:
            return history
        return overwrite_dataset(history, f"{base_dir}/order_history.parquet")
