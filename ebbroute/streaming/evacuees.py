"""Streaming jobs that check map edits against a static terrain grid."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ebbroute.defaults import SEA_LEVEL
from ebbroute.functions.aggregates import total
from ebbroute.functions.cells import CELL, SQUARE, STANDARD_GRID, square_columns
from ebbroute.functions.tags import parse_population, tag, tag_is
from ebbroute.maps.elements import is_deleted
from ebbroute.maps.places import is_registrable, read_register
from ebbroute.operators.boxes import BoundingBoxTree
from ebbroute.operators.lookup import filter_by_keys
from ebbroute.operators.nearest import join_nearest
from ebbroute.operators.ordered import top_n_per_group
from ebbroute.plans.corrected import safe_cities
from ebbroute.sources.inputs import read_table
from ebbroute.sources.keyed_table import SHARD_BY_CELL, SHARD_BY_ID, KeyedTable
from ebbroute.streaming.feeds import replay, checkpointed_writer
from ebbroute.terrain.grid import read_grid, stage_grid, with_grid_elevation
from ebbroute.workspace import stage, work_folder

_ALERT_SCHEMA = (
    "id bigint, version bigint, name string, population int, elevation double, "
    "destination_id bigint, distance double"
)


def _may_be_unsafe() -> Column:
    """Return whether a node version is a place that must be evacuated if flooded."""
    return ~is_deleted() & is_registrable() & ~tag_is("harbour", "yes")


def read_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the alerts written by `follow_alerts` under `base_dir`."""
    return spark.read.schema(_ALERT_SCHEMA).parquet(f"{base_dir}/alerts").drop("batch")


def _get_or_create_grid_table(grid: DataFrame, base_dir: str) -> KeyedTable:
    """Return the stream's copy of the grid, sharded by square, creating it on first start."""
    schema = "cell_row bigint, cell_col bigint, elevation double"
    table = KeyedTable(
        grid.sparkSession, f"{base_dir}/grid", schema, CELL, SHARD_BY_CELL
    )
    table.create_if_missing(grid)
    return table


def _with_elevation(staged_points: DataFrame, grid: KeyedTable) -> DataFrame:
    """Add the `elevation` of each point's cell, reading only the shards that contain a point."""
    return with_grid_elevation(
        staged_points, grid.read(near=STANDARD_GRID.assign(staged_points))
    )


def _with_nearest_other_city(
    versions: DataFrame, cities: DataFrame, city_index: BoundingBoxTree
) -> DataFrame:
    """Add the nearest city, fetching two candidates so that a self-match can be excluded."""
    is_other_city = expr("destination_id != id")
    nearest = join_nearest(versions, cities, count=2, boxes=city_index).withColumns(
        {
            name: when(is_other_city, col(name))
            for name in ("destination_id", "distance")
        }
    )
    return top_n_per_group(
        nearest, ["id", "version"], [asc_nulls_last("distance"), "destination_id"], 1
    )


def follow_alerts(
    edits: DataFrame,
    base_dir: str,
    grid: DataFrame,
    cities: DataFrame,
    sea_level: int = SEA_LEVEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per unsafe settlement version, with the nearest other safe city.

    `grid` and `cities` are static and prepared once. Each micro-batch overwrites its own
    partition, so retrying it after a failure does not duplicate alerts.
    """
    terrain = _get_or_create_grid_table(grid, base_dir)
    city_index = BoundingBoxTree(cities, wanted=2)
    attributes = (
        tag("name").alias("name"),
        parse_population().alias("population"),
        "lat",
        "lon",
    )
    settlements = (
        edits.filter(expr("type = 'node'") & _may_be_unsafe())
        .select("id", "version", *attributes)
        .dropDuplicates(["id", "version"])
    )

    def write_alerts(versions: DataFrame, batch_id: int) -> None:
        unsafe = _with_elevation(stage(versions), terrain).filter(
            col("elevation") <= sea_level
        )
        alerts = _with_nearest_other_city(unsafe, cities, city_index)[
            StructType.fromDDL(_ALERT_SCHEMA).names
        ]
        alerts.write.mode("overwrite").parquet(f"{base_dir}/alerts/batch={batch_id}")

    return (
        checkpointed_writer(settlements, base_dir, interval)
        .foreachBatch(write_alerts)
        .start()
    )


def stream_evacuation_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the recorded edits, emitting an alert with a safe city for each unsafe version."""
    base_dir = f"{work_folder(spark, output_dir)}/alert_stream"
    grid = stage_grid(spark, data_dir)
    cities = stage(safe_cities(read_register(spark, data_dir, sea_level, grid)))
    start_query = partial(follow_alerts, grid=grid, cities=cities, sea_level=sea_level)
    replay(spark, data_dir, "map_edits", base_dir, start_query)
    return read_alerts(spark, base_dir)


class EvacueeTotals:
    """Incrementally maintained totals of unsafe places and evacuees per one-degree square.

    A second table stores each node's version and its contribution (`share`) to the totals. An edit
    retracts the old contribution and adds the new one, so unchanged places are never recomputed.
    Each micro-batch reads only the node and grid shards that its edits fall in.
    """

    def __init__(self, base_dir: str, grid: DataFrame, sea_level: int = SEA_LEVEL):
        spark = grid.sparkSession
        self.grid = _get_or_create_grid_table(grid, base_dir)
        self.sea_level = sea_level
        totals_schema = (
            "square_lat int, square_lon int, unsafe_places bigint, evacuees bigint"
        )
        self.totals = KeyedTable(spark, f"{base_dir}/totals", totals_schema, SQUARE)
        nodes_schema = f"id bigint, version bigint, share struct<{totals_schema}>"
        self.nodes = KeyedTable(
            spark, f"{base_dir}/nodes", nodes_schema, ["id"], SHARD_BY_ID
        )

    def start_from(self, elements: DataFrame) -> None:
        """Initialize both tables from a map extract if they do not exist."""
        if self.nodes.last_commit() is None:
            self.nodes.create_if_missing(self._shares(elements))
        self.totals.create_if_missing(self._add_up(self.nodes.read().select("share.*")))

    def follow(
        self, edits: DataFrame, base_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that applies a stream of edits, checkpointing under `base_dir`."""
        return (
            checkpointed_writer(edits, base_dir, interval)
            .foreachBatch(self.apply)
            .start()
        )

    def apply(self, edits: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch on top of the previous batch's commit, so retries are idempotent."""
        shares = stage(self._shares(edits))
        stored = self.nodes.read(as_of=batch_id, near=shares).toDF(
            "id", "old_version", "old_share"
        )
        joined = shares.join(filter_by_keys(stored, shares, ["id"]), "id", "left")
        updates = stage(joined.filter("old_version IS NULL OR version > old_version"))
        retractions = updates.select("old_share.*").selectExpr(
            *SQUARE, "-unsafe_places", "-evacuees"
        )
        old_totals = self.totals.read(as_of=batch_id)
        new_totals = self._add_up(
            old_totals.union(retractions).union(updates.select("share.*"))
        )
        self.nodes.upsert(updates, commit=batch_id + 1)
        self.totals.upsert(
            new_totals, commit=batch_id + 1, delete_if=expr("unsafe_places = 0")
        )

    def _shares(self, versions: DataFrame) -> DataFrame:
        """Return each node's latest version and contribution to the totals (null unless unsafe)."""
        attributes = {
            "lat": col("lat"),
            "lon": col("lon"),
            "population": parse_population(),
        }
        is_candidate = _may_be_unsafe()
        latest = stage(
            versions.filter("type = 'node'")
            .withColumns(
                {name: when(is_candidate, value) for name, value in attributes.items()}
            )
            .groupBy("id")
            .agg(
                *(
                    max_by(name, "version").alias(name)
                    for name in ("version", *attributes)
                )
            )
        )
        share = struct(
            *(value.alias(name) for name, value in square_columns().items()),
            expr("1L AS unsafe_places"),
            expr("coalesce(population, 0L) AS evacuees"),
        )
        places = _with_elevation(latest.filter("lat IS NOT NULL"), self.grid).select(
            "id",
            "version",
            when(col("elevation") <= self.sea_level, share).alias("share"),
        )
        other_nodes = latest.filter("lat IS NULL").select("id", "version")
        return places.unionByName(other_nodes, allowMissingColumns=True)

    @staticmethod
    def _add_up(shares: DataFrame) -> DataFrame:
        sums = [total(name).alias(name) for name in ("unsafe_places", "evacuees")]
        return shares.filter("square_lat IS NOT NULL").groupBy(*SQUARE).agg(*sums)


def stream_evacuee_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the recorded edits to incrementally update the evacuee totals per square."""
    base_dir = f"{work_folder(spark, output_dir)}/evacuee_stream"
    evacuees = EvacueeTotals(base_dir, read_grid(spark, data_dir), sea_level)
    evacuees.start_from(read_table(spark, data_dir, "map_elements"))
    replay(spark, data_dir, "map_edits", base_dir, evacuees.follow)
    return evacuees.totals.read()
