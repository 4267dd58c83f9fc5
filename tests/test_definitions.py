"""Check that each job with a SQL definition returns the same rows as that query."""

import pytest

from ebbroute.catalog import JOBS
from ebbroute.definitions import build_sql_query, find_sql_files
from ebbroute.maps.places import REGISTER_PATH_CONF, place_register
from ebbroute.sources.datasets import IncompleteDataset
from ebbroute.terrain.grid import GRID_PATH_CONF, terrain_grid
from tests.comparing import assert_matches_sql
from tests.worlds import generate_edge_case_dataset, write_dataset

SQL_DEFINED_JOBS = [name for name in JOBS if name in find_sql_files()]

# Together, these jobs cover every operator whose execution strategy depends on input size.
SIZE_DEPENDENT_JOBS = [
    "evacuation_batch_runs",
    "map_snapshot_merge",
    "missing_elevation_fill",
    "nearest_high_ground",
    "terrain_resurvey_merge",
    "unsafe_place_clusters",
]


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(spark, tables, name):
    assert_matches_sql(JOBS[name](spark, tables), build_sql_query(name), tables)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_definition_without_broadcasts(
    spark, odd_tables, in_small_blocks, name
):
    assert_matches_sql(JOBS[name](spark, odd_tables), build_sql_query(name), odd_tables)


def test_jobs_reuse_materialized_grid_and_register(
    spark, odd_tables, empty_tables, configured, tmp_path
):
    """Run each step without the source tables that an upstream step has already processed."""
    map_only_dir = write_dataset(
        tmp_path / "map",
        map_elements=generate_edge_case_dataset(seed=1)["map_elements"],
    )
    terrain_grid(spark, odd_tables, output_dir=str(tmp_path))
    with configured({GRID_PATH_CONF: f"{tmp_path}/terrain_grid.parquet"}):
        place_register(spark, map_only_dir, sea_level=150, output_dir=str(tmp_path))
        for name in ("flooded_roads", "nearest_high_ground"):
            assert_matches_sql(
                JOBS[name](spark, map_only_dir), build_sql_query(name), odd_tables
            )
    with configured({REGISTER_PATH_CONF: f"{tmp_path}/place_register.parquet"}):
        for name in ("harbour_loads", "flood_exposure_rollup", "duplicate_place_pairs"):
            assert_matches_sql(
                JOBS[name](spark, empty_tables), build_sql_query(name), odd_tables
            )


def test_incomplete_materialized_grid_is_rejected(
    spark, odd_tables, configured, tmp_path
):
    with configured({GRID_PATH_CONF: str(tmp_path)}), pytest.raises(IncompleteDataset):
        place_register(spark, odd_tables)
