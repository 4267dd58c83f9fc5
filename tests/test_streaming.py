"""Tests that streams handle late and duplicate rows, and crashes between write and commit."""

from functools import partial

import pytest

from ebbroute.maps.places import read_register
from ebbroute.plans.corrected import safe_cities
from ebbroute.sources.inputs import read_table
from ebbroute.sources.keyed_table import KeyedTable
from ebbroute.streaming.edits import (
    follow_jumps,
    follow_places,
    place_table,
    read_jumps,
)
from ebbroute.streaming.evacuees import EvacueeTotals, follow_alerts, read_alerts
from ebbroute.streaming.feeds import read_feed, replay
from ebbroute.streaming.heights import (
    cell_table,
    dry_places,
    follow_cells,
    follow_warnings,
    warning_table,
)
from ebbroute.terrain.grid import stage_grid
from ebbroute.workspace import stage
from tests.comparing import assert_same_rows
from tests.worlds import (
    timestamp_at_hour,
    make_node,
    make_elevation_update,
    sample,
    write_rows,
    write_dataset,
)

HILL = (1.5, 1.5)
MARSH = (2.5, 1.5)
DELTA = (4.5, 1.5)


def make_town(node_id, version, population, coords=MARSH, visible=True):
    return make_node(
        node_id, *coords, version, visible, place="town", population=str(population)
    )


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    city = make_node(1, *HILL, place="city", population="900")
    return write_dataset(
        tmp_path_factory.mktemp("world"),
        map_elements=[city, make_town(2, 3, 50), make_town(3, 1, 8)],
        elevation_samples=[sample(*HILL, 40), sample(*MARSH, 2), sample(*DELTA, 1)],
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a query on one batch. `simulate_crash` deletes the commit so a restart reprocesses it."""

    def run_batch(start_query, feed, rows, simulate_crash=False):
        batch_id = len(list(tmp_path.glob("inbox/*")))
        write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", feed, rows)
        start_query(
            read_feed(spark, f"{tmp_path}/inbox", feed), str(tmp_path)
        ).awaitTermination()
        if simulate_crash:
            for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
                (tmp_path / "progress" / "commits" / commit_file).unlink()

    return run_batch


def test_cell_aggregates_count_each_reading_exactly_once(spark, tmp_path, deliver):
    reading = make_elevation_update(1, *HILL, 10, at=900)
    deliver(
        follow_cells,
        "elevation_updates",
        [reading, make_elevation_update(2, *HILL, -9999)],
        simulate_crash=True,
    )
    deliver(
        follow_cells,
        "elevation_updates",
        [reading, make_elevation_update(3, *HILL, 20, at=1)],
    )
    cells = cell_table(spark, str(tmp_path)).read()
    assert_same_rows(cells, [(384, 384, 2, 15.0, timestamp_at_hour(900), False)])


def test_stream_writes_one_file_per_shard_regardless_of_task_count(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "snapshot_every", 1)
    cells = [(256 * square + row, 384) for square in range(3) for row in range(40)]
    for batch_id in range(2):
        readings = [
            make_elevation_update(
                2 * row + batch_id, row / 256, 1.5, 20 * batch_id, at=0
            )
            for row, _ in cells
        ]
        deliver(follow_cells, "elevation_updates", readings)
        shards = tmp_path.glob(f"cells/commit-*{batch_id}/shard=*")
        assert [len(list(shard.glob("*.parquet"))) for shard in shards] == [1, 1, 1]
    expected = [(*cell, 2, 10.0, timestamp_at_hour(0), True) for cell in cells]
    assert_same_rows(cell_table(spark, str(tmp_path)).read(), expected)


def test_late_reading_retracts_warning(spark, world, tmp_path, deliver, configured):
    start_query = partial(
        follow_warnings, watched=dry_places(read_register(spark, world))
    )
    table = warning_table(spark, str(tmp_path))
    with configured({"spark.sql.session.timeZone": "Pacific/Auckland"}):
        low_readings = [
            make_elevation_update(1, *HILL, 10, at=23),
            make_elevation_update(2, *HILL, 12, at=24),
        ]
        deliver(start_query, "elevation_updates", low_readings, simulate_crash=True)
        assert table.read().count() == 2
        deliver(
            start_query,
            "elevation_updates",
            [make_elevation_update(3, *HILL, 16, at=0)],
        )
    assert_same_rows(table.read(), [(1, timestamp_at_hour(24), True, 40.0, 1, 12.0)])


def test_late_version_does_not_restore_deleted_place(spark, tmp_path, deliver):
    deliver(follow_places, "map_edits", [make_town(1, 1, 10), make_town(2, 1, 20)])
    deliver(
        follow_places,
        "map_edits",
        [make_town(1, 3, 10, visible=False)],
        simulate_crash=True,
    )
    deliver(follow_places, "map_edits", [make_town(1, 2, 11), make_town(2, 2, 21)])
    assert_same_rows(
        place_table(spark, str(tmp_path)).read().select("id", "population"), [(2, 21)]
    )


def test_population_jump_is_detected_once_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    first_batch = [make_town(1, 2, 50), make_town(1, 3, 10), make_town(1, 5, 900)]
    deliver(follow_jumps, "map_edits", first_batch, simulate_crash=True)
    deliver(
        follow_jumps,
        "map_edits",
        [make_town(1, 1, 10), make_town(1, 2, 50), make_town(1, 6, 181)],
    )
    jumps = read_jumps(spark, str(tmp_path)).select(
        "version", "old_population", "new_population"
    )
    assert_same_rows(jumps, [(2, 10, 50), (3, 50, 10)])


def test_population_jump_query_scans_source_once(spark, tmp_path, capsys):
    write_rows(
        tmp_path / "inbox" / "0.parquet",
        "map_edits",
        [make_town(1, 1, 10), make_town(1, 2, 50)],
    )
    query = follow_jumps(
        read_feed(spark, f"{tmp_path}/inbox", "map_edits"), str(tmp_path)
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
    query.explain()
    assert (
        sum("regexp_replace" in line for line in capsys.readouterr().out.splitlines())
        == 1
    )


def test_population_jumps_ignore_null_keys_and_invalid_populations(
    spark, tmp_path, deliver
):
    invalid_populations = [
        make_town(2, 2, "1,200"),
        make_town(3, 2, 0),
        make_town(4, 2, -5),
        make_town(1, 2, "unknown"),
    ]
    non_places = [
        make_town(5, 2, 90, visible=False),
        make_town(6, 2, 90) | {"type": "way"},
    ]
    with_nulls = [
        make_town(7, 2, 90) | {column: None}
        for column in ("id", "type", "version", "tags")
    ]
    max_version_edit = make_town(1, 1, 1) | {"version": 2**63 - 1}
    initial_edits = [make_town(node_id, 1, 10) for node_id in (None, *range(1, 8))]
    jump_edit = make_town(1, 2, " 50.9 ") | {"visible": None, "uid": 3}
    deliver(
        follow_jumps,
        "map_edits",
        [
            *invalid_populations,
            *non_places,
            *with_nulls,
            max_version_edit,
            *initial_edits,
            *initial_edits,
        ],
    )
    deliver(follow_jumps, "map_edits", [])
    deliver(
        follow_jumps,
        "map_edits",
        [jump_edit, jump_edit, make_town(1, 3, 2**31 - 1), *initial_edits],
    )
    expected = [
        (1, 2, 10, 50, timestamp_at_hour(2), 3),
        (1, 3, 50, 2**31 - 1, timestamp_at_hour(3), None),
    ]
    assert_same_rows(read_jumps(spark, str(tmp_path)), expected)


def test_alerts_are_emitted_once_and_exclude_origin_as_destination(
    spark, world, tmp_path, deliver
):
    cities = stage(safe_cities(read_register(spark, world)))
    start_query = partial(follow_alerts, grid=stage_grid(spark, world), cities=cities)
    deliver(
        start_query,
        "map_edits",
        [make_town(5, 1, 10), make_town(6, 1, 10, HILL)],
        simulate_crash=True,
    )
    deliver(start_query, "map_edits", [make_town(5, 1, 10), make_town(1, 2, 900)])
    alerts = read_alerts(spark, str(tmp_path)).select(
        "id", "destination_id", "distance"
    )
    assert_same_rows(alerts, [(5, 1, 1.0), (1, None, None)])


def test_evacuee_totals_reflect_moves_and_deletions(spark, world, tmp_path, deliver):
    evacuees = EvacueeTotals(str(tmp_path), stage_grid(spark, world))
    evacuees.start_from(read_table(spark, world, "map_elements"))
    assert_same_rows(evacuees.totals.read(), [(2, 1, 2, 58)])
    deliver(
        evacuees.follow,
        "map_edits",
        [make_town(2, 3, 999), make_town(3, 2, 9, DELTA)],
        simulate_crash=True,
    )
    assert_same_rows(evacuees.totals.read(), [(2, 1, 1, 50), (4, 1, 1, 9)])
    deliver(
        evacuees.follow,
        "map_edits",
        [make_town(2, 5, 50, visible=False), make_town(3, 1, 7)],
    )
    assert_same_rows(evacuees.totals.read(), [(4, 1, 1, 9)])


def test_batch_reads_only_affected_shards(spark, tmp_path, deliver):
    data_dir = write_dataset(
        tmp_path / "in",
        map_elements=[make_town(2, 1, 50), make_town(2**30, 1, 8, DELTA)],
        elevation_samples=[sample(*MARSH, 2), sample(*DELTA, 1)],
    )
    evacuees = EvacueeTotals(str(tmp_path), stage_grid(spark, data_dir))
    evacuees.start_from(read_table(spark, data_dir, "map_elements"))
    for shard_glob in ("grid/*/shard=4001", "nodes/*/shard=256"):
        # Add a corrupt file so that the batch fails unless this shard is pruned.
        (next(tmp_path.glob(shard_glob)) / "damaged.parquet").write_bytes(
            b"not Parquet"
        )
    deliver(evacuees.follow, "map_edits", [make_town(2, 2, 60)])
    assert_same_rows(evacuees.totals.read(), [(2, 1, 1, 60), (4, 1, 1, 8)])


def test_backfill_rerun_preserves_input_files_and_state_partitions(spark, tmp_path):
    readings = [make_elevation_update(i, *HILL, 10, at=i) for i in range(6)]
    data_dir = write_dataset(tmp_path / "in", elevation_updates=readings)
    file_listings = []
    for _ in range(2):
        replay(spark, data_dir, "elevation_updates", str(tmp_path), follow_cells)
        file_listings.append(sorted(tmp_path.glob("inbox/*/*")))
    assert file_listings[0] == file_listings[1] != []
    assert_same_rows(
        cell_table(spark, str(tmp_path)).read(),
        [(384, 384, 6, 10.0, timestamp_at_hour(5), True)],
    )
    partitions = list(tmp_path.glob("progress/state/0/[0-9]*"))
    assert len(partitions) == int(spark.conf.get("spark.sql.shuffle.partitions"))
