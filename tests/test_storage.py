"""Tests that job outputs are replaced in full, written idempotently, and readable as inputs."""

import os
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    isnull,
    lit,
    map_entries,
    struct,
    to_json,
)

from ebbroute.functions.geometry import LOWLANDS
from ebbroute.maps.changes import (
    map_snapshot_merge,
    map_table,
    merge_edits,
    store_extract,
)
from ebbroute.maps.elements import get_latest_versions
from ebbroute.maps.quality import ingest_report, place_quality_audit
from ebbroute.maps.regional import regional_map_extract, select_region
from ebbroute.plans.scenarios import destinations_by_sea_level
from ebbroute.sources.datasets import IncompleteDataset, read_dataset, overwrite_dataset
from ebbroute.sources.inputs import read_map_extract, read_table
from ebbroute.sources.keyed_table import KeyedTable
from ebbroute.terrain.grid import build_grid
from ebbroute.terrain.quality import elevation_tile_audit
from ebbroute.terrain.stores import (
    TerrainStore,
    elevation_box_extract,
    write_squares,
    read_squares,
    terrain_resurvey_merge,
)
from ebbroute.workspace import discard, shared_folder, stage_table, work_folder
from tests.comparing import assert_same_rows, as_tuples
from tests.worlds import (
    timestamp_at_hour,
    make_node,
    make_elevation_update,
    sample,
    make_way,
    write_dataset,
)


def normalize_map_elements(df):
    """Serialize map elements to JSON for comparison, sorting tags as their order is irrelevant."""
    sorted_tags_df = df.withColumn("tags", array_sort(map_entries("tags")))
    return sorted_tags_df.select(to_json(struct("*")))


def create_failing_df(spark):
    return spark.range(8, numPartitions=4).selectExpr(
        "id", "if(id = 7, raise_error('stopped'), 'partial') AS note"
    )


def test_scratch_data_is_written_to_shared_folder(spark):
    assert work_folder(spark) != work_folder(spark)
    assert all(
        shared_folder(spark) in file
        for file in stage_table(spark.range(3)).inputFiles()
    )


def test_discard_deletes_only_staged_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    staged_df = stage_table(spark.range(3))
    input_df = spark.read.parquet(f"{tmp_path}/given")
    files = [file.removeprefix("file:") for file in staged_df.inputFiles()]
    discard(staged_df, input_df, None)
    assert input_df.count() == 3 and not any(map(os.path.exists, files))


def test_read_after_failed_write_raises_incomplete_dataset(spark, tmp_path):
    path = f"{tmp_path}/plan.orc"
    schema = "id bigint, note string"
    overwrite_dataset(spark.createDataFrame([(1, "old")], schema), path, "orc")
    with pytest.raises(SparkRuntimeException):
        overwrite_dataset(create_failing_df(spark), path, "orc")
    with pytest.raises(IncompleteDataset):
        read_dataset(spark, path, schema, "orc")


@pytest.mark.parametrize("shard", ["0", "id"])
def test_keyed_table_applies_commits_across_snapshots_and_failures(
    spark, tmp_path, monkeypatch, shard
):
    monkeypatch.setattr(KeyedTable, "snapshot_every", 3)
    table = KeyedTable(spark, str(tmp_path), "id bigint, note string", ["id"], shard)
    assert table.read().isEmpty()
    commits = [
        {1: "a", 2: "b"},
        {2: "c", 3: "d"},
        {1: None, 3: "e"},
        {4: "f", 2: None},
        {1: "g"},
    ]
    states = [{}]
    for changes in commits:
        changes_df = spark.createDataFrame(list(changes.items()), table.schema)
        table.upsert(changes_df, delete_if=isnull("note"))
        states.append(
            {key: note for key, note in (states[-1] | changes).items() if note}
        )
    with pytest.raises(SparkRuntimeException):
        table.upsert(create_failing_df(spark))
    assert table.last_commit() == 4
    for commit, state in enumerate([*states[1:], states[-1]]):
        assert_same_rows(table.read(as_of=commit), state.items())


def test_snapshot_rewrites_only_changed_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "snapshot_every", 2)
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, note string", ["id"], "id DIV 10"
    )
    table.create_if_missing(spark.range(50).selectExpr("id", "'old' AS note"))
    for row_id in (11, 32):
        table.upsert(spark.createDataFrame([(row_id, "new")], table.schema))
    rewritten = sorted(path.name for path in tmp_path.glob("commit-*2/shard=*"))
    assert rewritten == ["shard=1", "shard=3"]
    assert_same_rows(table.read().groupBy("note").count(), [("old", 48), ("new", 2)])
    assert_same_rows(
        table.read(near=spark.range(40, 41)), [(n, "old") for n in range(40, 50)]
    )


def test_merge_compares_each_batch_with_previous_state(spark, tmp_path):
    def merge_batch(batch_id, elevation):
        data_dir = write_dataset(
            tmp_path / f"delivery-{batch_id}",
            elevation_samples=[sample(0.0, 0.0, 40)],
            elevation_updates=[
                make_elevation_update(batch_id, 0.0, 0.0, elevation, at=batch_id)
            ],
            map_edits=[make_node(1, 0.0, 0.0, version=batch_id)],
        )
        cells = terrain_resurvey_merge(spark, data_dir, output_dir=str(tmp_path))
        outcome = map_snapshot_merge(spark, data_dir, output_dir=str(tmp_path)).first()[
            "outcome"
        ]
        return (
            *as_tuples(cells.select("old_elevation", "new_elevation", "crossed")),
            outcome,
        )

    assert merge_batch(1, 5) == ((40, 5, True), "inserted")
    assert merge_batch(2, 30) == merge_batch(2, 30) == ((5, 30, True), "replaced")


def test_map_merge_is_idempotent_and_independent_of_batching(
    spark, odd_tables, tmp_path
):
    first_run = as_tuples(
        map_snapshot_merge(spark, odd_tables, output_dir=str(tmp_path))
    )
    assert_same_rows(
        map_snapshot_merge(spark, odd_tables, output_dir=str(tmp_path)), first_run
    )

    table = map_table(spark, f"{tmp_path}/batched")
    edits = read_table(spark, odd_tables, "map_edits")
    table.create_if_missing(
        get_latest_versions(read_table(spark, odd_tables, "map_elements"))
    )
    for batch_filter in ("version > 4", "version < 3", "version BETWEEN 2 AND 5"):
        merge_edits(table, edits.filter(batch_filter))
    assert_same_rows(
        normalize_map_elements(table.read()),
        normalize_map_elements(map_table(spark, f"{tmp_path}/map").read()),
    )


def test_single_version_elements_are_shuffled_once(
    spark, configured, stages_of, tmp_path
):
    # Use incompressible random names so that each shuffle shows up in the shuffle write bytes.
    names = [random.Random(seed).randbytes(500).hex() for seed in range(2000)]
    elements = [
        make_node(node_id, 0.0, 0.0, name=name) for node_id, name in enumerate(names)
    ]
    edits = [make_node(node_id, 0.0, 0.0, version=2) for node_id in range(1990, 2010)]
    data_dir = write_dataset(
        tmp_path, map_elements=elements + elements[:1] * 500, map_edits=edits
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        merged, stages = stages_of(
            lambda: as_tuples(map_snapshot_merge(spark, data_dir))
        )
    outcomes = ["kept"] * 1990 + ["replaced"] * 10 + ["inserted"] * 10
    assert [row[-1] for row in sorted(merged)] == outcomes
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.5 * sum(
        map(len, names)
    )


def test_duplicate_key_detection_uses_all_shuffle_partitions(
    spark, stages_of, tmp_path
):
    nodes = [make_node(i % 97, 0.0, 0.0) for i in range(100)]
    elements = read_table(
        spark, write_dataset(tmp_path, map_elements=nodes), "map_elements"
    )
    _, stages = stages_of(
        lambda: store_extract(map_table(spark, f"{tmp_path}/map"), elements)
    )
    task_counts = [stage.numTasks() for stage in stages if stage.outputRecords() == 3]
    assert task_counts == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


@pytest.mark.parametrize("snapshot_every", [2, 16])
def test_merge_outcomes_for_duplicate_rows_and_null_fields(
    spark, tmp_path, monkeypatch, snapshot_every
):
    def make_row(element_id, version, element_type="node"):
        return {"id": element_id, "type": element_type, "version": version}

    def merge_batch(batch_name, *edits):
        data_dir = write_dataset(
            tmp_path / batch_name, map_elements=extract, map_edits=list(edits)
        )
        merged = map_snapshot_merge(spark, data_dir, output_dir=str(tmp_path))
        return merged.filter("name IS NULL AND NOT deleted")[
            "type", "id", "version", "outcome"
        ]

    monkeypatch.setattr(KeyedTable, "snapshot_every", snapshot_every)
    extract = [
        *(
            make_row(1, 1),
            make_row(1, 2),
            make_row(1, 2),
            make_row(1, 1, "way"),
            make_row(2**30, 1),
        ),
        *(
            make_row(2, None),
            make_row(3, None),
            make_row(None, 1),
            make_row(None, 2),
            make_row(4, 1, None),
        ),
    ]
    # Rows with a null id belong to no shard, so they are not read back.
    unchanged = [
        *(("way", 1, 1, "kept"), ("node", 2**30, 1, "kept")),
        *(("node", 2, None, "inserted"), (None, 4, 1, "inserted")),
    ]
    assert_same_rows(
        merge_batch("first", make_row(1, 2), make_row(3, 1), make_row(4, 2, None)),
        [
            *unchanged,
            ("node", 1, 2, "kept"),
            ("node", 3, 1, "inserted"),
            (None, 4, 2, "inserted"),
        ],
    )
    assert_same_rows(
        merge_batch("second", make_row(1, 3), make_row(1, 3), make_row(4, 3, None)),
        [
            *unchanged,
            ("node", 1, 3, "replaced"),
            ("node", 3, 1, "kept"),
            (None, 4, 3, "inserted"),
        ],
    )


def test_terrain_merge_is_idempotent_and_handles_late_updates(
    spark, odd_tables, tmp_path
):
    first_run = as_tuples(
        terrain_resurvey_merge(spark, odd_tables, output_dir=str(tmp_path))
    )
    assert_same_rows(
        terrain_resurvey_merge(spark, odd_tables, output_dir=str(tmp_path)), first_run
    )

    store = TerrainStore(spark, f"{tmp_path}/batched")
    updates = read_table(spark, odd_tables, "elevation_updates")
    store.create_if_missing(read_table(spark, odd_tables, "elevation_samples"))
    for batch_filter in ("update_id >= 150", "update_id < 250"):
        store.apply(updates.filter(batch_filter))
    single_batch_store = TerrainStore(spark, f"{tmp_path}/terrain")
    assert_same_rows(store.samples.read(), single_batch_store.samples.read())
    assert_same_rows(store.grid.read(), build_grid(single_batch_store.samples.read()))


def test_resurvey_does_not_shuffle_samples_of_skewed_cell(
    spark, crowded_tables, largest_shuffle, tmp_path
):
    store = TerrainStore(spark, f"{tmp_path}/terrain")
    store.create_if_missing(read_table(spark, crowded_tables, "elevation_samples"))
    updates = read_table(spark, crowded_tables, "elevation_updates")
    result, max_shuffle_rows = largest_shuffle(
        lambda: as_tuples(store.apply(updates)["samples", "elevation"])
    )
    assert_same_rows(result, [(4000, (3999 * 13 - 500) / 4000), *[(1, -500.0)] * 39])
    assert max_shuffle_rows < 400


def test_square_partitions_are_overwritten_and_read_independently(
    spark, small_tables, tmp_path
):
    samples = read_table(spark, small_tables, "elevation_samples")
    store_dir = str(tmp_path)
    write_squares(samples, store_dir)
    write_squares(
        samples.filter("lat < -15 AND lon > 0").withColumn("elevation", lit(-77)),
        store_dir,
    )
    assert read_squares(spark, store_dir).count() == samples.count()
    reloaded = read_squares(spark, store_dir).filter("square_lon = 179")
    assert_same_rows(reloaded.select("elevation").distinct(), [(-77,)])

    # Add a corrupt file so that the read fails unless this partition is pruned.
    (tmp_path / "square_lat=0" / "square_lon=0" / "damaged.parquet").write_bytes(
        b"not Parquet"
    )
    regional = read_squares(spark, store_dir, LOWLANDS).select(
        "lat", "lon", "elevation"
    )
    assert_same_rows(regional, elevation_box_extract(spark, small_tables))


def test_rerunning_one_sea_level_overwrites_only_its_partition(
    spark, small_tables, empty_tables, tmp_path
):
    first_run = as_tuples(
        destinations_by_sea_level(spark, small_tables, output_dir=str(tmp_path))
    )
    destinations_by_sea_level(
        spark, empty_tables, sea_levels=[100], output_dir=str(tmp_path)
    )
    stored = spark.read.orc(f"{tmp_path}/destinations_by_sea_level.orc")
    assert_same_rows(stored, [(*row[1:], row[0]) for row in first_run if row[0] != 100])


def test_regional_extract_preserves_rows_and_is_idempotent(spark, odd_tables, tmp_path):
    selected = regional_map_extract(spark, odd_tables, output_dir=str(tmp_path))
    region = read_map_extract(spark, f"{tmp_path}/region.orc")
    assert region.count() == selected.count()
    all_elements = read_table(spark, odd_tables, "map_elements")
    assert (
        normalize_map_elements(region)
        .subtract(normalize_map_elements(all_elements))
        .isEmpty()
    )
    assert_same_rows(select_region(region, LOWLANDS), selected)


def test_audits_separate_clean_and_quarantined_rows(spark, odd_tables, tmp_path):
    issues = place_quality_audit(spark, odd_tables, output_dir=str(tmp_path))
    tiles = elevation_tile_audit(spark, odd_tables, output_dir=str(tmp_path))
    folders = sorted(os.listdir(tmp_path))
    clean, quarantined_places, quarantined_samples = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in folders
    )
    assert_same_rows(
        quarantined_places.select("type", "id"), issues.select("type", "id").distinct()
    )
    assert (
        clean.count()
        == clean.join(quarantined_places, ["type", "id"], "left_anti").count()
        > 0
    )
    null_count, invalid_count = tiles.agg(
        F.sum("null_rows"), F.sum("invalid_rows")
    ).first()
    reason_counts = [("null_elevation", null_count), ("out_of_range", invalid_count)]
    assert_same_rows(quarantined_samples.groupBy("reason").count(), reason_counts)


def test_ingest_report_reads_decimal_coordinates_and_skips_corrupt_files(
    spark, tmp_path
):
    rows = [
        make_node(1, 1.5, 2.5, name="A"),
        make_node(1, None, None, 2, False),
        make_way(1, [1, 2, None]),
    ]
    elements = read_table(
        spark, write_dataset(tmp_path, map_elements=rows), "map_elements"
    )
    decimal_cols = {axis: col(axis).cast("decimal(10,7)") for axis in ("lat", "lon")}
    elements.withColumns(decimal_cols).write.orc(f"{tmp_path}/map.orc")
    # Simulate a corrupt input file.
    (tmp_path / "map.orc" / "damaged.orc").write_bytes(b"not ORC")
    assert_same_rows(
        ingest_report(spark, f"{tmp_path}/map.orc"),
        [
            ("node", 2, 1, 1, 1, 0, 0, 1, timestamp_at_hour(2)),
            ("way", 1, 1, 0, 0, 3, 0, 0, timestamp_at_hour(1)),
        ],
    )
