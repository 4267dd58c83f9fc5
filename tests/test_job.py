"""Test the evacuation job end to end on a dataset small enough to verify by hand."""

import os
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull

from ebbroute.cli import evacuate, run_named_job
from ebbroute.functions.cells import HexGrid
from ebbroute.functions.geodesic import GeodesicGrid
from ebbroute.plans.batch import evacuation_batch_runs, run_requests
from ebbroute.plans.corrected import (
    destination_population_corrected,
    evacuation_plan_corrected,
)
from ebbroute.plans.job import (
    EvacuationRun,
    JobSettings,
    evacuation_plan,
    run_job,
    settings_for_tables,
)
from ebbroute.plans.requests import BadRequest, RunRequest, validate_requests
from ebbroute.sources.inputs import read_table, table_path
from tests.comparing import assert_same_rows, as_tuples
from tests.worlds import make_node, request, sample, write_dataset

PLACES_AND_ELEVATIONS = [
    (make_node(1, 52.0, 4.0, name="Alpha", place="city", population="1000"), [19, 22]),
    (make_node(2, 52.0, 5.0, name="Beta", place="city", population="500"), [30]),
    (make_node(3, 52.0, 4.125, name="Vee", place="village", population="100"), [5]),
    (make_node(4, 52.0, 4.875, name="Tee", place="town", population="7"), [3]),
    (make_node(5, 52.0, 4.5, name="Mid", place="village", population="10"), [2]),
    (make_node(6, 52.0, 4.25, name="Port", harbour="yes"), []),
    (make_node(7, 53.0, 4.0, name="Vee", place="village", population="50"), [5]),
    (
        make_node(
            8, 50.0, 9.0, name="Low", place="city", population="abc", harbour="no"
        ),
        [1],
    ),
    (make_node(9, 52.0, 4.5, name="Uncounted", place="hamlet"), []),
    (make_node(10, None, None, name="Unplaced", place="town", population="5"), []),
    (make_node(11, 60.0, 4.0, name="Far", place="town", population="9"), []),
    (make_node(12, 52.0, 4.75, place="hamlet", population="40"), [8]),
    (make_node(13, 52.0, 4.375, place="hamlet", population="20"), [4]),
    (make_node(14, 52.0, 4.5, name="Suburb", place="suburb", population="5"), []),
    (make_node(15, 51.0, 4.0, name="Edge", place="town", population="30"), [12]),
]
JOB_ARGS = ["12", "map_elements", "49", "54", "3", "10", "out"]
EXPECTED_PLAN = [
    *(
        ("Edge", None, "Alpha"),
        ("Vee", None, "Alpha"),
        ("Tee", None, "Beta"),
        (None, None, "Beta"),
    ),
    *(
        ("Mid", 7, "Alpha"),
        ("Mid", 7, "Beta"),
        ("Mid", 2, "Waterworld"),
        ("Mid", 2, "Waterworld"),
    ),
]
EXPECTED_DESTINATIONS = [("Alpha", 1000, 7), ("Beta", 500, 7), ("Waterworld", 0, 4)]


def write_job_inputs(base_dir, without=(), **other_tables):
    rows = [row for row in PLACES_AND_ELEVATIONS if row[0]["id"] not in without]
    samples = [
        sample(p["lat"], p["lon"], height) for p, heights in rows for height in heights
    ]
    elements = [place for place, _ in rows]
    return write_dataset(
        base_dir / "in",
        map_elements=elements,
        elevation_samples=samples,
        **other_tables,
    )


@pytest.fixture
def settings(spark, tmp_path):
    return settings_for_tables(
        spark, write_job_inputs(tmp_path), f"{tmp_path}/published"
    )


def assert_job_outputs(
    spark, root, name="out", plan=EXPECTED_PLAN, destinations=EXPECTED_DESTINATIONS
):
    assert_same_rows(spark.read.orc(f"{root}/{name}_excellent1.orc"), plan)
    assert_same_rows(spark.read.orc(f"{root}/{name}_excellent2.orc"), destinations)


def test_cli_logs_total_evacuees_and_writes_both_datasets(
    spark, settings, configured, caplog
):
    options = [
        "--input-root",
        settings.input_root,
        "--elevation",
        settings.elevation_path,
    ]
    with configured({"spark.ebbroute.outputRoot": settings.output_root}):
        assert evacuate([*JOB_ARGS[:2], "-1e1", *JOB_ARGS[3:], *options]) == 0
    assert (
        "Wrote out_excellent1.orc" in caplog.text
        and "Wrote out_excellent2.orc" in caplog.text
    )
    assert (
        "Sea level rise: 12 m" in caplog.text
        and "People who must move: 257" in caplog.text
    )
    assert_job_outputs(spark, settings.output_root)


def test_script_rejects_non_integer_sea_level_before_writing(tmp_path):
    script = Path(__file__).parent.parent / "evacuate.py"
    options = ["--input-root", tmp_path, "--output-root", tmp_path]
    command = [sys.executable, script, "12.5", *JOB_ARGS[1:], *options]
    result = subprocess.run(command, capture_output=True)
    assert result.returncode == 1 and b"must be an integer" in result.stderr
    assert not os.listdir(tmp_path)


@pytest.mark.parametrize("sea_level", ["-5m", "-1e1", "-x", "--5"])
def test_invalid_option_like_sea_level_exits_with_status_1(sea_level, capsys):
    assert evacuate([sea_level, *JOB_ARGS[1:]]) == 1
    assert f"must be an integer, not {sea_level!r}" in capsys.readouterr().err


def test_run_named_job_applies_known_options_and_rejects_unknown(spark, tmp_path):
    data_dir = write_job_inputs(tmp_path)
    assert (
        run_named_job(["total_evacuees", data_dir, f"{tmp_path}/out", "sea_level=3"])
        == 0
    )
    actual = spark.read.parquet(f"{tmp_path}/out/results/total_evacuees.parquet")
    assert_same_rows(actual, [(2, 17)])
    with pytest.raises(SystemExit):
        run_named_job(["total_evacuees", data_dir, f"{tmp_path}/out", "tide=3"])


def test_cli_and_request_table_validation_agree(spark, tables):
    def is_valid(args):
        try:
            return RunRequest.parse(args).dataset == "map_elements"
        except BadRequest:
            return False

    requests = read_table(spark, tables, "flood_runs").dropna()
    actual = validate_requests(requests, ["map_elements"]).select(
        "run_id", isnull("problem")
    )
    assert_same_rows(
        actual, [(row[0], is_valid(row[1:])) for row in as_tuples(requests)]
    )


def test_rerun_recovers_from_partial_write(spark, settings):
    run_job(spark, ["25", *JOB_ARGS[1:]], settings)
    EvacuationRun(spark, RunRequest.parse(JOB_ARGS), settings).write_plan()
    run_job(spark, JOB_ARGS, settings)
    assert_job_outputs(spark, settings.output_root)


def test_corrupt_files_in_either_input_are_skipped(spark, tmp_path):
    data_dir = write_job_inputs(tmp_path)
    read_table(spark, data_dir, "map_elements").write.orc(
        f"{tmp_path}/map_elements.orc"
    )
    read_table(spark, data_dir, "elevation_samples").write.parquet(
        f"{tmp_path}/heights"
    )
    # Simulate corrupt input files with invalid bytes.
    (tmp_path / "map_elements.orc" / "damaged.orc").write_bytes(b"ORC but not really")
    (tmp_path / "heights" / "damaged.parquet").write_bytes(b"PAR1 but not really")
    run_job(
        spark,
        JOB_ARGS,
        JobSettings(str(tmp_path), f"{tmp_path}/heights", str(tmp_path)),
    )
    assert_job_outputs(spark, tmp_path)


def test_planning_assumptions_are_configurable(spark, settings, tmp_path):
    custom_settings = JobSettings(
        settings.input_root,
        table_path(f"{tmp_path}/in", "elevation_samples"),
        settings.output_root,
        grid=HexGrid(),
        classes=["city", "village"],
        sea_share=0.5,
        sea_destination="Ark",
    )
    run_job(spark, JOB_ARGS, custom_settings)
    plan = [
        ("Vee", None, "Alpha"),
        *(("Mid", 5, dest) for dest in ("Alpha", "Beta", "Ark", "Ark")),
    ]
    destinations = [("Alpha", 1000, 5), ("Beta", 500, 5), ("Ark", 0, 10)]
    assert_job_outputs(spark, settings.output_root, "out", plan, destinations)


def test_batch_publishes_latest_valid_run_per_output_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ebbroute.plans.batch.RUNS_PER_WAVE", 2)
    runs = [
        request(1, "25", *JOB_ARGS[1:]),
        request(2, *JOB_ARGS),
        request(3, "high", *JOB_ARGS[1:]),
        request(4, "12", "map_elements", "54", "49", "3", "10", "reversed"),
        request(5, "12", "elsewhere", "49", "54", "3", "10", "rejected"),
    ]
    data_dir = write_job_inputs(tmp_path, flood_runs=runs)
    root = tmp_path / "published"
    results = evacuation_batch_runs(spark, data_dir, output_dir=str(root))
    assert_same_rows(
        results.filter("run_id IN (2, 3, 4)"),
        [
            (2, "done", 257, 8, 3),
            (3, "bad_sea_level", None, None, None),
            (4, "done", None, 0, 0),
        ],
    )
    assert_job_outputs(spark, root)
    assert_job_outputs(spark, root, "reversed", [], [])
    assert len(os.listdir(root)) == 4


def test_batch_supports_orc_extract_and_geodesic_grid(spark, settings, tmp_path):
    requests_dir = write_dataset(tmp_path / "runs", flood_runs=[request(1, *JOB_ARGS)])
    geodesic_settings = replace(settings, grid=GeodesicGrid())
    results = run_requests(
        read_table(spark, requests_dir, "flood_runs"), geodesic_settings
    )
    assert_same_rows(results, [(1, "done", 257, 8, 3)])
    assert_job_outputs(spark, settings.output_root)


def test_corrected_plan_counts_each_evacuee_once(spark, tmp_path):
    data_dir = write_job_inputs(tmp_path)
    land_legs = {
        3: (100, 1),
        4: (7, 2),
        5: (8, 1),
        7: (50, 1),
        8: (None, 2),
        12: (40, 2),
    }
    land_legs |= {13: (15, 1), 15: (30, 1)}
    assert_same_rows(
        evacuation_plan_corrected(spark, data_dir).select(
            "id", "num_evacuees", "destination_id"
        ),
        [
            *((place_id, *leg) for place_id, leg in land_legs.items()),
            (5, 2, None),
            (13, 5, None),
        ],
    )
    assert_same_rows(
        destination_population_corrected(spark, data_dir).select(
            "destination", "new_population"
        ),
        [("Alpha", 203), ("Beta", 47), ("Waterworld", 7)],
    )


@pytest.mark.parametrize(
    ("missing", "by_sea"), [((1, 2), 62), ((6, 8), None), ((1, 2, 6, 8), None)]
)
def test_only_corrected_plan_has_rows_without_cities_or_harbours(
    spark, tmp_path, missing, by_sea
):
    data_dir = write_job_inputs(tmp_path, without=missing)
    assert evacuation_plan(spark, data_dir).isEmpty()
    sums = ("sum(num_evacuees)", "sum(if(by_sea, num_evacuees, NULL))")
    assert_same_rows(
        evacuation_plan_corrected(spark, data_dir).selectExpr(*sums), [(257, by_sea)]
    )
