"""Command-line entry points for the seven-argument evacuation job and for running jobs by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from ebbroute.catalog import JOBS
from ebbroute.functions.cells import HexGrid, SquareGrid
from ebbroute.functions.geodesic import GeodesicGrid
from ebbroute.functions.geometry import BoundingBox
from ebbroute.plans.job import EvacuationRun, JobSettings
from ebbroute.plans.requests import BadRequest, RunRequest
from ebbroute.session import build_session
from ebbroute.sources.datasets import overwrite_dataset
from ebbroute.sources.inputs import table_path

GRIDS = {"square": SquareGrid(), "hex": HexGrid(), "geodesic": GeodesicGrid()}

RUN_ARGUMENTS = {
    "sea_level": "rise of the sea in whole metres; may be negative",
    "dataset": "the map extract, read from INPUT_ROOT/<dataset>.orc",
    "lat_min": "southern bound of the elevation samples to use",
    "lat_max": "northern bound",
    "lon_min": "western bound",
    "lon_max": "eastern bound",
    "output_name": "start of the names of the two datasets written to OUTPUT_ROOT",
}

# NUL is a safe sentinel because command-line arguments cannot contain it.
_VALUE_SENTINEL = "\0"


def _escape_negative_arg(word: str) -> str:
    """Escape values such as -5m or -1e1 so that argparse does not treat them as options."""
    is_option = word == "-h" or word.startswith("--") and word[2:3].isalpha()
    return _VALUE_SENTINEL + word if word.startswith("-") and not is_option else word


def _configure_logging() -> None:
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logging.getLogger("ebbroute").setLevel(logging.INFO)


def evacuate(argv: Sequence[str] | None = None) -> int:
    """Plan an evacuation by the classic rules, and write the plan and its destinations as ORC."""
    parser = argparse.ArgumentParser(
        prog="ebbroute-evacuate", description=evacuate.__doc__
    )
    for name, help_text in RUN_ARGUMENTS.items():
        parser.add_argument(name, help=help_text)
    parser.add_argument(
        "--input-root", help="default: the setting spark.ebbroute.inputRoot"
    )
    parser.add_argument(
        "--output-root", help="default: the setting spark.ebbroute.outputRoot"
    )
    parser.add_argument(
        "--elevation", help="default: INPUT_ROOT/elevation_samples.parquet"
    )
    parser.add_argument(
        "--grid", choices=GRIDS, default="square", help="cells to average over"
    )
    args = parser.parse_args(
        map(_escape_negative_arg, sys.argv[1:] if argv is None else argv)
    )
    try:
        raw_values = [
            getattr(args, name).removeprefix(_VALUE_SENTINEL) for name in RUN_ARGUMENTS
        ]
        request = RunRequest.parse(raw_values)
    except BadRequest as error:
        print(error, file=sys.stderr)
        return 1

    _configure_logging()
    spark = build_session(f"ebbroute evacuation {request.output_name}")
    input_root = args.input_root or spark.conf.get("spark.ebbroute.inputRoot", None)
    output_root = args.output_root or spark.conf.get("spark.ebbroute.outputRoot", None)
    if not input_root or not output_root:
        parser.error(
            "an input root and an output root are needed, as options or as settings"
        )
    elevation_path = args.elevation or table_path(input_root, "elevation_samples")
    settings = JobSettings(input_root, elevation_path, output_root, GRIDS[args.grid])
    EvacuationRun(spark, request, settings).publish()
    return 0


def _parse_job_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    if name == "grid":
        return name, GRIDS[value]
    return name, BoundingBox(*json.loads(value)) if name == "box" else json.loads(value)


def run_named_job(argv: Sequence[str] | None = None) -> int:
    """Run one job on a folder of input tables, and write its result as Parquet."""
    job_help = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="ebbroute",
        description=run_named_job.__doc__,
        epilog="jobs:\n" + "\n".join(job_help),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "output_dir", help="folder for its datasets and results/<job>.parquet"
    )
    parser.add_argument(
        "options",
        nargs="*",
        type=_parse_job_option,
        metavar="name=value",
        help="keyword arguments of the job, such as sea_level=20, box=[50,54,3,8] or grid=geodesic",
    )
    args = parser.parse_args(argv)
    job, options = JOBS[args.job], dict(args.options)
    accepted = inspect.getfullargspec(job).kwonlyargs
    if unknown := sorted(options.keys() - accepted):
        parser.error(
            f"{args.job} does not take {', '.join(unknown)}; it takes {accepted}"
        )
    if "output_dir" in accepted:
        options["output_dir"] = args.output_dir

    _configure_logging()
    result = job(build_session(f"ebbroute {args.job}"), args.data_dir, **options)
    path = f"{args.output_dir}/results/{args.job}.parquet"
    print(f"Wrote {overwrite_dataset(result, path).count()} rows to {path}")
    return 0
