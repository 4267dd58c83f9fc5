"""Small input tables for tests. All names, tags and measurements are synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ebbroute.sources.inputs import table_path

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_POSITION_FIELDS = {"lat": pa.float64(), "lon": pa.float64()}
_ELEMENT_FIELDS = {
    "id": _LONG,
    "type": _TEXT,
    "tags": pa.map_(_TEXT, _TEXT),
    **_POSITION_FIELDS,
    "nds": pa.list_(pa.struct({"ref": _LONG})),
    "members": pa.list_(pa.struct({"type": _TEXT, "ref": _LONG, "role": _TEXT})),
    "changeset": _LONG,
    "timestamp": _TIME,
    "uid": _LONG,
    "user": _TEXT,
    "version": _LONG,
    "visible": pa.bool_(),
}
_SAMPLE_FIELDS = {**_POSITION_FIELDS, "elevation": pa.int32(), "tile_id": _LONG}
_JOB_ARG_NAMES = (
    "sea_level",
    "dataset",
    "lat_min",
    "lat_max",
    "lon_min",
    "lon_max",
    "output_name",
)
_TABLE_SCHEMAS = {
    "map_elements": _ELEMENT_FIELDS,
    "map_edits": {**_ELEMENT_FIELDS, "published_at": _TIME},
    "elevation_samples": _SAMPLE_FIELDS,
    "elevation_updates": {
        "update_id": _LONG,
        **_SAMPLE_FIELDS,
        "surveyed_at": _TIME,
        "published_at": _TIME,
    },
    "flood_runs": {"run_id": _LONG, **dict.fromkeys(_JOB_ARG_NAMES, _TEXT)},
}


def timestamp_at_hour(hour: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_element(
    element_type: str, element_id: int, version: int, visible: bool, tags: dict
) -> dict:
    timestamps = {
        "timestamp": timestamp_at_hour(version),
        "published_at": timestamp_at_hour(version),
    }
    key_fields = {"id": element_id, "type": element_type, "version": version}
    return {**key_fields, "visible": visible, "tags": tags, **timestamps}


def make_node(
    node_id: int, lat, lon, version: int = 1, visible: bool = True, **tags
) -> dict:
    return {
        **make_element("node", node_id, version, visible, tags),
        "lat": lat,
        "lon": lon,
    }


def make_way(
    way_id: int, nodes: list, version: int = 1, visible: bool = True, **tags
) -> dict:
    return {
        **make_element("way", way_id, version, visible, tags),
        "nds": [{"ref": n} for n in nodes],
    }


def make_relation(
    relation_id: int, members: list[tuple], version: int = 1, **tags
) -> dict:
    return {
        **make_element("relation", relation_id, version, True, tags),
        "members": members,
    }


def sample(lat: float, lon: float, elevation: int | None, tile_id: int = 0) -> dict:
    return {"lat": lat, "lon": lon, "elevation": elevation, "tile_id": tile_id}


def make_elevation_update(
    update_id: int, lat: float, lon: float, elevation: int | None, at: float = 0
) -> dict:
    timestamps = {
        "surveyed_at": timestamp_at_hour(at),
        "published_at": timestamp_at_hour(at),
    }
    return {"update_id": update_id, **sample(lat, lon, elevation), **timestamps}


def request(run_id: int, *job_args: str | None) -> dict:
    return {"run_id": run_id, **dict(zip(_JOB_ARG_NAMES, job_args, strict=True))}


def write_rows(path: Path | str, table: str, rows: list[dict]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(_TABLE_SCHEMAS[table])), path)


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for table in _TABLE_SCHEMAS:
        write_rows(table_path(str(data_dir), table), table, tables.get(table, []))
    return str(data_dir)


_ISLAND_COORDINATES = [(50, 3), (50, 3), (0, 0), (-16, 179.96875), (-16, -179.96875)]
_EDGE_CASE_COORDINATES = [
    *((None, None), (50.0, None), (math.nan, 3.0), (0.0, math.inf), (179.0, -16.0)),
    *((90.0, 180.0), (-90.0, -180.0), (-0.0, 0.0), (1e30, 0.0)),
]
_PLACE_NAMES = [
    None,
    "",
    " ",
    "Dorn",
    "dorn ",
    "Waterworld",
    "Zoë",
    "Zoë",
    "ДОРН",
    "x" * 300,
]
_POPULATIONS = [
    *(
        None,
        "",
        "0",
        "1",
        "3",
        "7",
        "-5",
        "+12",
        " 35\t",
        "12.7",
        "12.",
        ".5",
        ".",
        "-3.9",
        "-",
    ),
    *(
        "1,200",
        "1e3",
        "３５",
        "2147483647",
        "2147483648",
        "0000000000042",
        "9\n",
        "unknown",
    ),
]
_PLACE_CLASSES = [
    "city",
    "city",
    "city",
    "town",
    "village",
    "hamlet",
    "City",
    "town ",
    "suburb",
    None,
]


def generate_edge_case_dataset(seed: int) -> dict[str, list[dict]]:
    """Generate input tables for a few islands, covering every known data quality issue.

    Coordinates lie on a coarse grid to produce many exact ties. The islands straddle the
    equator, the antimeridian and the corner of the default regional bounding box.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_position(island: tuple) -> tuple:
        return tuple(centre + rng.randint(-8, 8) / 512 for centre in island)

    def random_node(node_id: int, version: int) -> dict:
        tags = {
            "name": choice([*_PLACE_NAMES, *[f"Place {node_id}"] * 10]),
            "place": choice(_PLACE_CLASSES),
            "population": choice([choice(_POPULATIONS), str(rng.randint(1, 5000))]),
            "harbour": choice(["yes", "no", "Yes", *[None] * 20]),
            "amenity": choice(["school", "fuel", "School", "bench", None, None]),
        }
        tags = {
            key: value
            for key, value in tags.items()
            if value is not None or choice([0, 1])
        }
        is_edge_case = rng.random() < 0.06
        position = (
            choice(_EDGE_CASE_COORDINATES)
            if is_edge_case
            else random_position(_ISLAND_COORDINATES[node_id % 5])
        )
        row = make_node(node_id, *position, version, rng.random() > 0.06, **tags)
        return row | (
            {"tags": None} if rng.random() < 0.03 else {"uid": choice([7, None])}
        )

    def random_way(way_id: int, version: int) -> dict:
        nodes = [
            5 * rng.randrange(61) + way_id % 5
            for _ in range(choice([0, 1, 2, 3, 3, 4, 6]))
        ]
        nodes += choice([nodes[:1], nodes[:1], nodes[:1], nodes[-1:], [None], []])
        tags = choice(
            [
                *[
                    {"highway": "track"},
                    {"boundary": "administrative", "name": choice(_PLACE_NAMES)},
                ]
                * 4,
                *(
                    {"building": choice(["yes", "no", "No"])},
                    {"building": "barn"},
                    {"highway": ""},
                ),
                *(
                    {"harbour": "yes"},
                    {"place": "town", "population": choice(_POPULATIONS)},
                ),
            ]
        )
        row = make_way(way_id, nodes, version, rng.random() > 0.05, **tags)
        return row | choice(
            [*[{}] * 30, {"nds": None}, {"nds": [None]}, {"lat": 50.01, "lon": 3.01}]
        )

    def random_relation(relation_id: int, version: int) -> dict:
        id_limits = {"way": 200, "relation": 26, "node": 300, None: 20}
        member_types = rng.choices(list(id_limits), [8, 3, 1, 1], k=rng.randrange(9))
        roles = ["subarea"] * 6 + ["outer", None]
        members = [
            (member_type, rng.randrange(id_limits[member_type]), choice(roles))
            for member_type in member_types
        ]
        members = choice(
            [*[members] * 8, None, [*members, None, ("way", None, "subarea")]]
        )
        boundary = choice(["administrative"] * 6 + ["postal"])
        return make_relation(relation_id, members, version, boundary=boundary)

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        rows = [
            row | {"published_at": timestamp_at_hour(rng.randrange(600))}
            for row in rows + rows[::9]
        ]
        return rng.sample(rows, len(rows))

    elements, edits = [], []
    for make_row, count in (
        (random_node, 300),
        (random_way, 200),
        (random_relation, 24),
    ):
        for element_id in range(count):
            for version in rng.sample(range(1, 5), choice([1, 1, 1, 2])):
                null_overrides = choice(
                    [*[{}] * 8, {"visible": None}, {"timestamp": None}]
                )
                elements.append(make_row(element_id, version) | null_overrides)
        for element_id in rng.sample(range(count + 20), count // 3):
            edits += [
                make_row(element_id, version)
                for version in rng.sample(range(1, 8), choice([1, 4]))
            ]
    edits += [random_node(1000, version) for version in range(1, 120)]

    def random_elevation(lat: float, lon: float) -> int | None:
        cell_rng = random.Random(f"{seed} {lat * 256 // 1} {lon * 256 // 1}")
        base_elevation = cell_rng.choice([0, -3, 4, 8, 12, 12, 13, 20, 40, 150, 400])
        return choice(
            [*[base_elevation] * 40, base_elevation + 1, None, -9999, 32767, -500, 9000]
        )

    positions = [random_position(choice(_ISLAND_COORDINATES)) for _ in range(700)] + [
        (50.001, 3.001)
    ] * 300
    positions += [
        position for position in _EDGE_CASE_COORDINATES if None not in position
    ] + [(-16.0, -180.0)]
    samples = [
        sample(*position, random_elevation(*position), rng.randrange(4))
        for position in positions
    ]
    updates = [
        make_elevation_update(
            update_id,
            *choice([choice(positions), random_position((0, 0))]),
            choice([2, 12, 30, None, -9999]),
            hour,
        )
        for update_id, hour in enumerate(rng.choices([0, 23.99, 24, 30, 50], k=400))
    ]
    runs = [
        request(1, "12", "map_elements", "-90", "90", "-180", "180", "shared"),
        request(2, "+020", "map_elements", " 5e1", "54.", ".5", "8 ", "shared"),
        request(3, "12", "map_elements", "-90", "90", "-180", "180", "again"),
        request(4, "-2147483648", "map_elements", "54", "50", "3", "8", "reversed"),
        request(5, "2147483648", "map_elements", "50", "54", "3", "8", "too_high"),
        request(6, "12\n", "map_elements", "50", "54", "3", "8", "line_break"),
        request(7, "12", None, "50", "54", "3", "8", "no_map"),
        request(8, "12", "map_elements", "1e999", "54", "3", "8", "endless"),
        request(9, "12", "map_elements", "NaN", "54d", None, "8", "no_numbers"),
        request(10, "12", "map_elements", "-90", "90", "-180", "180", "../outside"),
    ]
    return {
        "map_elements": shuffle_with_duplicates(elements),
        "map_edits": shuffle_with_duplicates(edits),
        "elevation_samples": shuffle_with_duplicates(samples),
        "elevation_updates": shuffle_with_duplicates(updates),
        "flood_runs": runs,
    }
