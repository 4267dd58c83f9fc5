"""Global hexagonal grid with standard H3 cell ids, implemented with built-in Spark expressions.

A position is projected onto the nearest face of an icosahedron and snapped to that face's
hexagonal lattice. Each resolution subdivides a cell into seven, so walking up from the lattice
point to one of the 122 base cells yields one index digit per resolution. Finally, the digits are
rotated from the face's coordinate system to the base cell's.

Lattice points are written (i, j), with the j axis 120 degrees counter-clockwise of the i axis.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, expr, when

from ebbroute.functions.cells import with_optimizer_barrier, snap_to_hexagon
from ebbroute.functions.geometry import has_finite_position, unit_vector

# H3 icosahedron faces 0 to 19: latitude and longitude of each face centre and the azimuth of
# its i axis, in radians.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# Lattice offsets of the six directions, counter-clockwise from the i axis, and their H3 digits.
STEPS = ((1, 0), (1, 1), (0, 1), (-1, 0), (-1, -1), (0, -1))
DIGITS = (4, 6, 2, 3, 1, 5)

# A pentagon's five directions, counter-clockwise from the one pointing into its home face.
PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)

# A base cell on an edge uses the axes of one of its two faces, its home face. For each band of
# five faces, these are the directions from the face centre to the edge cells that face owns.
HOME_EDGES = ((1, 3), (5,), (1,), (3, 5))

# Home faces of the pentagons: the first face, the ten around the equator, and the last.
PENTAGON_HOMES = (0, *range(5, 15), 19)

BASE_SPACING = (3 - math.sqrt(5)) / 2
ODD_RESOLUTION_ROTATION = math.asin(math.sqrt(3 / 28))
MAX_RESOLUTION = 15
_LEVELS_PER_METHOD = 5

# Matrices mapping a child's (i, j) to seven times its parent's, for even and odd resolutions.
PARENT_TRANSFORMS = (((2, 1), (-1, 3)), ((3, -1), (1, 2)))


@dataclass(frozen=True)
class GeodesicGrid:
    """Global grid of nearly equal-area hexagons, each about 0.1 km2 at resolution 9."""

    resolution: int = 9
    key: ClassVar[list[str]] = ["cell"]

    def __post_init__(self) -> None:
        if not 0 <= self.resolution <= MAX_RESOLUTION:
            raise ValueError(f"The resolution must be between 0 and {MAX_RESOLUTION}.")

    @property
    def width_km(self) -> float:
        """Strict upper bound on the distance between any two positions in the same cell."""
        return 3000 / 7 ** (self.resolution / 2)

    def assign(self, points: DataFrame) -> DataFrame:
        levels = range(1, self.resolution + 1)
        cells = _project_to_face_lattice(points, self.resolution)
        for level in reversed(levels):
            cells = _to_parent(cells, level)
            if level % _LEVELS_PER_METHOD == 1:
                cells = with_optimizer_barrier(cells)

        step_cols = [f"_step{level}" for level in levels]
        leading_direction = f"coalesce({', '.join([*step_cols, '0'])})"
        index = f"((_face * 5 + _i + 2) * 5 + _j + 2) * 6 + {leading_direction}"
        base_cell, rotations = (
            _array_lookup_sql(table.ravel(), "bigint", index)
            for table in _build_base_cell_tables()
        )
        cells = cells.withColumns({"_base": expr(base_cell), "_turns": expr(rotations)})

        unused_digits = 8 ** (MAX_RESOLUTION - self.resolution) - 1
        bit_fields = [
            f"{1 << 59 | self.resolution << 52 | unused_digits}L",
            "shiftleft(_base, 45)",
        ]
        for level, step_col in zip(levels, step_cols):
            digit = _array_lookup_sql(DIGITS, "bigint", f"({step_col} + _turns) % 6")
            bit_fields.append(
                f"shiftleft(coalesce({digit}, 0L), {3 * (MAX_RESOLUTION - level)})"
            )
        cell_id = when(has_finite_position(), expr(" | ".join(bit_fields)))
        return with_optimizer_barrier(
            cells.select(*points.columns, cell_id.alias("cell"))
        )


def _array_lookup_sql(values: Iterable, element_type: str, index: str) -> str:
    """Build SQL that indexes into a constant array, kept as a single literal in the query plan."""
    elements = ",".join("null" if value is None else str(value) for value in values)
    return f"get(from_json('[{elements}]', 'array<{element_type}>'), int({index}))"


def _tangent_vector(face: int, angle: float) -> np.ndarray:
    """Return the unit vector in a face's plane at `angle` counter-clockwise from its i axis."""
    _, lon, azimuth = FACES[face]
    east = np.array([-math.sin(lon), math.cos(lon), 0.0])
    north = np.cross(_face_centre(face), east)
    return math.cos(azimuth - angle) * north + math.sin(azimuth - angle) * east


def _face_centre(face: int) -> np.ndarray:
    lat, lon, _ = FACES[face]
    return np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )


def _project_to_face_lattice(points: DataFrame, resolution: int) -> DataFrame:
    """Add `_face` and the nearest lattice point (`_i`, `_j`) under the gnomonic projection."""
    faces = range(len(FACES))
    axes = ("_x", "_y", "_z")
    dot_products = ", ".join(
        " + ".join(
            f"{weight}D * {axis}" for weight, axis in zip(_face_centre(face), axes)
        )
        for face in faces
    )
    rotation = ODD_RESOLUTION_ROTATION * (resolution % 2)
    scale = math.sqrt(7) ** resolution / BASE_SPACING * 2 / math.sqrt(3)

    def project_onto_axis(degrees: int) -> str:
        vectors = np.array(
            [
                scale * _tangent_vector(f, rotation + math.radians(degrees))
                for f in faces
            ]
        )
        terms = (
            f"{_array_lookup_sql(row, 'double', '_face')} * {axis}"
            for row, axis in zip(vectors.T, axes)
        )
        return f"({' + '.join(terms)}) / _closest"

    points_with_face = with_optimizer_barrier(
        points.withColumns(dict(zip(axes, unit_vector())))
        .withColumn("_alignments", expr(f"array({dot_products})"))
        .withColumn("_closest", array_max("_alignments"))
        .withColumn("_face", expr("array_position(_alignments, _closest) - 1"))
        .drop("_alignments")
    )
    projected = points_with_face.withColumns(
        {"_i": expr(project_onto_axis(30)), "_minus_j": expr(project_onto_axis(-90))}
    )
    snapped = snap_to_hexagon(projected, "_i", "_minus_j").withColumn(
        "_j", -col("_minus_j")
    )
    return with_optimizer_barrier(snapped.select(*points.columns, "_face", "_i", "_j"))


def _to_parent(cells: DataFrame, level: int) -> DataFrame:
    """Map cells to their parents, recording the parent-to-child direction (null at the centre)."""
    matrix = PARENT_TRANSFORMS[level % 2]
    scaled_i, scaled_j = (f"({a} * _i + {b} * _j)" for a, b in matrix)
    direction_by_remainder = {
        np.dot(matrix[0], step) % 7: direction for direction, step in enumerate(STEPS)
    }
    step = _array_lookup_sql(
        map(direction_by_remainder.get, range(7)), "int", f"pmod({scaled_i}, 7)"
    )
    return cells.withColumns(
        {
            f"_step{level}": expr(step),
            "_i": expr(f"floor({scaled_i} / 7 + 0.5D)"),
            "_j": expr(f"floor({scaled_j} / 7 + 0.5D)"),
        }
    )


def _base_point_to_vector(face: int, i: int, j: int) -> np.ndarray:
    """Convert a point on a face's resolution 0 lattice to a vector on the unit sphere."""
    offset = i * _tangent_vector(face, 0) + j * _tangent_vector(face, math.tau / 3)
    point = _face_centre(face) + BASE_SPACING * offset
    return point / np.linalg.norm(point)


def _direction_index(face: int, point: np.ndarray) -> int:
    """Return the index (0 to 5) of the direction from a face's centre towards a point."""
    return max(
        range(6),
        key=lambda direction: _tangent_vector(face, direction * math.tau / 6) @ point,
    )


def _build_base_cells() -> list[tuple[np.ndarray, int, bool]]:
    """Return (centre, home face, is_pentagon) for each base cell in H3 order, north to south.

    A face owns its centre cell, the three cells towards its vertices and some of its edge cells.
    A pentagon's home face is one whose i axis points at it.
    """
    cells = []
    for face in range(len(FACES)):
        steps = [
            (0, 0),
            *(STEPS[direction] for direction in (0, 2, 4, *HOME_EDGES[face // 5])),
        ]
        cells += [(_base_point_to_vector(face, *step), face, False) for step in steps]
        if face in PENTAGON_HOMES:
            cells.append((_base_point_to_vector(face, 2, 0), face, True))
    return sorted(cells, key=lambda cell: -cell[0][2])


@cache
def _build_base_cell_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of base cell ids and 60-degree rotation counts.

    Both are indexed by face, i + 2, j + 2 and leading direction.
    """
    cells = _build_base_cells()
    centres = np.array([centre for centre, _, _ in cells])
    base_ids, rotations = np.zeros((2, len(FACES), 5, 5, 6), dtype=int)
    for face, i, j in np.ndindex(base_ids.shape[:3]):
        base_ids[face, i, j] = base_id = np.argmax(
            centres @ _base_point_to_vector(face, i - 2, j - 2)
        )
        centre, home_face, is_pentagon = cells[base_id]
        if is_pentagon:
            rotations[face, i, j] = _pentagon_rotations(centre, home_face, face)
        elif home_face != face:
            inward = _direction_index(home_face, _face_centre(face)) + 3
            rotations[face, i, j] = (
                inward - _direction_index(face, _face_centre(home_face))
            ) % 6
    return base_ids, rotations


def _pentagon_rotations(vertex: np.ndarray, home_face: int, face: int) -> list[int]:
    """Return rotations, by leading direction, from a face's axes to a pentagon's five sectors."""
    home_tangent, face_tangent = (
        np.cross(vertex, _face_centre(f)) for f in (home_face, face)
    )
    sector = round(
        math.atan2(
            np.cross(home_tangent, face_tangent) @ vertex, home_tangent @ face_tangent
        )
        * 5
        / math.tau
    )
    inward = _direction_index(face, vertex) + 3
    return [
        (PENTAGON_DIRECTIONS[(sector + (leading - inward + 3) % 6 - 3) % 5] - leading)
        % 6
        for leading in range(6)
    ]
