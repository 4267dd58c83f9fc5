"""Point-in-polygon as an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count, explode, expr, lit

from ebbroute.workspace import cpu_bound_parallelism, fits_broadcast, stage

# The tile side length is 2 ** -zoom degrees.
_MIN_ZOOM, _MAX_ZOOM = -8, 20
_TILE_KEY = ["_zoom", "_row", "_col"]
_POINTS_PER_SALT = 500

_EDGES_SQL = """
    transform(slice(ring, 2, size(ring) - 1), (stop, at) -> if(
        ring[at].lat <= stop.lat,
        struct(ring[at] AS south, stop AS north),
        struct(stop AS south, ring[at] AS north)))
"""
_EXTENT_SQL = """
    greatest(array_max(ring.lat) - array_min(ring.lat), array_max(ring.lon) - array_min(ring.lon))
"""
# Positive when the point is west of the edge `e`, zero when they are collinear.
_CROSS_PRODUCT_SQL = """
    ((e.north.lon - e.south.lon) * (lat - e.south.lat)
        - (e.north.lat - e.south.lat) * (lon - e.south.lon))
"""
_COVERED_SQL = f"""
    size(filter(_edges, e -> e.south.lat <= lat AND lat < e.north.lat AND {_CROSS_PRODUCT_SQL} > 0)) % 2 = 1
    OR exists(_edges, e -> lat BETWEEN e.south.lat AND e.north.lat AND {_CROSS_PRODUCT_SQL} = 0
        AND lon BETWEEN least(e.south.lon, e.north.lon) AND greatest(e.south.lon, e.north.lon))
"""


def points_in_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join points to the polygons that contain them by the even-odd rule, boundary included.

    A polygon is a closed `ring`, an array of (lat, lon). Each is split into tiles, at a higher zoom
    for smaller or more detailed polygons, and a tile keeps only the edges in its latitude range.
    A point is thus tested against a few edges of nearby polygons, and a large polygon is spread
    over many join keys.
    """
    attribute_cols = [name for name in polygons.columns if name != "ring"]
    raw_zoom = (
        f"2 * floor(log2(2 * sqrt(size(ring)) / greatest({_EXTENT_SQL}, 1e-9D)) / 2)"
    )
    zoom = expr(f"least(greatest({raw_zoom}, {_MIN_ZOOM}), {_MAX_ZOOM})")
    points, polygons = stage(points), stage(polygons.withColumn("_zoom", zoom))
    zooms = [row["_zoom"] for row in polygons.select("_zoom").distinct().collect()]

    def to_tile(degrees: str) -> str:
        return f"floor({degrees} * pow(2, _zoom))"

    tile_rows = (
        f"sequence({to_tile('array_min(ring.lat)')}, {to_tile('array_max(ring.lat)')})"
    )
    row_edges = f"filter(_edges, e -> {to_tile('e.south.lat')} <= _row AND _row <= {to_tile('e.north.lat')})"
    lons = "concat(_edges.south.lon, _edges.north.lon)"
    tile_cols = (
        f"sequence({to_tile(f'array_min({lons})')}, {to_tile(f'array_max({lons})')})"
    )
    tiles = (
        polygons.withColumn("_edges", expr(_EDGES_SQL))
        .withColumn("_row", explode(expr(tile_rows)))
        .withColumn("_edges", expr(row_edges))
        .select(
            *attribute_cols,
            "_zoom",
            "_row",
            explode(expr(tile_cols)).alias("_col"),
            "_edges",
        )
    )
    tiled_points = points.withColumn(
        "_zoom", explode(lit(zooms).cast("array<bigint>"))
    ).withColumns({"_row": expr(to_tile("lat")), "_col": expr(to_tile("lon"))})
    candidates = _salted_join(tiled_points, tiles)
    return candidates.filter(_COVERED_SQL).select(*points.columns, *attribute_cols)


def _salted_join(points: DataFrame, tiles: DataFrame) -> DataFrame:
    """Join on the tile key, salting the points of skewed tiles and replicating polygons per salt."""
    salt_counts = stage(
        points.groupBy(*_TILE_KEY).agg(
            ceil(count("*") / _POINTS_PER_SALT).alias("_lots")
        )
    )
    if fits_broadcast(salt_counts):
        salt_counts = broadcast(salt_counts)
    salted_sides = (
        points.join(salt_counts, _TILE_KEY).withColumn(
            "_lot", expr("pmod(xxhash64(lat, lon), _lots)")
        ),
        tiles.join(salt_counts, _TILE_KEY).withColumn(
            "_lot", expr("explode(sequence(0L, _lots - 1))")
        ),
    )
    num_partitions = cpu_bound_parallelism(points.sparkSession)
    join_keys = [*_TILE_KEY, "_lot"]
    points, tiles = (
        df.drop("_lots").repartition(num_partitions, *join_keys) for df in salted_sides
    )
    return points.join(tiles, join_keys)
