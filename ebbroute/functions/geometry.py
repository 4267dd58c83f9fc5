"""Coordinate and distance helpers for `lat` and `lon` columns in degrees."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, expr, least, lit, radians, sin, sqrt

POSITION = ["lat", "lon"]
EARTH_RADIUS_KM = 6371.0


class BoundingBox(NamedTuple):
    """A latitude-longitude box with exclusive bounds. A box with inverted bounds is empty."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def contains(self) -> Column:
        """Test whether a row is inside the box.

        Uses four plain comparisons so that predicate pushdown can skip row groups.
        """
        lat, lon = col("lat"), col("lon")
        within_lat = (lat > self.lat_min) & (lat < self.lat_max)
        return within_lat & (lon > self.lon_min) & (lon < self.lon_max)


WORLD = BoundingBox(-90.0, 90.0, -180.0, 180.0)
LOWLANDS = BoundingBox(50.0, 54.0, 3.0, 8.0)


def has_valid_position() -> Column:
    """Test whether `lat` and `lon` are within their valid ranges. Never returns null."""
    return expr("(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) IS TRUE")


def has_finite_position() -> Column:
    """Test whether both coordinates are finite, even if out of range."""
    return (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf"))


def planar_distance(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the Euclidean distance in degrees, without latitude scaling or wraparound."""
    d_lat = col(lat_a) - col(lat_b)
    d_lon = col(lon_a) - col(lon_b)
    return sqrt(d_lat * d_lat + d_lon * d_lon)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the great-circle distance in kilometres, using the haversine formula."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def unit_vector() -> list[Column]:
    """Convert the position to x, y and z coordinates on the unit sphere."""
    lat, lon = radians("lat"), radians("lon")
    return [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]


def with_z_order(points: DataFrame, output_col: str) -> DataFrame:
    """Add each position's Z-order (Morton) index, at a resolution of about 3 cm.

    The index interleaves the bits of the two coordinates. Rows with nearby indices are spatially
    close, except at the curve's few large discontinuities.
    """
    bit_cols = {
        f"_{axis}_bits": expr(
            f"bigint((least(greatest({axis}, -256D), 255D) + 256) * {2**22})"
        )
        for axis in POSITION
    }
    encoded = points.withColumns(bit_cols)
    for shift in (16, 8, 4, 2, 1):
        mask = (2**64 - 1) // (2**shift + 1)
        encoded = encoded.withColumns(
            {
                name: expr(f"({name} | shiftleft({name}, {shift})) & {mask}L")
                for name in bit_cols
            }
        )
    return encoded.select(
        *points.columns, expr("2 * _lat_bits + _lon_bits").alias(output_col)
    )
