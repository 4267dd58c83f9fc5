"""Cluster unsafe places into evacuation areas and locate their staging sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbroute.defaults import SEA_LEVEL
from ebbroute.maps.places import read_register, stage_register
from ebbroute.operators.clustering import density_clusters, with_kmeans_centres


def unsafe_place_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    radius: float = 0.01,
    min_neighbours: int = 4,
) -> DataFrame:
    """Cluster unsafe places by density into areas that can be evacuated together."""
    unsafe = stage_register(spark, data_dir, sea_level).filter("unsafe")
    return density_clusters(unsafe, radius, min_neighbours)


def staging_site_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    sea_level: int = SEA_LEVEL,
    num_sites: int = 5,
    precision: float = 0.0009,
) -> DataFrame:
    """Choose staging sites per one-degree square using population-weighted k-means.

    Returns each inhabited unsafe place with the coordinates of its assigned site.
    """
    unsafe = read_register(spark, data_dir, sea_level).filter(
        "unsafe AND population > 0"
    )
    places = unsafe.select("id", "population", "lat", "lon")
    return with_kmeans_centres(places, "population", num_sites, precision).drop(
        "lat", "lon"
    )
