"""Point clustering: DBSCAN, and weighted k-means per one-degree square."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor

from ebbroute.functions.cells import SQUARE, square_columns
from ebbroute.functions.geometry import planar_distance
from ebbroute.kernels.columns import columns_to_matrix
from ebbroute.kernels.kmeans import fit_weighted_kmeans
from ebbroute.operators.graphs import connected_components
from ebbroute.operators.lookup import join_summary
from ebbroute.operators.nearest import join_nearest
from ebbroute.operators.within import with_totals_within
from ebbroute.workspace import stage, stage_table

# Maximum number of bins per axis when pre-aggregating the points in a square.
_SUMMARY_BINS = 512


def density_clusters(
    points: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Run DBSCAN (Ester et al., 1996) on (id, lat, lon). Return (id, neighbours, role, cluster_id).

    A 'core' point has at least `min_neighbours` within `radius`, including itself. Core points
    within `radius` of each other share a cluster, identified by their minimum id. A 'border' point
    joins the cluster of its nearest core point within `radius`, and the rest are noise ('alone').

    Neighbour pairs are never materialised. Bins are small enough that all core points in a bin are
    neighbours, and one nearest-neighbour search per nearby bin determines if two bins are connected.
    """
    unit_counts = points.selectExpr("lat", "lon", "1 AS neighbours")
    with_counts = stage(
        with_totals_within(points.select("id", "lat", "lon"), unit_counts, radius)
    )
    is_core = col("neighbours") >= min_neighbours

    bin_size = radius / 1.5
    stride = math.ceil(360 / bin_size) + 8
    bin_id = floor(col("lat") / bin_size) * stride + floor(col("lon") / bin_size)
    cores = with_counts.filter(is_core).select(
        "id", "lat", "lon", "neighbours", bin_id.alias("bin")
    )
    cores = stage(
        join_summary(cores, cores.groupBy("bin").agg(F.min("id").alias("a")), ["bin"])
    )

    bin_offsets = [
        d_row * stride + d_col for d_row in range(3) for d_col in range(-2, 3)
    ]
    forward_bins = ", ".join(f"bin + {offset}" for offset in bin_offsets if offset > 0)
    probes = cores.selectExpr(
        "id", "a", "lat", "lon", f"explode(array({forward_bins})) AS bin"
    )
    targets = cores.selectExpr("a AS b", "lat", "lon", "bin")
    edges = join_nearest(probes, targets, reach=radius, layer="bin")
    clusters = connected_components(
        edges.filter("b IS NOT NULL").dropDuplicates(["a", "b"])
    )

    labelled = stage(
        cores.join(clusters.withColumnRenamed("node", "a"), "a", "left").selectExpr(
            "id AS core_id",
            "coalesce(component, a) AS cluster_id",
            "lat",
            "lon",
            "neighbours",
        )
    )
    non_core = join_nearest(
        with_counts.filter(~is_core), labelled.drop("neighbours"), reach=radius
    )
    return non_core.selectExpr(
        "id",
        "neighbours",
        "if(core_id IS NULL, 'alone', 'border') AS role",
        "cluster_id",
    ).union(labelled.selectExpr("core_id", "neighbours", "'core'", "cluster_id"))


def with_kmeans_centres(
    points: DataFrame, weight: str, max_clusters: int, tolerance: float
) -> DataFrame:
    """Run weighted k-means per one-degree square, adding the square, `site_lat` and `site_lon`.

    Each point is assigned to the nearest of up to `max_clusters` centroids in its square. Each
    centroid is within `tolerance` of the weighted mean of its points. The `weight` column must
    contain positive integers.

    Centroids are fitted on a bounded number of bins per square, then refined against all points.
    Every broadcast has one row per square, and there are fewer than 66,000 squares worldwide.
    """
    points = stage(points.withColumns(square_columns()))

    def weighted_mean(axis: str) -> Column:
        # Decimal sums are exact, so the centroids do not depend on row order.
        weighted_sum = f"double(sum(cast({axis} AS decimal(15, 12)) * {weight}))"
        return expr(f"{weighted_sum} / sum({weight}) AS {axis}")

    def bin_index(axis: str) -> Column:
        normalised = f"try_divide({axis} - min_{axis}, max_{axis} - min_{axis})"
        return expr(f"floor({normalised} * {_SUMMARY_BINS - 1}) AS bin_{axis}")

    def fit_centroids(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by([("lat", "ascending"), ("lon", "ascending")])
        positions = columns_to_matrix([bins["lat"], bins["lon"]])
        weights = bins["mass"].to_numpy()
        lat, lon = fit_weighted_kmeans(positions, weights.astype(float), max_clusters)
        square = {name: bins[name][: len(lat)] for name in SQUARE}
        return pa.table(square | {"lat": lat, "lon": lon})

    bounds = [
        f"{agg}({axis}) AS {agg}_{axis}"
        for axis in ("lat", "lon")
        for agg in ("min", "max")
    ]
    centroids = (
        points.join(
            broadcast(stage(points.groupBy(*SQUARE).agg(*map(expr, bounds)))), SQUARE
        )
        .groupBy(*SQUARE, bin_index("lat"), bin_index("lon"))
        .agg(weighted_mean("lat"), weighted_mean("lon"), F.sum(weight).alias("mass"))
        .groupBy(*SQUARE)
        .applyInArrow(
            fit_centroids, "square_lat int, square_lon int, lat double, lon double"
        )
    )
    nearest_centroid = expr(
        "array_min(transform(sites, site -> struct("
        "(site.lat - lat) * (site.lat - lat) + (site.lon - lon) * (site.lon - lon) AS gap, "
        "site.lat AS site_lat, site.lon AS site_lon)))"
    )
    while True:
        centroids_by_square = centroids.groupBy(*SQUARE).agg(
            expr("collect_list(struct(lat, lon)) AS sites")
        )
        assigned = (
            points.join(broadcast(stage_table(centroids_by_square)), SQUARE)
            .withColumn("site", nearest_centroid)
            .select(*points.columns, "site.site_lat", "site.site_lon")
        )
        clusters = assigned.groupBy(*SQUARE, "site_lat", "site_lon")
        centroids = stage(clusters.agg(weighted_mean("lat"), weighted_mean("lon")))
        if centroids.filter(
            planar_distance("lat", "lon", "site_lat", "site_lon") > tolerance
        ).isEmpty():
            return assigned
