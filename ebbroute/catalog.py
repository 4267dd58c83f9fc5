"""Registry of the jobs that run on a data directory, keyed by name for the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ebbroute.exposure import areas, buildings, roads
from ebbroute.maps import changes, outlines, places, regional
from ebbroute.maps import quality as map_quality
from ebbroute.models import population, terrain
from ebbroute.plans import (
    batch,
    box_audit,
    by_name,
    capacity,
    corrected,
    gathering,
    job,
    refuges,
    releases,
    scenarios,
)
from ebbroute.streaming import edits, evacuees, heights
from ebbroute.terrain import (
    coverage,
    flood_map,
    flooding,
    grid,
    spikes,
    stores,
    thinning,
)
from ebbroute.terrain import quality as terrain_quality

JOBS: dict[str, Callable[..., DataFrame]] = {
    job_fn.__name__: job_fn
    for job_fn in (
        job.evacuation_plan,
        job.destination_population,
        job.evacuation_job_regional,
        job.evacuation_job_geodesic,
        batch.evacuation_batch_runs,
        box_audit.evacuation_box_audit,
        releases.evacuation_order_history,
        by_name.total_evacuees,
        by_name.flood_classification,
        by_name.nearest_safe_city,
        by_name.harbour_decision,
        by_name.plan_reconciliation,
        corrected.evacuation_plan_corrected,
        corrected.destination_population_corrected,
        corrected.harbour_loads,
        corrected.most_burdened_destinations,
        refuges.nearest_city_great_circle,
        refuges.approx_nearest_safe_city,
        refuges.fallback_safe_cities,
        refuges.refuges_within_reach,
        refuges.nearest_high_ground,
        refuges.repeat_evacuations,
        capacity.capacity_limited_plan,
        capacity.least_travel_plan,
        gathering.unsafe_place_clusters,
        gathering.staging_site_clusters,
        scenarios.sea_level_sweep,
        scenarios.destinations_by_sea_level,
        scenarios.cell_size_sensitivity,
        scenarios.plan_changes_after_edits,
        places.places_extracted,
        places.places_with_elevation,
        places.geodesic_cell_elevation,
        places.place_register,
        places.frequent_place_names,
        outlines.area_place_centres,
        regional.regional_map_extract,
        map_quality.place_quality_audit,
        map_quality.duplicate_place_pairs,
        map_quality.swapped_place_positions,
        map_quality.broken_references,
        changes.map_snapshot_merge,
        changes.place_version_history,
        grid.cell_mean_elevation,
        grid.hex_cell_mean_elevation,
        grid.terrain_grid,
        grid.terrain_pyramid,
        stores.elevation_box_extract,
        stores.elevation_regional_store,
        stores.terrain_resurvey_merge,
        terrain_quality.elevation_tile_audit,
        terrain_quality.borderline_places,
        terrain_quality.missing_elevation_fill,
        coverage.approx_elevation_quantiles,
        coverage.approx_cell_coverage,
        coverage.balanced_run_boxes,
        thinning.elevation_thinning,
        spikes.elevation_spike_removal,
        flood_map.flood_map_polygons,
        flooding.flooded_area_and_volume,
        flooding.future_shoreline,
        flooding.flood_zones,
        flooding.dry_islands,
        flooding.flood_onset_level,
        areas.flood_exposure_rollup,
        areas.district_exposure,
        areas.region_tree_exposure,
        roads.flooded_roads,
        roads.road_evacuation_distances,
        roads.road_segment_loads,
        roads.road_closing_levels,
        roads.road_cut_off_places,
        buildings.flooded_buildings_by_place,
        buildings.flooded_facility_backups,
        heights.stream_cell_elevation,
        heights.stream_resurvey_warnings,
        edits.stream_place_register,
        edits.stream_population_jumps,
        evacuees.stream_evacuation_alerts,
        evacuees.stream_evacuee_totals,
        population.population_estimate_model,
        terrain.terrain_gap_model,
    )
}
