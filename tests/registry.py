"""Jobs with reference SQL, by name, for the comparison tests."""

from noctua.plans import analysis, jobs, layers, light, places

JOBS = {
    "anomaly_localities": analysis.anomaly_localities,
    "taxonomy_light": analysis.taxonomy_light,
    "infrastructure_gaps": analysis.infrastructure_gaps,
    "density_light_correlation": analysis.density_light_correlation,
    "bright_place_types": analysis.bright_place_types,
    "category_luminosity": analysis.category_luminosity,
    "luminosity_describe": analysis.luminosity_describe,
    "poi_summary": analysis.poi_summary,
    "spatial_extent": analysis.spatial_extent,
    "value_distribution": analysis.value_distribution,
    "cluster_profile": analysis.cluster_profile,
    "anomaly_profile": analysis.anomaly_profile,
    "anomaly_rate": analysis.anomaly_rate,
    "cluster_anomaly_crosstab": analysis.cluster_anomaly_crosstab,
    "cluster_composition": analysis.cluster_composition,
    "luminosity_histogram": analysis.luminosity_histogram,
    "category_histogram": analysis.category_histogram,
    "box_stats": analysis.box_stats,
    "luminosity_kde": analysis.luminosity_kde,
    "category_violin": analysis.category_violin,
    "zero_luminosity": analysis.zero_luminosity,
    "category_correlation": analysis.category_correlation,
    "correlation_matrix": analysis.correlation_matrix,
    "mann_whitney": analysis.mann_whitney,
    "longitude_trend": analysis.longitude_trend,
    "centroid_distance": analysis.centroid_distance,
    "distance_trend": analysis.distance_trend,
    "zone_category_counts": analysis.zone_category_counts,
    "area_category_luminosity": analysis.area_category_luminosity,
    "poi_parquet_scan": places.poi_parquet_scan,
    "poi_release_scan": places.poi_release_scan,
    "place_release_merge": places.place_release_merge,
    "bbox_filter": places.bbox_filter,
    "point_geometry": places.point_geometry,
    "categorize_pois": places.categorize_pois,
    "crs_align": places.crs_align,
    "invalid_places": places.invalid_places,
    "duplicate_locations": places.duplicate_locations,
    "null_profile": places.null_profile,
    "raster_scan": light.raster_scan,
    "raster_clip": light.raster_clip,
    "luminosity_zones": light.luminosity_zones,
    "raster_stats": light.raster_stats,
    "raster_quality": light.raster_quality,
    "zone_pixel_counts": light.zone_pixel_counts,
    "coverage_check": light.coverage_check,
    "raster_sample_raw": light.raster_sample_raw,
    "raster_sample_filled": light.raster_sample_filled,
    "category_presence_grid": light.category_presence_grid,
    "anomaly_flags": layers.anomaly_flags,
    "anomalous_pois": layers.anomalous_pois,
    "hotspots": layers.hotspots,
    "heatmap_points": layers.heatmap_points,
    "luminosity_intensity": layers.luminosity_intensity,
    "category_one_hot": layers.category_one_hot,
    "standardize_features": layers.standardize_features,
    "category_codes": layers.category_codes,
    "category_ranking": layers.category_ranking,
    "top_categories": layers.top_categories,
    "strongest_correlations": layers.strongest_correlations,
    "cluster_extremes": layers.cluster_extremes,
    "preview_rows": layers.preview_rows,
    "prepare_pois": jobs.prepare_pois,
    "prepare_raster": jobs.prepare_raster,
    "preprocessing_summary": jobs.preprocessing_summary,
    "integration_summary": jobs.integration_summary,
    "locality_light_profile": analysis.locality_light_profile,
    "category_light_change": analysis.category_light_change,
}
